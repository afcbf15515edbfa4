"""Judge documents by their text and by the record of the site they come from.

Boosted trees turn a text's measures into the chance that it is good. The
mean chance of a site's documents, shrunk towards the global mean, is the
site's posterior; each section of a site is shrunk towards its site in the
same way. How strongly follows from how much sites differ (empirical Bayes).
A document's own evidence is then combined with its section's posterior.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .measures import quality_measures, with_measures
from .storage import stored

#: A site's record never weighs less than so many documents of the level above.
LEAST_PRIOR = 20.0
_EDGE = 0.005


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - _EDGE)), F.lit(_EDGE))
    return F.log(p / (1 - p))


@dataclasses.dataclass(frozen=True)
class QualityModel:
    trees: GBTClassificationModel | None
    base_rate: float


def train(labelled: DataFrame) -> QualityModel:
    """Fit the document classifier on a bounded sample ``(text, quality)``.

    With labels of one kind only, every text's chance is that kind's rate; without labels it is a half.
    """
    measured = stored(with_measures(labelled, quality_measures, ["quality"], "_measures")
                      .select(F.col("quality").cast("double").alias("quality"), "_measures")).coalesce(4).cache()
    rate, kinds = measured.agg(F.avg("quality"), F.countDistinct("quality")).first()
    if kinds < 2:
        measured.unpersist()
        return QualityModel(None, 0.5 if rate is None else rate)
    booster = (GBTClassifier(featuresCol="_features", labelCol="quality", predictionCol="_kind",
                             maxIter=15, maxDepth=3, stepSize=0.2, seed=7)
               .setRawPredictionCol("_raw").setProbabilityCol("_probability"))
    model = booster.fit(measured.withColumn("_features", array_to_vector("_measures")))
    measured.unpersist()
    return QualityModel(model, rate)


def text_evidence(docs: DataFrame, model: QualityModel, keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``evidence``, the chance that the text alone is good."""
    if model.trees is None:
        return docs.select(*keep, F.lit(model.base_rate).alias("evidence"))
    measured = with_measures(docs, quality_measures, keep, "_measures")
    return (model.trees.transform(measured.withColumn("_features", array_to_vector("_measures")))
            .select(*keep, vector_to_array("_probability")[1].alias("evidence")))


def section_posteriors(evidence: DataFrame, site: str, section: str) -> DataFrame:
    """``(site, section, documents, site_mean, section_mean, global_mean)`` from each document's evidence.

    Sums are taken per section before anything is shuffled, so a site that
    holds a third of all documents costs no more than another. Null sites and
    sections are a site and a section of their own.
    """
    sections = stored(evidence.groupBy(site, section).agg(
        F.sum("evidence").alias("good"), F.count("*").alias("documents")))
    sites = sections.groupBy(site).agg(F.sum("good").alias("site_good"), F.sum("documents").alias("site_documents"))
    mean, variance = sites.agg(
        F.sum("site_good") / F.sum("site_documents"),
        F.sum(F.col("site_documents") * F.pow(F.col("site_good") / F.col("site_documents"), 2))
        / F.sum("site_documents") - F.pow(F.sum("site_good") / F.sum("site_documents"), 2)).first()
    mean = 0.5 if mean is None else mean
    prior = max(LEAST_PRIOR, mean * (1 - mean) / variance - 1 if variance and variance > 1e-9 else 1e6)
    sites = sites.select(F.col(site).alias("_site"), ((F.col("site_good") + prior * mean)
                         / (F.col("site_documents") + prior)).alias("site_mean"))
    return (sections.join(sites, F.col(site).eqNullSafe(F.col("_site"))).select(
        F.col(site).alias("_site"), F.col(section).alias("_section"), "documents", "site_mean",
        ((F.col("good") + prior * F.col("site_mean")) / (F.col("documents") + prior)).alias("section_mean"),
        F.lit(mean).alias("global_mean")))


def judge_quality(docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",),
                  site: str = "source", section: str = "lang") -> DataFrame:
    """``keep``, ``evidence``, ``site_mean``, ``section_mean``, ``score`` and ``good`` of every row.

    ``score`` is the posterior chance that the document is good; ``good`` is 1 from 0.5 on. A
    null text is judged as an empty one. Other columns are ignored.
    """
    seen = text_evidence(docs, model, [site, section])
    # Stored, so that Spark knows its size and need not shuffle the documents if it is small.
    posteriors = stored(section_posteriors(seen, site, section))
    columns = list(dict.fromkeys([*keep, site, section]))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("section_mean")) - _log_odds(F.col("global_mean"))
    return (text_evidence(docs, model, columns)
            .join(posteriors, F.col(site).eqNullSafe(F.col("_site")) & F.col(section).eqNullSafe(F.col("_section")))
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select(*keep, "evidence", "site_mean", "section_mean", "score", (F.col("score") >= 0.5).cast("int").alias("good")))
