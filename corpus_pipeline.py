"""Turn a table of documents into training sequences, in five stages.

Each stage reads what the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_lakehouse.llm import mixing, packing, similar_sets, site_quality, toxicity
from billing_lakehouse.llm.storage import labelled_texts, stored


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def _wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the text also in one, so that none can clash with a stage's own."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")
    return docs.select("doc_id", "source", "lang", "text", rest)


def _unwrapped(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that are more likely harmless than toxic."""
    model = toxicity.train(labelled_texts(docs, _labels(spark, root), "toxic"))
    return _unwrapped(toxicity.score_toxicity(_wrapped(docs), model, keep=["_row", "text"]).where("predicted = 0"), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that are more likely good than poor."""
    model = site_quality.train(labelled_texts(docs, _labels(spark, root), "quality"))
    return _unwrapped(site_quality.judge_quality(_wrapped(docs), model, keep=["_row", "text"]).where("good = 1"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group that shares four fifths of its five-word runs."""
    groups = similar_sets.link_similar(docs, shingle_words=5, percent=80)
    copies = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or sample documents until each source has its share of all words.

    A document is taken whole: one that the mix takes less than half of is left out.
    """
    plan = mixing.plan_mix(stored(mixing.measured(docs)))
    taken = mixing.take_words(mixing.measured(_wrapped(docs), keep=["_row", "doc_id", "text", "source"]), plan)
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return _unwrapped(taken.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))), docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_copies", drop_near_copies),
          ("mixture", mix), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
