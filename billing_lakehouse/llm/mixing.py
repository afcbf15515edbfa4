"""Mix sources to target shares, preferring documents of higher quality.

A source whose target exceeds its size is taken whole that many times; these
are complete epochs. The rest of the target is a weighted sample without
replacement: each document draws ``u ** (1 / weight)`` for a uniform ``u``, and
the source's documents are taken by descending draw until their words reach
the target. The last one gives only the words still missing.

No source is sorted as a whole. Words are summed over cells of the draw, and
only the documents of the one cell in which a source reaches its target are
put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .measures import quality_measures, with_measures
from .storage import stored

#: Most times that a document is taken.
MOST_EPOCHS = 3
#: Cells of one search step; two steps cut a source into 2**28 cells.
_CELLS = 1 << 14


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_EPOCHS) -> np.ndarray:
    """Shares of the total size by weight, none above ``most`` times its own size.

    What a source cannot take is shared among the others by weight.
    """
    limit, weights = np.asarray(sizes, float) * most, np.asarray(weights, float)
    out, open_, left = np.zeros(len(limit)), np.ones(len(limit), bool), float(sum(sizes))
    while open_.any():
        share = left * weights / weights[open_].sum()
        full = open_ & (share > limit)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = limit[full]
        left -= limit[full].sum()
        open_ &= ~full
    return out


def _draw(weight) -> F.Column:
    """A number from 0 to below 1 that falls as ``u ** (1 / weight)`` rises, so that the best draws come first.

    It is made from the logarithm, since the power itself rounds to 0 for low weights.
    """
    u = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    cost = -F.log(u) / weight
    return cost / (1 + cost)


def measured(docs: DataFrame, keep: Sequence[str] = ("doc_id", "source")) -> DataFrame:
    """``keep`` with each text's ``size`` in words and its ``draw``.

    A document's weight is the share of its words without symbols, at least a tenth.
    """
    m = F.col("_measures")
    return (with_measures(docs, quality_measures, keep, "_measures")
            .select(*keep, m[0].cast("long").alias("size"), _draw(F.greatest(1 - m[4], F.lit(0.1))).alias("draw")))


def plan_mix(sized: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """One row per source: its size, target, epochs, and the draw at which its sample ends.

    ``sized`` has ``doc_id``, ``source``, ``size`` and ``draw``. ``weights`` go to the sources by
    code point, null last, and repeat. A mixture's sources are listed on the driver.
    """
    spark = sized.sparkSession
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    wanted = targets([r["size"] for r in rows], [weights[i % len(weights)] for i in range(len(rows))])
    plan = []
    for row, target in zip(rows, wanted.tolist()):
        epochs = int(target // row["size"]) if row["size"] else 0
        plan.append((row["source"], row["size"], target, epochs, round(target) - epochs * row["size"], 0.0))
    state = spark.createDataFrame(plan, "source string, source_size long, target double, epochs long, "
                                        "missing long, cell double")
    width = 1.0
    for _ in range(2):
        width /= _CELLS
        inside = (sized.join(state, sized["source"].eqNullSafe(state["source"]))
                  .where((F.col("draw") >= F.col("cell")) & (F.col("draw") < F.col("cell") + width * _CELLS))
                  .select(state["source"], "missing", "size",
                          (F.col("cell") + F.floor((F.col("draw") - F.col("cell")) / width) * width).alias("at")))
        sums = inside.groupBy("source", "at").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("at")) - F.col("words")
        reached = (sums.withColumn("before", before).where(F.col("before") < F.col("missing"))
                   .groupBy("source").agg(F.max_by(F.struct("at", "before"), "at").alias("last")))
        found = {r["source"]: r["last"] for r in reached.collect()}
        plan = [(*p[:4], p[4] - found[p[0]]["before"], found[p[0]]["at"]) if p[0] in found else (*p[:4], 0, -1.0)
                for p in plan]
        state = spark.createDataFrame(plan, state.schema)
    # The documents of the last cell, in order; equal draws share what is missing.
    ties = (sized.join(state, sized["source"].eqNullSafe(state["source"]))
            .where((F.col("draw") >= F.col("cell")) & (F.col("draw") < F.col("cell") + width))
            .groupBy(state["source"], "draw").agg(F.sum("size").alias("words"), F.count("*").alias("n"),
                                                  F.first("missing").alias("missing")))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("draw")) - F.col("words")
    last = (ties.withColumn("before", before).where(F.col("before") < F.col("missing")).groupBy("source")
            .agg(F.max_by(F.struct("draw", ((F.col("missing") - F.col("before")) / F.col("n")).alias("words")),
                          "draw").alias("last")))
    ends = {r["source"]: r["last"] for r in last.collect()}
    return stored(spark.createDataFrame(
        [(*p[:4], ends[p[0]]["draw"] if p[0] in ends else -1.0, int(ends[p[0]]["words"]) if p[0] in ends else 0)
         for p in plan],
        "source string, source_size long, target double, epochs long, end_draw double, end_words long"))


def take_words(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``taken``, the words that the mix takes of each row.

    A document without words gives none. Rows with equal ids are taken alike.
    """
    plan = plan.withColumnRenamed("source", "_source")
    sampled = (F.when(F.col("draw") < F.col("end_draw"), F.col("size"))
               .when(F.col("draw") == F.col("end_draw"), F.least("size", "end_words")).otherwise(0))
    return (sized.join(plan, sized["source"].eqNullSafe(plan["_source"]))
            .withColumn("taken", F.col("epochs") * F.col("size") + sampled)
            .drop("_source", "epochs", "end_draw", "end_words"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` of every document; see :func:`take_words`.

    A null text has no words; null sources are one source. Other columns are ignored.
    """
    sized = stored(measured(docs))
    return take_words(sized, plan_mix(sized, weights)).select("doc_id", "size", "source_size", "target", "taken")
