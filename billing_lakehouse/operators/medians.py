"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring values that are looked at together.
RANGE = 1 << 16


def lower_medians(values: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """One row per ``group`` with its lower median: the smallest ``value`` that at least half of the rows do not exceed.

    ``value`` is a non-null whole number; ``group`` columns hold no nulls. Rows are first counted per value, which
    combines map-side. Counts per range of values then tell which range holds the middle, and only that
    range's values are summed in order, so no task ever holds a whole group.
    """
    counts = values.groupBy(*group, value).agg(F.count("*").alias("_rows")).withColumn("_range", F.floor(F.col(value) / RANGE))
    whole = Window.partitionBy(*group)
    ranges = counts.groupBy(*group, "_range").agg(F.sum("_rows").alias("_rows"))
    reached = F.sum("_rows").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    middle = (ranges.select(*group, "_range", (reached - F.col("_rows")).alias("_before"), reached.alias("_reached"),
                            F.sum("_rows").over(whole).alias("_all"))
              .where("2 * _before < _all AND 2 * _reached >= _all").drop("_reached"))
    reached = F.col("_before") + F.sum("_rows").over(whole.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return (counts.join(middle, [*group, "_range"]).withColumn("_reached", reached)
            .where("2 * _reached >= _all").groupBy(*group).agg(F.min(value).alias(value)))
