"""Number and sum the rows of groups of any size.

A window over a group brings all its rows into one task. Here rows are cut into ranges by group and
order, so a large group lies in several tasks, and only one row per group and range is brought together.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Rows of a group that are summed in one window.
SUM_BLOCK = 1 << 16


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Whether both sides agree in all columns; two nulls agree."""
    return functools.reduce(lambda a, b: a & b, [left[c].eqNullSafe(right["_" + c]) for c in columns])


def placed_in_groups(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its group (from 0), the group's ``group_size`` and its last row's ``group_last``.

    Rows of a group ascend by ``order``, nulls first; a null in ``group`` is a value like any other.
    ``group_last`` is a struct of the ``order`` columns. Rows that are equal in all of ``order`` get
    different places in no defined order. The result is stored, so its places never change.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(n, *group, *order).sortWithinPartitions(*group, *order)
                    .select("*", F.spark_partition_id().alias("range"),
                            F.monotonically_increasing_id().alias("position")))
    keys = ["range", *group]
    parts = ranged.groupBy(*keys).agg(F.min("position").alias("first"), F.count("*").alias("rows"),
                                      F.max(F.struct(*order)).alias("last"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(k).alias("_" + k) for k in keys],
                         (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(whole).alias("group_size"), F.max("last").over(whole).alias("group_last"))
    return (ranged.join(parts, _same(ranged, parts, keys))
            .select(*rows.columns, (F.col("position") + F.col("shift")).alias("place"), "group_size", "group_last"))


def running_sums(rows: DataFrame, group: Sequence[str], place: str, sums: dict[str, Column],
                 block: int = SUM_BLOCK) -> DataFrame:
    """Add, for each of ``sums``, its sum over the group's rows up to and with each row.

    ``place`` numbers the group's rows from 0; ``group`` columns hold no nulls. A group is summed in
    blocks of ``block`` places, and then over its blocks.
    """
    keys = [*group, "_block"]
    rows = rows.withColumns({"_block": F.floor(F.col(place) / block), **{f"_{name}": c for name, c in sums.items()}})
    inside = Window.partitionBy(*keys).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums])
    totals = (totals.select(*keys, *[F.sum(f"_{name}").over(earlier).alias(f"_before_{name}") for name in sums])
              .where("_block > 0"))
    rows = rows.withColumns({name: F.sum(f"_{name}").over(inside) for name in sums}).join(totals, keys, "left")
    return (rows.withColumns({name: F.col(name) + F.coalesce(f"_before_{name}", F.lit(0)) for name in sums})
            .drop("_block", *[f"_{name}" for name in sums], *[f"_before_{name}" for name in sums]))
