"""What changed between two full exports of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest of a whole row, two longs. Nulls equal nulls, NaN equals NaN, and 0.0 equals -0.0."""
    columns = [F.col(f"`{c}`") for c in sorted(df.columns)]
    # The hash passes over nulls, so their places are hashed as well.
    nulls = F.concat(*[F.when(c.isNull(), F.lit("0")).otherwise(F.lit("1")) for c in columns])
    return F.struct(*[F.xxhash64(F.lit(half), nulls, *columns).alias(f"half{half}") for half in (0, 1)])


def changed_keys(earlier: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``change`` of every key whose rows differ: ``inserted``, ``updated`` or ``deleted``.

    A key's content is the set of its distinct rows, so neither order nor repeats matter. Both exports
    have the same columns, in any order. Only keys and row digests are shuffled, and equal rows
    of a key combine before the shuffle.
    """
    if set(earlier.columns) != set(later.columns):
        raise ValueError(f"exports differ in columns {sorted(set(earlier.columns) ^ set(later.columns))}")
    sides = [df.select(*keys, row_digest(df).alias("_row"), F.lit(i == 0).alias("_earlier"), F.lit(i == 1).alias("_later"))
             for i, df in enumerate((earlier, later))]
    rows = sides[0].unionByName(sides[1]).groupBy(*keys, "_row").agg(*[F.max(c).alias(c) for c in ("_earlier", "_later")])
    content = rows.groupBy(*keys).agg(F.max("_earlier").alias("_earlier"), F.max("_later").alias("_later"),
                                      F.max(F.col("_earlier") != F.col("_later")).alias("_differs"))
    change = (F.when(~F.col("_earlier"), F.lit("inserted")).when(~F.col("_later"), F.lit("deleted"))
              .otherwise(F.lit("updated")))
    return content.where("_differs").select(*keys, change.alias("change"))
