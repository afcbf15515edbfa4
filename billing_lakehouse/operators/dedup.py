"""Deduplication by key with a deterministic survivor.

The survivor is chosen with an aggregate, ``max(struct(order, rest...))``,
instead of a ``row_number`` window: aggregates combine map-side, so a key
that holds a third of all rows is reduced before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic. Column order of ``df`` is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])
            .select(*df.columns))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])
            .select(*df.columns))


def float_normalized(field: StructField) -> Column:
    """The column of ``field``, with -0.0 made 0.0 if it is floating."""
    c = F.col(f"`{field.name}`")
    if field.dataType.typeName() in ("double", "float"):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).alias(field.name)
    return c


def normalized_floats(df: DataFrame) -> DataFrame:
    """Make -0.0 equal 0.0 in every floating column, so whole-row equality
    treats them alike (NaN already equals NaN in Spark grouping)."""
    return df.select(*[float_normalized(f) for f in df.schema.fields])
