"""Describe tables: column types, row and null counts, warehouse types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import union_by_name
from ..sinks.warehouse import StagedTable, Warehouse


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: type, table rows and null count.

    All counts come from a single aggregate over the table; NaN and empty
    text are values, not nulls.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    per_col = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                        F.col(f"_n{i}").alias("null_count"))
               for i, (c, t) in enumerate(df.dtypes)]
    return (counts.select(F.col("_rows").alias("row_count"), F.explode(F.array(*per_col)).alias("_c"))
            .select(F.lit(name).alias("table_name"), "_c.column_name", "_c.data_type",
                    "row_count", "_c.null_count"))


def column_audit(tables: dict[str, DataFrame], written: Iterable[StagedTable] = ()) -> DataFrame:
    """The column profile of every table in a table set.

    Those of ``tables`` that are also in ``written`` are not read again if their nulls were counted as they were written.
    """
    counted = {s.table_name: s for s in written if s.nulls is not None}
    profiles = [column_profile(n, df) for n, df in tables.items() if n not in counted]
    known = [(n, c, t, counted[n].rows, counted[n].nulls[c]) for n, df in tables.items() if n in counted for c, t in df.dtypes]
    if known:
        spark = next(iter(tables.values())).sparkSession
        profiles.append(spark.createDataFrame(
            known, "table_name string, column_name string, data_type string, row_count bigint, null_count bigint"))
    return union_by_name(profiles)


def warehouse_type(dtype: T.DataType) -> str:
    """Map a Spark type to the warehouse's five types."""
    if isinstance(dtype, T.IntegralType):
        return "INTEGER"
    if isinstance(dtype, (T.FractionalType,)):
        return "FLOAT"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    return "STRING"


def publish_with_manifest(spark: SparkSession, warehouse: Warehouse,
                          tables: dict[str, DataFrame]) -> DataFrame:
    """Load every table (replacing) and return one manifest row per column
    with its warehouse type and the rows loaded, observed during the write."""
    staged = warehouse.publish(tables)
    rows = [(s.table_name, f.name, warehouse_type(f.dataType), s.rows)
            for s, df in zip(staged, tables.values()) for f in df.schema.fields]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, column_type string, rows_loaded bigint")
