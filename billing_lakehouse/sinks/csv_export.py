"""Export tables as headered CSV folders and read them back.

Values are quoted RFC 4180 style (a quote inside a value is doubled), so
commas, quotes and line breaks inside values survive a round trip.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .warehouse import Warehouse

#: Writer and reader options shared by every export. A reader that may meet line breaks
#: inside values needs :func:`line_options` as well.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def breaks_value(line: Column) -> Column:
    """Whether a value goes on after this line of a CSV file: then the line has an odd number of quotes."""
    return F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1


def line_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Reader options for the CSV files at ``path``.

    One task must read a whole file if a value holds a line break. Other files can be split, so
    the lines are searched first, which all tasks share.
    """
    broken = not spark.read.text(path).where(breaks_value(F.col("value"))).isEmpty()
    return {"multiLine": str(broken).lower()}


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` to the folder ``path`` (replacing an earlier export) and
    return the number of data lines written.

    The files are compressed with gzip: as plain text a table takes many times its stored size."""
    obs = Observation(f"csv_rows_{abs(hash(path))}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").options(**CSV_OPTIONS).option("compression", "gzip").csv(path))
    return int(obs.get["rows"])


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Export each table to ``<root>/<name>``; one row per table with the
    data lines written."""
    counts = [(name, export_csv(df, f"{root.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def export_layers(warehouse: Warehouse, folder: str, layers: Sequence[str] = ("silver", "gold"),
                  names: Collection[str] | None = None) -> DataFrame:
    """Export the current version of every table of ``layers`` to ``<folder>/<layer>/<table>``.

    ``names`` restricts the export to these tables. One row per table with the records written.
    An earlier export of a table is replaced.
    """
    tables = warehouse.current().where(F.col("layer").isin(*layers)).orderBy("layer", "table_name").collect()
    counts = [(t["layer"], t["table_name"], export_csv(warehouse.read(t["table_name"], t["layer"]),
                                                       f"{folder.rstrip('/')}/{t['layer']}/{t['table_name']}"))
              for t in tables if names is None or t["table_name"] in names]
    return warehouse.spark.createDataFrame(counts, "layer string, table_name string, rows_written bigint")


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str | None = None,
                    strict: bool = False) -> DataFrame:
    """Read an export folder. With ``schema`` values are typed; with
    ``strict`` a value that does not fit its type fails the read."""
    reader = spark.read.options(**CSV_OPTIONS).options(**line_options(spark, path))
    if strict:
        reader = reader.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)
