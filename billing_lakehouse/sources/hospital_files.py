"""Read one hospital's source tables from headered CSV files.

Each table is a file (or a folder of part files) named ``<table>.csv`` in
one folder. Columns are typed by name, so a file's column order does not
matter; a value that does not fit its type fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.csv_export import CSV_OPTIONS, line_options

#: Source column types by column name; every other column is text.
COLUMN_TYPES: dict[str, T.DataType] = {
    "VisitDate": T.DateType(), "ServiceDate": T.DateType(), "PaidDate": T.DateType(),
    "InsertDate": T.DateType(), "ModifiedDate": T.DateType(), "EncounterDate": T.DateType(),
    "InsertedDate": T.DateType(),
    "Amount": T.DoubleType(), "PaidAmount": T.DoubleType(),
    "ProcedureCode": T.IntegerType(),
    "NPI": T.LongType(),
}

SOURCE_TABLES = ("patients", "providers", "departments", "encounters", "billing_transactions")


def typed_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, COLUMN_TYPES.get(c, T.StringType()), True)
                         for c in columns])


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV file, typing its columns by name. Several tasks read a large file
    unless a value holds a line break."""
    header = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path).columns
    return (spark.read.options(**CSV_OPTIONS).options(**line_options(spark, path)).option("mode", "FAILFAST")
            .option("enforceSchema", "false").schema(typed_schema(header)).csv(path))


def read_hospital_csv(spark: SparkSession, folder: str, hospital: str,
                      files: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All five source tables of ``hospital``, tagged with ``source_db``.

    ``files`` maps each table to its file name (default ``<table>.csv``).
    Every file is resolved before any is returned, so a missing file fails
    the whole read.
    """
    files = files or {t: f"{t}.csv" for t in SOURCE_TABLES}
    missing = [t for t in SOURCE_TABLES if t not in files]
    if missing:
        raise ValueError(f"no file named for tables {missing}")
    tables = {t: read_typed_csv(spark, f"{folder.rstrip('/')}/{files[t]}") for t in SOURCE_TABLES}
    return {t: df.withColumn("source_db", F.lit(hospital)) for t, df in tables.items()}
