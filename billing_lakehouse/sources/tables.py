"""Read the raw billing tables from a folder of Parquet files.

The folder holds one ``<name>.parquet`` per table. Reads are lazy: column
pruning and filter pushdown reach the Parquet scan when a job selects or
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The hospital source tables and the claim and code files, as received.
HOSPITAL_TABLES = ("patients_a", "patients_b", "providers", "departments",
                   "encounters", "billing_transactions")
RAW_TABLES = HOSPITAL_TABLES + ("claims", "claim_files", "cpt_codes")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table; fails at analysis time if it is missing."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Several raw tables by name. Any missing table fails the whole call."""
    return {n: read_table(spark, root, n) for n in names}
