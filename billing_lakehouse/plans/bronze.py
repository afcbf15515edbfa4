"""Bronze layer: the raw tables of every source, tagged and stacked."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.conform import union_by_name
from ..sources.claims_dir import scan_claims_dir
from ..sources.code_list import read_code_list
from ..sinks.warehouse import Warehouse
from .silver import claims_with_hospital

BRONZE_TABLES = ("patients", "providers", "departments", "encounters", "transactions",
                 "claims", "cptcodes")


def bronze_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven bronze tables from the raw inputs, unchanged except that
    patient exports are stacked by column name and claims gain the
    hospital of their file (null for a file missing from the manifest)."""
    return {
        "patients": union_by_name([raw["patients_a"], raw["patients_b"]]),
        "providers": raw["providers"],
        "departments": raw["departments"],
        "encounters": raw["encounters"],
        "transactions": raw["billing_transactions"],
        "claims": claims_with_hospital(raw["claims"], raw["claim_files"]),
        "cptcodes": raw["cpt_codes"],
    }


def ingest_bronze(spark: SparkSession, raw: dict[str, DataFrame],
                  warehouse: Warehouse) -> DataFrame:
    """Publish the bronze tables together and return their row counts.

    ``raw`` is resolved before anything is written, so a missing source
    table fails the job with nothing published.
    """
    tables = bronze_tables(raw)
    staged = warehouse.publish(tables, layer="bronze")
    return spark.createDataFrame([(s.table_name, s.rows) for s in staged],
                                 "table_name string, row_count bigint")


#: Bronze names of the five hospital source tables.
HOSPITAL_BRONZE_NAMES = {"patients": "patients", "providers": "providers",
                         "departments": "departments", "encounters": "encounters",
                         "billing_transactions": "transactions"}


def _copied(warehouse: Warehouse, hospital: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Copy one hospital's tables to the warehouse's landing area, so that every row has been read."""
    out = {}
    for name, df in tables.items():
        staged = warehouse.stage(df, name, f"landing/{hospital}")
        out[name] = warehouse.spark.read.schema(df.schema).format(warehouse.fmt).load(staged.path)
    return out


def ingest_sources(spark: SparkSession, hospitals: Mapping[str, Callable[[], dict[str, DataFrame]]],
                   claims_folder: str, claim_files: DataFrame, code_list_path: str,
                   on_error: str = "raise", warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """The bronze tables from any number of hospital sources and the files.

    ``hospitals`` maps each hospital to a reader returning its five tagged
    tables (:func:`~billing_lakehouse.sources.hospital_files.read_hospital_csv`
    or :func:`~billing_lakehouse.sources.jdbc.read_hospital_jdbc`). A hospital
    that cannot be read stops the job by default.

    With ``on_error="skip"`` it is left out instead, with its claims, and the table
    ``skipped_sources`` names it with its error. Each hospital's tables are then copied to
    ``warehouse`` on their own before they are stacked, so an error in any row skips that hospital only.

    Tables are stacked by column name across hospitals; the claim folder is scanned and tied to
    hospitals through ``claim_files``; the code list is a CSV or Parquet file.
    """
    if on_error not in ("raise", "skip"):
        raise ValueError(f"on_error must be 'raise' or 'skip', not {on_error!r}")
    warehouse = warehouse or Warehouse(spark)
    stacked: dict[str, list[DataFrame]] = {}
    skipped: list[tuple[str, str]] = []
    for hospital, read in hospitals.items():
        try:
            tables = read() if on_error == "raise" else _copied(warehouse, hospital, read())
        except Exception as error:
            if on_error == "raise":
                raise
            skipped.append((hospital, str(error)))
            continue
        for name, df in tables.items():
            stacked.setdefault(HOSPITAL_BRONZE_NAMES[name], []).append(df)
    if not stacked:
        raise ValueError("no hospital source could be read")
    out = {name: union_by_name(frames) for name, frames in stacked.items()}
    claims = claims_with_hospital(scan_claims_dir(spark, claims_folder), claim_files)
    left_out = F.coalesce(F.col("source_db").isin([hospital for hospital, _ in skipped]), F.lit(False))
    out["claims"] = claims.where(~left_out) if skipped else claims
    out["cptcodes"] = read_code_list(spark, code_list_path)
    if on_error == "skip":
        out["skipped_sources"] = spark.createDataFrame(skipped, "source_db string, error string")
    return out


def load_report(warehouse: Warehouse, hospitals: Iterable[str]) -> DataFrame:
    """What the published facts hold of each hospital that was to be loaded; a skipped one has zeros."""
    spark = warehouse.spark
    skipped = warehouse.read("skipped_sources").select("source_db", F.lit("skipped").alias("status"))
    charges = warehouse.read("fact_transactions").groupBy("source_db").agg(
        F.count("*").alias("transactions"), F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        F.count("patient_key").alias("keyed_transactions"))
    claims = warehouse.read("fact_claims").groupBy("source_db").agg(F.count("*").alias("claims"))
    report = (spark.createDataFrame([(h,) for h in hospitals], "source_db string").join(skipped, "source_db", "left")
              .join(charges, "source_db", "left").join(claims, "source_db", "left"))
    zero = F.lit(0).cast("decimal(38,2)")
    return report.select("source_db", F.coalesce("status", F.lit("loaded")).alias("status"),
                         F.coalesce("transactions", F.lit(0)).alias("transactions"), F.coalesce("revenue", zero).alias("revenue"),
                         F.coalesce("keyed_transactions", F.lit(0)).alias("keyed_transactions"),
                         F.coalesce("claims", F.lit(0)).alias("claims"))
