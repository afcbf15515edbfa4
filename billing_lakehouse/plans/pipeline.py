"""The whole batch job: bronze, silver, gold, audit and headline KPIs.

Every table of a run is written first and committed to the warehouse
catalog in one append at the end, so a failed step publishes nothing new.
Silver tables are read back from their written copies before gold is
built from them: the written copy cuts the plan's lineage and is read
several times. When a patient history was published before, the new
patients are merged into it instead of replacing it, so a rerun on
unchanged input leaves the history unchanged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..sinks.facts import stage_fact
from ..sinks.warehouse import StagedTable, Warehouse
from ..sources.code_list import normalize_code_list
from ..sources.tables import RAW_TABLES, read_tables
from . import gold, kpis, silver
from .audit import column_audit
from .bronze import bronze_tables
from .history import scd2_merge
from .silver import AS_OF

#: The published tables a run reports, in layer order.
PUBLISHED = {
    "bronze": ("patients", "providers", "departments", "encounters", "transactions", "claims",
               "cptcodes"),
    "silver": ("patients_cleaned", "providers_cleaned", "transactions_cleaned",
               "claims_cleaned", "cptcodes_cleaned"),
    "gold": ("dim_patients_scd", "dim_patients", "dim_providers", "dim_procedures", "dim_date",
             "fact_transactions", "fact_claims"),
}


def _previous_history(warehouse: Warehouse) -> DataFrame | None:
    try:
        return warehouse.read("dim_patients_scd", "gold")
    except FileNotFoundError:
        return None


def medallion_run(spark: SparkSession, root: str, warehouse: Warehouse,
                  as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Run every layer over the raw tables at ``root`` and publish them."""
    return run_layers(spark, bronze_tables(read_tables(spark, root, RAW_TABLES)), warehouse, as_of)


def run_layers(spark: SparkSession, bronze: dict[str, DataFrame], warehouse: Warehouse,
               as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Publish ``bronze`` and every layer built from it; returns the row count of each table.

    ``bronze`` comes from :func:`~billing_lakehouse.plans.bronze.ingest_sources` or
    :func:`~billing_lakehouse.plans.bronze.bronze_tables`. The sources are read once: silver is
    built from the written bronze tables.
    """
    staged: list[StagedTable] = []

    def stage(df: DataFrame, name: str, layer: str) -> DataFrame:
        s = warehouse.stage(df, name, layer, count_nulls=layer == "gold")
        staged.append(s)
        return spark.read.parquet(s.path)

    bronze = {name: stage(df, name, "bronze") for name, df in bronze.items()}

    codes = stage(normalize_code_list(bronze["cptcodes"]), "cptcodes_cleaned", "silver")
    patients = stage(silver.silver_patients([bronze["patients"]], as_of), "patients_cleaned", "silver")
    providers = stage(silver.silver_providers(bronze["providers"]), "providers_cleaned", "silver")
    transactions = stage(silver.silver_transactions(bronze["transactions"], codes),
                         "transactions_cleaned", "silver")
    claims = stage(silver.silver_claims(bronze["claims"], None, codes), "claims_cleaned", "silver")

    previous = _previous_history(warehouse)
    history = (scd2_merge(previous, patients, as_of) if previous is not None
               else gold.scd2_initial(patients, as_of))
    history = stage(history, "dim_patients_scd", "gold")
    dims = {
        "dim_patients": gold.dim_patients(history),
        "dim_providers": gold.dim_providers(providers),
        "dim_procedures": gold.dim_procedures(codes),
        "dim_date": gold.dim_date(transactions, claims),
    }
    dims = {name: stage(df, name, "gold") for name, df in dims.items()}
    facts = {
        "fact_transactions": gold.fact_transactions(transactions, history, dims["dim_providers"],
                                                    dims["dim_procedures"]),
        "fact_claims": gold.fact_claims(claims, history, dims["dim_providers"],
                                        dims["dim_procedures"]),
    }
    staged += [stage_fact(warehouse, name, df, codes, count_nulls=True) for name, df in facts.items()]

    gold_tables = {s.table_name: spark.read.parquet(s.path) for s in staged if s.layer == "gold"}
    stage(column_audit(gold_tables, staged), "column_audit", "gold")
    fact_tx, fact_cl = gold_tables["fact_transactions"], gold_tables["fact_claims"]
    headline = {
        "kpi_total_revenue": kpis.total_revenue(fact_tx),
        "kpi_revenue_by_hospital": kpis.revenue_by_hospital(fact_tx),
        "kpi_approval_rate": kpis.approval_rate(fact_cl),
        "kpi_patient_volume": kpis.patient_volume(dims["dim_patients"]),
    }
    for name, df in headline.items():
        stage(df, name, "gold")

    warehouse.commit(staged)
    counts = {(s.layer, s.table_name): s.rows for s in staged}
    reported = [(layer, name) for layer, names in PUBLISHED.items() for name in names]
    reported += [("bronze", name) for name in bronze if name not in PUBLISHED["bronze"]]
    rows = [(*table, counts[table]) for table in reported]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")

