"""The headline KPIs as SQL over the published tables, for analysts who know their names only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: One row per result. Every row of a table counts.
HEADLINE_KPIS = """
SELECT 'total_revenue' AS kpi, CAST(NULL AS STRING) AS source_db, CAST(sum(amount) AS DOUBLE) AS value
FROM gold.fact_transactions
UNION ALL
SELECT 'revenue_by_hospital', source_db, CAST(sum(amount) AS DOUBLE)
FROM gold.fact_transactions GROUP BY source_db
UNION ALL
SELECT 'approval_rate', NULL, try_divide(100.0D * count_if(claimstatus = 'Approved'), count(*))
FROM gold.fact_claims
UNION ALL
SELECT 'patient_volume', NULL, CAST(count(DISTINCT unified_patient_id) AS DOUBLE)
FROM gold.dim_patients
"""


def headline_kpis(spark: SparkSession) -> DataFrame:
    """Revenue, approval rate and patient volume of the tables that the session's catalog names."""
    return spark.sql(HEADLINE_KPIS)
