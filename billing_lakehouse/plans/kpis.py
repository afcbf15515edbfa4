"""Revenue-cycle KPIs over the silver and gold tables.

Each KPI is a pruned scan, a partial (map-side) aggregate, one exchange on
the grouping keys and a final aggregate. Windows appear only over already
aggregated rows (months or codes per hospital), never over raw rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import month_start
from .silver import AS_OF

SUM = "decimal(38,2)"


def _sum(c: str | Column) -> Column:
    return F.sum(c).cast(SUM)


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(scale), den.cast("double"))


def _open_balance() -> Column:
    return F.col("amount") - F.col("paidamount")


def total_revenue(fact_transactions: DataFrame) -> DataFrame:
    """Billed revenue over all transaction rows (null on no rows)."""
    return fact_transactions.agg(_sum("amount").alias("total_revenue"))


def revenue_by_hospital(fact_transactions: DataFrame) -> DataFrame:
    return fact_transactions.groupBy("source_db").agg(_sum("amount").alias("revenue"))


def _status_share(fact_claims: DataFrame, status: str, name: str) -> DataFrame:
    """Percent of claim rows whose raw status is exactly ``status``; null
    statuses count in the denominator; null on no rows."""
    hits = F.count_if(F.col("claimstatus") == F.lit(status))
    return fact_claims.agg(_ratio(hits, F.count(F.lit(1)), 100.0).alias(name))


def approval_rate(fact_claims: DataFrame) -> DataFrame:
    return _status_share(fact_claims, "Approved", "approval_rate")


def denial_rate(fact_claims: DataFrame) -> DataFrame:
    return _status_share(fact_claims, "Denied", "denial_rate")


def patient_volume(dim_patients: DataFrame) -> DataFrame:
    """Exact number of distinct patient ids (local id and hospital)."""
    return dim_patients.agg(F.count_distinct("unified_patient_id").cast("long")
                            .alias("unique_patients"))


def claim_volume(fact_claims: DataFrame) -> DataFrame:
    """Claim rows per month of claim date and raw status."""
    return (fact_claims.groupBy(month_start("claim_date").alias("month"), "claimstatus")
            .agg(F.count(F.lit(1)).alias("claim_count")))


def monthly_revenue(silver_transactions: DataFrame) -> DataFrame:
    """Revenue per month with a transaction date, and its change from the
    previous month that has rows. The window runs over one row per month."""
    months = (silver_transactions.where(F.col("transaction_date").isNotNull())
              .groupBy(month_start("transaction_date").alias("month"))
              .agg(_sum("amount").alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return months.select("month", "revenue", (F.col("revenue") - prev).cast(SUM).alias("revenue_change"))


def processing_time(transactions: DataFrame) -> DataFrame:
    """Mean whole days from service to payment per hospital."""
    rows = transactions.where(F.col("ServiceDate").isNotNull() & F.col("PaidDate").isNotNull())
    return rows.groupBy("source_db").agg(
        F.avg(F.datediff("PaidDate", "ServiceDate")).cast("double").alias("avg_days"),
        F.count(F.lit(1)).alias("rows"))


def demographics(history: DataFrame) -> DataFrame:
    """Current patients per standardized gender and ten-year age band."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (history.where(F.col("is_current"))
            .groupBy("gender", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("patients")))


def insurance_coverage(silver_transactions: DataFrame) -> DataFrame:
    """Distinct patients and billed revenue per raw line-of-business value."""
    return silver_transactions.groupBy("lineofbusiness").agg(
        F.count_distinct("unified_patient_id").cast("long").alias("patients"),
        _sum("amount").alias("revenue"))


def days_in_ar(silver_transactions: DataFrame) -> DataFrame:
    """Open balance over mean daily billing across the observed service span."""
    agg = silver_transactions.groupBy("source_db").agg(
        _sum(F.greatest(_open_balance(), F.lit(0))).alias("open_balance"),
        (F.datediff(F.max("servicedate"), F.min("servicedate")) + 1).cast("int").alias("span_days"),
        _sum("amount").alias("_billed"))
    daily = F.try_divide(F.col("_billed").cast("double"), F.col("span_days").cast("double"))
    return agg.select("source_db", "open_balance", "span_days",
                      F.try_divide(F.col("open_balance").cast("double"),
                                   F.when(daily != 0, daily)).alias("days_in_ar"))


def collection_efficiency(silver_transactions: DataFrame) -> DataFrame:
    """Paid as a percentage of billed per hospital."""
    agg = silver_transactions.groupBy("source_db").agg(
        _sum("amount").alias("billed"), _sum("paidamount").alias("paid"))
    return agg.withColumn("collection_rate", _ratio(F.col("paid"), F.col("billed"), 100.0))


def write_offs(silver_transactions: DataFrame, as_of: _dt.datetime = AS_OF,
               age_limit_days: int = 365) -> DataFrame:
    """Positive open balances whose service is more than ``age_limit_days``
    before ``as_of``, per hospital."""
    day = as_of.date() if isinstance(as_of, _dt.datetime) else as_of
    old = F.datediff(F.lit(day), F.col("servicedate")) > age_limit_days
    rows = silver_transactions.where(old & (_open_balance() > 0))
    return rows.groupBy("source_db").agg(
        _sum(_open_balance()).alias("write_off_amount"),
        F.count(F.lit(1)).alias("write_off_lines"))


def patient_lifetime_value(silver_transactions: DataFrame) -> DataFrame:
    """Billed and paid totals, line count and service span per patient."""
    return (silver_transactions.where(F.col("unified_patient_id").isNotNull())
            .groupBy("unified_patient_id").agg(
                _sum("amount").alias("billed"), _sum("paidamount").alias("paid"),
                F.count(F.lit(1)).alias("lines"),
                F.min("servicedate").alias("first_service"),
                F.max("servicedate").alias("last_service")))


def procedure_profitability(silver_transactions: DataFrame) -> DataFrame:
    """Billed, paid and paid-to-billed ratio per procedure code."""
    agg = (silver_transactions.where(F.col("procedurecode").isNotNull())
           .groupBy("procedurecode").agg(
               F.max("cpt_description").alias("cpt_description"),
               _sum("amount").alias("billed"), _sum("paidamount").alias("paid")))
    return agg.withColumn("paid_ratio", _ratio(F.col("paid"), F.col("billed")))
