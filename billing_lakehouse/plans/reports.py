"""Operational revenue-cycle reports over the silver tables and raw sources."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import money, month_start, strip_space
from ..operators.dedup import earliest_per_key, normalized_floats
from ..session import checkpoint_dir
from .kpis import SUM, _open_balance, _ratio, _sum
from .silver import AS_OF


def payment_status(silver_transactions: DataFrame) -> DataFrame:
    """Label each transaction Paid, Partial or Unpaid."""
    status = (F.when(F.col("paidamount") >= F.col("amount"), F.lit("Paid"))
              .when(F.col("paidamount") > 0, F.lit("Partial"))
              .otherwise(F.lit("Unpaid")))
    return silver_transactions.select("transactionid", "source_db", "amount", "paidamount",
                                      status.alias("payment_status"))


def revenue_rollup(silver_transactions: DataFrame) -> DataFrame:
    """Revenue from (hospital, department, service year) up to the grand total.

    ``level`` 0 is the finest grain and 3 the total, so a rolled-up null is
    told apart from a null in the data.
    """
    year = F.year("servicedate").cast("int").alias("year")
    agg = (silver_transactions.rollup("source_db", "deptid", year)
           .agg(_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3)).cast("int")
    return agg.select(level.alias("level"), "source_db", "deptid", "year", "revenue", "lines")


def payer_mix(silver_transactions: DataFrame) -> DataFrame:
    """Billed and paid per payor and its share of its hospital's billing.

    The share's window runs over one row per (hospital, payor).
    """
    agg = silver_transactions.groupBy("source_db", "payorid").agg(
        _sum("amount").alias("billed"), _sum("paidamount").alias("paid"))
    total = F.sum("billed").over(Window.partitionBy("source_db"))
    return agg.withColumn("billed_share", _ratio(F.col("billed"), total, 100.0))


AGING_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-120", 120))


def ar_aging_buckets(silver_transactions: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Open receivables per hospital by days since service at ``as_of``."""
    day = as_of.date() if isinstance(as_of, _dt.datetime) else as_of
    age = F.datediff(F.lit(day), F.col("servicedate"))
    bucket = F.lit("121+")
    for label, upper in reversed(AGING_BUCKETS):
        bucket = F.when(age <= upper, F.lit(label)).otherwise(bucket)
    rows = silver_transactions.where((_open_balance() > 0) & F.col("servicedate").isNotNull())
    return rows.groupBy("source_db", bucket.alias("bucket")).agg(
        _sum(_open_balance()).alias("open_balance"), F.count(F.lit(1)).alias("open_lines"))


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions with more than one row, their row and distinct-version
    counts and first and last modification dates.

    Whole rows are first counted by a grouping on every column (nulls equal,
    NaN equal, -0.0 equal 0.0), so the second aggregate only sees versions.
    """
    versions = (normalized_floats(transactions).groupBy(*transactions.columns)
                .agg(F.count(F.lit(1)).alias("_n")))
    agg = versions.groupBy("source_db", "TransactionID").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("ModifiedDate").alias("first_modified"),
        F.max("ModifiedDate").alias("last_modified"))
    return agg.where(F.col("row_count") > 1)


def first_encounter_dates(encounters: DataFrame) -> DataFrame:
    """Earliest date per ``(source_db, EncounterID)``; a repeated export counts once."""
    return encounters.groupBy("source_db", "EncounterID").agg(
        F.min("EncounterDate").alias("EncounterDate"))


def charge_lag(transactions: DataFrame, encounters: DataFrame, late_days: int = 30) -> DataFrame:
    """Days from encounter to charge entry per hospital and encounter month."""
    paired = transactions.select("source_db", "EncounterID", "InsertDate").join(
        first_encounter_dates(encounters), ["source_db", "EncounterID"], "inner")
    lag = F.datediff("InsertDate", "EncounterDate")
    return paired.groupBy("source_db", month_start("EncounterDate").alias("month")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.avg(lag).cast("double").alias("avg_lag_days"),
        F.count_if(lag > late_days).alias("late_charges"))


def late_charges(transactions: DataFrame, grace_days: int = 5) -> DataFrame:
    """Charges entered more than ``grace_days`` after their service month
    closed, per hospital and service month."""
    late = F.col("InsertDate") > F.date_add(F.last_day("ServiceDate"), grace_days)
    rows = transactions.where(F.col("ServiceDate").isNotNull())
    return rows.groupBy("source_db", month_start("ServiceDate").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.coalesce(_sum(F.when(late, money("Amount"))),
                   F.lit(0).cast(SUM)).alias("late_amount"))


def unbilled_encounters(encounters: DataFrame, transactions: DataFrame) -> DataFrame:
    """Encounters with no charge line: earliest date and that row's provider."""
    first = earliest_per_key(
        encounters.select("source_db", "EncounterID", "EncounterDate", "ProviderID"),
        ["source_db", "EncounterID"], ["EncounterDate", "ProviderID"])
    billed = transactions.select("source_db", "EncounterID")
    return (first.join(billed, ["source_db", "EncounterID"], "left_anti")
            .select("source_db", "EncounterID", F.col("EncounterDate").alias("encounter_date"),
                    F.col("ProviderID").alias("providerid")))


def patient_balances(silver_transactions: DataFrame) -> DataFrame:
    """Open balance per patient and the date of the oldest open service."""
    rows = silver_transactions.where(F.col("unified_patient_id").isNotNull() & (_open_balance() > 0))
    return rows.groupBy("unified_patient_id").agg(
        _sum(_open_balance()).alias("open_balance"),
        F.count(F.lit(1)).alias("open_lines"),
        F.min("servicedate").alias("oldest_open_service"))


def provider_productivity(silver_transactions: DataFrame) -> DataFrame:
    """Lines, billing, payment, distinct patients and encounters per provider
    and service month."""
    rows = silver_transactions.where(F.col("servicedate").isNotNull())
    return rows.groupBy("source_db", "providerid", month_start("servicedate").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), _sum("amount").alias("billed"),
        _sum("paidamount").alias("paid"),
        F.count_distinct("unified_patient_id").cast("long").alias("patients"),
        F.count_distinct("encounterid").cast("long").alias("encounters"))


def top_procedures(silver_transactions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes with the most billed revenue per hospital; ties go to
    the smaller code text. The window runs over one row per (hospital, code)."""
    agg = (silver_transactions.where(F.col("procedurecode").isNotNull())
           .groupBy("source_db", "procedurecode").agg(_sum("amount").alias("billed")))
    rank = F.row_number().over(Window.partitionBy("source_db")
                               .orderBy(F.desc("billed"), F.asc("procedurecode")))
    return (agg.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
            .select("source_db", "rank", "procedurecode", "billed"))


def cumulative_revenue(silver_transactions: DataFrame) -> DataFrame:
    """Monthly revenue per hospital with its running total."""
    months = (silver_transactions.where(F.col("servicedate").isNotNull())
              .groupBy("source_db", month_start("servicedate").alias("month"))
              .agg(_sum("amount").alias("revenue")))
    running = F.sum("revenue").over(
        Window.partitionBy("source_db").orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("running_revenue", running.cast(SUM))


def _known_codes(code_list: DataFrame) -> DataFrame:
    codes = code_list.select(F.col("procedurecode").alias("_code")).where(
        F.col("_code").isNotNull()).distinct()
    return codes


#: Up to this many dangling encounter references are sent to every task.
MOST_BROADCAST = 1_000_000


def _without_encounter(references: DataFrame, encounters: DataFrame) -> DataFrame:
    """The distinct references that find no encounter.

    They are looked up as bare keys. Few dangle as a rule, so whole transactions need not be
    shuffled to learn which; if many do, Spark joins them like any large table.
    """
    checkpoint_dir(references.sparkSession)
    lost = references.distinct().join(encounters, references.columns, "left_anti").checkpoint()
    return F.broadcast(lost) if lost.count() <= MOST_BROADCAST else lost


def validate_transactions(transactions: DataFrame, encounters: DataFrame,
                          code_list: DataFrame) -> DataFrame:
    """Every transaction row with ``reject_reason``: the first rule it breaks,
    or null. The checks run in a fixed order, cheapest first."""
    link = ["source_db", "EncounterID"]
    lost = _without_encounter(transactions.select(*link), encounters.select(*link)).withColumn("_lost", F.lit(True))
    no_encounter = F.col("source_db").isNull() | F.col("EncounterID").isNull() | F.col("_lost").isNotNull()
    code_text = F.col("ProcedureCode").cast("string")
    df = (transactions.join(lost, link, "left")
          .join(_known_codes(code_list), code_text == F.col("_code"), "left"))
    amount = F.col("Amount")
    reason = (
        F.when(F.col("PatientID").isNull(), "missing_patient")
        .when(F.col("ServiceDate").isNull(), "missing_service_date")
        .when(amount.isNull() | F.isnan(amount), "bad_amount")
        .when(no_encounter, "unknown_encounter")
        .when(F.col("_code").isNull(), "unknown_procedure")
        .when(F.col("PaidDate") < F.col("ServiceDate"), "paid_before_service")
        .when((amount > 0) & (F.col("PaidAmount") > amount), "overpaid"))
    return df.withColumn("reject_reason", reason).drop("_lost", "_code")


def publish_validated(warehouse, checked: DataFrame) -> list:
    """Write rows without a reject reason onward (``transactions_validated``)
    and the others, with their reason, to ``transactions_quarantine``; both
    become current together."""
    valid = checked.where(F.col("reject_reason").isNull())
    rejected = checked.where(F.col("reject_reason").isNotNull())
    staged = [warehouse.stage(valid, "transactions_validated", "silver"),
              warehouse.stage(rejected, "transactions_quarantine", "silver")]
    warehouse.commit(staged)
    return staged


def _orphans(name: str, rows: DataFrame, ref: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``rows`` whose reference columns are null or match no key of ``ref``."""
    found = ref.select(*on).distinct().withColumn("_hit", F.lit(True))
    joined = rows.select(*on).join(found, on, "left")
    return joined.agg(F.lit(name).alias("check_name"),
                      F.count(F.lit(1)).alias("total_rows"),
                      F.count_if(F.col("_hit").isNull()).alias("orphan_rows"))


def referential_integrity(model) -> DataFrame:
    """Rows with a null or dangling reference, for each link between tables."""
    tx, enc = model.raw("billing_transactions"), model.raw("encounters")
    patients = model.raw("patients_a").select("source_db", F.col("PatientID")).unionByName(
        model.raw("patients_b").select("source_db", F.col("ID").alias("PatientID")))
    codes = model.raw("cpt_codes").select(strip_space("cpt_code").alias("procedurecode"))
    silver_ids = model.silver_patients.select("unified_patient_id")
    checks = [
        _orphans("transaction_encounter", tx, enc, ["source_db", "EncounterID"]),
        _orphans("transaction_patient", model.silver_transactions, silver_ids, ["unified_patient_id"]),
        _orphans("transaction_provider", tx, model.raw("providers"), ["ProviderID"]),
        _orphans("transaction_procedure", model.silver_transactions, codes, ["procedurecode"]),
        _orphans("encounter_patient", enc, patients, ["source_db", "PatientID"]),
        _orphans("claim_file", model.raw("claims"), model.raw("claim_files"), ["source_file"]),
        _orphans("claim_patient", model.silver_claims, silver_ids, ["unified_patient_id"]),
        _orphans("provider_department", model.raw("providers"), model.raw("departments"),
                 ["source_db", "DeptID"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def claim_reconciliation(silver_transactions: DataFrame, silver_claims: DataFrame) -> DataFrame:
    """Billed transaction totals against the largest claimed amount per claim."""
    tx = (silver_transactions.where(F.col("claimid").isNotNull())
          .groupBy("source_db", "claimid").agg(
              F.count(F.lit(1)).alias("transaction_rows"), _sum("amount").alias("billed")))
    cl = (silver_claims.where(F.col("source_db").isNotNull())
          .groupBy("source_db", "claimid").agg(
              F.count(F.lit(1)).alias("claim_rows"),
              F.max("amountclaimed").alias("max_claimed")))
    both = tx.join(cl, ["source_db", "claimid"], "full_outer")
    return both.select(
        "source_db", "claimid",
        F.coalesce("transaction_rows", F.lit(0)).cast("long").alias("transaction_rows"),
        "billed",
        F.coalesce("claim_rows", F.lit(0)).cast("long").alias("claim_rows"),
        F.col("max_claimed").cast("decimal(18,2)").alias("max_claimed"),
        (F.col("billed") - F.col("max_claimed")).cast(SUM).alias("difference"))


def approx_patient_volume(transactions: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per hospital."""
    return transactions.groupBy("source_db").agg(
        F.approx_count_distinct("PatientID", rsd=relative_error).cast("double")
        .alias("patients_estimate"))


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile of billed amounts per payor.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so a payor with a third of all rows costs no
    more memory than any other; groups smaller than ``accuracy`` are exact.
    """
    amount = F.col("Amount")
    rows = transactions.where(F.col("PayorID").isNotNull() & amount.isNotNull() & ~F.isnan(amount))
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("PayorID").agg(q.alias("_q"))
            .select("PayorID", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def payer_payment_velocity(silver_transactions: DataFrame) -> DataFrame:
    """How fast each payor pays: paid lines, mean days from service to
    payment, lines paid within 30 and 90 days, and the amount paid, per
    hospital and payor (a null payor is its own group)."""
    days = F.datediff("paiddate", "servicedate")
    rows = silver_transactions.where(F.col("servicedate").isNotNull() & F.col("paiddate").isNotNull()
                                     & (F.col("paidamount") > 0))
    return rows.groupBy("source_db", "payorid").agg(
        F.count(F.lit(1)).alias("paid_lines"),
        F.avg(days).cast("double").alias("avg_days_to_pay"),
        F.count_if(days <= 30).alias("paid_within_30"),
        F.count_if(days <= 90).alias("paid_within_90"),
        _sum("paidamount").alias("paid_amount"))
