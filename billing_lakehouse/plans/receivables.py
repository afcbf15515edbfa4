"""Receivables month by month, and approved claims that were not paid in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import month_start, strip_space

_SUM = "decimal(38,2)"


def receivables_rollforward(silver_transactions: DataFrame) -> DataFrame:
    """Each hospital's opening balance, charges, adjustments, payments and closing balance per month.

    Amounts are posted in the month a row is inserted, payments in the month they are paid, or inserted
    where no payment date is given. Months without postings are listed too. Every row counts, repeats
    included. Postings are summed per month first, so the running balance only sees one row per month.
    """
    adjusts, zero = F.col("amounttype").eqNullSafe("Adjustment"), F.lit(0).cast("decimal(18,2)")
    posted = F.struct(month_start("insertdate").alias("month"), F.when(adjusts, zero).otherwise(F.col("amount")).alias("charges"),
                      F.when(adjusts, F.col("amount")).otherwise(zero).alias("adjustments"), zero.alias("paid"))
    paid = F.struct(month_start(F.coalesce("paiddate", "insertdate")).alias("month"), zero.alias("charges"),
                    zero.alias("adjustments"), F.col("paidamount").alias("paid"))
    parts = ("charges", "adjustments", "paid")
    sums = (silver_transactions.select("source_db", F.inline(F.array(posted, paid))).where("month IS NOT NULL")
            .groupBy("source_db", "month").agg(*[F.sum(c).cast(_SUM).alias(c) for c in parts]))
    # One row per hospital and month from here on; the next month with postings tells which months to fill in.
    hospital = Window.partitionBy("source_db").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(hospital), -1), F.col("month"))
    months = (sums.withColumn("_posted", F.col("month")).withColumn("_until", until)
              .withColumn("month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")))))
    filled = months.select("source_db", "month", *[
        F.when(F.col("month") == F.col("_posted"), F.col(c)).otherwise(F.lit(0)).cast(_SUM).alias(c) for c in parts])
    change = F.col("charges") + F.col("adjustments") - F.col("paid")
    closing = F.sum(change).over(hospital.rowsBetween(Window.unboundedPreceding, 0)).cast(_SUM)
    return (filled.withColumn("closing_balance", closing)
            .withColumn("opening_balance", (F.col("closing_balance") - change).cast(_SUM))
            .select("source_db", "month", "opening_balance", *parts, "closing_balance"))


def underpaid_claims(silver_claims: DataFrame, claim_files: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """Claims that ended approved and for which less was paid than approved.

    A claim's last received file decides. Its approved rows give the largest approved amount and the
    payor. Of a charge line's versions the last modified one counts, so repeated rows change nothing.
    """
    claim = ["source_db", "claimid"]
    received = claim_files.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    approved = F.lower(strip_space("claimstatus")) == "approved"
    per_file = (silver_claims.where("source_db IS NOT NULL AND claimid IS NOT NULL").join(received, "source_file")
                .groupBy(*claim, "received_at")
                .agg(F.max(F.when(approved, F.col("amountapproved"))).alias("approved"),
                     F.min(F.when(approved, F.col("payorid"))).alias("payorid")))
    final = (per_file.groupBy(*claim).agg(F.max(F.struct("received_at", "approved", "payorid")).alias("final"))
             .select(*claim, "final.payorid", "final.approved").where("approved IS NOT NULL"))
    lines = (silver_transactions.where("source_db IS NOT NULL AND claimid IS NOT NULL").groupBy(*claim, "transactionid")
             .agg(F.max(F.struct("modifieddate", "paidamount"))["paidamount"].alias("paid")))
    payments = lines.groupBy(*claim).agg(F.sum("paid").alias("paid"))
    paid = F.coalesce("paid", F.lit(0)).cast(_SUM)
    return (final.join(payments, claim, "left").withColumn("paid", paid).where("paid < approved")
            .select(*claim, "payorid", "approved", "paid", (F.col("approved") - F.col("paid")).cast(_SUM).alias("shortfall")))
