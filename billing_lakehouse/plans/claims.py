"""Claim status resolution across original and resubmission files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import first_letter_upper, money_text, strip_space

#: Values of the final row kept for later use, when the claims carry them.
CARRIED_COLUMNS = ("PayorID", "InsuranceCompany", "ProviderID", "ProcedureCode",
                   "AmountClaimed", "ClaimDate", "PatientID")
CLAIM_STATUS_COLUMNS = ("source_db", "ClaimID", "final_status", "final_file", "submissions", "rows")


def claim_rows_with_files(claims: DataFrame, claim_files: DataFrame) -> DataFrame:
    """Claim rows of listed files with the file's hospital and arrival time;
    rows of files missing from the manifest are left out."""
    manifest = (claim_files.select("source_file", "source_db", "received_at")
        .dropDuplicates(["source_file"]))
    return claims.join(manifest, "source_file", "inner")


def final_claim_rows(claims: DataFrame, claim_files: DataFrame) -> DataFrame:
    """One row per ``(source_db, ClaimID)`` with its final row's values.

    The final row comes from the latest-received file. The choice is an
    aggregate (max of a struct led by ``received_at``), so a claim that is
    resubmitted many times is reduced map-side.
    """
    rows = claim_rows_with_files(claims, claim_files)
    carried = [c for c in CARRIED_COLUMNS if c in rows.columns]
    final = F.max(F.struct("received_at", "source_file", "ClaimStatus", *carried)).alias("_f")
    agg = rows.groupBy("source_db", "ClaimID").agg(
        final, F.count_distinct("source_file").cast("long").alias("submissions"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "source_db", "ClaimID",
        first_letter_upper(F.col("_f.ClaimStatus")).alias("final_status"),
        F.col("_f.source_file").alias("final_file"), "submissions", "rows",
        *[F.col(f"_f.{c}").alias(c) for c in (*carried, "received_at")])


def claim_final_status(claims: DataFrame, claim_files: DataFrame) -> DataFrame:
    return final_claim_rows(claims, claim_files).select(*CLAIM_STATUS_COLUMNS)


def denial_rate_by_payer(final_claims: DataFrame) -> DataFrame:
    """Share of finally denied claims per payor of the final row; pending
    claims are not yet decided and leave the denominator."""
    agg = final_claims.groupBy("PayorID").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("final_status") == "Denied").alias("denied"),
        F.count_if(F.col("final_status") == "Pending").alias("pending"))
    decided = F.col("claims") - F.col("pending")
    rate = F.try_divide(F.col("denied").cast("double") * 100.0,
                        F.when(decided != 0, decided).cast("double"))
    return agg.withColumn("denial_rate", rate)


def denial_rate_by_procedure(final_claims: DataFrame) -> DataFrame:
    """Settled claims per hospital and procedure code (final row, code
    stripped), how many were finally denied, the denial rate in percent and
    the amount claimed on denied claims."""
    settled = final_claims.where(F.col("final_status").isin("Denied", "Approved"))
    denied = F.col("final_status") == "Denied"
    agg = settled.groupBy("source_db", strip_space("ProcedureCode").alias("procedurecode")).agg(
        F.count(F.lit(1)).alias("settled"),
        F.count_if(denied).alias("denied"),
        F.sum(F.when(denied, money_text("AmountClaimed"))).cast("decimal(38,2)").alias("denied_claimed"))
    return agg.withColumn("denial_rate", F.col("denied").cast("double") * 100.0 / F.col("settled"))


def resubmission_turnaround(silver_claims: DataFrame) -> DataFrame:
    """Per payor of the first denial: denied and resubmitted claims, mean days to the resubmission, and how many end approved.

    A claim is denied on the first day with a denied row, and resubmitted by its first later row. It ends
    approved if a row of its last day is approved. Claim dates decide, not the files' arrival. Rows are
    reduced to one per claim and day first, so a claim repeated many times stays small.
    """
    claim = ["source_db", "claimid"]
    status = F.lower(strip_space("claimstatus"))
    denied = status == "denied"
    days = (silver_claims.where("source_db IS NOT NULL AND claim_date IS NOT NULL")
            .groupBy(*claim, F.col("claim_date").cast("date").alias("day"))
            .agg(F.max(F.coalesce(denied, F.lit(False))).alias("denied"),
                 F.max(F.coalesce(status == "approved", F.lit(False))).alias("approved"),
                 F.min(F.when(denied, F.col("payorid"))).alias("payorid")))
    denial = F.min(F.when(F.col("denied"), F.struct("day", "payorid"))).over(Window.partitionBy(*claim))
    later = F.when(F.col("day") > F.col("denial.day"), F.col("day"))
    claims = (days.withColumn("denial", denial).where("denial IS NOT NULL").groupBy(*claim)
              .agg(F.max("denial").alias("denial"), F.min(later).alias("again"), F.max(F.struct("day", "approved")).alias("last")))
    again = F.col("again").isNotNull()
    counts = claims.groupBy(F.col("denial.payorid").alias("payorid")).agg(
        F.count("*").alias("denied_claims"), F.count("again").alias("resubmitted_claims"),
        F.avg(F.datediff("again", "denial.day")).alias("avg_days"), F.count_if(again & F.col("last.approved")).alias("approved"))
    share = F.when(F.col("resubmitted_claims") > 0, F.col("approved") * 100.0 / F.col("resubmitted_claims"))
    return counts.withColumn("approved_share", share).drop("approved")
