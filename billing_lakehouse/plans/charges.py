"""Checks of charge lines: prices far off the usual, and encounters whose charges are late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import month_start
from ..operators.medians import lower_medians


def charge_outliers(silver_transactions: DataFrame, times: int = 50) -> DataFrame:
    """Charges of more than ``times`` their procedure's usual amount in the same hospital.

    The usual amount is the lower median of all positive charges for the procedure.
    """
    group = ["source_db", "procedurecode"]
    charges = (silver_transactions.where("amount > 0 AND procedurecode IS NOT NULL AND source_db IS NOT NULL")
               .select("transactionid", *group, "amount"))
    usual = lower_medians(charges.withColumn("cents", (F.col("amount") * 100).cast("long")), group, "cents")
    usual = usual.select(*group, (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("usual_amount"))
    return charges.join(usual, group).where(F.col("amount") > F.col("usual_amount") * times).select(
        "transactionid", *group, "amount", "usual_amount")


def encounter_charge_completeness(encounters: DataFrame, transactions: DataFrame, days: int = 30) -> DataFrame:
    """Per encounter type and month, the share of encounters whose charges all arrived within ``days``.

    An encounter exported repeatedly counts once, on its earliest date. A charge arrives when it is first
    inserted. An encounter without charges is not complete.
    """
    key = ["source_db", "EncounterID"]
    first = F.min(F.struct("EncounterDate", F.col("EncounterType").isNull().alias("untyped"), "EncounterType")).alias("first")
    visits = encounters.groupBy(*key).agg(first)
    arrivals = transactions.groupBy(*key, "TransactionID").agg(F.min("InsertDate").alias("arrived"))
    arrivals = arrivals.groupBy(*key).agg(F.max("arrived").alias("last_arrival"))
    complete = F.datediff("last_arrival", "first.EncounterDate") <= days
    charged = arrivals.withColumn("charged", F.lit(True))
    counts = (visits.join(charged, key, "left")
              .groupBy(F.col("first.EncounterType").alias("encounter_type"), month_start("first.EncounterDate").alias("month"))
              .agg(F.count("*").alias("encounters"), F.count("charged").alias("charged_encounters"),
                   F.count_if(complete).alias("complete_encounters")))
    return counts.withColumn("complete_share", F.col("complete_encounters") * 100.0 / F.col("encounters"))
