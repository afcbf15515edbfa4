"""Episodes of care: a person's encounters that follow each other closely, at any hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import composite_id


def care_episodes(encounters: DataFrame, crosswalk: DataFrame, silver_transactions: DataFrame, gap_days: int = 30) -> DataFrame:
    """One row per episode with its dates, encounters, hospitals and money.

    An encounter at most ``gap_days`` after the person's previous one continues the episode. An encounter
    exported repeatedly counts once, on its earliest date. A patient missing from ``crosswalk``
    (``unified_patient_id``, ``person_id``) is a person of their own. Encounters are summed per person and day
    before days are put in order, so the window holds at most one row per calendar day.
    """
    visits = (encounters.groupBy("source_db", F.col("EncounterID").alias("encounterid"))
              .agg(F.min(F.struct("EncounterDate", "PatientID")).alias("first"))
              .select("source_db", "encounterid", F.col("first.EncounterDate").alias("day"),
                      composite_id("first.PatientID", "source_db").alias("unified_patient_id")))
    money = silver_transactions.groupBy("source_db", "encounterid").agg(
        F.sum("amount").alias("billed"), F.sum("paidamount").alias("paid"))
    person = F.coalesce("person_id", "unified_patient_id").alias("person_id")
    days = (visits.join(crosswalk, "unified_patient_id", "left").join(money, ["source_db", "encounterid"], "left")
            .groupBy(person, "day")
            .agg(F.count("*").alias("encounters"), F.collect_set("source_db").alias("hospitals"),
                 F.sum("billed").alias("billed"), F.sum("paid").alias("paid")))
    in_order = Window.partitionBy("person_id").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("billed", "paid")}
    return (days.withColumn("_starts", starts).withColumn("_episode", F.count_if("_starts").over(in_order))
            .groupBy("person_id", "_episode")
            .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("encounters").alias("encounters"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("hospitals")))).cast("long").alias("hospitals"), *total.values())
            .drop("_episode"))
