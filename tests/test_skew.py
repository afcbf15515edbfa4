"""Results stay whole and exact when one key holds a third of all rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from billing_lakehouse.operators.dedup import latest_per_key
from billing_lakehouse.plans import reports

from .plans import plan_text

N = 30000


def _skewed(spark):
    # Made-up charge lines: provider H-HOT carries every third line and patient
    # P0 appears on every fifth.
    rows = spark.range(N).select(
        F.lit("a").alias("source_db"),
        F.when(F.col("id") % 3 == 0, F.lit("H-HOT")).otherwise(
            F.concat(F.lit("H-"), (F.col("id") % 50).cast("string"))).alias("providerid"),
        F.when(F.col("id") % 5 == 0, F.lit("P0")).otherwise(
            F.concat(F.lit("Q"), (F.col("id") % 997).cast("string"))).alias("unified_patient_id"),
        F.concat(F.lit("E"), (F.col("id") % 4000).cast("string")).alias("encounterid"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 60).cast("int")).alias("servicedate"),
        (F.col("id") % 100 / 4).cast("decimal(18,2)").alias("amount"),
        (F.col("id") % 7).cast("decimal(18,2)").alias("paidamount"))
    return rows


def test_hot_provider_totals_are_exact(spark):
    df = _skewed(spark)
    got = {(r.providerid, r.month): (r.lines, r.billed) for r in reports.provider_productivity(df).collect()}
    want = {}
    for i in range(N):
        p = "H-HOT" if i % 3 == 0 else f"H-{i % 50}"
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 60)
        k = (p, day.replace(day=1))
        lines, billed = want.get(k, (0, Decimal("0")))
        want[k] = (lines + 1, billed + Decimal(i % 100) / 4)
    assert {k: (v[0], v[1]) for k, v in got.items()} == {k: (v[0], v[1].quantize(Decimal("0.01"))) for k, v in want.items()}
    assert sum(v[0] for v in got.values()) == N


def test_hot_key_survivor_is_aggregated_map_side(spark):
    df = _skewed(spark).withColumn("modifieddate", F.col("servicedate"))
    latest = latest_per_key(df, ["unified_patient_id"], ["modifieddate"])
    plan = plan_text(latest)
    # a partial aggregate before the exchange: the hot key is combined per task
    assert "partial_max" in plan and "Exchange" in plan
    hot = latest.where(F.col("unified_patient_id") == "P0").collect()
    last = max(dt.date(2024, 1, 1) + dt.timedelta(days=i % 60) for i in range(0, N, 5))
    assert len(hot) == 1 and hot[0].modifieddate == last
    assert latest.count() == 1 + len({i % 997 for i in range(N) if i % 5})


def test_validation_does_not_shuffle_whole_transactions(spark):
    day = dt.date(2024, 1, 1)
    encounters = spark.createDataFrame([("a", "E1"), ("b", "E2"), ("a", None)], "source_db string, EncounterID string")
    codes = spark.createDataFrame([("99213", "Office visit")], "procedurecode string, cpt_description string")
    rows = spark.createDataFrame(
        [(i, "P", day, None, 5.0, 1.0, 99213, h, e) for i, (h, e) in enumerate(
            [("a", "E1"), ("a", "E1"), ("a", "E2"), ("b", "E2"), ("a", None), (None, "E1")])],
        "id int, PatientID string, ServiceDate date, PaidDate date, Amount double, PaidAmount double, "
        "ProcedureCode int, source_db string, EncounterID string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = reports.validate_transactions(rows, encounters, codes)
        assert "source_db" not in "".join(line for line in plan_text(checked, "simple").splitlines() if "SortMergeJoin" in line)
        got = {r.id: r.reject_reason for r in checked.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lost = "unknown_encounter"
    assert got == {0: None, 1: None, 2: lost, 3: None, 4: lost, 5: lost}
