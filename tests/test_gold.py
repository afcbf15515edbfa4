"""Key lookups of the facts never add or drop rows (made-up rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billing_lakehouse.plans import gold
from billing_lakehouse.sources.code_list import normalize_code_list

HISTORY = ("unified_patient_id string, first_name string, last_name string, DOB timestamp_ntz, "
           "gender string, phone string, age int, source_db string, patient_key long, "
           "effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean")


def test_fact_keeps_rows_with_unknown_patient_null_date_and_two_versions(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    history = spark.createDataFrame([
        ("P1_a", "Ann", "Lee", None, "Female", None, 40, "a", 0, t1, t2, False),
        ("P1_a", "Ann", "Lim", None, "Female", None, 41, "a", 0, t2, None, True),
        ("P2_a", "Bo", "Ray", None, "Male", None, 50, "a", 1, t1, None, True),
    ], HISTORY)
    providers = spark.createDataFrame([("H1", "x", 0), ("H1", "y", 0)],
                                      "providerid string, specialization string, provider_key long")
    procedures = spark.createDataFrame([("10021", 0), (None, None)], "procedurecode string, procedure_key long")
    tx = spark.createDataFrame([
        ("T1", "P1_a", "H1", "10021", Decimal("10.00"), dt.datetime(2024, 3, 1)),
        ("T2", "P9_a", "H1", "99999", Decimal("5.00"), None),
        ("T3", None, None, None, Decimal("1.00"), dt.datetime(2024, 3, 2)),
    ], "transactionid string, unified_patient_id string, providerid string, procedurecode string, "
       "amount decimal(18,2), transaction_date timestamp_ntz")
    fact = gold.fact_transactions(tx, history, providers, procedures)
    rows = {r.transactionid: r for r in fact.collect()}
    assert len(rows) == 3 and fact.count() == 3
    assert sum(r.amount for r in rows.values()) == Decimal("16.00")
    assert (rows["T1"].patient_key, rows["T1"].provider_key, rows["T1"].procedure_key) == (0, 0, 0)
    assert (rows["T1"].date, rows["T1"].date_key) == (dt.datetime(2024, 3, 1), 20240301)
    assert (rows["T2"].patient_key, rows["T2"].procedure_key, rows["T2"].date_key) == (None, None, None)
    assert (rows["T3"].patient_key, rows["T3"].provider_key) == (None, None)


def test_code_list_with_padded_mixed_case_headers(spark):
    raw = spark.createDataFrame([("Lab", " 0001U", "Test", "Active")],
                                "` Procedure_Code_Category ` string, `CPT_Code` string, "
                                "`Procedure_Code_Description ` string, `Code_Status` string")
    row = normalize_code_list(raw).first()
    assert row.asDict() == {"procedurecode": "0001U", "procedure_code_category": "Lab",
                            "procedure_description": "Test", "code_status": "Active"}
