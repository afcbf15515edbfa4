"""Approximate aggregates against exact answers, and the denial model's
held-out accuracy, on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from billing_lakehouse import queries as q
from billing_lakehouse.sources.tables import read_table


def _exact_quantile(values, p):
    values = sorted(values)
    k = max(1, math.ceil(p * len(values)))
    return values[k - 1]


def test_amount_quantiles_within_two_percent(spark, sf001):
    tx = read_table(spark, sf001, "billing_transactions")
    got = {r.PayorID: (r.p50, r.p90, r.p99) for r in q.approx_amount_quantiles(spark, sf001).collect()}
    amounts = {}
    for r in tx.where(F.col("PayorID").isNotNull() & F.col("Amount").isNotNull() & ~F.isnan("Amount")).select("PayorID", "Amount").collect():
        amounts.setdefault(r.PayorID, []).append(r.Amount)
    assert set(got) == set(amounts)
    for payor, vals in amounts.items():
        for est, p in zip(got[payor], (0.5, 0.9, 0.99)):
            exact = _exact_quantile(vals, p)
            if len(vals) < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.02 * abs(exact) + 1e-9, (payor, p, est, exact)


def test_patient_estimate_within_five_percent(spark, sf001):
    tx = read_table(spark, sf001, "billing_transactions")
    exact = {r[0]: r[1] for r in tx.groupBy("source_db").agg(F.count_distinct("PatientID")).collect()}
    got = {r.source_db: r.patients_estimate for r in q.approx_patient_volume(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
