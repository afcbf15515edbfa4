"""Current-state merges and partition refreshes, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from billing_lakehouse.plans import upsert
from billing_lakehouse.plans.upsert import TransactionStore, latest_versions

SCHEMA = "source_db string, TransactionID string, Amount double, ModifiedDate date, InsertDate date"


def _rows(spark):
    d = dt.date
    return spark.createDataFrame([
        ("a", "T1", 10.0, d(2021, 1, 1), d(2021, 1, 1)),
        ("b", "T1", 99.0, d(2021, 1, 1), d(2021, 1, 1)),   # same id, other hospital
        ("a", "T1", 10.0, d(2021, 1, 1), d(2021, 1, 1)),   # re-export
        ("a", "T1", 12.0, d(2022, 3, 1), d(2022, 3, 1)),   # correction
        ("a", "T2", 5.0, d(2022, 1, 1), d(2022, 1, 1)),
        ("a", "T2", 6.0, d(2022, 1, 1), d(2023, 1, 1)),    # tie on ModifiedDate
        ("a", "T3", float("nan"), d(2023, 5, 1), d(2023, 5, 1)),
    ], SCHEMA)


def _as_set(df):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_store_equals_latest_per_key_and_remerge_is_noop(spark, tmp_path):
    rows = _rows(spark)
    store = TransactionStore(spark, str(tmp_path / "store"))
    for year in (2021, 2022, 2023):
        assert store.merge(str(year), rows.where(F.year("InsertDate") == year))
    want = latest_versions(rows)
    assert _as_set(store.current()) == _as_set(want)
    assert store.current().count() == 4
    assert not store.merge("2022", rows.where(F.year("InsertDate") == 2022))
    # merging an already merged batch under a new name changes nothing either
    store.merge("2022-again", rows.where(F.year("InsertDate") == 2022))
    assert _as_set(store.current()) == _as_set(want)


def test_store_resumes_at_next_batch(spark, tmp_path):
    rows = _rows(spark)
    path = str(tmp_path / "store")
    TransactionStore(spark, path).merge("2021", rows.where(F.year("InsertDate") == 2021))
    restarted = TransactionStore(spark, path)
    merged = [b for b, _ in restarted.log()]
    for year in (2021, 2022, 2023):
        if str(year) not in merged:
            restarted.merge(str(year), rows.where(F.year("InsertDate") == year))
    assert [b for b, _ in restarted.log()] == ["2021", "2022", "2023"]
    assert _as_set(restarted.current()) == _as_set(latest_versions(rows))


def test_merge_writes_only_its_batch_until_parts_are_joined(spark, tmp_path):
    rows = _rows(spark)
    store = TransactionStore(spark, str(tmp_path / "store"))
    for i in range(upsert.MOST_PARTS + 2):
        batch = rows.where(F.col("TransactionID") == "T1").withColumn("source_db", F.lit(f"h{i}"))
        store.merge(str(i), batch)
    sizes = [spark.read.parquet(path).count() for _, path in store.log()]
    assert sizes == [1] * upsert.MOST_PARTS + [upsert.MOST_PARTS + 1, 1]
    assert store.current().count() == upsert.MOST_PARTS + 2
    assert {r.Amount for r in store.current().collect()} == {12.0}
