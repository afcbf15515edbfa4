"""Streaming jobs over files landed by the tests in two waves, with a
restart from the checkpoint in between."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from billing_lakehouse.plans.claims import claim_final_status
from billing_lakehouse.sinks.commits import read_log
from billing_lakehouse.streaming import claims as claim_stream
from billing_lakehouse.streaming import transactions as tx_stream
from billing_lakehouse.streaming.keyed_table import LOG_SCHEMA

TX_SCHEMA = "source_db string, TransactionID string, ServiceDate date, Amount double, InsertDate date"
TX = [
    ("a", "T1", dt.date(2024, 1, 1), 10.0, dt.date(2024, 1, 2)),
    ("a", "T2", dt.date(2024, 1, 1), float("nan"), dt.date(2024, 1, 2)),
    ("a", "T1", dt.date(2024, 1, 1), 10.0, dt.date(2024, 1, 2)),        # repeat in one file
    ("b", "T1", None, 5.0, dt.date(2024, 1, 3)),
    ("a", "T1", dt.date(2024, 1, 1), 10.0, dt.date(2024, 1, 2)),        # re-export, much later
    ("a", "T3", dt.date(2024, 1, 1), -0.0, dt.date(2024, 1, 4)),
    ("a", "T3", dt.date(2024, 1, 1), 0.0, dt.date(2024, 1, 4)),         # equal to the -0.0 row
    ("a", "T9", dt.date(2023, 1, 1), 7.5, dt.date(2024, 4, 1)),         # late row
]
WAVES = [[0, 1, 2, 3], [4, 5, 6, 7]]


def _land(spark, folder, rows, schema, name):
    df = spark.createDataFrame(rows, schema)
    table = pa.Table.from_pandas(df.toPandas(), schema=to_arrow_schema(df.schema), preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_ingest_drops_repeats_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = spark.createDataFrame([], TX_SCHEMA).schema
    for i, wave in enumerate(WAVES):
        _land(spark, str(landing), [TX[j] for j in wave], TX_SCHEMA, f"wave{i}")
        tx_stream.ingest_transactions(spark, str(landing), schema, str(tmp_path / "bronze"),
                                      str(tmp_path / "cp"), max_files_per_trigger=1)
    got = spark.read.parquet(str(tmp_path / "bronze"))
    assert got.count() == 5
    assert Counter(r.TransactionID for r in got.collect()) == Counter({"T1": 2, "T2": 1, "T3": 1, "T9": 1})


def test_daily_revenue_equals_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = spark.createDataFrame([], TX_SCHEMA).schema
    table = None
    for i, wave in enumerate(WAVES):
        _land(spark, str(landing), [TX[j] for j in wave], TX_SCHEMA, f"wave{i}")
        table = tx_stream.maintain_daily_revenue(spark, str(landing), schema, str(tmp_path / "out"),
                                                 str(tmp_path / "cp"), max_files_per_trigger=1)
    got = {(r.source_db, r.ServiceDate): (r.revenue, r.lines) for r in table.read().collect()}
    batch = tx_stream.daily_revenue_updates(spark.createDataFrame(TX, TX_SCHEMA))
    assert got == {(r.source_db, r.ServiceDate): (r.revenue, r.lines) for r in batch.collect()}
    assert len(table.log()) == 2


CLAIM_SCHEMA = "ClaimID string, ClaimStatus string, PayorID string, source_file string"


def test_claim_status_stream_equals_batch(spark, tmp_path):
    files = spark.createDataFrame([
        ("f1.csv", "a", dt.datetime(2024, 1, 1)), ("f2.csv", "a", dt.datetime(2024, 2, 1)),
        ("r1.csv", "a", dt.datetime(2024, 3, 1)),
    ], "source_file string, source_db string, received_at timestamp_ntz")
    claims = {
        "f1": [("C1", "Denied", "P1", "f1.csv"), ("C2", "approved", "P1", "f1.csv"),
               ("C2", "approved", "P1", "f1.csv")],
        "f2": [("C3", None, "P2", "f2.csv")],
        "r1": [("C1", " approved", "P1", "r1.csv"), ("C3", "Pending", "P2", "r1.csv")],
        "zz": [("C4", "Denied", "P3", "unlisted.csv")],
    }
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = spark.createDataFrame([], CLAIM_SCHEMA).schema
    table = None
    for wave in (("f1", "f2"), ("r1", "zz")):
        for name in wave:
            _land(spark, str(landing), claims[name], CLAIM_SCHEMA, name)
        table = claim_stream.maintain_claim_status(spark, str(landing), schema, files,
                                                   str(tmp_path / "out"), str(tmp_path / "cp"))
    got = Counter(tuple(r) for r in claim_stream.claim_status_view(table.read()).collect())
    all_rows = spark.createDataFrame([r for rs in claims.values() for r in rs], CLAIM_SCHEMA)
    want = Counter(tuple(r) for r in claim_final_status(all_rows, files).collect())
    assert got == want
    assert ("a", "C1", "Approved", "r1.csv", 2, 2) in got


def test_keyed_table_rewrites_only_touched_buckets(spark, tmp_path):
    from billing_lakehouse.streaming.keyed_table import KeyedTable
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=16)
    first = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, v int")
    table.apply(first, 0)
    assert len(table.bucket_paths()) == 16
    update = spark.createDataFrame([("k7", -1), ("new", 5)], "k string, v int")
    table.apply(update, 1)
    log = read_log(spark, table.log_path, LOG_SCHEMA)
    assert 1 <= log.where("batch_id = 1").count() <= 2
    want = {f"k{i}": i for i in range(200)} | {"k7": -1, "new": 5}
    assert {r.k: r.v for r in table.read().collect()} == want
    table.apply(update, 1)          # a replayed batch id is skipped
    table.apply(update, 2)          # the same rows again change nothing
    assert {r.k: r.v for r in table.read().collect()} == want and table.log() == [0, 1, 2]
