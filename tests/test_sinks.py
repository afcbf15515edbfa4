"""Publication: layer routing, replacement, partitioned facts, CSV round
trips and strict republication."""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from billing_lakehouse.plans.sql_kpis import headline_kpis
from billing_lakehouse.sinks import csv_export
from billing_lakehouse.sinks.warehouse import Warehouse, layer_for


def test_layer_routing():
    assert [layer_for(n) for n in ("transactions_cleaned", "dim_x", "fact_y", "providers",
                                   "dim_x_cleaned", "cleaned_fact")] == [
        "silver", "gold", "gold", "bronze", "silver", "bronze"]


def test_save_replaces_and_counts(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    a = spark.createDataFrame([(i,) for i in range(5)], "x int")
    first = wh.save(a, "providers")
    second = wh.save(a.where("x < 2"), "providers")
    assert (first.rows, second.rows) == (5, 2)
    assert wh.read("providers").count() == 2
    cur = {(r.layer, r.table_name): r.rows for r in wh.current().collect()}
    assert cur == {("bronze", "providers"): 2}
    assert os.path.exists(first.path)  # the replaced version is kept, not deleted


def test_uncommitted_stage_is_invisible(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.save(spark.createDataFrame([(1,)], "x int"), "dim_a")
    wh.stage(spark.createDataFrame([(1,), (2,)], "x int"), "dim_a")
    assert wh.read("dim_a").count() == 1


def test_published_tables_are_stored_with_zstd(spark, tmp_path):
    staged = Warehouse(spark, str(tmp_path / "wh")).save(spark.createDataFrame([(1,)], "x int"), "dim_a")
    assert all(".zstd." in f for f in os.listdir(staged.path) if f.endswith(".parquet"))


def _fact(spark):
    days = [dt.datetime(2024, 1, d % 3 + 1, 9) for d in range(30)] + [None, None]
    return spark.createDataFrame(
        [(f"T{i}", f"P{i % 4}", d) for i, d in enumerate(days)],
        "transactionid string, unified_patient_id string, transaction_date timestamp_ntz")


def test_csv_round_trip(spark, tmp_path):
    rows = [("a,b", 'say "hi"', "line1\nline2", 1.5, dt.date(2024, 1, 2)),
            ("", None, "x", float("nan"), None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double, e date")
    path = str(tmp_path / "out")
    assert csv_export.export_csv(df, path) == 2
    assert csv_export.export_csv(df, path) == 2  # a second export replaces the first
    back = csv_export.read_csv_export(spark, path)
    got = Counter(tuple(r) for r in back.collect())
    assert got == Counter([("a,b", 'say "hi"', "line1\nline2", "1.5", "2024-01-02"),
                           (None, None, "x", "NaN", None)]) or got == Counter(
        [("a,b", 'say "hi"', "line1\nline2", "1.5", "2024-01-02"), ("", None, "x", "NaN", None)])


def test_commits_at_the_same_time_lose_no_table(spark, warehouse):
    wh = Warehouse(spark)
    staged = [wh.stage(spark.range(i), f"table_{i}") for i in range(3)]
    rows = [[dataclasses.replace(staged[i % 3], table_name=f"copy_{i}")] for i in range(24)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(wh.commit, rows))
    assert {r.table_name for r in wh.current().collect()} == {f"copy_{i}" for i in range(24)}


def test_csv_export_is_compressed(spark, tmp_path):
    df = spark.range(20000).select("id", F.lit("Office visit, established patient").alias("cpt_description"))
    assert csv_export.export_csv(df, str(tmp_path / "out")) == 20000
    assert sum(f.stat().st_size for f in (tmp_path / "out").glob("part-*")) < 20000 * 10
    assert csv_export.read_csv_export(spark, str(tmp_path / "out"), df.schema).exceptAll(df).isEmpty()


def test_csv_export_keeps_edge_spaces(spark, tmp_path):
    rows = [(" a ", 1), ("b\t", 2), ('say "x", y\n', 3), ("  ", 4)]
    csv_export.export_csv(spark.createDataFrame(rows, "t string, n int"), str(tmp_path / "out"))
    back = csv_export.read_csv_export(spark, str(tmp_path / "out"), "t string, n int")
    assert sorted((r.t, r.n) for r in back.collect()) == sorted(rows)


def test_names_follow_every_replacement(spark, tmp_path):
    wh, other = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "other"))
    wh.save(spark.range(5), "dim_day")
    wh.register_views()
    rows = "SELECT count(*) FROM gold.dim_day"
    assert spark.sql(rows).first()[0] == 5
    Warehouse(spark, wh.root).save(spark.range(2), "dim_day")
    other.save(spark.range(9), "dim_day")  # another warehouse leaves the names alone
    assert spark.sql(rows).first()[0] == 2
    wh.save(spark.range(3), "dim_new")
    assert spark.sql("SELECT count(*) FROM gold.dim_new").first()[0] == 3
    other.register_views()
    assert spark.sql(rows).first()[0] == 9


def test_layers_survive_a_csv_round_trip(spark, tmp_path):
    """Made-up texts that CSV easily alters."""
    texts = [" a ", 'say "x", y', "back\\slash\\", 'end\\"', "two\nlines", "two\r\nlines", "\r", "Größe 东", "a,b", "\t", "'", "#", "NULL", None, "x", "x"]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.save(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string"), "dim_text")
    wh.save(spark.createDataFrame([("é\\", t) for t in texts], "first string, t string"), "texts_cleaned")
    wh.save(spark.range(1), "providers")
    for _ in range(2):
        out = csv_export.export_layers(wh, str(tmp_path / "out"))
        assert [tuple(r) for r in out.collect()] == [("gold", "dim_text", len(texts)), ("silver", "texts_cleaned", len(texts))]
    for layer, name in (("gold", "dim_text"), ("silver", "texts_cleaned")):
        back = csv_export.read_csv_export(spark, str(tmp_path / "out" / layer / name))
        assert Counter(r.t for r in back.collect()) == Counter(texts)
