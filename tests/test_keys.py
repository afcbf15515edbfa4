"""Dense surrogate keys and file-order row numbers."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from billing_lakehouse.operators.keys import attach_dense_key, dense_keys, with_file_ordinal


def test_dense_key_code_point_order(spark):
    df = spark.createDataFrame([("2",), ("10",), ("2",), ("1",), (None,)], "k string")
    got = [r.key for r in attach_dense_key(df, "k", "key").orderBy(F.col("k").asc_nulls_first()).collect()]
    assert got == [None, 0, 1, 2, 2]


def test_distributed_keys_equal_dense_rank(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"))
    want = sorted(df.distinct().select(
        "k", (F.dense_rank().over(Window.orderBy("k")) - 1).cast("long").alias("r")).collect())
    assert sorted(dense_keys(df, "k", "r", partitions=7).collect()) == want


def test_file_ordinal_counts_across_files(spark, tmp_path):
    folder = tmp_path / "codes"
    folder.mkdir()
    for i, n in enumerate((3, 0, 5)):
        pq.write_table(pa.table({"code": [f"f{i}_{j}" for j in range(n)]}), folder / f"part-{i}.parquet")
    df = spark.read.option("maxPartitionBytes", 64).parquet(str(folder))
    rows = with_file_ordinal(df).orderBy("row_ordinal").collect()
    assert [r.row_ordinal for r in rows] == list(range(8))
    assert [r.code for r in rows] == [f"f0_{j}" for j in range(3)] + [f"f2_{j}" for j in range(5)]


def test_first_in_file_order(spark, tmp_path):
    from billing_lakehouse.operators.keys import first_in_file_order
    folder = tmp_path / "rows"
    folder.mkdir()
    pq.write_table(pa.table({"k": ["b", "a", "b"], "v": [1, 2, 3]}), folder / "part-0.parquet")
    pq.write_table(pa.table({"k": ["a", "c"], "v": [4, 5]}), folder / "part-1.parquet")
    df = spark.read.option("maxPartitionBytes", 64).parquet(str(folder))
    got = {r.k: r.v for r in first_in_file_order(df, ["k"]).collect()}
    assert got == {"b": 1, "a": 2, "c": 5}
