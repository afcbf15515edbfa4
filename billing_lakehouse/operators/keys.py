"""Dense surrogate keys and file-order row numbers without a global window.

A window with no partition sends every row to one task. These operators
range-partition the distinct keys instead, freeze the partitioning with a
reliable checkpoint, and turn the per-partition counts (one row per
partition, so a bounded table) into offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .dedup import earliest_per_key

_PID, _MID, _OFF = "_key_pid", "_key_mid", "_key_offset"


def _partition_offsets(counts: DataFrame, count_col: str) -> DataFrame:
    """Exclusive running sum of per-partition counts, in partition order.

    ``counts`` holds one row per partition or file, so this window is over a
    table whose size is bounded by the partition count, not by the data.
    """
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(_PID, (F.sum(count_col).over(running) - F.col(count_col)).alias(_OFF))


def dense_keys(df: DataFrame, key: str, out: str, partitions: int | None = None) -> DataFrame:
    """``(key, out)`` for each distinct non-null ``key``: its 0-based rank in
    code-point (binary) order, without gaps.

    Keys are range-partitioned, numbered inside each partition and shifted by
    the number of keys in earlier partitions, so no task holds all of them.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (keys
              .repartitionByRange(n, key)
              .sortWithinPartitions(key)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              # Range bounds are sampled; freeze them before counting.
              .checkpoint(eager=True))
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _partition_offsets(counts, "_n")
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), _PID)
            .select(key, (F.col(_OFF) + local).cast("long").alias(out)))


def attach_dense_key(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``, the dense rank of ``key`` (null for a null key)."""
    keys = dense_keys(df, key, out)
    return df.join(keys, on=key, how="left")


def with_file_ordinal(df: DataFrame, out: str = "row_ordinal") -> DataFrame:
    """Number the rows of a Parquet scan from 0 in stored order.

    ``df`` must be a direct file scan. The position is the row's index inside
    its file plus the row count of all files whose path sorts before it, so it
    does not depend on how many tasks read the files.
    """
    scan = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
    counts = scan.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = (_partition_offsets(counts.withColumnRenamed("_file", _PID), "_n")
               .withColumnRenamed(_PID, "_file"))
    return (scan.join(offsets, "_file")
            .withColumn(out, (F.col(_OFF) + F.col("_row")).cast("long"))
            .drop("_file", "_row", _OFF))


def first_in_file_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row of every key in stored file order.

    ``df`` must be a direct Parquet scan. Rows are numbered in file order
    (:func:`with_file_ordinal`) and the smallest number per key survives;
    the choice is an aggregate, so a key repeated many times is reduced
    before the shuffle.
    """
    numbered = with_file_ordinal(df, "_file_order")
    return earliest_per_key(numbered, keys, ["_file_order"]).drop("_file_order")
