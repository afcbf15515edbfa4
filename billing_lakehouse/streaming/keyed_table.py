"""A keyed result table that micro-batches upsert into.

Rows are hash-bucketed on the key. A micro-batch rewrites only the buckets
its keys fall in: their stored rows (minus the batch's keys) plus the batch
rows are written as a fresh folder, and one ``(batch_id, bucket, path)`` row
per touched bucket is appended to a log. The table is the latest folder of
every bucket, so the cost of a batch grows with the buckets it touches, not
with the whole table.

Upserts replace rows by key, so applying a batch twice gives the same table;
a batch id already in the log is skipped as well. Nothing is overwritten or
deleted, so a stop at any point leaves the previous table intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_id
from ..sinks.commits import append_rows, read_log

BUCKET = "_bucket"
LOG_SCHEMA = "batch_id long, bucket int, path string"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def _log(self) -> DataFrame:
        return read_log(self.spark, self.log_path, LOG_SCHEMA)

    def log(self) -> list[int]:
        """Applied batch ids in order."""
        return sorted(r[0] for r in self._log().select("batch_id").distinct().collect())

    def bucket_paths(self) -> dict[int, str]:
        """The latest folder of every bucket written so far (at most
        ``buckets`` rows reach the driver)."""
        latest = self._log().groupBy("bucket").agg(F.max_by("path", "batch_id").alias("path"))
        return {r["bucket"]: r["path"] for r in latest.collect()}

    def read(self) -> DataFrame | None:
        paths = self.bucket_paths()
        if not paths:
            return None
        return self.spark.read.parquet(*paths.values())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert ``batch`` (one row per key): a batch row replaces the
        stored row of its key."""
        if batch_id in set(self.log()):
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        tagged = batch.withColumn(BUCKET, bucket)
        touched = [r[0] for r in tagged.select(BUCKET).distinct().collect()]
        if not touched:
            return
        paths = self.bucket_paths()
        stored = [paths[b] for b in touched if b in paths]
        new = tagged
        if stored:
            current = self.spark.read.parquet(*stored).withColumn(BUCKET, bucket)
            new = (current.join(tagged.select(*self.keys), self.keys, "left_anti")
                   .unionByName(tagged))
        out = f"{self.path}/v{batch_id:09d}_{run_id()}"
        (new.repartition(BUCKET).write.mode("errorifexists")
         .partitionBy(BUCKET).parquet(out))
        rows = [(batch_id, b, f"{out}/{BUCKET}={b}") for b in touched]
        append_rows(self.spark, self.log_path, rows, LOG_SCHEMA)
