"""Keep current-state tables up to date from arriving batches.

* :class:`TransactionStore` merges arrival batches into a table holding the
  latest version of every transaction, recording each merged batch so a
  rerun skips it.
* :func:`refresh_fact_partitions` adds newly arrived transactions to the
  day-partitioned fact, rewriting only the day partitions they touch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..session import run_id
from ..sinks.commits import append_rows, read_log
from ..sinks.facts import PARTITION_COLUMN, with_partition_day

TRANSACTION_KEY = ("source_db", "TransactionID")


def latest_versions(rows: DataFrame, keys: Sequence[str] = TRANSACTION_KEY,
                    order: str = "ModifiedDate") -> DataFrame:
    """One row per key: the latest ``order`` value, ties broken by the other
    columns so the survivor is deterministic (and a re-merge a no-op)."""
    return latest_per_key(rows, list(keys), [order])


LOG_SCHEMA = "seq int, batch string, path string, whole boolean"
#: Folders of merged batches that a table may consist of before a merge makes them one.
MOST_PARTS = 8


class TransactionStore:
    """A current-state transaction table under ``state_dir``.

    Each merge writes the batch's latest versions to a fresh folder and then
    logs it. The table is the latest version of every key over the logged
    folders, so a merge costs what its batch holds and not what the table
    does; every eighth merge or so writes the whole table as one folder. A batch
    already in the log is skipped, and a stop between the write and the log
    append leaves the previous state in force.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.state_dir}/log"

    def log(self) -> list[tuple[str, str]]:
        return [(r["batch"], r["path"]) for r in self._entries()]

    def _entries(self) -> list[Row]:
        return read_log(self.spark, self.log_path, LOG_SCHEMA).orderBy("seq").collect()

    def _parts(self, entries: list[Row]) -> list[DataFrame]:
        """The folders that make up the table: the last that held it whole, and those after it."""
        whole = [i for i, r in enumerate(entries) if r["whole"] is not False]
        return [self.spark.read.parquet(r["path"]) for r in entries[whole[-1] if whole else 0:]]

    def current(self) -> DataFrame | None:
        parts = self._parts(self._entries())
        if len(parts) < 2:
            return parts[0] if parts else None
        return latest_versions(reduce(DataFrame.unionByName, parts))

    def merge(self, batch_id: str, batch: DataFrame) -> bool:
        """Merge one batch; returns False when the batch was merged before.

        The table is then ``latest_versions(stored ∪ batch)``: a batch row
        replaces the stored row when its modification date is later or
        equal (ties by the other columns), and new keys are inserted. The
        aggregate combines map-side, so a key repeated many times costs one
        row per task before the shuffle.
        """
        log = self._entries()
        if batch_id in {r["batch"] for r in log}:
            return False
        parts = self._parts(log)
        # Made even if only the batch is written: columns that do not fit the table fail here.
        together = reduce(DataFrame.unionByName, [*parts, batch])
        whole = len(parts) in (0, MOST_PARTS)
        rows = together if whole else batch.select(*together.columns)
        path = f"{self.state_dir}/state/{batch_id}_{run_id()}"
        latest_versions(rows).write.mode("errorifexists").parquet(path)
        append_rows(self.spark, self.log_path, [(len(log), batch_id, path, whole)], LOG_SCHEMA)
        return True


REFRESH_SCHEMA = "batch string, staged string, written boolean"


def refresh_fact_partitions(spark: SparkSession, table_path: str, new_facts: DataFrame,
                            staging_path: str, batch_id: str, event_column: str = "transaction_date",
                            sort_by: Sequence[str] = ("unified_patient_id",)) -> list:
    """Add ``new_facts`` to the day-partitioned fact table at ``table_path``.

    Only day partitions (and the null partition) that receive new rows are
    rewritten: their stored rows plus the new ones are staged under
    ``staging_path`` first (the table cannot be overwritten while it is
    being read), then written back with dynamic partition overwrite, which
    leaves every other partition untouched. A day holding many new rows is
    split across tasks by ``sort_by`` ranges. Returns the touched days.

    A log under ``staging_path`` records each batch when it is staged and when
    it is written. Repeating a batch that stopped in between writes the same
    staged rows again, and repeating a finished one changes nothing, so no row
    is added twice. Finish a stopped batch before starting the next.
    """
    log = f"{staging_path}/log"
    seen = read_log(spark, log, REFRESH_SCHEMA).where(F.col("batch") == batch_id).collect()
    if any(r["written"] for r in seen):
        return []
    if seen:
        staged = seen[0]["staged"]
    else:
        staged = f"{staging_path}/batch-{run_id()}"
        _stage_touched_days(spark, table_path, with_partition_day(new_facts, event_column), staged)
        append_rows(spark, log, [(batch_id, staged, False)], REFRESH_SCHEMA)
    rows = spark.read.parquet(staged)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(n, PARTITION_COLUMN, *sort_by)
     .sortWithinPartitions(PARTITION_COLUMN, *sort_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN).parquet(table_path))
    append_rows(spark, log, [(batch_id, staged, True)], REFRESH_SCHEMA)
    return [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]


def _stage_touched_days(spark: SparkSession, table_path: str, new: DataFrame, staged: str) -> None:
    """Write the stored and new rows of every day in ``new`` to ``staged``.

    The new rows are computed once, and no folder is made per day, which would cost a file per day and task.
    """
    stored = spark.read.parquet(table_path)
    stored = stored.withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("date"))
    new.select(*stored.columns).write.mode("errorifexists").parquet(staged)
    days = [r[0] for r in spark.read.parquet(staged).select(PARTITION_COLUMN).distinct().collect()]
    present = [d for d in days if d is not None]
    hit = F.col(PARTITION_COLUMN).isin(present) if present else F.lit(False)
    if None in days:
        hit = hit | F.col(PARTITION_COLUMN).isNull()
    stored.where(hit).write.mode("append").parquet(staged)
