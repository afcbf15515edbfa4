"""Type-2 patient history: merge batches, replay snapshots, look up versions.

A version is ``(patient_key, effective_date)`` and covers the half-open
interval ``[effective_date, end_date)``; an open version has a null
``end_date`` and is the id's current one. Only first name, last name and
phone are tracked: a change there closes the current version and opens a
new one with the same key. Birth date, gender and age follow the version
that was opened.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.conform import as_of_literal
from ..operators.keys import dense_keys
from ..session import checkpoint_dir, run_id
from ..sinks.commits import append_rows, read_log
from ..functions.cleansing import composite_id, parse_birth_date, standardize_gender
from ..operators.dedup import latest_per_key
from .gold import DIM_PATIENT_COLUMNS, HISTORY_COLUMNS
from .silver import stack_patients

TRACKED = ("first_name", "last_name", "phone")
ID = "unified_patient_id"


def _changed(prefix: str) -> Column:
    """Any tracked column differs from the current version (nulls equal)."""
    diffs = [~F.col(c).eqNullSafe(F.col(f"{prefix}.{c}")) for c in TRACKED]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


HISTORY_SCHEMA = ("unified_patient_id string, first_name string, last_name string, "
                  "DOB timestamp_ntz, gender string, phone string, age int, source_db string, "
                  "patient_key bigint, effective_date timestamp_ntz, end_date timestamp_ntz, "
                  "is_current boolean")


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def merge_batches(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Merge ordered patient batches into ``history`` in one pass.

    ``batches`` holds the patient columns plus ``_t``, the merge time of the
    row's batch, with at most one row per ``(id, _t)``. The result equals
    merging each batch in ``_t`` order with these rules:

    * an id unknown to the history opens a version with a new key; new ids
      are numbered after the history's largest key in order of their first
      merge time, then id in code-point order;
    * a tracked change (first name, last name or phone; two nulls equal)
      closes the current version at the batch time and opens one with the
      same key and the batch values;
    * a batch of the very time at which the current version opened replaces
      that version's values, so a corrected batch can be merged again;
    * an id with only closed versions opens a version with its old key;
    * anything else, and every id absent from a batch, is left as is. A
      batch earlier than the current version changes nothing, and merging a
      batch again is a no-op.

    Every window runs over one id's batch rows (one per batch), never over
    a hot key's raw rows, and all joins pair one row per id on each side.
    """
    batch = batches.select(*DIM_PATIENT_COLUMNS[:8], "_t")
    values = [c for c in DIM_PATIENT_COLUMNS[:8] if c != ID]
    corrected = batch.select(F.col(ID), F.col("_t").alias("effective_date"), F.lit(True).alias("is_current"),
                             F.struct(*values).alias("_new"))
    history = (history.join(corrected, [ID, "effective_date", "is_current"], "left")
               .withColumns({c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}"))
                             for c in values})
               .select(*HISTORY_COLUMNS))
    state = history.groupBy(ID).agg(
        F.max("patient_key").alias("_key"),
        F.max(F.when(F.col("is_current"),
                     F.struct("effective_date", *TRACKED))).alias("_cur"))
    b = (batch.join(state, ID, "left")
         .where(F.col("_cur").isNull() | (F.col("_t") > F.col("_cur.effective_date"))))
    per_id = Window.partitionBy(ID).orderBy("_t")
    first = F.row_number().over(per_id) == 1
    lag_changed = functools.reduce(
        lambda a, c: a | c,
        [~F.col(c).eqNullSafe(F.lag(c).over(per_id)) for c in TRACKED])
    opens = F.when(first, F.col("_cur").isNull() | _changed("_cur")).otherwise(lag_changed)
    opened = b.withColumn("_opens", opens).where(F.col("_opens")).drop("_opens")

    base = history.agg(F.max("patient_key")).first()[0]
    base = -1 if base is None else int(base)
    first_seen = (opened.where(F.col("_key").isNull()).groupBy(ID)
                  .agg(F.min("_t").alias("_first")))
    order_key = F.concat(F.date_format("_first", "yyyyMMddHHmmss"), F.lit("|"), F.col(ID))
    fresh = dense_keys(first_seen.select(ID, order_key.alias("_order")), "_order", "_rank")
    fresh = first_seen.select(ID, order_key.alias("_order")).join(fresh, "_order").select(ID, "_rank")

    next_open = F.lead("_t").over(per_id)
    versions = (opened.join(fresh, ID, "left")
                .select(*DIM_PATIENT_COLUMNS[:8],
                        F.coalesce("_key", F.col("_rank") + F.lit(base + 1)).cast("long")
                        .alias("patient_key"),
                        F.col("_t").alias("effective_date"),
                        next_open.alias("end_date"),
                        next_open.isNull().alias("is_current")))

    closing = (opened.where(F.col("_cur").isNotNull()).groupBy(ID)
               .agg(F.min("_t").alias("_close_at")))
    closes = F.col("is_current") & F.col("_close_at").isNotNull()
    kept = (history.join(closing, ID, "left")
            .withColumn("end_date", F.when(closes, F.col("_close_at")).otherwise(F.col("end_date")))
            .withColumn("is_current", F.when(closes, F.lit(False)).otherwise(F.col("is_current")))
            .select(*HISTORY_COLUMNS))
    return kept.unionByName(versions)


def scd2_merge(history: DataFrame, batch: DataFrame, t: _dt.datetime) -> DataFrame:
    """Merge one patient batch (one row per id) into ``history`` at ``t``."""
    return merge_batches(history, batch.withColumn("_t", as_of_literal(t)))


# Replaying monthly snapshots ----------------------------------------------------

def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """The first day of each month from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(_dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _next_month(month: _dt.date) -> _dt.date:
    y, m = (month.year + 1, 1) if month.month == 12 else (month.year, month.month + 1)
    return _dt.date(y, m, 1)


def monthly_batches(patients: Iterable[DataFrame], months: list[_dt.date],
                    opening: bool) -> DataFrame:
    """The snapshot rows of ``months`` that can change the history.

    A month's snapshot holds, per id, the latest row modified on or before
    the month's last day, aged at the first day of the next month (the
    merge time ``_t``). Only ids with a row modified inside a month can
    differ from the previous snapshot, and for them the latest row is one of
    that month's rows; ids absent from a batch stay current. So the batches
    are the latest row per (id, month of modification), rows before the
    first month counting in it when ``opening``.
    """
    first, end = months[0], _next_month(months[-1])
    lo = F.lit(first)
    frames = [p.where((F.col("ModifiedDate") < F.lit(end))
                      & (F.lit(opening) | (F.col("ModifiedDate") >= lo))) for p in patients]
    rows = stack_patients(frames).where(F.col("patientid").isNotNull())
    month = F.greatest(F.trunc("modifieddate", "month"), lo)
    rows = (rows.withColumn(ID, composite_id("patientid", "source_db"))
            .withColumn("_t", F.add_months(month, 1).cast("timestamp_ntz")).drop("email"))
    latest = latest_per_key(rows, [ID, "_t"], ["modifieddate"])
    dob = parse_birth_date("dob")
    age = F.floor(F.datediff(F.col("_t").cast("date"), dob.cast("date")) / F.lit(365.25)).cast("int")
    return latest.select(ID, "first_name", "last_name", dob.alias("DOB"),
                         standardize_gender("gender").alias("gender"), "phone",
                         age.alias("age"), "source_db", "_t")


PROGRESS_SCHEMA = "month date, path string"


class HistoryReplay:
    """Rebuild the history by merging monthly snapshots in month order.

    Months are merged in steps of ``step_months`` (one merge pass per step;
    a step of 1 merges month by month). After every step the history is
    written as a new table under ``state_dir`` and ``(month, path)`` of the
    step's last month is appended to a progress table; the written table
    also cuts the plan's lineage. A rerun loads the history of the last
    completed month and continues after it, so no completed month is merged
    twice. An interrupted step is redone into a fresh folder; nothing is
    overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, state_dir: str, step_months: int = 12):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.step_months = step_months
        checkpoint_dir(spark)

    @property
    def progress_path(self) -> str:
        return f"{self.state_dir}/progress"

    def progress(self) -> dict[_dt.date, str]:
        """Completed months and the folder holding the history after each."""
        rows = read_log(self.spark, self.progress_path, PROGRESS_SCHEMA).collect()
        return {r["month"]: r["path"] for r in rows}

    def run(self, patients: list[DataFrame], first: _dt.date, last: _dt.date,
            stop_after: int | None = None) -> DataFrame:
        """Merge every month from ``first`` to ``last`` not yet completed and
        return the history after the last merged month. ``stop_after`` ends
        the run after that many steps (a planned stop)."""
        done = self.progress()
        last_done = max(done) if done else None
        history = (self.spark.read.parquet(done[last_done]) if done
                   else empty_history(self.spark))
        todo = [m for m in month_ends(first, last) if last_done is None or m > last_done]
        for i, start in enumerate(range(0, len(todo), self.step_months)):
            if stop_after is not None and i >= stop_after:
                break
            months = todo[start:start + self.step_months]
            batches = monthly_batches(patients, months, opening=last_done is None and start == 0)
            history = merge_batches(history, batches)
            path = f"{self.state_dir}/history/{months[-1]:%Y-%m}_{run_id()}"
            history.write.mode("errorifexists").parquet(path)
            history = self.spark.read.parquet(path)
            append_rows(self.spark, self.progress_path, [(months[-1], path)], PROGRESS_SCHEMA)
        return history


def version_at(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the patient version valid at each transaction's service date.

    An equi-join on the patient id with the interval as a join condition:
    a patient has few versions, and a hot patient's rows are split by the
    adaptive skew handling of the sort-merge join. Rows with no covering
    version keep null key and date.
    """
    tx = transactions.where(F.col(ID).isNotNull() & F.col("servicedate").isNotNull())
    versions = history.select(F.col(ID).alias("_vid"), "patient_key", "effective_date", "end_date")
    at = F.col("servicedate").cast("timestamp_ntz")
    cond = ((F.col(ID) == F.col("_vid")) & (F.col("effective_date") <= at)
            & (F.col("end_date").isNull() | (at < F.col("end_date"))))
    return (tx.join(versions, cond, "left")
            .select("transactionid", "source_db", "servicedate", "patient_key",
                    F.col("effective_date").alias("version_effective_date")))
