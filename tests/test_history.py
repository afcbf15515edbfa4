"""Type-2 patient history: the merge rules, their laws, the replay and the
version lookup, on small patient exports built here (all names and numbers
are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from billing_lakehouse.plans import gold, history, silver

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
COLS = ("PatientID string, FirstName string, LastName string, MiddleName string, SSN string, "
        "PhoneNumber string, Gender string, DOB string, Address string, ModifiedDate date, "
        "Email string, source_db string")


def _patients(spark, rows):
    """rows: (id, first, last, phone, gender, dob, modified)."""
    full = [(i, f, l, "", "900-00-0000", p, g, d, "1 Main St", m, None, "hospital_a")
            for i, f, l, p, g, d, m in rows]
    return spark.createDataFrame(full, COLS)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _by_id(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.unified_patient_id, []).append(r)
    return {k: sorted(v, key=lambda r: r.effective_date) for k, v in out.items()}


def _history(spark, rows, t):
    return gold.scd2_initial(silver.silver_patients([_patients(spark, rows)], t), t)


def test_merge_truth_table(spark):
    d = dt.date(2023, 1, 1)
    h = _history(spark, [
        ("P1", "Ann", "Lee", "555", "F", "1980-01-02", d),   # identical in batch
        ("P2", "Bob", "Ray", "555", "M", "1970-01-01", d),   # last name changes
        ("P3", "Cy", "Doe", "555", "M", "1960-01-01", d),    # only birth date changes
        ("P4", "Di", "Fox", None, "F", "1990-01-01", d),     # null phone stays null
        ("P5", "Ed", "Gus", None, "M", "1990-01-01", d),     # null phone gets a number
        ("P6", "Flo", "Hu", "555", "F", "1990-01-01", d),    # absent from the batch
    ], T1)
    batch = silver.silver_patients([_patients(spark, [
        ("P1", "Ann", "Lee", "555", "F", "1980-01-02", d),
        ("P2", "Bob", "Roy", "555", "M", "1970-01-01", d),
        ("P3", "Cy", "Doe", "555", "M", "1961-01-01", d),
        ("P4", "Di", "Fox", None, "F", "1990-01-01", d),
        ("P5", "Ed", "Gus", "777", "M", "1990-01-01", d),
        ("P0", "Gil", "Ito", "555", "M", "1990-01-01", d),   # new id
    ])], T2)
    merged = history.scd2_merge(h, batch, T2)
    v = _by_id(merged)
    old_keys = {r.unified_patient_id: r.patient_key for r in h.collect()}
    assert len(v["P1_hospital_a"]) == 1 and v["P1_hospital_a"][0].is_current
    assert [r.last_name for r in v["P2_hospital_a"]] == ["Ray", "Roy"]
    closed, opened = v["P2_hospital_a"]
    assert (closed.end_date, closed.is_current) == (T2, False)
    assert (opened.effective_date, opened.end_date, opened.is_current) == (T2, None, True)
    assert closed.patient_key == opened.patient_key == old_keys["P2_hospital_a"]
    assert len(v["P3_hospital_a"]) == 1 and v["P3_hospital_a"][0].DOB == dt.datetime(1960, 1, 1)
    assert len(v["P4_hospital_a"]) == 1
    assert len(v["P5_hospital_a"]) == 2
    assert len(v["P6_hospital_a"]) == 1 and v["P6_hospital_a"][0].is_current
    assert v["P0_hospital_a"][0].patient_key == max(old_keys.values()) + 1
    # merging the same batch again changes nothing
    again = history.scd2_merge(merged, batch, T2)
    assert _rows(again) == _rows(merged)
    # one current version per id
    cur = merged.where("is_current").groupBy("unified_patient_id").count()
    assert cur.where("count <> 1").count() == 0 and cur.count() == 7


def test_closed_only_id_reopens_with_old_key(spark):
    d = dt.date(2023, 1, 1)
    h = _history(spark, [("P1", "Ann", "Lee", "555", "F", "1980-01-02", d)], T1)
    closed = h.withColumn("end_date", F.lit(T1).cast("timestamp_ntz")).withColumn("is_current", F.lit(False))
    batch = silver.silver_patients([_patients(spark, [("P1", "Ann", "Lee", "555", "F", "1980-01-02", d)])], T2)
    v = _by_id(history.scd2_merge(closed, batch, T2))["P1_hospital_a"]
    assert len(v) == 2 and v[1].is_current and v[1].patient_key == v[0].patient_key


def _snapshot_merge(spark, frames, months):
    """Brute force: merge the full snapshot of every month, one by one."""
    h = None
    for m in months:
        end = history._next_month(m)
        rows = [f.where(F.col("ModifiedDate") < F.lit(end)) for f in frames]
        batch = silver.silver_patients(rows, dt.datetime(end.year, end.month, 1))
        if batch.count() == 0:
            continue
        t = dt.datetime(end.year, end.month, 1)
        h = gold.scd2_initial(batch, t) if h is None else history.scd2_merge(h, batch, t)
        h = spark.createDataFrame(h.collect(), h.schema)
    return h


def _replay_rows(spark):
    m = dt.date
    a = _patients(spark, [
        ("P1", "Ann", "Lee", "555", "F", "1980-01-02", m(2020, 5, 1)),
        ("P1", "Ann", "Lim", "555", "F", "1980-01-02", m(2021, 3, 10)),
        ("P1", "Ann", "Lim", "555", "F", "1981-01-02", m(2021, 4, 2)),   # untracked change
        ("P1", "Ann", "Lee", "555", "F", "1980-01-02", m(2021, 6, 9)),   # back to the old name
        ("P2", "Bo", "Ray", None, "M", "1970-01-01", m(2021, 2, 3)),
        ("P2", "Bo", "Ray", None, "M", "1970-01-01", m(2021, 2, 3)),     # re-export
        ("P2", "Bo", "Ray", "777", "M", "1970-01-01", m(2021, 5, 30)),
        ("P3", "Cy", "Doe", "1", "M", "2021-04-01", m(2021, 4, 15)),     # born after his first version
        ("P9", "Zed", "Zu", "9", "x", "junk", m(2021, 1, 31)),
    ])
    return [a]


def test_replay_equals_month_by_month_merges(spark, tmp_path):
    frames = _replay_rows(spark)
    first, last = dt.date(2021, 1, 1), dt.date(2021, 7, 1)
    months = history.month_ends(first, last)
    want = _snapshot_merge(spark, frames, months)
    for step in (3, 12):
        got = history.HistoryReplay(spark, str(tmp_path / f"step{step}"), step_months=step).run(
            frames, first, last)
        assert _rows(got) == _rows(want), step
    v = _by_id(want)
    assert [r.last_name for r in v["P1_hospital_a"]] == ["Lee", "Lim", "Lee"]
    for rows in v.values():
        for a, b in zip(rows, rows[1:]):
            assert a.end_date == b.effective_date and not a.is_current
        assert rows[-1].is_current and rows[-1].end_date is None


def test_replay_resumes_without_repeating(spark, tmp_path):
    frames = _replay_rows(spark)
    first, last = dt.date(2021, 1, 1), dt.date(2021, 7, 1)
    state = str(tmp_path / "state")
    replay = history.HistoryReplay(spark, state, step_months=2)
    replay.run(frames, first, last, stop_after=2)
    assert sorted(replay.progress()) == [dt.date(2021, 2, 1), dt.date(2021, 4, 1)]
    resumed = history.HistoryReplay(spark, state, step_months=2).run(frames, first, last)
    done = history.HistoryReplay(spark, str(tmp_path / "once"), step_months=2).run(frames, first, last)
    assert _rows(resumed) == _rows(done)
    assert len(history.HistoryReplay(spark, state).progress()) == 4


def test_version_at_service(spark):
    hist = spark.createDataFrame([
        ("P1_a", 5, dt.datetime(2021, 2, 1), dt.datetime(2021, 5, 1), False),
        ("P1_a", 5, dt.datetime(2021, 5, 1), None, True),
    ], "unified_patient_id string, patient_key long, effective_date timestamp_ntz, "
       "end_date timestamp_ntz, is_current boolean")
    tx = spark.createDataFrame([
        ("T1", "a", dt.date(2021, 1, 5), "P1_a"), ("T2", "a", dt.date(2021, 2, 1), "P1_a"),
        ("T3", "a", dt.date(2021, 5, 1), "P1_a"), ("T3", "a", dt.date(2021, 5, 1), "P1_a"),
        ("T4", "a", None, "P1_a"), ("T5", "a", dt.date(2021, 6, 1), None),
    ], "transactionid string, source_db string, servicedate date, unified_patient_id string")
    got = sorted((r.transactionid, r.version_effective_date) for r in history.version_at(tx, hist).collect())
    assert got == [("T1", None), ("T2", dt.datetime(2021, 2, 1)), ("T3", dt.datetime(2021, 5, 1)),
                   ("T3", dt.datetime(2021, 5, 1))]


def test_silver_patient_options(spark):
    d = dt.date(2023, 1, 1)
    pats = _patients(spark, [("P1", "Ann", "Lee", "(555) 010-1234", "F", "1980-01-02", d)])
    pats = pats.withColumn("Email", F.lit("ann@example.test"))
    plain = silver.silver_patients([pats]).first()
    both = silver.silver_patients([pats], standardize_phones=True, flag_emails=True).first()
    assert plain.phone == "(555) 010-1234" and "email_valid" not in plain.asDict()
    assert both.phone == "+91-5550101234" and both.email_valid is True
