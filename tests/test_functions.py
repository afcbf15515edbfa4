"""Edge cases of the column-cleaning functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from billing_lakehouse.functions import calendar, cleansing as c
from billing_lakehouse.operators.conform import conform_schema


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_composite_id(spark):
    df = spark.createDataFrame([("P1", "hospital_a"), ("P1", "hospital_b"), (None, "hospital_a")],
                               "id string, src string")
    assert [r[0] for r in df.select(c.composite_id("id", "src")).collect()] == [
        "P1_hospital_a", "P1_hospital_b", None]


def test_standardize_gender(spark):
    got = _one(spark, ["m", "FEMALE", " M", "x", None, "Male", "f "], c.standardize_gender)
    assert got == ["Male", "Female", "Unknown", "Unknown", "Unknown", "Male", "Unknown"]


def test_parse_birth_date(spark):
    got = _one(spark, ["2024-01-05", "01/05/2024", "20240105", "2024-1-5", "2024-02-30", "junk",
                       "", None, " 2024-01-05", "2024-01-05 10:30:00"], c.parse_birth_date)
    day = dt.datetime(2024, 1, 5)
    assert got == [day, day, day, day, None, None, None, None, None, None]


def test_parse_claim_timestamp_keeps_time(spark):
    got = _one(spark, ["2024-01-05 10:30:00", "2024-1-5 9:05:07", "2024-01-05 24:00:00",
                       "pending"], c.parse_claim_timestamp)
    assert got == [dt.datetime(2024, 1, 5, 10, 30), dt.datetime(2024, 1, 5, 9, 5, 7), None, None]


def test_age(spark):
    df = spark.createDataFrame([(dt.date(1980, 1, 2),), (dt.date(2025, 1, 2),), (None,)], "d date")
    assert [r[0] for r in df.select(c.age_on("d", dt.date(2025, 1, 1))).collect()] == [44, -1, None]
    df = spark.createDataFrame([(dt.date(2001, 1, 1),)], "d date")
    assert df.select(c.age_on("d", dt.date(2002, 1, 1))).first()[0] == 0
    assert df.select(c.age_on("d", dt.date(2002, 1, 2))).first()[0] == 1


def test_money_from_text(spark):
    got = _one(spark, ["12.5", " 7 ", "1e3", "1,200", "$5", "NaN", "", None, "1.235e+02", "1.005"],
               c.money_text)
    assert got == [Decimal("12.50"), Decimal("7.00"), Decimal("1000.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("123.50"), Decimal("1.01")]


def test_money_from_double(spark):
    got = _one(spark, [12.5, float("nan"), None, -5.97, 21800850.0], c.money, "double")
    assert got == [Decimal("12.50"), Decimal("0.00"), Decimal("0.00"), Decimal("-5.97"),
                   Decimal("21800850.00")]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 13, 5),)], "d timestamp_ntz")
    row = df.select(calendar.day_start("d").alias("day"),
                    *[v.alias(k) for k, v in calendar.calendar_columns("d").items()]).first()
    assert row.day == dt.datetime(2024, 1, 1)
    assert (row.date_key, row.quarter, row.day_of_week) == (20240101, 1, 0)


def test_standardize_phone(spark):
    got = _one(spark, ["(555) 010-1234", "+1-555-010-1234x987", "12345", None, ""],
               c.standardize_phone)
    assert got == ["+91-5550101234", "+91-0101234987", None, None, None]


def test_email_is_valid(spark):
    good = _one(spark, ["a@b.c", "a b@c.d", "a@b.c@d"], c.email_is_valid)
    bad = _one(spark, ["@a@b.c", "a@@b.c", "a@b", "", None, "name at host.com"], c.email_is_valid)
    assert good == [True] * 3 and bad == [False] * 6


def test_person_identity(spark):
    df = spark.createDataFrame(
        [(" Ann ", "LEE", "1980-01-02"), ("ann", "lee", "01/02/1980"), (" Ann ", "LEE", None),
         (None, "LEE", "1980-01-02"), ("Ann", "Lee", "junk"), ("Ann", "Lee", "")],
        "f string, l string, d string")
    got = [r[0] for r in df.select(c.person_identity("f", "l", "d")).collect()]
    assert got[0] == got[1] == "e63e660f0326041341bc2311d02fe07f"
    assert got[2] == got[5] == "605fabc4a55a312fbfd2388bd9a1c16a"
    assert got[3] is None and got[4] is None


def test_parse_date_strict(spark):
    got = _one(spark, ["2024-1-5", "2024-01-05 10:30:00", "01/05/2024", " 2024-01-05", "2024-02-30"],
               c.parse_date_strict)
    assert got == [dt.date(2024, 1, 5), None, None, None, None]


def test_first_letter_upper(spark):
    assert _one(spark, ["approved", " Approved", "DENIED", None], c.first_letter_upper) == [
        "Approved", "Approved", "Denied", None]


def test_conform_schema_defaults(spark):
    df = spark.createDataFrame([("P1", "x")], "ID string, Phone string")
    out = conform_schema(df, ["end_date", "coverage", "is_current", "email_valid", "phone", "name"])
    row = out.first()
    assert out.columns == ["ID", "Phone", "end_date", "coverage", "is_current", "email_valid", "name"]
    assert (row.end_date, row.coverage, row.is_current, row.email_valid, row.name) == (
        None, 0, False, False, "")
    assert dict(out.dtypes)["end_date"] == "timestamp_ntz"
