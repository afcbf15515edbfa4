"""The change feed between two exports, and exact medians of skewed groups."""

from __future__ import annotations

import random
import statistics

import pytest

from billing_lakehouse.operators.changes import changed_keys
from billing_lakehouse.operators.medians import lower_medians

EXPORT = "source_db string, id string, amount double, paid string, due string"


def _feed(spark, earlier, later):
    rows = changed_keys(spark.createDataFrame(earlier, EXPORT), spark.createDataFrame(later, EXPORT).select(
        "due", "id", "amount", "source_db", "paid"), ["source_db", "id"]).collect()
    assert len(rows) == len({(r.source_db, r.id) for r in rows})
    return {(r.source_db, r.id): r.change for r in rows}


def test_change_feed(spark):
    """Made-up exports: repeats, NaN, null and value swapping columns, and the same id at two hospitals."""
    nan = float("nan")
    earlier = [("a", "same", nan, None, "x"), ("a", "same", nan, None, "x"), ("a", "swap", 1.0, "x", None), ("a", "gone", 1.0, None, None),
               ("a", "two", 1.0, None, None), ("a", "two", 2.0, None, None), ("b", "zero", 0.0, None, None), ("b", "new", 1.0, "", None)]
    later = [("b", "zero", -0.0, None, None), ("a", "two", 2.0, None, None), ("a", "swap", 1.0, None, "x"), ("a", "same", nan, None, "x"),
             ("a", "new", 1.0, None, None), ("b", "new", 1.0, None, None)]
    want = {("a", "swap"): "updated", ("a", "gone"): "deleted", ("a", "two"): "updated", ("a", "new"): "inserted", ("b", "new"): "updated"}
    assert _feed(spark, earlier, later) == want
    back = {"inserted": "deleted", "deleted": "inserted", "updated": "updated"}
    assert _feed(spark, later, earlier) == {k: back[v] for k, v in want.items()}
    assert _feed(spark, earlier, earlier[::-1] + earlier[:3]) == {}


def test_change_feed_needs_equal_columns(spark):
    with pytest.raises(ValueError):
        changed_keys(spark.createDataFrame([], "id int, a int"), spark.createDataFrame([], "id int"), ["id"])


def test_lower_medians(spark):
    rnd = random.Random(4)
    groups = {"wide": [rnd.randrange(10 ** 9) for _ in range(2001)], "hot": [5] * 3000 + [10 ** 8] * 2999, "even": [1, 2, 3, 10 ** 7],
              "one": [7], "tie": [1, 10 ** 12]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    got = {r.g: r.v for r in lower_medians(rows, ["g"], "v").collect()}
    assert got == {g: statistics.median_low(values) for g, values in groups.items()}
