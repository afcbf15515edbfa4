"""A delivery that lost records leaves its hospital's published data in place."""

from __future__ import annotations
from billing_lakehouse.plans.delivery import CHECKED_IDS, lost_records

from .plans import plan_text


def test_records_are_compared_without_a_join(spark):
    def delivery(rows):
        made = spark.createDataFrame(rows, "source_db string, id string")
        return {table: made.withColumnRenamed("id", names[0]) for table, names in CHECKED_IDS.items()}
    lost = lost_records(delivery([("a", "1"), ("a", "1"), ("a", "2"), ("b", "1"), ("b", None), (None, "3")]),
                        delivery([("a", "2"), ("a", "2"), ("a", "4"), ("b", "2"), ("c", "1"), (None, "1")]))
    assert sorted(map(tuple, lost.collect())) == sorted(
        row for table in CHECKED_IDS for row in (("a", table, 2, 1), ("b", table, 1, 1)))
    assert "Join" not in plan_text(lost)
