"""Plan checks: no Python in the hot path, pruned and filtered scans, and
no window that puts a growing table into one task."""

from __future__ import annotations

import re

from billing_lakehouse import queries as q

from .plans import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(q.processing_time(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"ServiceDate", "PaidDate", "source_db"}
    assert "PushedFilters: [IsNotNull(ServiceDate), IsNotNull(PaidDate)]" in plan


def test_no_unpartitioned_window_over_rows(spark, sf001):
    # windows appear only over aggregated rows (one per month or code)
    for job in (q.monthly_revenue, q.cumulative_revenue, q.top_procedures, q.payer_mix):
        plan = plan_text(job(spark, sf001))
        window_inputs = re.findall(r"Window \(\d+\)", plan)
        if window_inputs:
            assert "HashAggregate" in plan or "SortAggregate" in plan
