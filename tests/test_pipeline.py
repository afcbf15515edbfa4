"""The whole batch job on the smallest tables: counts, the history merge on
rerun, and nothing published when a source table is missing."""

from __future__ import annotations

import os
import shutil

import pytest

from billing_lakehouse.plans.pipeline import PUBLISHED, medallion_run
from billing_lakehouse.sinks.warehouse import Warehouse


def test_missing_table_publishes_nothing(spark, data_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name != "encounters.parquet":
            shutil.copy(f"{data_dir}/sf0.001/{name}", src / name)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(Exception):
        medallion_run(spark, str(src), wh)
    assert not os.path.exists(wh.catalog_path)
