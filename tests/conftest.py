"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest

from billing_lakehouse.session import build_session

TABLES = ("patients_a", "patients_b", "providers", "departments", "encounters",
          "billing_transactions", "claims", "claim_files", "cpt_codes")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.billing_lakehouse.warehouse": str(warehouse),
        "spark.checkpoint.dir": str(warehouse / "_checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def warehouse(spark, tmp_path):
    """A fresh warehouse root for one test."""
    spark.conf.set("spark.billing_lakehouse.warehouse", str(tmp_path / "wh"))
    return str(tmp_path / "wh")
