"""Spark session settings and shared storage locations.

Everything this library writes (published tables, audit tables, stream
checkpoints, lineage checkpoints) lives under one shared root that the
cluster names, never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Session setting naming the shared folder that holds published tables.
WAREHOUSE_CONF = "spark.billing_lakehouse.warehouse"

#: Defaults that suit the billing tables: a UTC clock, adaptive execution
#: with skew splitting, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "billing_lakehouse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder for published tables.

    Taken from ``spark.billing_lakehouse.warehouse`` when set, else from the
    session's SQL warehouse folder.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/billing_lakehouse"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none (as in local tests), a folder under the
    warehouse root is set, so checkpoints still land on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def run_id() -> str:
    """A fresh identifier for one run's own folders."""
    return uuid.uuid4().hex[:12]
