"""Append-only logs that many jobs may write at the same time.

Every append goes to a folder of its own inside the log, so no two writers
share temporary files and none can remove another's rows.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..session import run_id


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was ever written at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def append_rows(spark: SparkSession, path: str, rows: Sequence[tuple], schema: str) -> None:
    """Append ``rows`` to the log at ``path`` as one commit."""
    (spark.createDataFrame(rows, schema).coalesce(1).write
     .parquet(f"{path}/commit-{time.time_ns():020d}-{run_id()}"))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the log; none if it does not exist. Any other error is raised."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)
