"""Publish tables into bronze, silver and gold layers.

A table is replaced by writing a new version folder and then appending one
row per table to the warehouse catalog. A run that fails before its catalog
append publishes nothing, and several tables written together become
visible together. Readers resolve a table to its latest catalogued version.
Nothing is ever deleted, so readers of an older version are never broken.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_root
from .commits import append_rows, read_log

LAYERS = ("bronze", "silver", "gold")
CATALOG_SCHEMA = ("layer string, table_name string, path string, rows bigint, "
                  "version string, partition_by string, committed_at timestamp_ntz")


def layer_for(name: str) -> str:
    """The layer a table name belongs to; the first matching rule wins:
    ``*_cleaned`` is silver, ``dim_*`` and ``fact_*`` are gold, the rest bronze."""
    if name.endswith("_cleaned"):
        return "silver"
    if name.startswith("dim_") or name.startswith("fact_"):
        return "gold"
    return "bronze"


@dataclasses.dataclass(frozen=True)
class StagedTable:
    layer: str
    table_name: str
    path: str
    rows: int
    version: str
    partition_by: str | None = None
    #: Nulls of each column, if they were counted during the write.
    nulls: dict[str, int] | None = dataclasses.field(default=None, compare=False)


def _new_version() -> str:
    return f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned layer tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.fmt = fmt

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def stage(self, df: DataFrame, name: str, layer: str | None = None,
              partition_by: str | None = None, sort_by: Sequence[str] = (),
              complete: Callable[[DataFrame], DataFrame] | None = None, count_nulls: bool = False) -> StagedTable:
        """Write ``df`` as a new, not yet visible version of table ``name``.

        With ``partition_by`` the rows of each partition value are brought together, while a
        value holding a large share of all rows is split across tasks, and each file is sorted
        on ``sort_by``. ``complete`` adds columns after the rows have moved, so that those need
        not move; it must keep every row in its task, as row expressions and broadcast joins do.
        The row count is observed during the write, not by a second pass; with ``count_nulls``
        so are the nulls of each column.
        """
        layer = layer or layer_for(name)
        version = _new_version()
        path = f"{self.root}/{layer}/{name}/{version}"
        obs = Observation(f"rows_{name}_{version}")
        out = df
        if partition_by:
            # Unlike range partitioning, this needs no first pass over the rows to sample them.
            out = out.hint("rebalance", partition_by)
        if complete:
            out = complete(out)
        order = [partition_by, *sort_by] if partition_by else sort_by
        if order:
            out = out.sortWithinPartitions(*order)
        nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_{i}") for i, c in enumerate(out.columns)] if count_nulls else []
        writer = out.observe(obs, F.count(F.lit(1)).alias("rows"), *nulls).write
        writer = writer.mode("errorifexists").format(self.fmt)
        if self.fmt in ("parquet", "orc"):
            writer = writer.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(path)
        seen = obs.get
        return StagedTable(layer, name, path, int(seen["rows"]), version, partition_by,
                           {c: int(seen[f"nulls_{i}"]) for i, c in enumerate(out.columns)} if count_nulls else None)

    def commit(self, staged: Sequence[StagedTable]) -> None:
        """Make staged versions current, all in one catalog append."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(s.layer, s.table_name, s.path, s.rows, s.version, s.partition_by, now)
                for s in staged]
        append_rows(self.spark, self.catalog_path, rows, CATALOG_SCHEMA)
        named = {layer for layer in {s.layer for s in staged} if self._names(layer)}
        if named:
            self._name_tables(self.current().where(F.col("layer").isin(*named) & F.col("table_name").isin(
                *[s.table_name for s in staged])))

    def save(self, df: DataFrame, name: str, layer: str | None = None,
             partition_by: str | None = None, sort_by: Sequence[str] = ()) -> StagedTable:
        """Replace table ``name`` with ``df`` and return what was written."""
        staged = self.stage(df, name, layer, partition_by, sort_by)
        self.commit([staged])
        return staged

    def publish(self, tables: dict[str, DataFrame], layer: str | None = None) -> list[StagedTable]:
        """Replace several tables at once: all are written, then committed."""
        staged = [self.stage(df, name, layer) for name, df in tables.items()]
        self.commit(staged)
        return staged

    def current(self) -> DataFrame:
        """The latest committed version of every table."""
        cat = read_log(self.spark, self.catalog_path, CATALOG_SCHEMA)
        latest = F.max_by(F.struct(*cat.columns), F.col("version")).alias("_t")
        return cat.groupBy("layer", "table_name").agg(latest).select("_t.*")

    def _names(self, layer: str) -> bool:
        """Whether the session's catalog has a database for ``layer`` that names this warehouse's tables."""
        catalog = self.spark.catalog
        return catalog.databaseExists(layer) and catalog.getDatabase(layer).description == self.root

    def _name_tables(self, tables: DataFrame) -> list[str]:
        """Point each table's name at its current version."""
        names = []
        for row in tables.collect():
            name = f"`{row['layer']}`.`{row['table_name']}`"
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {self.fmt}.`{row['path']}`")
            names.append(name.replace("`", ""))
        return sorted(names)

    def register_views(self) -> list[str]:
        """Let SQL read the current tables by name, such as ``gold.fact_transactions``.

        Each layer is a database and each table a view of its current version in the session's
        catalog. From then on every commit to this warehouse points the names at the new versions, so a
        statement keeps working and sees the new rows. A session has one warehouse behind its names: the last registered.
        """
        tables = self.current()
        for layer in {row["layer"] for row in tables.select("layer").distinct().collect()}:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")
            self.spark.sql(f"COMMENT ON DATABASE `{layer}` IS '{self.root}'")
        return self._name_tables(tables)

    def location(self, name: str, layer: str | None = None) -> str:
        layer = layer or layer_for(name)
        row = (read_log(self.spark, self.catalog_path, CATALOG_SCHEMA)
               .where((F.col("layer") == layer) & (F.col("table_name") == name))
               .orderBy(F.desc("version")).select("path").first())
        if row is None:
            raise FileNotFoundError(f"table {layer}.{name} was never published")
        return row["path"]

    def read(self, name: str, layer: str | None = None) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.location(name, layer))
