"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from billing_lakehouse import sql

TABLES = ("patients_a", "patients_b", "providers", "departments", "encounters",
          "billing_transactions", "claims", "claim_files", "cpt_codes")


def duckdb_rows(root: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql.statement(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, root: str, name: str, columns: list[str] | None = None):
    """The Spark result equals the DuckDB statement's result as a multiset."""
    cols, expected = duckdb_rows(root, name)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    if columns:
        idx = [cols.index(c) for c in columns]
        expected = [tuple(r[i] for i in idx) for r in expected]
        spark_df = spark_df.select(*columns)
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
