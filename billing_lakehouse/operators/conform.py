"""Column-shape operators: stack and conform tables.

These only change the logical plan's projection; Catalyst folds them into
the neighbouring scan or stage, so they cost nothing at run time.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; a column one side lacks is null there."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def add_missing(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each absent column with its default; existing columns are kept."""
    have = {c.lower() for c in df.columns}
    missing = {k: v for k, v in defaults.items() if k.lower() not in have}
    return df.withColumns(missing) if missing else df


def default_for(name: str) -> Column:
    """A default for an absent column chosen from its lower-cased name.

    The first rule that matches wins: a date or birth-date name gets a null
    timestamp; a validity or ``is_`` flag false; an amount, age or id 0;
    anything else the empty string.
    """
    low = name.lower()
    if "date" in low or "dob" in low:
        return F.lit(None).cast("timestamp_ntz")
    if "valid" in low or "is_" in low:
        return F.lit(False)
    if "amount" in low or "age" in low or "id" in low:
        return F.lit(0)
    return F.lit("")


def conform_schema(df: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Add every target column absent from ``df`` (names compared ignoring
    case), in target order, with :func:`default_for`; input passes unchanged."""
    return add_missing(df, {t: default_for(t) for t in targets})


def as_of_literal(as_of: _dt.date | _dt.datetime) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal (midnight for a date)."""
    if not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime.combine(as_of, _dt.time())
    # Built from text, so the value does not depend on the session time zone.
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
