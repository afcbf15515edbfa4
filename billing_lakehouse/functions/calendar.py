"""Calendar attributes for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_start(c: Column | str) -> Column:
    """Truncate a timestamp to midnight, keeping ``timestamp_ntz``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("date").cast("timestamp_ntz")


def date_key(c: Column | str) -> Column:
    """The integer ``yyyyMMdd`` key of a date or timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(c: Column | str) -> dict[str, Column]:
    """Key, year, month, day, quarter and weekday (Monday 0 to Sunday 6)."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.cast("date")
    return {
        "date_key": date_key(d),
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_of_week": F.weekday(d).cast("int"),
    }
