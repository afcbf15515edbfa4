"""Column expressions that clean raw billing values.

Every function here takes and returns a ``Column`` built only from Spark's
native expressions, so the work stays inside whole-stage code generation and
no value ever leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, any Unicode space included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Date layouts, each a guard pattern and the strict parse format it admits:
# year-month-day and month/day/year with one- or two-digit month and day,
# and an eight-digit yyyyMMdd.
_YMD = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d")
_MDY = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy")
_COMPACT = (r"^[0-9]{8}$", "yyyyMMdd")
# Claim dates may also carry a time of day after the year-month-day part.
_YMD_TIME = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$", "yyyy-M-d H:mm:ss")

# An address that starts with: non-'@' text, '@', non-'@' text, '.', non-'@' text.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"

# Phone numbers are written as this country prefix and the last ten digits.
PHONE_PREFIX = "+91-"
PHONE_DIGITS = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def _layout(c: Column, layout: tuple[str, str]) -> Column:
    """``c`` parsed with the layout's format when it matches the layout's
    guard pattern exactly; impossible dates (Feb 30) give null."""
    pattern, fmt = layout
    return F.when(c.rlike(pattern), F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz"))


def parse_birth_date(c: Column | str) -> Column:
    """Parse patient date text: ``yyyy-M-d``, ``M/d/yyyy`` or ``yyyyMMdd``.

    Returns a ``timestamp_ntz`` at midnight. Any other text, an impossible
    date (Feb 30), ``''`` and null give null.
    """
    c = _col(c)
    return F.coalesce(_layout(c, _YMD), _layout(c, _MDY), _layout(c, _COMPACT))


def parse_claim_timestamp(c: Column | str) -> Column:
    """Parse claim date text: ``yyyy-M-d`` optionally followed by ``H:mm:ss``,
    ``M/d/yyyy`` or ``yyyyMMdd``; anything else gives null."""
    c = _col(c)
    return F.coalesce(_layout(c, _YMD), _layout(c, _YMD_TIME), _layout(c, _MDY),
                      _layout(c, _COMPACT))


def parse_date_strict(c: Column | str) -> Column:
    """Accept only ``yyyy-M-d`` exactly (no spaces, no time part) as a date."""
    return _layout(_col(c), _YMD).cast("date")


def standardize_gender(c: Column | str) -> Column:
    """Upper-case without trimming: M/MALE give Male, F/FEMALE Female, the
    rest (null, ' M', 'x', 'U') Unknown."""
    u = F.upper(_col(c))
    return (F.when(u.isin("M", "MALE"), F.lit("Male"))
            .when(u.isin("F", "FEMALE"), F.lit("Female"))
            .otherwise(F.lit("Unknown")))


def age_on(dob: Column | str, as_of: _dt.date | _dt.datetime) -> Column:
    """Whole years from ``dob`` to ``as_of`` as floor(days / 365.25).

    Null for a null birth date and negative for a birth date after ``as_of``.
    """
    day = as_of.date() if isinstance(as_of, _dt.datetime) else as_of
    days = F.datediff(F.lit(day), _col(dob).cast("date"))
    return F.floor(days / F.lit(365.25)).cast("int")


def money(c: Column | str) -> Column:
    """Billing money as ``decimal(18,2)``; null, NaN and unreadable values give 0.

    Works for numeric and text input. Text is stripped of surrounding white
    space and read as a plain or exponent-form number; commas, currency
    signs and letters make it unreadable.
    """
    c = _col(c)
    return F.coalesce(c.try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def money_text(c: Column | str) -> Column:
    """Money from raw claim text: stripped, then read as in :func:`money`."""
    return money(strip_space(c))


def composite_id(local_id: Column | str, source: Column | str) -> Column:
    """``<local id>_<source>``: ids that collide across hospitals stay apart.

    Null when either part is null.
    """
    return F.concat(_col(local_id), F.lit("_"), _col(source))


def standardize_phone(c: Column | str, prefix: str = PHONE_PREFIX,
                      digits: int = PHONE_DIGITS) -> Column:
    """Keep ASCII digits; with at least ``digits`` of them, ``prefix`` plus the
    last ``digits`` digits, else null. Extension digits shift the number."""
    only = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(only) >= digits,
                  F.concat(F.lit(prefix), F.substring(only, -digits, digits)))


def email_is_valid(c: Column | str) -> Column:
    """True when the text starts with a plausible address; false for null."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def person_identity(first: Column | str, last: Column | str,
                    dob_text: Column | str) -> Column:
    """Hex MD5 of ``first_last_yyyyMMdd`` with names stripped and lower-cased.

    A null or empty birth date gives an empty date part; a non-empty birth
    date that does not parse, or a null name, gives null.
    """
    dob_text = _col(dob_text)
    parsed = parse_birth_date(dob_text)
    date_part = (F.when(dob_text.isNull() | (dob_text == ""), F.lit(""))
                 .otherwise(F.date_format(parsed, "yyyyMMdd")))
    key = F.concat(F.lower(strip_space(first)), F.lit("_"),
                   F.lower(strip_space(last)), F.lit("_"), date_part)
    return F.md5(F.encode(key, "UTF-8"))


def procedure_code_text(c: Column | str) -> Column:
    """An integer procedure code as its decimal digits (145 gives '145')."""
    return _col(c).cast("string")


def first_letter_upper(c: Column | str) -> Column:
    """Trimmed text with only its first letter upper-case; null stays null."""
    t = strip_space(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")
