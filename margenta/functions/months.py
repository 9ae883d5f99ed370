"""Reporting months held as ``yyyy-MM`` text.

Months are compared as text, as the fact table stores them.  Calendar
arithmetic goes through a month index (``year * 12 + month - 1``) so that
"the month before" and "three months later" are exact and never depend on
which months happen to have lines.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def clamp(value: int | None, low: int, high: int, default: int) -> int:
    """Silent clamping of a count argument: a missing value takes the default."""
    if value is None:
        return default
    return max(low, min(high, int(value)))


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return today_utc()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_cutoff(as_of: dt.date | str | None, months: int) -> str:
    """The month ``months`` before the month of ``as_of``, as ``yyyy-MM``."""
    d = as_date(as_of)
    index = d.year * 12 + d.month - 1 - months
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def months_before(months: list[str], count: int, c: str = "period_month") -> Column:
    """Lines from ``count`` months before the first of ``months`` up to before the last; malformed months are ignored.

    A literal range of month texts, so it reaches the Parquet scan.
    """
    known = sorted(m for m in months if re.match(MONTH_PATTERN, m))
    if not known:
        return F.lit(False)
    return (F.col(c) >= month_cutoff(f"{known[0]}-01", count)) & (F.col(c) < known[-1])


def month_cutoff_col(as_of: Column, months: Column) -> Column:
    """Column form of :func:`month_cutoff` for per-row dates and look-backs."""
    return F.date_format(F.add_months(F.trunc(as_of, "MM"), -months), "yyyy-MM")


def well_formed(c: str | Column = "period_month") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(MONTH_PATTERN), F.lit(False))


def month_index(c: str | Column = "period_month") -> Column:
    """year * 12 + month - 1 of a well-formed month text; null otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    year = F.substring(col, 1, 4).try_cast("int")
    month = F.substring(col, 6, 2).try_cast("int")
    return F.when(well_formed(col), year * 12 + month - 1)


def month_text(index: str | Column) -> Column:
    """Inverse of :func:`month_index`."""
    i = F.col(index) if isinstance(index, str) else index
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def month_last_day(c: str | Column = "period_month") -> Column:
    """Last calendar day of a well-formed month; null otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(well_formed(col), F.last_day(F.to_date(F.concat(col, F.lit("-01")), "yyyy-MM-dd")))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def utc_midnight(day: str | Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session's time zone."""
    col = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(col).cast("long") * 86400)
