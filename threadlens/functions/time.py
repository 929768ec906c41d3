"""Epoch-second arithmetic that never depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.text import col_

DAY = 86400
HOUR = 3600


def utc_timestamp(c: str | Column) -> Column:
    """Epoch seconds as a timestamp (an instant, so zone-free)."""
    return F.timestamp_seconds(col_(c))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of epoch seconds, by integer arithmetic."""
    return F.date_from_unix_date(F.floor(col_(c) / DAY).cast("int"))


def utc_month(c: str | Column) -> Column:
    """First day of the UTC month of epoch seconds."""
    return F.trunc(utc_date(c), "month")


def utc_hour(c: str | Column) -> Column:
    """Start of the UTC hour of epoch seconds, as a timestamp."""
    c = col_(c)
    return F.timestamp_seconds(c - F.pmod(c, F.lit(HOUR)))


def date_to_epoch(d: str | dt.date) -> int:
    """Midnight UTC of a calendar date, in epoch seconds."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return (d - dt.date(1970, 1, 1)).days * DAY


def date_range(start: str | dt.date | None, end: str | dt.date | None,
               default_days: int = 365) -> tuple[dt.date, dt.date]:
    """Both ends of a range of days. A missing end is today (UTC); a missing start is `default_days` before the end."""
    if end is None:
        end = dt.datetime.now(dt.timezone.utc).date()
    elif isinstance(end, str):
        end = dt.date.fromisoformat(end)
    if start is None:
        start = end - dt.timedelta(days=default_days)
    elif isinstance(start, str):
        start = dt.date.fromisoformat(start)
    return start, end


def date_window(start: str | dt.date | None, end: str | dt.date | None,
                default_days: int = 365) -> tuple[int, int]:
    """[start 00:00, end 00:00) UTC in epoch seconds, with the defaults of `date_range`."""
    first, last = date_range(start, end, default_days)
    return date_to_epoch(first), date_to_epoch(last)
