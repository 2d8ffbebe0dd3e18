"""Calendar buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date (a date, not a timestamp)."""
    return F.trunc(_col(day), "week")


def month_start(day: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(_col(day), "month")


def extract_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp as stored (UTC), whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
