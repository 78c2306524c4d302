"""Date helpers. Day distances are taken against an explicit ``as_of`` date, never the clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_lit(as_of: dt.date | Column) -> Column:
    return F.lit(as_of).cast("date")


def days_until(as_of: dt.date | Column, c: Column | str) -> Column:
    """Whole days from a date to ``as_of`` (negative for later dates, null for null)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.datediff(as_of_lit(as_of), x)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    x = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(x) / F.lit(86_400_000_000)).cast("int"))


def as_of_timestamp(as_of: dt.date) -> Column:
    """Midnight of ``as_of`` as a timestamp in the session time zone."""
    return F.to_timestamp(F.lit(as_of.isoformat() + " 00:00:00"))
