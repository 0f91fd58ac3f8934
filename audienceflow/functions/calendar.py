"""UTC calendar buckets and time differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday of the instant's ISO week, as a date."""
    return F.to_date(F.date_trunc("week", ts))


def hour_bucket(ts: Column) -> Column:
    """Whole hours since the epoch: a fine, evenly sized time slice."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def minute_bucket(ts: Column) -> Column:
    """Whole minutes since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)
