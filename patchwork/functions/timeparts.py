"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of `seconds` holding `ts`."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, SECONDS_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    return utc_floor(ts, 60)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))
