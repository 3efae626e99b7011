"""Time helpers that work on absolute instants, so results are in UTC whatever the
session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal from ``'YYYY-MM-DD HH:MM:SS'`` text or a datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp() * 1_000_000)
    else:
        parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=dt.timezone.utc)
        micros = round(parsed.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def _floor_to(ts: Column, seconds: int) -> Column:
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return _floor_to(ts, 3600)


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return _floor_to(ts, 60)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double (microsecond precision)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
