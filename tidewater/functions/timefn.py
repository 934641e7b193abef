"""Time arithmetic on microsecond integers, exact for any interval."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def epoch_micros(when: dt.datetime) -> int:
    """A datetime as UTC epoch microseconds; naive values are read as UTC."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return micros(when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))


def utc(text: str) -> dt.datetime:
    """Parse an ISO-8601 instant, ``Z`` allowed, into an aware UTC datetime."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(when: dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(when)))


def floor_to_interval(ts: Column, interval: dt.timedelta) -> Column:
    """``ts`` floored to a multiple of ``interval`` since 1970-01-01T00:00:00Z."""
    step = micros(interval)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))
