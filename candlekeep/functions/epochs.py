"""Epoch-millisecond conversions.

Open times are truncated to the whole second and close times rounded half up to it, the
way the exchange's candle rows are turned into stored candles. Integer division truncates
toward zero, like the service's own integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The first and last millisecond of the years 1 to 9999, which all that reads these times can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_000


def ms_in_calendar(ms: Column) -> Column:
    """The milliseconds if they fall into the years 1 to 9999, else null."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def ms_truncated_to_second(ms: Column) -> Column:
    # The remainder takes the sign of the dividend, so this truncates toward zero.
    return ms - ms % 1000


def ms_rounded_to_second(ms: Column) -> Column:
    x = ms + 500
    return x - x % 1000


def to_time(ms: Column) -> Column:
    """Timestamp of epoch milliseconds, exact."""
    return F.timestamp_millis(ms)


def to_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def add_ms(ts: Column, ms: Column) -> Column:
    """Timestamp shifted by a number of milliseconds, exactly."""
    return F.timestamp_micros(F.unix_micros(ts) + ms * 1000)
