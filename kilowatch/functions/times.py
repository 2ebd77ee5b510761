"""UTC timestamp arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = DAY // HOUR


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // SECOND} seconds {duration.microseconds} microseconds"


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of length ``duration``."""
    return F.timestamp_micros(_floor_micros(timestamp, duration))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the period index of ``timestamp``, counted from the epoch and negative before it."""
    return F.call_function(
        "div", _floor_micros(timestamp, duration), F.lit(to_micros(duration))
    )


def slot_of_day(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the zero-based period index of ``timestamp`` within its UTC day."""
    return F.pmod(period_index(timestamp, duration), F.lit(DAY // duration)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def start_of_day(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on ``date``."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * to_micros(DAY))


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_date(timestamp)) >= 5


def calendar_periods(timestamp: Column | str) -> Column:
    """Return the hour, day and month of ``timestamp`` as an array of ``(grain, period_start)``."""
    start_by_grain = {
        "HOUR": period_start(timestamp, HOUR),
        "DAY": period_start(timestamp, DAY),
        "MONTH": start_of_day(F.trunc(utc_date(timestamp), "month")),
    }
    return F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in start_by_grain.items()
        )
    )


def collect_timestamp_literal(df: DataFrame, timestamp: Column | str) -> Column:
    """Eagerly collect a single-row or aggregate timestamp as a literal; null if ``df`` is empty."""
    (epoch_micros,) = df.select(F.unix_micros(timestamp)).first() or (None,)
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def _floor_micros(timestamp: Column | str, duration: timedelta) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
