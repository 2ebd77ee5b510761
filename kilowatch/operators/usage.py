"""Windowed energy usage per household and high-usage alerts, for both batch and streaming."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.numbers import is_finite, rounded_sum
from kilowatch.functions.times import (
    HOUR,
    format_interval,
    period_start,
    shift_timestamp,
)
from kilowatch.operators.messages import is_complete
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import WINDOW_KEY

WINDOW_COLUMNS = ("window", "_lift")
WATERMARK_PRECISION = timedelta(milliseconds=1)


def filter_complete_readings(readings_df: DataFrame) -> DataFrame:
    """Drop readings with a missing event time, household or energy. NaN is treated as missing."""
    return readings_df.where(is_complete("household_id", "energy_kwh"))


def filter_finite_readings(readings_df: DataFrame) -> DataFrame:
    """Keep complete readings with finite energy, since infinite values corrupt any statistic."""
    return filter_complete_readings(readings_df).where(is_finite("energy_kwh"))


def watermark_agg(rules: UsageRules = DEFAULT_RULES) -> Column:
    """Return an aggregate expression for a stream's watermark after processing the records."""
    return shift_timestamp(
        period_start(F.max("event_time"), WATERMARK_PRECISION), -rules.delay
    )


def window_start(
    rules: UsageRules = DEFAULT_RULES, time: Column | str = "event_time"
) -> Column:
    """Return the ``window_start`` of the tumbling window that contains ``time``."""
    rules.require_tumbling()
    return period_start(time, rules.window).alias("window_start")


def window_end(rules: UsageRules = DEFAULT_RULES) -> Column:
    """Return the ``window_end`` derived from a row's ``window_start``."""
    return shift_timestamp("window_start", rules.window).alias("window_end")


def is_closed(watermark: Column, rules: UsageRules = DEFAULT_RULES) -> Column:
    """Return whether ``watermark`` has reached a row's window end, or false if it is null."""
    return F.coalesce(window_end(rules) <= watermark, F.lit(False))


def with_windows(df: DataFrame, rules: UsageRules = DEFAULT_RULES) -> DataFrame:
    """Add the ``WINDOW_COLUMNS`` to group by. Overlapping windows yield multiple rows per record.

    A stream closes a window once the latest ``event_time`` is ``rules.delay`` past its end. The
    watermark is global, so one sender whose clock runs ahead closes the windows of all senders.
    See ``kilowatch.streaming.guarded_usage`` for a job that prevents this.

    Spark's watermark starts at the Unix epoch, so readings from a reset clock would be dropped as
    late even in the first batch. Pre-epoch timestamps are therefore shifted past the epoch by a
    whole number of windows.
    """
    slide = rules.slide or rules.window
    offset_micros = F.greatest(
        -F.unix_micros(period_start("event_time", slide)), F.lit(0)
    )
    shifted_time = F.timestamp_micros(F.unix_micros("event_time") + offset_micros)
    window = F.window(
        "_lifted_time", format_interval(rules.window), format_interval(slide)
    )
    return (
        df.withColumns({"_lift": offset_micros, "_lifted_time": shifted_time})
        .withWatermark("_lifted_time", format_interval(rules.delay))
        .select(*df.columns, window, "_lift")
    )


def flatten_window_bounds(df: DataFrame) -> DataFrame:
    """Replace ``WINDOW_COLUMNS`` with ``window_start`` and ``window_end`` at the same position."""
    bounds = [
        F.timestamp_micros(F.unix_micros(f"window.{side}") - F.col("_lift")).alias(
            f"window_{side}"
        )
        for side in ("start", "end")
    ]
    other_cols = [name for name in df.columns if name not in WINDOW_COLUMNS]
    window_index = df.columns.index("window")
    return df.select(*other_cols[:window_index], *bounds, *other_cols[window_index:])


def aggregate_windows(
    df: DataFrame, key: str, measures: list[Column], rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate ``measures`` into one row per key and non-empty window.

    A stream emits each window once, when the watermark reaches its end. Late records are included
    while their window is open and dropped afterwards. Partial aggregation runs before the single
    shuffle, so a skewed key does not overload one task.
    """
    if df.isStreaming or rules.slide:
        return flatten_window_bounds(
            with_windows(df, rules).groupBy(key, *WINDOW_COLUMNS).agg(*measures)
        )
    # Batch input needs no watermark, and a plain timestamp is a cheaper key than the window struct.
    totals_df = df.groupBy(key, window_start(rules)).agg(*measures)
    return totals_df.select(
        key, "window_start", window_end(rules), *totals_df.columns[2:]
    )


def usage_aggregates(rules: UsageRules = DEFAULT_RULES) -> list[Column]:
    """Return the aggregate expressions for ``total_energy_kwh`` and ``reading_count``."""
    return [
        rounded_sum("energy_kwh", rules.decimals).alias("total_energy_kwh"),
        F.count("energy_kwh").alias("reading_count"),
    ]


def aggregate_usage(
    readings_df: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Sum energy and count readings per household and window, without deduplicating."""
    return aggregate_windows(
        readings_df, "household_id", usage_aggregates(rules), rules
    )


def aggregate_hourly_usage(readings_df: DataFrame) -> DataFrame:
    """Aggregate usage per household and clock hour."""
    return aggregate_usage(readings_df, UsageRules(window=HOUR))


def is_over_limit(
    rules: UsageRules = DEFAULT_RULES, total: Column | str = "total_energy_kwh"
) -> Column:
    """Return whether a total is strictly above the limit. True for NaN, so it gets reviewed."""
    return (F.col(total) if isinstance(total, str) else total) > rules.limit_kwh


def over_limit(usage_df: DataFrame, rules: UsageRules = DEFAULT_RULES) -> DataFrame:
    """Keep the usage rows whose total exceeds the limit."""
    return usage_df.where(is_over_limit(rules))


def to_alerts(usage_df: DataFrame, rules: UsageRules = DEFAULT_RULES) -> DataFrame:
    """Convert usage rows to the alert schema: drop ``reading_count`` and add ``alert_type``."""
    return usage_df.drop("reading_count").withColumn(
        "alert_type", F.lit(rules.alert_type)
    )


def build_usage_alerts(
    usage_df: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Return one alert per usage row whose total exceeds the limit."""
    return to_alerts(over_limit(usage_df, rules), rules)


def with_alert_type(usage_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Add the ``alert_type`` of each usage row's published alert, or null if it has none."""
    return usage_df.join(
        alerts_df.select(*WINDOW_KEY, "alert_type"), list(WINDOW_KEY), "left"
    )
