"""Arrival lag of a topic's valid readings, and the data loss caused by late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.numbers import round_half_up, safe_ratio, sum_or_zero
from kilowatch.functions.times import (
    DAY,
    MINUTE,
    period_index,
    period_start,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from kilowatch.operators.joins import KeyLookup
from kilowatch.operators.medians import compute_exact_medians
from kilowatch.operators.sequences import SlicedOrder
from kilowatch.operators.usage import window_start
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import WINDOW_KEY
from kilowatch.workspace import materialize

CANDIDATE_DELAY_MINUTES = (0, 1, 5, 15, 60, 240, 1440)


def compute_clock_skew(
    readings: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact lag statistics per household and arrival date, and flag excessive median lag.

    Lag is arrival time minus event time, so it is negative for a clock that runs AHEAD.
    """
    lags = readings.select(
        "household_id",
        utc_date("arrived_at").alias("arrival_date"),
        seconds_between("event_time", "arrived_at").alias("lag"),
    )
    keys = ["household_id", "arrival_date"]
    aggregates = [
        F.count("*").alias("reading_count"),
        F.min("lag").alias("min_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    ]
    daily_stats = compute_exact_medians(
        materialize(lags), keys, F.col("lag"), "median_lag_seconds", aggregates
    )
    median = F.col("median_lag_seconds")
    tolerance = rules.delay.total_seconds()
    status = (
        F.when(median < -tolerance, "AHEAD")
        .when(median > tolerance, "BEHIND")
        .otherwise("OK")
    )
    return daily_stats.select(
        *keys,
        "reading_count",
        "min_lag_seconds",
        median,
        "max_lag_seconds",
        status.alias("status"),
    )


def compute_watermark_losses(
    readings: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    rules: UsageRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute data loss per candidate delay, assuming the watermark advances after every arrival.

    A reading is dropped if and only if it arrives after the first reading that closes its window.
    Per-minute aggregates are enough to find that close time, avoiding a global sort by arrival.
    """
    if rules.window % MINUTE:
        raise ValueError(f"windows must last whole minutes, not {rules.window}")
    minute = period_start("event_time", MINUTE).alias("minute")
    readings = materialize(
        readings.select("household_id", minute, "energy_kwh", "arrived_at")
    )
    close_times = _compute_window_close_times(readings, delay_minutes, rules)
    close_time_lookup = KeyLookup(close_times, ["window_start"], "readings")

    lost_kwh_by_delay = {
        delay: F.when(
            F.col("arrived_at") > F.col(f"closed_{delay}"), F.col("energy_kwh")
        )
        for delay in delay_minutes
    }
    window_losses = (
        close_time_lookup.attach(readings.select("*", window_start(rules, "minute")))
        .where(F.isnotnull(lost_kwh_by_delay[min(delay_minutes)]))
        .groupBy(*WINDOW_KEY)
        .agg(
            *(
                F.count(lost_kwh).alias(f"readings_{delay}")
                for delay, lost_kwh in lost_kwh_by_delay.items()
            ),
            *(
                F.sum(lost_kwh).alias(f"kwh_{delay}")
                for delay, lost_kwh in lost_kwh_by_delay.items()
            ),
        )
    )
    candidates = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            sum_or_zero(f"readings_{delay}").alias("lost_readings"),
            round_half_up(sum_or_zero(f"kwh_{delay}")).alias("lost_energy_kwh"),
            F.count(f"kwh_{delay}").alias("affected_windows"),
        )
        for delay in delay_minutes
    ]
    total_readings = close_time_lookup.table.agg(F.sum("readings")).scalar()
    return (
        window_losses.agg(F.array(*candidates).alias("candidates"))
        .select(F.inline("candidates"))
        .withColumn("lost_share", safe_ratio(F.col("lost_readings"), total_readings))
    )


def _compute_window_close_times(
    readings: DataFrame, delays: Sequence[int], rules: UsageRules
) -> DataFrame:
    """Compute each window's reading count and its close time for each delay.

    A window closes at the first arrival whose event time is at least the window end plus the delay.
    """
    minute_stats = materialize(
        readings.groupBy("minute").agg(
            F.min("arrived_at").alias("first_arrival"), F.count("*").alias("readings")
        )
    )
    window_counts = minute_stats.groupBy(window_start(rules, "minute")).agg(
        F.sum("readings").alias("readings")
    )
    close_thresholds = [
        F.struct(
            F.lit(delay).alias("delay"),
            shift_timestamp("window_start", rules.window + delay * MINUTE).alias(
                "minute"
            ),
        )
        for delay in delays
    ]
    timeline = window_counts.select(
        "*", F.inline(F.array(*close_thresholds))
    ).unionByName(minute_stats.drop("readings"), allowMissingColumns=True)
    by_minute_desc = SlicedOrder(
        keys=[],
        order=[-F.unix_micros("minute"), F.isnull("first_arrival")],
        slices=[-period_index("minute", DAY)],
    )
    close_time_cols = [
        F.when(F.col("delay") == delay, F.col("closed_at")) for delay in delays
    ]
    return (
        by_minute_desc.min_before(timeline, closed_at=F.col("first_arrival"))
        .where(F.isnotnull("delay"))
        .groupBy("window_start", "readings")
        .agg(
            *(
                F.min(close_time).alias(f"closed_{delay}")
                for delay, close_time in zip(delays, close_time_cols)
            )
        )
    )
