"""Energy consumption reports by household and time period.

Most take windowed usage as input. A household has at most one row per window, so its time series
is bounded by the time range and fits in one task, regardless of how many readings it sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import round_half_up, rounded_sum, safe_ratio
from kilowatch.functions.times import (
    HOUR,
    calendar_periods,
    is_weekend,
    to_micros,
    period_index,
    period_start,
    slot_of_day,
    utc_date,
)
from kilowatch.operators.usage import (
    is_over_limit,
    usage_aggregates,
    aggregate_usage,
    window_start,
)
from kilowatch.rules import DEFAULT_RULES, UsageRules

# Decimal places for means and interpolated values, which have more digits than meter readings.
DERIVED_DECIMALS = 9

USAGE_QUANTILES = {"p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}
# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HOURLY_SKETCH_SCHEMA = "hour_start TIMESTAMP, reading_count BIGINT, households BINARY"
# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def rollup(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Roll up energy by hour, day and month at household, district and fleet level.

    Each level is aggregated from the one below, so only hourly totals are computed from readings
    and households per district need no distinct count. Households without a district are grouped
    under a null district.
    """
    aggregates = [F.sum(name).alias(name) for name in ("energy_kwh", "reading_count")]
    hourly_totals = (
        readings.withColumn("reading_count", F.lit(1))
        .groupBy("household_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(*aggregates)
    )
    period_totals = (
        hourly_totals.repartition("household_id")
        .select("*", F.inline(calendar_periods("hour_start")))
        .groupBy("household_id", "grain", "period_start")
        .agg(*aggregates)
    )
    period_keys = ["grain", "period_start"]
    grouping_sets = [
        [*period_keys, "household_id"],
        [*period_keys, "district"],
        period_keys,
    ]
    scope = (
        F.when(F.grouping("household_id") == 0, "HOUSEHOLD")
        .when(F.grouping("district") == 0, "DISTRICT")
        .otherwise("FLEET")
    )
    return (
        period_totals.join(roster, "household_id", "left")
        .groupingSets(grouping_sets, *period_keys, "household_id", "district")
        .agg(
            scope.alias("scope"),
            F.coalesce("household_id", "district").alias("scope_id"),
            rounded_sum("energy_kwh").alias("total_energy_kwh"),
            F.sum("reading_count").alias("reading_count"),
            F.count("*").alias("households"),
        )
        .drop("household_id", "district")
    )


def summarize_daily_usage(
    usage: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize daily energy, windows, min/max, alerts and week-over-week change per household."""
    total = F.col("total_energy_kwh")
    daily_stats = (
        usage.repartition("household_id")
        .groupBy("household_id", _usage_date())
        .agg(
            rounded_sum(total).alias("total_energy_kwh"),
            F.count("*").alias("window_count"),
            F.max(total).alias("peak_kwh"),
            _peak_window_start(total).alias("peak_start"),
            F.min(total).alias("min_kwh"),
            F.count_if(is_over_limit(rules)).alias("alert_count"),
        )
    )
    by_date = Window.partitionBy("household_id").orderBy(F.unix_date("usage_date"))
    week_ago_total = F.max(total).over(by_date.rangeBetween(-7, -7))
    return daily_stats.withColumn(
        "week_change_kwh", round_half_up(total - week_ago_total)
    )


def find_top_consumers(readings: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top ``places`` households by energy, with their share of the daily total.

    Spark applies the top-N limit within each task before shuffling by date.
    """
    total = F.col("total_energy_kwh")
    household_totals = readings.groupBy(_usage_date("event_time"), "household_id").agg(
        F.sum("energy_kwh").alias("energy_kwh")
    )
    daily_totals = household_totals.groupBy("usage_date").agg(
        rounded_sum("energy_kwh").alias("day_kwh")
    )
    by_energy = Window.partitionBy("usage_date").orderBy(total.desc(), "household_id")
    return (
        household_totals.withColumn(
            "total_energy_kwh", round_half_up(F.col("energy_kwh"))
        )
        .withColumn("place", F.row_number().over(by_energy))
        .where(F.col("place") <= places)
        .join(daily_totals, "usage_date")
        .withColumn("share", safe_ratio(total, F.col("day_kwh")))
        .select("usage_date", "place", "household_id", total, "share")
    )


def find_peak_contributors(
    readings: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Return each household's usage during the fleet's daily peak window.

    Peaks are computed first, so the second pass shuffles only readings within a peak window.
    """
    fleet_kwh = F.col("fleet_kwh")
    grouped_usage = aggregate_usage(readings, rules).groupBy("window_start")
    fleet_totals = grouped_usage.agg(rounded_sum("total_energy_kwh").alias("fleet_kwh"))
    peaks = fleet_totals.groupBy(_usage_date()).agg(
        _peak_window_start(fleet_kwh).alias("window_start"),
        F.max(fleet_kwh).alias("fleet_kwh"),
    )
    # Safe to broadcast: one small row per date, regardless of the number of households.
    peak_readings = readings.select("*", window_start(rules)).join(
        F.broadcast(peaks), "window_start"
    )
    usage = peak_readings.groupBy("household_id", *peaks.columns).agg(
        *usage_aggregates(rules)
    )
    return usage.select(
        "usage_date",
        "household_id",
        F.col("window_start").alias("peak_start"),
        F.col("total_energy_kwh").alias("household_kwh"),
        fleet_kwh,
        safe_ratio(F.col("total_energy_kwh"), fleet_kwh).alias("share"),
    )


def compute_load_profiles(
    usage: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each household's weekday and weekend load profiles by time-of-day slot.

    Each group contains at most one value per date.
    """
    total = F.col("total_energy_kwh")
    day_type = F.when(is_weekend("window_start"), "WEEKEND").otherwise("WEEKDAY")
    slot = slot_of_day("window_start", rules.window)
    return usage.groupBy(
        "household_id", day_type.alias("day_type"), slot.alias("slot")
    ).agg(
        F.count("*").alias("window_count"),
        round_half_up(F.avg(total), DERIVED_DECIMALS).alias("mean_kwh"),
        round_half_up(F.median(total), DERIVED_DECIMALS).alias("median_kwh"),
        round_half_up(F.max(total), DERIVED_DECIMALS).alias("max_kwh"),
    )


def fill_gaps(
    usage: DataFrame, max_gap_windows: int = 4, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_windows`` and flag the new rows as estimated."""
    total = F.col("total_energy_kwh")
    step = F.col("step")
    steps = F.col("steps")
    window_index = period_index("window_start", rules.window)
    by_time = Window.partitionBy("household_id").orderBy("window_start")
    windows_to_next = F.lead(window_index).over(by_time) - window_index
    usage_with_next = usage.withColumns(
        {
            "next_total": F.lead(total).over(by_time),
            "steps": F.when(
                windows_to_next <= max_gap_windows + 1, windows_to_next
            ).otherwise(1),
        }
    )
    estimate = round_half_up(
        total + (F.col("next_total") - total) * step / steps, DERIVED_DECIMALS
    )
    return usage_with_next.withColumn(
        "step", F.explode(F.sequence(F.lit(0), steps - 1))
    ).select(
        "household_id",
        F.timestamp_micros((window_index + step) * to_micros(rules.window)).alias(
            "window_start"
        ),
        F.when(step > 0, estimate).otherwise(total).alias("total_energy_kwh"),
        (step > 0).alias("is_estimated"),
    )


def estimate_usage_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate quantiles of the window totals for each household and for the fleet."""
    probabilities = list(USAGE_QUANTILES.values())
    scope_stats = usage.rollup("household_id").agg(
        F.when(F.grouping("household_id") == 1, "FLEET")
        .otherwise("HOUSEHOLD")
        .alias("scope"),
        F.count("*").alias("window_count"),
        F.percentile_approx("total_energy_kwh", probabilities, QUANTILE_ACCURACY).alias(
            "totals"
        ),
    )
    quantiles = [
        F.col("totals")[i].alias(name) for i, name in enumerate(USAGE_QUANTILES)
    ]
    return scope_stats.select("scope", "household_id", "window_count", *quantiles)


def build_hourly_household_sketches(readings: DataFrame) -> DataFrame:
    """Build hourly reading counts and HyperLogLog sketches of household IDs to store and merge.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return readings.groupBy(period_start("event_time", HOUR).alias("hour_start")).agg(
        F.count("*").alias("reading_count"),
        F.hll_sketch_agg(F.xxhash64("household_id"), _HLL_REGISTER_BITS).alias(
            "households"
        ),
    )


def estimate_active_households(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct reporting households per hour, day and month."""
    return (
        sketches.select("*", F.inline(calendar_periods("hour_start")))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("households")).alias(
                "approx_households"
            ),
        )
    )


def _usage_date(timestamp_col: str = "window_start") -> Column:
    return utc_date(timestamp_col).alias("usage_date")


def _peak_window_start(energy: Column) -> Column:
    """Return the start of the window with the highest ``energy``, choosing the earliest on ties."""
    return F.min_by("window_start", F.struct(-energy, "window_start"))
