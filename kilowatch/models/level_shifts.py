"""Detect persistent level shifts in daily household usage, which a rolling baseline soon absorbs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import round_half_up, rounded_sum
from kilowatch.functions.times import HOUR, HOURS_PER_DAY, slot_of_day, utc_date
from kilowatch.reports.consumption import DERIVED_DECIMALS

# Absolute tolerance for comparing split costs, in squared kWh.
_COST_TOLERANCE = 1e-6


def aggregate_complete_days(readings: DataFrame) -> DataFrame:
    """Compute ``total_kwh`` per household and ``day``, keeping days with readings in every hour."""
    hour_bit = F.call_function("shiftleft", F.lit(1), slot_of_day("event_time", HOUR))
    daily_totals = readings.groupBy(
        "household_id", utc_date("event_time").alias("day")
    ).agg(
        rounded_sum("energy_kwh").alias("total_kwh"), F.bit_or(hour_bit).alias("hours")
    )
    return daily_totals.where(F.bit_count("hours") == HOURS_PER_DAY).drop("hours")


def find_change_points(daily_totals: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the single change point that minimizes the squared error for each household.

    Each segment has at least ``min_days`` days, and ties are broken by the earliest date.
    ``explained_share`` is the fraction of variance explained by the split, or null for a constant
    series. All splits are evaluated from running variances in one forward and one backward pass.
    """
    total = F.col("total_kwh")
    household_window = Window.partitionBy("household_id")
    before_window = household_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = household_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cost_before, cost_after, unsplit_cost = (
        F.var_pop(total).over(w) * F.count("*").over(w)
        for w in (before_window, after_window, household_window)
    )
    splits = daily_totals.select(
        "household_id",
        F.col("day").alias("shift_date"),
        F.count("*").over(before_window).alias("days_before"),
        F.count("*").over(after_window).alias("days_after"),
        F.avg(total).over(before_window).alias("mean_before_kwh"),
        F.avg(total).over(after_window).alias("mean_after_kwh"),
        (cost_before + cost_after).alias("cost"),
        unsplit_cost.alias("undivided"),
    )
    cost = F.col("cost")
    base_cost = F.col("undivided")
    explained = F.when(
        base_cost > _COST_TOLERANCE,
        round_half_up(1 - F.try_divide(cost, base_cost), DERIVED_DECIMALS),
    )
    return (
        splits.where(F.least("days_before", "days_after") >= min_days)
        .withColumn("least", F.min(cost).over(household_window))
        .where(cost <= F.col("least") + _COST_TOLERANCE)
        .withColumn("earliest", F.min("shift_date").over(household_window))
        .where(F.col("shift_date") == F.col("earliest"))
        .withColumn("explained_share", explained)
        .drop("cost", "undivided", "least", "earliest")
    )
