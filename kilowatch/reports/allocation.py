"""Allocate energy to the interval in which it was consumed instead of the reading's timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import rounded_sum
from kilowatch.functions.times import HOUR, SECOND, to_micros, period_index
from kilowatch.reports.consumption import DERIVED_DECIMALS
from kilowatch.rules import DEFAULT_RULES, UsageRules

# Target on-disk bytes of readings per task. Sorts and hash tables need about 30 times as much.
TASK_BYTES = 8 << 20


def allocate_energy(
    readings: DataFrame,
    max_gap: timedelta = HOUR,
    rules: UsageRules = DEFAULT_RULES,
    tasks: int | None = None,
) -> DataFrame:
    """Compute ``allocated_kwh`` and ``covered_seconds`` per household and window.

    Each reading is prorated over the interval since the previous reading. If there is none within
    ``max_gap``, it is allocated entirely to its own window and covers no time. Readings with the
    same event time are deduplicated by keeping the largest.

    Only a window's first reading can overlap earlier windows, so readings are aggregated to one
    row per window first. Each household's sort is then bounded by the time range.

    Every stage retains about one row per reading, so each uses ``tasks`` partitions. If unset,
    Spark sizes partitions by compressed bytes, which puts millions of readings in one task.
    """
    window_micros = to_micros(rules.window)
    first_micros = F.col("first")
    prev_micros = F.lag("last").over(
        Window.partitionBy("household_id").orderBy("number")
    )
    interval_start = F.when(
        first_micros - prev_micros <= to_micros(max_gap), prev_micros
    ).otherwise(first_micros)
    lookback_windows = F.ceil(
        (F.col("number") * window_micros - F.col("since")) / window_micros
    )
    exploded_windows = (
        _summarize_windows(readings, rules, tasks)
        .transform(_repartition_by_keys, tasks, "household_id")
        .withColumn("since", interval_start)
        .withColumn("back", F.explode(F.sequence(F.lit(0), lookback_windows)))
    )

    target_start = (F.col("number") - F.col("back")) * window_micros
    is_source_window = F.col("back") == 0
    overlap = F.least(first_micros, target_start + window_micros) - F.greatest(
        "since", target_start
    )
    share = F.coalesce(F.try_divide(overlap, first_micros - F.col("since")), F.lit(1.0))
    energy = F.col("first_kwh") * share + F.when(
        is_source_window, F.col("later_kwh")
    ).otherwise(0)
    covered_micros = overlap + F.when(
        is_source_window, F.col("last") - first_micros
    ).otherwise(0)
    return (
        exploded_windows.where((share > 0) | (covered_micros > 0))
        .groupBy("household_id", F.timestamp_micros(target_start).alias("window_start"))
        .agg(
            rounded_sum(energy, DERIVED_DECIMALS).alias("allocated_kwh"),
            (F.sum(covered_micros) / to_micros(SECOND)).alias("covered_seconds"),
        )
    )


def _summarize_windows(
    readings: DataFrame, rules: UsageRules, tasks: int | None
) -> DataFrame:
    """Aggregate readings to one row per household and window.

    Each row has the first and last event time in epoch microseconds, the first reading's energy
    and the total energy of the remaining readings.
    """
    window_keys = ["household_id", "number"]
    event_time = F.col("event_time")
    energy = F.col("energy_kwh")
    return (
        readings.transform(_repartition_by_keys, tasks, "household_id", "event_time")
        .groupBy("household_id", event_time)
        .agg(F.max(energy).alias("energy_kwh"))
        .withColumn("number", period_index(event_time, rules.window))
        .transform(_repartition_by_keys, tasks, *window_keys)
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy(*window_keys).orderBy(event_time))
            == 1,
        )
        .groupBy(*window_keys)
        .agg(
            F.unix_micros(F.min(event_time)).alias("first"),
            F.unix_micros(F.max(event_time)).alias("last"),
            F.max(F.when(F.col("is_first"), energy)).alias("first_kwh"),
            F.sum(F.when(F.col("is_first"), 0.0).otherwise(energy)).alias("later_kwh"),
        )
    )


def _repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """If ``tasks`` is set, replace the next shuffle with a repartition that AQE won't coalesce."""
    return rows.repartition(tasks, *keys) if tasks else rows
