"""Power logger reports: energy usage, meter reconciliation and voltage quality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import is_finite, round_half_up, rounded_sum
from kilowatch.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    period_index,
    seconds_between,
    shift_timestamp,
)
from kilowatch.operators.joins import materialize_join_side
from kilowatch.operators.sequences import Aggregate, find_runs
from kilowatch.operators.usage import is_over_limit, window_end
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import WINDOW_KEY

MAX_HOLD_DURATION = timedelta(seconds=10)
# An interval is only reconciled if it averages at least one sample per this duration.
COVERAGE_PER_SAMPLE = timedelta(seconds=12)
MIN_LOGGER_KWH = 1e-6
# Nominal 230 V +/- 10%.
NORMAL_VOLTAGE_RANGE = (207.0, 253.0)

SECONDS_PER_HOUR = HOUR // SECOND


def compute_hold_durations(
    samples: DataFrame,
    rules: UsageRules = DEFAULT_RULES,
    max_hold: timedelta = MAX_HOLD_DURATION,
) -> DataFrame:
    """Compute how many ``seconds`` each sample's ``power_kw`` is held within each window.

    A sample is held until the next one, capped at ``max_hold``. It is exploded into every window
    it could overlap, so each window can be sorted independently.
    """
    rules.require_tumbling()
    max_hold_end = shift_timestamp("sampled_at", max_hold)
    window_indices = F.sequence(
        period_index("sampled_at", rules.window),
        period_index(max_hold_end, rules.window),
    )
    by_time = Window.partitionBy(*WINDOW_KEY).orderBy("sampled_at")
    hold_start = F.greatest("sampled_at", "window_start")
    hold_end = F.least(
        F.lead("sampled_at").over(by_time), max_hold_end, window_end(rules)
    )
    return (
        _deduplicate_samples(samples, "power_kw", F.max)
        .withColumn("number", F.explode(window_indices))
        .withColumn(
            "window_start",
            F.timestamp_micros(F.col("number") * to_micros(rules.window)),
        )
        .select(
            *WINDOW_KEY,
            "power_kw",
            seconds_between(hold_start, hold_end).alias("seconds"),
        )
        .where(F.col("seconds") > 0)
    )


def aggregate_logger_usage(
    samples: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate power samples into usage per window. Gaps in coverage contribute no energy."""
    energy = F.sum(F.col("power_kw") * F.col("seconds")) / SECONDS_PER_HOUR
    is_alert = is_over_limit(rules, round_half_up(energy, rules.decimals))
    return (
        compute_hold_durations(samples, rules)
        .groupBy(*WINDOW_KEY)
        .agg(
            window_end(rules),
            energy.alias("total_energy_kwh"),
            rounded_sum("seconds").alias("covered_seconds"),
            F.max("power_kw").alias("peak_kw"),
            F.when(is_alert, rules.alert_type).alias("alert_type"),
        )
    )


def reconcile_meter_with_logger(readings: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare meter and logger energy per household over reading intervals the logger covers.

    Readings and samples are unioned into one timeline, and each row is tagged with the previous
    reading's timestamp. This identifies its interval without a range join. The timeline is
    restricted to the hours around logger runs and sorted within each hour.
    """
    meter_readings = readings.withColumnRenamed("event_time", "sampled_at")
    events = (
        _select_valid_rows(meter_readings, "energy_kwh")
        .unionByName(_select_valid_rows(samples, "power_kw"), allowMissingColumns=True)
        .withColumn("hour", period_index("sampled_at", HOUR))
        .withColumn("is_sample", F.isnotnull("power_kw"))
    )
    timeline = (
        events.join(
            materialize_join_side(_find_hours_around_samples(events)),
            ["household_id", "hour"],
        )
        .groupBy("household_id", "sampled_at", "is_sample", "read_before")
        .agg(*(F.max(measure).alias(measure) for measure in ("energy_kwh", "power_kw")))
    )
    read_at = _reading_timestamp()
    preceding_in_hour = (
        Window.partitionBy("household_id", period_index("sampled_at", HOUR))
        .orderBy("sampled_at", "is_sample")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = F.coalesce(F.max(read_at).over(preceding_in_hour), "read_before")
    intervals = (
        timeline.withColumn("opened_at", interval_start)
        .groupBy("household_id", "opened_at")
        .agg(
            seconds_between("opened_at", F.max(read_at)).alias("seconds"),
            F.max("energy_kwh").alias("energy_kwh"),
            F.count("power_kw").alias("samples"),
            F.avg("power_kw").alias("mean_kw"),
        )
    )
    is_covered = F.col("samples") * COVERAGE_PER_SAMPLE.total_seconds() >= F.col(
        "seconds"
    )
    household_totals = (
        intervals.where(is_covered)
        .groupBy("household_id")
        .agg(
            F.count("*").alias("interval_count"),
            rounded_sum("energy_kwh").alias("meter_kwh"),
            F.sum(F.col("mean_kw") * F.col("seconds") / SECONDS_PER_HOUR).alias(
                "logger_kwh"
            ),
        )
    )
    meter_kwh = F.col("meter_kwh")
    logger_kwh = F.col("logger_kwh")
    ratio = F.when(logger_kwh > MIN_LOGGER_KWH, meter_kwh / logger_kwh)
    return household_totals.withColumn("meter_ratio", ratio)


def find_voltage_excursions(
    samples: DataFrame,
    normal_range: tuple[float, float] = NORMAL_VOLTAGE_RANGE,
    max_step: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Find sample runs below (SAG) or above (SWELL) ``normal_range`` and their extreme voltage."""
    low, high = normal_range
    voltage = F.col("voltage")
    kind = (
        F.when(voltage < low, "SAG").when(voltage > high, "SWELL").otherwise("NORMAL")
    )
    runs = find_runs(
        _deduplicate_samples(samples, "voltage", F.min).withColumn("kind", kind),
        key="household_id",
        time="sampled_at",
        label="kind",
        time_slice=period_index("sampled_at", HOUR),
        measures={"lowest": (F.min, "voltage"), "highest": (F.max, "voltage")},
        max_step=max_step,
    )
    extreme_voltage = F.when(F.col("kind") == "SAG", F.col("lowest")).otherwise(
        F.col("highest")
    )
    return runs.where(F.col("kind") != "NORMAL").select(
        "household_id",
        "first_at",
        "last_at",
        "kind",
        F.col("row_count").alias("sample_count"),
        extreme_voltage.alias("extreme_voltage"),
    )


def _select_valid_rows(df: DataFrame, measure: str) -> DataFrame:
    """Select household, timestamp and ``measure``, dropping null keys and non-finite values."""
    non_null = df.dropna(subset=["household_id", "sampled_at"])
    return non_null.where(is_finite(measure)).select(
        "household_id", "sampled_at", measure
    )


def _deduplicate_samples(
    samples: DataFrame, measure: str, agg_func: Aggregate
) -> DataFrame:
    """Keep one finite ``measure`` per household and timestamp, since logger runs can overlap."""
    grouped = _select_valid_rows(samples, measure).groupBy("household_id", "sampled_at")
    return grouped.agg(agg_func(measure).alias(measure))


def _reading_timestamp() -> Column:
    return F.when(~F.col("is_sample"), F.col("sampled_at"))


def _find_hours_around_samples(events: DataFrame) -> DataFrame:
    """Find hours with samples and the nearest non-empty hours, where intervals may start or end.

    ``read_before`` is the timestamp of the household's latest reading in any earlier hour.
    """
    hours = events.groupBy("household_id", "hour").agg(
        F.max("is_sample").alias("is_logged"),
        F.max(_reading_timestamp()).alias("last_read_at"),
    )
    by_hour = Window.partitionBy("household_id").orderBy("hour")
    preceding = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    is_near = F.greatest(
        *(F.lag("is_logged", offset).over(by_hour) for offset in (-1, 0, 1))
    )
    return (
        hours.withColumns(
            {"is_near": is_near, "read_before": F.max("last_read_at").over(preceding)}
        )
        .where("is_near")
        .select("household_id", "hour", "read_before")
    )
