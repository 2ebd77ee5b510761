"""Data quality checks on archived readings: duplicates, outages, stuck meters and linked ids."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.times import (
    DAY,
    HOUR,
    period_index,
    seconds_between,
    shift_timestamp,
)
from kilowatch.operators.components import connected_components
from kilowatch.operators.joins import KeyLookup, materialize_join_side, with_group_size
from kilowatch.operators.sequences import find_runs, with_time_slice
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import READING_SCHEMA, column_names
from kilowatch.workspace import materialize


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find duplicates by household and event time: REPEAT if the values match, else CONFLICT."""
    # Partial aggregation reduces identical rows to one per task before the shuffle.
    value_counts = readings.groupBy("household_id", "event_time", "energy_kwh").count()
    key_stats = value_counts.groupBy("household_id", "event_time").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("distinct_values"),
        F.min("energy_kwh").alias("min_kwh"),
        F.max("energy_kwh").alias("max_kwh"),
    )
    kind = F.when(F.col("distinct_values") == 1, "REPEAT").otherwise("CONFLICT")
    return key_stats.where(F.col("copies") > 1).withColumn("kind", kind)


def find_outages(
    readings: DataFrame, threshold: timedelta = HOUR, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps longer than ``threshold`` between a household's consecutive readings.

    Such a gap cannot fit inside one period of that length, so only the first and last reading of
    each period need to be sorted.
    """
    periods = readings.groupBy(
        "household_id", period_index("event_time", threshold)
    ).agg(F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"))
    by_time = Window.partitionBy("household_id").orderBy("first_at")
    gaps = periods.select(
        "household_id",
        F.lag("last_at").over(by_time).alias("gap_start"),
        F.col("first_at").alias("gap_end"),
    )
    window_diff = period_index("gap_end", rules.window) - period_index(
        "gap_start", rules.window
    )
    return gaps.where(
        F.col("gap_end") > shift_timestamp("gap_start", threshold)
    ).withColumns(
        {
            "gap_seconds": seconds_between("gap_start", "gap_end"),
            "missing_windows": window_diff - 1,
        }
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive distinct readings with the same energy."""
    sliced = with_time_slice(
        readings.select(column_names(READING_SCHEMA)), "household_id", "event_time"
    )
    runs = find_runs(
        sliced.distinct(),
        key="household_id",
        time="event_time",
        label="energy_kwh",
        time_slice=F.col("time_slice"),
        min_rows=min_readings,
    )
    return runs.select(
        "household_id",
        F.col("first_at").alias("run_start"),
        F.col("last_at").alias("run_end"),
        "energy_kwh",
        F.col("row_count").alias("reading_count"),
    )


def find_linked_ids(readings: DataFrame, min_values: int = 12) -> DataFrame:
    """Group ids that belong to the same meter, based on a full day of identical readings.

    The day must have at least ``min_values`` distinct energy values, or all idle meters would
    match. Candidate days are found by their min and max hashes, which avoids shuffling readings,
    and then confirmed by fingerprint. Each id is linked only to the smallest id with the same
    fingerprint, so the edge count is linear rather than quadratic in the number of matching ids.
    """
    with_day = readings.select(*column_names(READING_SCHEMA), _day_number())
    join_keys = ["household_id", "day"]
    candidates = _find_matching_days(
        _compute_daily_hash_bounds(with_day, min_values)
    ).select(join_keys)
    candidate_readings = with_day.join(
        materialize_join_side(candidates), join_keys, "left_semi"
    ).drop("day")
    fingerprints = _compute_daily_fingerprints(candidate_readings.distinct())
    edges = _find_matching_days(fingerprints.where(F.col("energies") >= min_values))

    components = connected_components(edges.select("household_id", "least_id"))
    return with_group_size(components, ["root"]).select(
        F.col("node").alias("household_id"),
        F.col("root").alias("group_id"),
        "group_size",
    )


def _day_number() -> Column:
    return period_index("event_time", DAY).alias("day")


def _reading_hash(seed: str) -> Column:
    return F.xxhash64(F.lit(seed), "event_time", "energy_kwh")


def _compute_daily_hash_bounds(readings: DataFrame, min_values: int) -> DataFrame:
    """Compute the min and max reading hash per household and day. Duplicates affect neither."""
    daily_bounds = readings.groupBy("household_id", "day").agg(
        F.min(_reading_hash("outline")).alias("least_hash"),
        F.max(_reading_hash("outline")).alias("greatest_hash"),
        (F.min("energy_kwh") < F.max("energy_kwh")).alias("varies"),
    )
    return daily_bounds.where(F.col("varies") | (min_values <= 1))


def _compute_daily_fingerprints(distinct_readings: DataFrame) -> DataFrame:
    """Compute a distinct energy count and order-independent 128-bit hash per household and day."""
    hash_cols = ("hash_high", "hash_low")
    value_hashes = distinct_readings.groupBy(
        "household_id", _day_number(), "energy_kwh"
    ).agg(*(F.bit_xor(_reading_hash(name)).alias(name) for name in hash_cols))
    return value_hashes.groupBy("household_id", "day").agg(
        F.count("*").alias("energies"),
        *(F.bit_xor(name).alias(name) for name in hash_cols),
    )


def _find_matching_days(daily_hashes: DataFrame) -> DataFrame:
    """Return rows that match another household's, with the smallest matching id as ``least_id``."""
    daily_hashes = materialize(daily_hashes)
    join_keys = daily_hashes.drop("household_id").columns
    match_groups = daily_hashes.groupBy(*join_keys).agg(
        F.min("household_id").alias("least_id"), F.count("*").alias("ids")
    )
    return KeyLookup(match_groups.where(F.col("ids") > 1), join_keys, "ids").attach(
        daily_hashes
    )
