"""Usage jobs that handle producer faults: duplicates from retries, and future timestamps.

Both write to the same usage folder as the household job, which ``read_usage`` loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators.usage import (
    WINDOW_COLUMNS,
    usage_aggregates,
    flatten_window_bounds,
    with_windows,
)
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.sinks.formats import CSV
from kilowatch.sources.topics import Topic
from kilowatch.streaming.audit import AuditOutput, start_audit_job
from kilowatch.streaming.household import HouseholdOutput
from kilowatch.streaming.inputs import read_valid_reading_stream
from kilowatch.streaming.launch import CONSOLE_ROWS, LaunchConfig, RunningJob


def compute_deduplicated_usage(
    readings: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate usage after deduplicating readings by household, event time and energy.

    Deduplication uses an aggregation rather than ``dropDuplicates``. This combines duplicates
    before the shuffle and still accepts a late reading while its window is open.
    """
    keys = ["household_id", *WINDOW_COLUMNS]
    deduplicated = (
        with_windows(readings, rules).groupBy(*keys, "event_time", "energy_kwh").count()
    )
    return flatten_window_bounds(
        deduplicated.groupBy(*keys).agg(*usage_aggregates(rules))
    )


def start_distinct_usage_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
) -> RunningJob:
    """Start a job that appends deduplicated usage. Readings stay in state until window close."""
    usage = compute_deduplicated_usage(
        read_valid_reading_stream(spark, topic, launch), rules
    )
    return launch.to_folder(usage, HouseholdOutput(output).usage.path, CSV)


def start_clock_guarded_usage_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
    console_rows: int = CONSOLE_ROWS,
) -> RunningJob:
    """Start a usage and alert job that quarantines future-dated readings before watermarking."""
    return start_audit_job(
        spark, topic, output, launch, rules, console_rows, guard_clocks=True
    )


def read_future_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read the future-dated readings quarantined by the clock guard."""
    return AuditOutput(output).future_readings.read(spark)
