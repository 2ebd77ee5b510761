"""Streaming jobs that upsert each batch into a table. Late readings are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.numbers import round_half_up
from kilowatch.functions.times import (
    HOUR,
    period_start,
    seconds_between,
    shift_timestamp,
)
from kilowatch.operators.usage import window_end, window_start
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import ARRIVAL_ORDER, WINDOW_KEY
from kilowatch.sinks.upsert_table import UpsertTable
from kilowatch.sources.topics import Topic
from kilowatch.streaming.inputs import read_valid_reading_stream
from kilowatch.streaming.launch import LaunchConfig, RunningJob
from kilowatch.workspace import cached

SILENCE_THRESHOLD = timedelta(minutes=60)

DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The quantile sketch has a relative rank error of at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 1_000


def current_usage_table(output: str) -> UpsertTable:
    """Return the running usage table. Sums are stored unrounded to avoid accumulating error."""
    schema = (
        "household_id STRING, window_start TIMESTAMP, energy_kwh DOUBLE, reading_count BIGINT, "
        "first_delivery INT, last_delivery INT"
    )
    return UpsertTable(
        f"{output}/current_usage", schema, WINDOW_KEY, dated_by="window_start"
    )


def start_current_usage_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
    delivery: Column | None = None,
) -> RunningJob:
    """Merge each batch into the usage table.

    Open windows are visible immediately, and late readings update past windows. The table is the
    only state, so the job does not hold every past window in a state store. ``delivery`` is the
    delivery number recorded for each message; it defaults to ``batch_id + 1``.
    """
    table = current_usage_table(output)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        delivery_number = F.lit(batch_id + 1) if delivery is None else delivery
        partial_usage = readings.select(
            *WINDOW_KEY,
            "energy_kwh",
            F.lit(1).alias("reading_count"),
            delivery_number.alias("first_delivery"),
            delivery_number.alias("last_delivery"),
            F.lit(True).alias("is_new"),
        )
        with cached(_merge_partial_usage(partial_usage)) as batch_usage:
            existing_usage = table.lookup(batch_usage).withColumn(
                "is_new", F.lit(False)
            )
            table.upsert(
                _merge_partial_usage(batch_usage.unionByName(existing_usage)),
                batch_id,
                is_new=F.col("is_new"),
            )

    readings = read_valid_reading_stream(spark, topic, launch).select(
        "household_id", window_start(rules), "energy_kwh", "arrived_at"
    )
    return launch.to_lazy_batches(readings, process_batch, [table.changes])


def read_current_usage(
    spark: SparkSession, output: str, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Read usage for all windows, with the first and last delivery that contributed to each."""
    return (
        current_usage_table(output)
        .read(spark)
        .select(
            *WINDOW_KEY,
            window_end(rules),
            round_half_up(F.col("energy_kwh"), rules.decimals).alias(
                "total_energy_kwh"
            ),
            "reading_count",
            "first_delivery",
            "last_delivery",
        )
    )


def status_table(output: str) -> UpsertTable:
    """Return the table of each household's latest reading and last arrival time."""
    schema = (
        "household_id STRING, last_event_time TIMESTAMP, last_energy_kwh DOUBLE, "
        "last_arrived_at TIMESTAMP, reading_count BIGINT"
    )
    return UpsertTable(f"{output}/household_status", schema, ("household_id",))


def start_status_job(
    spark: SparkSession, topic: Topic, output: str, launch: LaunchConfig
) -> RunningJob:
    """Upsert the status of the households that reported in each batch."""
    household_stats = (
        read_valid_reading_stream(spark, topic, launch)
        .groupBy("household_id")
        .agg(
            F.max(F.struct("event_time", *ARRIVAL_ORDER, "energy_kwh")).alias("newest"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.count("*").alias("reading_count"),
        )
    )
    status = household_stats.select(
        "household_id",
        F.col("newest.event_time").alias("last_event_time"),
        F.col("newest.energy_kwh").alias("last_energy_kwh"),
        "last_arrived_at",
        "reading_count",
    )
    table = status_table(output)
    return launch.to_batches(status, table.upsert, [table.changes], mode="update")


def read_status(
    spark: SparkSession, output: str, silence_threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Read the status table and flag inactive meters with ``is_silent``.

    A meter is silent if it lags the latest arrival by more than ``silence_threshold``. The flag is
    computed at read time because an inactive meter sends nothing that could trigger an update.
    """
    status = status_table(output).read(spark)
    latest_arrival = status.agg(F.max("last_arrived_at")).scalar()
    return status.withColumn(
        "is_silent",
        shift_timestamp("last_arrived_at", silence_threshold) < latest_arrival,
    )


def arrival_delay_table(output: str) -> UpsertTable:
    """Return the table of arrival delay statistics, keyed by arrival hour."""
    quantile_fields = ", ".join(f"{name} DOUBLE" for name in DELAY_QUANTILES)
    schema = f"hour_start TIMESTAMP, reading_count BIGINT, over_allowance BIGINT, {quantile_fields}"
    return UpsertTable(f"{output}/arrival_delays", schema, ("hour_start",))


def start_arrival_delay_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
) -> RunningJob:
    """Track approximate delay quantiles and an exact count of readings over the allowed delay.

    The state is one mergeable sketch per hour, regardless of the number of readings.
    """
    delay_seconds = seconds_between("event_time", "arrived_at")
    hourly_stats = (
        read_valid_reading_stream(spark, topic, launch)
        .groupBy(period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(delay_seconds > rules.delay.total_seconds()).alias(
                "over_allowance"
            ),
            F.percentile_approx(
                delay_seconds, list(DELAY_QUANTILES.values()), DELAY_ACCURACY
            ).alias("lags"),
        )
    )
    quantiles = {
        name: F.col("lags")[index] for index, name in enumerate(DELAY_QUANTILES)
    }
    table = arrival_delay_table(output)
    delays = hourly_stats.withColumns(quantiles).drop("lags")
    return launch.to_batches(delays, table.upsert, [table.changes], mode="update")


def _merge_partial_usage(partial_usage: DataFrame) -> DataFrame:
    return partial_usage.groupBy(*WINDOW_KEY).agg(
        F.sum("energy_kwh").alias("energy_kwh"),
        F.sum("reading_count").alias("reading_count"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
        F.every("is_new").alias("is_new"),
    )
