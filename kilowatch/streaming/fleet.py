"""Jobs that aggregate usage across all households per window.

Each job chains two aggregations. The second has only one key per window, but partial aggregation
reduces its input to one row per task and key, so no single task holds all households.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.numbers import rounded_sum
from kilowatch.operators.messages import decode_timestamped_appliance_records
from kilowatch.operators.usage import (
    WINDOW_COLUMNS,
    is_over_limit,
    usage_aggregates,
    flatten_window_bounds,
    with_windows,
)
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.sinks.formats import PARQUET
from kilowatch.sources.topics import Topic
from kilowatch.streaming.inputs import read_appliance_stream, read_valid_reading_stream
from kilowatch.streaming.launch import LaunchConfig, RunningJob

FLEET_LOAD_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, total_energy_kwh DOUBLE, reading_count BIGINT, "
    "households BIGINT, alert_households BIGINT, max_household_kwh DOUBLE"
)
ALERT_CONTEXT_SCHEMA = (
    "window_start TIMESTAMP, alert_households BIGINT, alert_energy_kwh DOUBLE, "
    "top_appliance STRING, top_consumption DOUBLE"
)


def compute_fleet_load(
    readings: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute total energy and the counts of reporting and over-limit households per window."""
    by_household = with_windows(readings, rules).groupBy(
        "household_id", *WINDOW_COLUMNS
    )
    usage = by_household.agg(*usage_aggregates(rules))
    fleet_load = usage.groupBy(*WINDOW_COLUMNS).agg(
        rounded_sum("total_energy_kwh", rules.decimals).alias("total_energy_kwh"),
        F.sum("reading_count").alias("reading_count"),
        F.count("*").alias("households"),
        F.count_if(is_over_limit(rules)).alias("alert_households"),
        F.max("total_energy_kwh").alias("max_household_kwh"),
    )
    return flatten_window_bounds(fleet_load)


def start_fleet_load_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
) -> RunningJob:
    """Start a job that appends the fleet load of each closed window."""
    fleet_load = compute_fleet_load(
        read_valid_reading_stream(spark, topic, launch), rules
    )
    return launch.to_folder(fleet_load, f"{output}/fleet_load", PARQUET)


def read_fleet_load(spark: SparkSession, output: str) -> DataFrame:
    """Read the fleet load of the windows closed so far."""
    return PARQUET.read(spark, f"{output}/fleet_load", FLEET_LOAD_SCHEMA)


def compute_alert_context(
    readings: DataFrame, appliance_records: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the alert count, alert energy and top-consuming appliance per window with alerts.

    The only join key would be the window, so the inputs are unioned and aggregated together to
    avoid join state. Each keeps its own watermark, and a window closes once both have passed it.
    """

    def to_common_schema(
        df: DataFrame, key_col: str, value_col: str, is_household: bool
    ) -> DataFrame:
        return with_windows(df, rules).select(
            F.lit(is_household).alias("is_household"),
            F.col(key_col).alias("sender"),
            *WINDOW_COLUMNS,
            F.col(value_col).alias("amount"),
        )

    totals = (
        to_common_schema(readings, "household_id", "energy_kwh", is_household=True)
        .union(
            to_common_schema(
                appliance_records, "appliance", "consumption", is_household=False
            )
        )
        .groupBy("is_household", "sender", *WINDOW_COLUMNS)
        .agg(rounded_sum("amount", rules.decimals).alias("total"))
    )
    total = F.col("total")
    alert_energy = F.when(F.col("is_household") & is_over_limit(rules, total), total)
    appliance_order = F.when(
        ~F.col("is_household"), F.struct((-total).alias("order"), "sender", total)
    )
    window_stats = totals.groupBy(*WINDOW_COLUMNS).agg(
        F.count(alert_energy).alias("alert_households"),
        rounded_sum(alert_energy, rules.decimals).alias("alert_energy_kwh"),
        F.min(appliance_order).alias("top"),
    )
    return flatten_window_bounds(
        window_stats.where(F.col("alert_households") > 0)
    ).select(
        "window_start",
        "alert_households",
        "alert_energy_kwh",
        F.col("top.sender").alias("top_appliance"),
        F.col("top.total").alias("top_consumption"),
    )


def start_alert_context_job(
    spark: SparkSession,
    meter_topic: Topic,
    appliance_topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
) -> RunningJob:
    """Start a job that appends each window's alert context once both watermarks have passed it.

    Spark checkpoints only the global watermark, so after a restart it does not advance until both
    topics have received a new record.
    """
    readings = read_valid_reading_stream(
        spark, meter_topic, launch.branch("meter_topic")
    )
    messages = read_appliance_stream(
        spark, appliance_topic, launch.branch("appliance_topic")
    )
    context = compute_alert_context(
        readings, decode_timestamped_appliance_records(messages), rules
    )
    return launch.to_folder(context, f"{output}/alert_context", PARQUET)


def read_alert_context(spark: SparkSession, output: str) -> DataFrame:
    """Read the alert context of the windows closed so far."""
    return PARQUET.read(spark, f"{output}/alert_context", ALERT_CONTEXT_SCHEMA)
