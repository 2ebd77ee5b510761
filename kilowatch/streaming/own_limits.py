"""Alerts based on per-household limits, using the limit in effect at the start of each window."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.functions.times import shift_timestamp
from kilowatch.operators.usage import to_alerts, aggregate_usage, window_start
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sources.topics import Topic
from kilowatch.streaming.inputs import read_valid_reading_stream
from kilowatch.streaming.launch import LaunchConfig, RunningJob

HOUSEHOLD_LIMIT_ALERT_SCHEMA = (
    f"{schemas.ALERT_SCHEMA}, limit_kwh DOUBLE, district STRING"
)


def with_household_limit(
    usage: DataFrame, changes: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``limit_kwh`` in effect at each window's start, defaulting to ``rules.limit_kwh``.

    This is an as-of join. Limit changes are first reduced to the latest one at or before each
    window start. The union of changes and usage then has at most two rows per household and
    window, however often the limit changes, and the limit is forward-filled over those rows.
    """
    limit = F.coalesce(F.nanvl("limit_kwh", F.lit(None)), F.lit(rules.limit_kwh))
    shifted_valid_from = shift_timestamp(
        "valid_from", rules.window - timedelta(microseconds=1)
    )
    latest_changes = (
        changes.dropna(subset=["household_id", "valid_from"])
        .groupBy("household_id", window_start(rules, shifted_valid_from))
        .agg(F.max_by(limit, F.struct("valid_from", "change_id")).alias("new_limit"))
    )
    window_spec = Window.partitionBy("household_id").orderBy(
        "window_start", F.isnull("new_limit")
    )
    effective_limit = F.last("new_limit", ignorenulls=True).over(window_spec)
    return (
        usage.unionByName(latest_changes, allowMissingColumns=True)
        .withColumn("limit_kwh", F.coalesce(effective_limit, F.lit(rules.limit_kwh)))
        .where(F.isnull("new_limit"))
        .drop("new_limit")
    )


def compute_household_limit_alerts(
    usage: DataFrame,
    changes: DataFrame,
    roster: DataFrame,
    rules: UsageRules = DEFAULT_RULES,
) -> DataFrame:
    """Return alerts for windows over the household's limit, with its district if in the roster."""
    candidates = with_household_limit(to_alerts(usage, rules), changes, rules)
    alerts = candidates.where(F.col("total_energy_kwh") > F.col("limit_kwh"))
    return alerts.join(
        roster.select("household_id", "district"), "household_id", "left"
    )


def household_limit_alert_folder(output: str) -> BatchFolder:
    """Return the alert folder that ``start_own_limit_job`` writes to."""
    return BatchFolder(f"{output}/own_limit_alerts", HOUSEHOLD_LIMIT_ALERT_SCHEMA)


def start_own_limit_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    load_changes: Callable[[], DataFrame],
    load_roster: Callable[[], DataFrame],
    rules: UsageRules = DEFAULT_RULES,
) -> RunningJob:
    """Start a job that checks closed windows against per-household limits.

    Limits and the roster are reloaded for every batch, so updates apply immediately.
    """
    folder = household_limit_alert_folder(output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder.publish(
            compute_household_limit_alerts(
                batch_df, load_changes(), load_roster(), rules
            ),
            batch_id,
        )

    usage = aggregate_usage(read_valid_reading_stream(spark, topic, launch), rules)
    return launch.to_batches(usage, write_batch, [folder])
