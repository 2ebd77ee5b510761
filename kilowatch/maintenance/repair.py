"""Correct stored usage and alerts using late readings that the stream dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.maintenance.compaction import get_alert_table, get_usage_table
from kilowatch.operators.messages import decode_valid_readings
from kilowatch.operators.usage import (
    aggregate_windows,
    is_closed,
    is_over_limit,
    build_usage_alerts,
    usage_aggregates,
    watermark_agg,
    window_end,
)
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import WINDOW_KEY
from kilowatch.workspace import cached, materialize


def repair_usage(
    messages: DataFrame, tables: str, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Recompute the closed windows from ``messages``, then upsert and return the corrections.

    Corrections are found by comparing against the usage table, so it is written last. A retry after
    an earlier failure finds the same corrections, and a rerun after success finds none.
    """
    aggregates = [*usage_aggregates(rules), F.max("event_time").alias("event_time")]
    windows = aggregate_windows(
        decode_valid_readings(messages), "household_id", aggregates, rules
    )
    with cached(windows):
        closed = windows.where(
            is_closed(windows.agg(watermark_agg(rules)).scalar(), rules)
        )
        stored = get_usage_table(tables).lookup(windows)
        corrections = materialize(find_usage_corrections(closed, stored, rules))

    corrected = corrections.select(
        *WINDOW_KEY,
        window_end(rules),
        F.col("new_total_kwh").alias("total_energy_kwh"),
        F.col("new_count").alias("reading_count"),
    )
    within_limit = corrected.where(~is_over_limit(rules))
    get_alert_table(tables).upsert(
        build_usage_alerts(corrected, rules), remove=within_limit
    )
    get_usage_table(tables).upsert(corrected)
    return corrections


def find_usage_corrections(
    recomputed: DataFrame, stored: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Return windows whose reading count exceeds the stored count, with the change in alert status.

    A lower count only means that messages expired from the topic, so the stored total is kept.
    """

    def prefix_measures(usage: DataFrame, prefix: str) -> DataFrame:
        return usage.select(
            *WINDOW_KEY,
            F.col("total_energy_kwh").alias(f"{prefix}_total_kwh"),
            F.col("reading_count").alias(f"{prefix}_count"),
        )

    had_alert = F.coalesce(is_over_limit(rules, "old_total_kwh"), F.lit(False))
    has_alert = is_over_limit(rules, "new_total_kwh")
    alert_change = (
        F.when(had_alert == has_alert, "NONE")
        .when(has_alert, "RAISED")
        .otherwise("WITHDRAWN")
    )
    return (
        prefix_measures(stored, "old")
        .join(prefix_measures(recomputed, "new"), list(WINDOW_KEY), "right")
        .where(F.col("new_count") > F.coalesce("old_count", F.lit(0)))
        .withColumn("alert_change", alert_change)
    )
