"""High-usage alert analysis: episodes, root causes and threshold sensitivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import (
    round_half_up,
    rounded_sum,
    safe_ratio,
    sum_or_zero,
)
from kilowatch.functions.times import DAY, period_index
from kilowatch.operators.joins import KeyLookup
from kilowatch.operators.sequences import with_rank
from kilowatch.operators.usage import (
    is_over_limit,
    over_limit,
    aggregate_usage,
    window_start,
)
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import WINDOW_KEY
from kilowatch.workspace import materialize

CANDIDATE_LIMITS_KWH = tuple(step / 2 for step in range(1, 11))


def find_alert_episodes(
    usage: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Group each household's consecutive alerts into episodes with length, energy and peak."""
    by_time = Window.partitionBy("household_id").orderBy("window_start")
    episode_id = period_index("window_start", rules.window) - F.row_number().over(
        by_time
    )
    return (
        over_limit(usage, rules)
        .withColumn("episode", episode_id)
        .groupBy("household_id", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("window_count"),
            rounded_sum("total_energy_kwh", rules.decimals).alias("total_energy_kwh"),
            F.max("total_energy_kwh").alias("peak_kwh"),
        )
        .drop("episode")
    )


def classify_alert_causes(
    readings: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each alert's ``cause`` as REPEATS (duplicate rows), SINGLE_READING or ACCUMULATED.

    Alerts are computed first so that only their readings need to be deduplicated.
    """
    alerts = over_limit(aggregate_usage(readings, rules), rules).drop("window_end")
    alert_readings = KeyLookup(alerts, WINDOW_KEY, "reading_count").attach(
        readings.select("household_id", window_start(rules), "event_time", "energy_kwh")
    )
    energy = F.col("energy_kwh")
    alert_stats = (
        alert_readings.distinct()
        .groupBy(alerts.columns)
        .agg(
            rounded_sum(energy, rules.decimals).alias("distinct_total_kwh"),
            F.max(energy).alias("largest_kwh"),
            F.min_by("event_time", F.struct(-energy, "event_time")).alias("largest_at"),
        )
    )
    cause = (
        F.when(~is_over_limit(rules, "distinct_total_kwh"), "REPEATS")
        .when(is_over_limit(rules, "largest_kwh"), "SINGLE_READING")
        .otherwise("ACCUMULATED")
    )
    return alert_stats.withColumn("cause", cause)


def sweep_limits(
    usage: DataFrame, limits: Sequence[float] = CANDIDATE_LIMITS_KWH
) -> DataFrame:
    """Count the alerts that each candidate limit would have raised, in a single pass."""
    total = F.col("total_energy_kwh")
    excess_cols = [F.when(total > limit, total - limit) for limit in limits]
    household_stats = usage.groupBy("household_id").agg(
        F.count("*").alias("windows"),
        *(F.count(excess).alias(f"alerts_{i}") for i, excess in enumerate(excess_cols)),
        *(F.sum(excess).alias(f"excess_{i}") for i, excess in enumerate(excess_cols)),
    )
    candidates = [
        F.struct(
            F.lit(float(limit)).alias("limit_kwh"),
            sum_or_zero(f"alerts_{i}").alias("alert_count"),
            F.count(f"excess_{i}").alias("households"),
            round_half_up(sum_or_zero(f"excess_{i}")).alias("excess_kwh"),
            safe_ratio(F.sum(f"alerts_{i}"), F.sum("windows")).alias("alert_share"),
        )
        for i, limit in enumerate(limits)
    ]
    return household_stats.agg(F.array(*candidates).alias("candidates")).select(
        F.inline("candidates")
    )


def rank_households_by_alerts(
    usage: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Rank alerting households by alert count and report their longest streak of alert days."""
    alert_start = F.when(is_over_limit(rules), F.col("window_start"))
    daily_stats = usage.groupBy(
        "household_id", period_index(alert_start, DAY).alias("alert_day")
    ).agg(
        F.count("*").alias("windows"),
        F.count(alert_start).alias("alerts"),
        F.max(alert_start).alias("last_alert_start"),
    )
    # Windows without an alert are grouped under a null alert_day, which counts toward no streak.
    by_day = Window.partitionBy("household_id").orderBy("alert_day")
    streaks = (
        daily_stats.withColumn(
            "streak", F.col("alert_day") - F.row_number().over(by_day)
        )
        .groupBy("household_id", "streak")
        .agg(
            F.count("alert_day").alias("days"),
            F.sum("windows").alias("windows"),
            F.sum("alerts").alias("alerts"),
            F.max("last_alert_start").alias("last_alert_start"),
        )
    )
    household_stats = streaks.groupBy("household_id").agg(
        F.sum("alerts").alias("alert_count"),
        (F.sum("alerts") / F.sum("windows")).alias("alert_share"),
        F.sum("days").alias("alert_days"),
        F.max("days").alias("longest_streak_days"),
        F.max("last_alert_start").alias("last_alert_start"),
    )
    alerting_households = materialize(household_stats.where(F.col("alert_count") > 0))
    return with_rank(alerting_households, "alert_rank", "alert_count")
