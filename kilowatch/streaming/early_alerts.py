"""Raise an alert on the first reading that takes a window over the limit, before the window closes.

Finding that reading requires sorting by arrival order. A stateful function would process a whole
window in one task, so running totals are stored in a table and large windows are sorted in slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath, FolderRetention
from kilowatch.functions.numbers import round_half_up, sum_or_zero
from kilowatch.functions.times import SECOND, collect_timestamp_literal, period_index
from kilowatch.operators.joins import KeyLookup
from kilowatch.operators.sequences import SlicedOrder
from kilowatch.operators.usage import (
    is_closed,
    is_over_limit,
    watermark_agg,
    window_start,
)
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import ARRIVAL_ORDER, WINDOW_KEY
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sources.topics import Topic
from kilowatch.streaming.inputs import read_valid_reading_stream
from kilowatch.streaming.launch import LaunchConfig, RunningJob
from kilowatch.workspace import cached

_KEY_SCHEMA = "household_id STRING, window_start TIMESTAMP"
EARLY_ALERT_SCHEMA = f"{_KEY_SCHEMA}, raised_at TIMESTAMP, energy_so_far_kwh DOUBLE, readings_so_far BIGINT"
OPEN_WINDOW_SCHEMA = (
    f"{_KEY_SCHEMA}, event_time TIMESTAMP, earlier_kwh DOUBLE, earlier_readings BIGINT, "
    "has_alerted BOOLEAN"
)

MAX_SORTED_READINGS = 1_000_000

# A retried batch reads the previous batch's totals, so the last two versions must be retained.
_RETAINED_TOTALS_VERSIONS = 2
# Floating-point sums depend on addition order; this avoids missing a window right at the limit.
_SUM_TOLERANCE_KWH = 1e-6


@dataclass(frozen=True)
class EarlyAlertOutput:
    """Sinks of the early alert job under one output directory."""

    path: str

    @property
    def alerts(self) -> BatchFolder:
        return BatchFolder(f"{self.path}/early_alerts", EARLY_ALERT_SCHEMA)

    @property
    def open_windows(self) -> BatchFolder:
        """Running totals of the open windows after each batch.

        Each row stores its window's latest ``event_time``. The overall maximum always falls in an
        open window, so these rows also determine the watermark.
        """
        return BatchFolder(f"{self.path}/open_windows", OPEN_WINDOW_SCHEMA)


def start_early_alert_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
    max_sorted: int = MAX_SORTED_READINGS,
) -> RunningJob:
    """Write one alert per window in the batch that crosses the limit. Alerts are never retracted.

    If a batch has more than ``max_sorted`` readings for one window, it is sorted in one-second slices.
    """
    alert_output = EarlyAlertOutput(output)
    state_retention = FolderRetention(_RETAINED_TOTALS_VERSIONS)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        previous_state = alert_output.open_windows.read_previous(spark, batch_id)
        with (
            cached(
                _filter_open_windows(readings, previous_state, rules)
            ) as on_time_readings,
            cached(_window_progress(on_time_readings, previous_state)) as progress,
        ):
            crossings = _find_first_threshold_crossings(
                on_time_readings, progress, rules, max_sorted
            )
            alert_output.alerts.publish(crossings, batch_id)
            new_alerts = alert_output.alerts.read(spark, [batch_id])
            totals = _update_window_totals(
                _filter_open_windows(progress, progress, rules), new_alerts
            )
            if alert_output.open_windows.publish(totals, batch_id):
                state_retention.add(
                    HadoopPath(spark, alert_output.open_windows.batch_path(batch_id))
                )

    readings = (
        read_valid_reading_stream(spark, topic, launch)
        .select("*", window_start(rules))
        .drop("value")
    )
    return launch.to_lazy_batches(
        readings, process_batch, [alert_output.alerts, alert_output.open_windows]
    )


def read_early_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all early alerts raised so far."""
    return EarlyAlertOutput(output).alerts.read(spark)


def _filter_open_windows(
    df: DataFrame, watermark_source: DataFrame, rules: UsageRules
) -> DataFrame:
    """Keep rows whose window is still open at the watermark derived from ``watermark_source``."""
    return df.where(
        ~is_closed(
            collect_timestamp_literal(watermark_source, watermark_agg(rules)), rules
        )
    )


def _window_progress(readings: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Aggregate per window, with separate totals for earlier batches and the current batch."""
    combined = readings.select(*WINDOW_KEY, "event_time", "energy_kwh").unionByName(
        previous_state, allowMissingColumns=True
    )
    return combined.groupBy(*WINDOW_KEY).agg(
        F.max("event_time").alias("event_time"),
        sum_or_zero("earlier_kwh").alias("earlier_kwh"),
        sum_or_zero("earlier_readings").alias("earlier_readings"),
        F.coalesce(F.max("has_alerted"), F.lit(False)).alias("has_alerted"),
        sum_or_zero("energy_kwh").alias("new_kwh"),
        F.sum(F.greatest("energy_kwh", F.lit(0.0))).alias("new_positive_kwh"),
        F.count("energy_kwh").alias("new_readings"),
    )


def _find_first_threshold_crossings(
    readings: DataFrame, progress: DataFrame, rules: UsageRules, max_sorted: int
) -> DataFrame:
    """Return new alerts. Readings are sorted only for windows that could cross the limit."""
    upper_bound_kwh = (
        F.col("earlier_kwh") + F.col("new_positive_kwh") + _SUM_TOLERANCE_KWH
    )
    could_alert = is_over_limit(rules, round_half_up(upper_bound_kwh, rules.decimals))
    candidates = progress.where(could_alert & ~F.col("has_alerted")).select(
        *WINDOW_KEY, "earlier_kwh", "earlier_readings", "new_readings"
    )
    candidate_count, max_new_readings = candidates.agg(
        F.count("*"), F.max("new_readings")
    ).first()
    slices = (
        [period_index("arrived_at", SECOND)]
        if (max_new_readings or 0) > max_sorted
        else []
    )
    with_prefix_sums = SlicedOrder(WINDOW_KEY, ARRIVAL_ORDER, slices).sum_before(
        KeyLookup(candidates, WINDOW_KEY, "new_readings", size=candidate_count).attach(
            readings
        ),
        kwh_before=F.col("energy_kwh"),
        readings_before=F.lit(1),
    )
    cumulative_kwh = F.col("earlier_kwh") + F.col("kwh_before") + F.col("energy_kwh")
    running_totals = with_prefix_sums.withColumns(
        {
            "energy_so_far_kwh": round_half_up(cumulative_kwh, rules.decimals),
            "readings_so_far": F.col("earlier_readings") + F.col("readings_before") + 1,
        }
    )
    return (
        running_totals.where(is_over_limit(rules, "energy_so_far_kwh"))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.min("arrived_at").alias("raised_at"),
            F.min_by("energy_so_far_kwh", "readings_so_far").alias("energy_so_far_kwh"),
            F.min("readings_so_far").alias("readings_so_far"),
        )
    )


def _update_window_totals(progress: DataFrame, new_alerts: DataFrame) -> DataFrame:
    return progress.join(new_alerts, list(WINDOW_KEY), "left").select(
        *WINDOW_KEY,
        "event_time",
        (F.col("earlier_kwh") + F.col("new_kwh")).alias("earlier_kwh"),
        (F.col("earlier_readings") + F.col("new_readings")).alias("earlier_readings"),
        (F.col("has_alerted") | F.isnotnull("raised_at")).alias("has_alerted"),
    )
