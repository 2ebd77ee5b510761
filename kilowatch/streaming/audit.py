"""The household job with an audit trail that assigns each message exactly one disposition.

Spark silently drops late rows, and a query cannot route rows around its own aggregation. A second
query would decode the topic again, with different batch boundaries and thus a different watermark.
This job therefore stores open-window state in a table. A single pass over each batch aggregates
accepted readings and separates out rejected ones, so the two results are always consistent.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath, FolderRetention
from kilowatch.functions.numbers import round_half_up, sum_or_zero
from kilowatch.functions.times import collect_timestamp_literal, shift_timestamp
from kilowatch.operators.messages import decode_meter_messages
from kilowatch.operators.usage import is_closed, watermark_agg, window_end, window_start
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import READING_WITH_ENVELOPE_SCHEMA, WINDOW_KEY, column_names
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sources.topics import Topic
from kilowatch.streaming.household import HouseholdOutput
from kilowatch.streaming.inputs import read_meter_stream
from kilowatch.streaming.launch import (
    CONSOLE_ROWS,
    LaunchConfig,
    RunningJob,
    coalesce_batch,
)
from kilowatch.workspace import cached

LATE_READING_SCHEMA = f"{READING_WITH_ENVELOPE_SCHEMA}, window_start TIMESTAMP"
OPEN_WINDOW_SCHEMA = (
    "household_id STRING, window_start TIMESTAMP, event_time TIMESTAMP, energy_kwh DOUBLE, "
    "reading_count BIGINT"
)
MESSAGE_COUNTS_SCHEMA = "messages BIGINT, invalid_messages BIGINT, late_readings BIGINT, future_readings BIGINT"
AUDIT_RECORD_SCHEMA = (
    "messages BIGINT, invalid_messages BIGINT, late_readings BIGINT, watermark TIMESTAMP, "
    "usage_rows BIGINT, written_readings BIGINT, pending_readings BIGINT, next_batch BIGINT"
)

# A retried batch reads the previous batch's state, so the last two versions must be retained.
_RETAINED_STATE_VERSIONS = 2
_COUNTED, _INVALID, _LATE, _FUTURE = range(4)


@dataclass(frozen=True)
class AuditOutput:
    """Audit sinks, stored alongside usage and alerts under one output directory."""

    path: str

    @property
    def late_readings(self) -> BatchFolder:
        """Valid readings that arrived after their window closed."""
        return BatchFolder(f"{self.path}/late_readings", LATE_READING_SCHEMA)

    @property
    def future_readings(self) -> BatchFolder:
        """Valid but future-dated readings quarantined by the clock skew check."""
        return BatchFolder(f"{self.path}/future_readings", READING_WITH_ENVELOPE_SCHEMA)

    @property
    def pending_windows(self) -> BatchFolder:
        """Open-window state after each batch. Its max ``event_time`` determines the watermark."""
        return BatchFolder(f"{self.path}/pending_windows", OPEN_WINDOW_SCHEMA)

    @property
    def tallies(self) -> BatchFolder:
        """One row of message counts per batch."""
        return BatchFolder(f"{self.path}/tallies", MESSAGE_COUNTS_SCHEMA)

    @property
    def accounts(self) -> BatchFolder:
        """One audit summary row per run of ``run_with_audit``."""
        return BatchFolder(f"{self.path}/accounts", AUDIT_RECORD_SCHEMA)


def is_future_dated(rules: UsageRules = DEFAULT_RULES) -> Column:
    """Check whether the event time exceeds the broker arrival time by more than the allowed delay."""
    return F.col("event_time") > shift_timestamp("arrived_at", rules.delay)


def start_audit_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
    console_rows: int = CONSOLE_ROWS,
    guard_clocks: bool = False,
) -> RunningJob:
    """Write usage and alerts like the household job, and also record late readings.

    A reading is late if an earlier batch closed its window. With ``guard_clocks``, future-dated
    readings are also quarantined, so they neither count toward usage nor advance the watermark.
    """
    audit_output = AuditOutput(output)
    household_output = HouseholdOutput(output)
    state_retention = FolderRetention(_RETAINED_STATE_VERSIONS)
    disposition = F.col("fate")

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        previous_state = audit_output.pending_windows.read_previous(spark, batch_id)
        classified = _with_disposition(
            messages,
            collect_timestamp_literal(previous_state, watermark_agg(rules)),
            rules,
        )
        with cached(_aggregate_messages(classified, previous_state)) as aggregates:
            metrics = aggregates.agg(*_batch_metric_columns(rules)).first()
            aggregates = coalesce_batch(aggregates, metrics.groups)
            if metrics.late_readings:
                audit_output.late_readings.publish(
                    _select_rejected_readings(aggregates, _LATE, LATE_READING_SCHEMA),
                    batch_id,
                )
            if metrics.future_readings:
                future_readings = _select_rejected_readings(
                    aggregates, _FUTURE, READING_WITH_ENVELOPE_SCHEMA
                )
                audit_output.future_readings.publish(future_readings, batch_id)

            windows = aggregates.where(disposition == _COUNTED).select(
                column_names(OPEN_WINDOW_SCHEMA)
            )
            is_window_closed = is_closed(
                F.timestamp_micros(F.lit(metrics.watermark).cast("long")), rules
            )
            if metrics.closes_any:
                usage = _to_usage_rows(windows.where(is_window_closed), rules)
                household_output.publish(usage, batch_id, rules, console_rows)
            if audit_output.pending_windows.publish(
                windows.where(~is_window_closed), batch_id
            ):
                state_retention.add(
                    HadoopPath(spark, audit_output.pending_windows.batch_path(batch_id))
                )
        counts = (
            F.lit(metrics[name]).cast("long").alias(name)
            for name in column_names(MESSAGE_COUNTS_SCHEMA)
        )
        audit_output.tallies.publish(
            spark.range(1, numPartitions=1).select(*counts), batch_id
        )

    decoded = decode_meter_messages(read_meter_stream(spark, topic, launch)).drop(
        "value"
    )
    fails_clock_check = F.lit(guard_clocks) & is_future_dated(rules)
    flagged = decoded.select(
        "*", window_start(rules), fails_clock_check.alias("is_distrusted")
    )
    return launch.to_lazy_batches(
        flagged, process_batch, [household_output.usage, audit_output.pending_windows]
    )


def run_with_audit(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
) -> None:
    """Run the audit job until all available messages are processed, then append an audit summary.

    Each summary covers all batches since the previous summary, including those of a crashed run.
    """
    bounded_launch = replace(launch, until_caught_up=True)
    start_audit_job(spark, topic, output, bounded_launch, rules, console_rows=0).wait()
    AuditOutput(output).accounts.append(_build_next_audit_summary(spark, output, rules))


def read_audit_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Read the audit summary of each ``run``, numbered from 1.

    Across all runs, messages = invalid + late + written + the last run's pending readings. This is
    an independent reconciliation because written and pending counts come from the stored output.
    """
    summaries = AuditOutput(output).accounts.read_numbered(spark)
    metric_columns = summaries.drop("batch", "next_batch").columns
    return summaries.select(
        (F.col("batch") + 1).cast("int").alias("run"), *metric_columns
    )


def _with_disposition(
    messages: DataFrame, watermark: Column, rules: UsageRules
) -> DataFrame:
    disposition = (
        F.when(~F.col("is_valid"), _INVALID)
        .when(F.col("is_distrusted"), _FUTURE)
        .when(is_closed(watermark, rules), _LATE)
        .otherwise(_COUNTED)
    )
    return messages.withColumn("fate", disposition)


def _aggregate_messages(classified: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Aggregate to one row per window, one per late or future reading, and one for invalid messages."""
    disposition = F.col("fate")
    batch_rows = classified.select(
        disposition,
        F.when(
            disposition.isin(_LATE, _FUTURE),
            F.struct(*column_names(LATE_READING_SCHEMA)),
        ).alias("aside"),
        *(
            F.when(disposition == _COUNTED, F.col(name)).alias(name)
            for name in (*WINDOW_KEY, "event_time", "energy_kwh")
        ),
        F.lit(1).alias("reading_count"),
        F.lit(1).alias("messages"),
    )
    return (
        batch_rows.unionByName(
            previous_state.withColumn("fate", F.lit(_COUNTED)), allowMissingColumns=True
        )
        .groupBy(disposition, "aside", *WINDOW_KEY)
        .agg(
            F.max("event_time").alias("event_time"),
            *(
                F.sum(name).alias(name)
                for name in ("energy_kwh", "reading_count", "messages")
            ),
        )
    )


def _batch_metric_columns(rules: UsageRules) -> list[Column]:
    disposition_by_metric = {
        "invalid_messages": _INVALID,
        "late_readings": _LATE,
        "future_readings": _FUTURE,
    }
    earliest_window_end = shift_timestamp(F.min("window_start"), rules.window)
    return [
        F.count("*").alias("groups"),
        F.unix_micros(watermark_agg(rules)).alias("watermark"),
        (earliest_window_end <= watermark_agg(rules)).alias("closes_any"),
        sum_or_zero("messages").alias("messages"),
        *(
            sum_or_zero(F.when(F.col("fate") == disposition, F.col("messages"))).alias(
                name
            )
            for name, disposition in disposition_by_metric.items()
        ),
    ]


def _select_rejected_readings(
    aggregates: DataFrame, disposition: int, schema: str
) -> DataFrame:
    return (
        aggregates.where(F.col("fate") == disposition)
        .select("aside.*")
        .select(column_names(schema))
    )


def _to_usage_rows(windows: DataFrame, rules: UsageRules) -> DataFrame:
    total = round_half_up(F.col("energy_kwh"), rules.decimals).alias("total_energy_kwh")
    return windows.select(*WINDOW_KEY, window_end(rules), total, "reading_count")


def _build_next_audit_summary(
    spark: SparkSession, output: str, rules: UsageRules
) -> DataFrame:
    audit_output = AuditOutput(output)
    usage = HouseholdOutput(output).usage
    (first_batch_id,) = audit_output.accounts.read_latest(spark).select(
        "next_batch"
    ).first() or (0,)
    open_windows = audit_output.pending_windows.read_latest(spark)
    pending = open_windows.withColumnRenamed("reading_count", "pending")
    combined = (
        audit_output.tallies.read_from(spark, first_batch_id)
        .unionByName(usage.read_from(spark, first_batch_id), allowMissingColumns=True)
        .unionByName(pending, allowMissingColumns=True)
    )
    return combined.agg(
        *(
            sum_or_zero(name).alias(name)
            for name in column_names(AUDIT_RECORD_SCHEMA)[:3]
        ),
        watermark_agg(rules).alias("watermark"),
        F.count("reading_count").alias("usage_rows"),
        sum_or_zero("reading_count").alias("written_readings"),
        sum_or_zero("pending").alias("pending_readings"),
        F.lit(audit_output.tallies.next_batch_id(spark))
        .cast("long")
        .alias("next_batch"),
    )
