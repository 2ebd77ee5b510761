"""Streaming jobs for all-time and windowed appliance consumption averages."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kilowatch import schemas
from kilowatch.filesystem import HadoopPath, FolderRetention
from kilowatch.operators.appliances import (
    compute_appliance_averages,
    aggregate_appliance_windows,
)
from kilowatch.operators.messages import (
    decode_appliance_messages,
    decode_timestamped_appliance_records,
)
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sinks.formats import HEADERLESS_CSV, PARQUET
from kilowatch.sources.topics import Topic
from kilowatch.streaming.inputs import read_appliance_stream
from kilowatch.streaming.launch import LaunchConfig, RunningJob

SNAPSHOT_INTERVAL = timedelta(seconds=30)
RETAINED_SNAPSHOTS = 20

APPLIANCE_WINDOW_SCHEMA = (
    "appliance STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "avg_consumption DOUBLE, max_consumption DOUBLE, record_count BIGINT"
)


def snapshot_folder(output: str) -> BatchFolder:
    """Return the sink for running-average snapshots. The highest batch ID is the current one."""
    return BatchFolder(
        f"{output}/appliance_averages", schemas.APPLIANCE_AVERAGE_SCHEMA, HEADERLESS_CSV
    )


def start_appliance_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    keep: int = RETAINED_SNAPSHOTS,
) -> RunningJob:
    """Publish a CSV snapshot of every appliance's running average after each batch.

    The trigger interval is 30 seconds unless ``launch`` sets one. The last ``keep`` snapshots
    published by this run are retained so that slow readers have time to finish.
    """
    if launch.interval is None:
        launch = replace(launch, interval=SNAPSHOT_INTERVAL)
    snapshots = snapshot_folder(output)
    retention = FolderRetention(keep)

    def process_batch(averages: DataFrame, batch_id: int) -> None:
        if snapshots.publish(averages, batch_id):
            retention.add(HadoopPath(spark, snapshots.batch_path(batch_id)))

    records = decode_appliance_messages(read_appliance_stream(spark, topic, launch))
    return launch.to_batches(
        compute_appliance_averages(records), process_batch, [snapshots], mode="complete"
    )


def read_appliance_averages(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot of appliance averages."""
    return snapshot_folder(output).read_latest(spark)


def start_appliance_window_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
) -> RunningJob:
    """Append each appliance's average per closed window. Only open windows are kept in state."""
    records = decode_timestamped_appliance_records(
        read_appliance_stream(spark, topic, launch)
    )
    return launch.to_folder(
        aggregate_appliance_windows(records, rules), _windows_path(output), PARQUET
    )


def read_appliance_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the aggregates for closed appliance windows."""
    return PARQUET.read(spark, _windows_path(output), APPLIANCE_WINDOW_SCHEMA)


def _windows_path(output: str) -> str:
    return f"{output}/appliance_windows"
