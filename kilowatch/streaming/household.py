"""The household job, which turns meter messages into windowed usage and high-usage alerts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.filesystem import HadoopPath
from kilowatch.functions.numbers import round_half_up
from kilowatch.operators.usage import (
    build_usage_alerts,
    aggregate_usage,
    flatten_window_bounds,
)
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sinks.flat_folder import FlatFolder
from kilowatch.sinks.formats import CSV, FileFormat
from kilowatch.sources.topics import Topic
from kilowatch.streaming.inputs import read_valid_reading_stream
from kilowatch.streaming.launch import CONSOLE_ROWS, LaunchConfig, RunningJob


@dataclass(frozen=True)
class HouseholdOutput:
    """The usage and alert folders under one output folder.

    By default these are ``usage`` and ``alerts``, with one atomically committed subfolder per
    batch. The ``flat`` layout is for external consumers: files are staged in the sibling
    ``checkpoint`` folder, then published directly under ``energy_aggregations`` and ``alerts``.
    """

    path: str
    file_format: FileFormat = CSV
    flat: bool = False

    @classmethod
    def found(
        cls, spark: SparkSession, path: str, file_format: FileFormat = CSV
    ) -> Self:
        """Return the output at ``path``, detecting its layout from the existing folders."""
        flat_output = cls(path, file_format, flat=True)
        return (
            flat_output
            if HadoopPath(spark, flat_output.usage.path).exists()
            else cls(path, file_format)
        )

    @property
    def usage(self) -> BatchFolder:
        return self._folder(
            "energy_aggregations" if self.flat else "usage", schemas.USAGE_SCHEMA
        )

    @property
    def alerts(self) -> BatchFolder:
        return self._folder("alerts", schemas.ALERT_SCHEMA)

    def publish(
        self, usage: DataFrame, batch_id: int, rules: UsageRules, console_rows: int
    ) -> None:
        """Write a cached batch of closed windows and their alerts, and print the first alerts."""
        self.usage.publish(usage, batch_id)
        _publish_alerts(
            build_usage_alerts(usage, rules), self.alerts, batch_id, console_rows
        )

    def _folder(self, name: str, schema: str) -> BatchFolder:
        path = f"{self.path}/{name}"
        staging_path = f"{self.path}/checkpoint/staged/{name}"
        if self.flat:
            return FlatFolder(path, schema, self.file_format, staging=staging_path)
        return BatchFolder(path, schema, self.file_format)


def start_household_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
    file_format: FileFormat = CSV,
    console_rows: int = CONSOLE_ROWS,
    flat: bool = False,
) -> RunningJob:
    """Start a single query that writes to the usage folder, the alert folder and the console.

    Messages are decoded and aggregated once for all three sinks, so the outputs stay consistent
    and a failure in any sink fails the job. See ``HouseholdOutput`` for the ``flat`` layout.
    """
    folders = HouseholdOutput(output, file_format, flat)
    for folder in (folders.usage, folders.alerts):
        HadoopPath(spark, folder.path).make_folder()
    write_batch = partial(folders.publish, rules=rules, console_rows=console_rows)
    usage = aggregate_usage(read_valid_reading_stream(spark, topic, launch), rules)
    return launch.to_batches(usage, write_batch, [folders.usage, folders.alerts])


def start_alert_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
    file_format: FileFormat = CSV,
    console_rows: int = CONSOLE_ROWS,
) -> RunningJob:
    """Start a job that writes only to the alert folder and the console.

    Use rules with a sliding window to detect bursts that span a window boundary.
    """
    folder = HouseholdOutput(output, file_format).alerts

    def write_batch(alerts: DataFrame, batch_id: int) -> None:
        _publish_alerts(alerts, folder, batch_id, console_rows)

    usage = aggregate_usage(read_valid_reading_stream(spark, topic, launch), rules)
    return launch.to_batches(build_usage_alerts(usage, rules), write_batch, [folder])


def start_usage_job(
    spark: SparkSession,
    topic: Topic,
    output: str,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
    file_format: FileFormat = CSV,
) -> RunningJob:
    """Start a job that writes only usage: each household's energy per closed window."""
    usage = aggregate_usage(read_valid_reading_stream(spark, topic, launch), rules)
    return launch.to_folder(usage, HouseholdOutput(output).usage.path, file_format)


def start_alert_watch(
    spark: SparkSession,
    topic: Topic,
    launch: LaunchConfig,
    rules: UsageRules = DEFAULT_RULES,
) -> RunningJob:
    """Start a console-only alert job, for inspecting a topic or testing a limit."""
    usage = aggregate_usage(read_valid_reading_stream(spark, topic, launch), rules)
    return launch.to_console(build_usage_alerts(usage, rules))


def read_usage(
    spark: SparkSession, output: str, file_format: FileFormat = CSV
) -> DataFrame:
    """Read the closed windows in the usage folder, regardless of which usage job wrote them."""
    return _read_all_batches(
        spark, HouseholdOutput.found(spark, output, file_format).usage
    )


def read_alerts(
    spark: SparkSession, output: str, file_format: FileFormat = CSV
) -> DataFrame:
    """Read the alerts in the alert folder, regardless of which job wrote them."""
    return _read_all_batches(spark, HouseholdOutput(output, file_format).alerts)


def read_open_windows(
    spark: SparkSession, checkpoint: str, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Read the partial usage of open windows from the state store in a job's checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    # The state value holds the aggregation buffers, in the same order as the usage aggregates.
    energy, count = (F.col("value")[name] for name in state.select("value.*").columns)
    total = round_half_up(energy, rules.decimals).alias("total_energy_kwh")
    return flatten_window_bounds(
        state.select("key.*", total, count.alias("reading_count"))
    )


def _read_all_batches(spark: SparkSession, folder: BatchFolder) -> DataFrame:
    paths = [folder.path] if HadoopPath(spark, folder.path).exists() else []
    return folder.file_format.read(spark, paths, folder.schema).drop("batch")


def _publish_alerts(
    alerts: DataFrame, folder: BatchFolder, batch_id: int, console_rows: int
) -> None:
    if folder.publish(alerts, batch_id) and console_rows:
        alerts.show(console_rows, truncate=False)
