"""Rebuild usage and alerts from all messages retained in the topic."""

from __future__ import annotations

from dataclasses import replace
from posixpath import basename

from pyspark.sql import DataFrame

from kilowatch.filesystem import HadoopPath
from kilowatch.maintenance.compaction import get_alert_table, get_usage_table
from kilowatch.operators.messages import decode_valid_readings
from kilowatch.operators.usage import aggregate_usage
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.sinks.batch_folder import list_partition_values
from kilowatch.sinks.formats import CSV, FileFormat
from kilowatch.streaming.household import HouseholdOutput
from kilowatch.workspace import cached


def replace_outputs(
    usage: DataFrame,
    output_dir: str,
    rules: UsageRules = DEFAULT_RULES,
    file_format: FileFormat = CSV,
) -> HouseholdOutput:
    """Replace a stopped job's usage and alert directories with ``usage`` and its alerts.

    Both are staged first, so a failed write leaves the current output unchanged. The old
    directories and their compacted tables are then moved to a backup before the staged directories
    are moved into place. Readers never see a mix of two runs; if a crash leaves the output missing,
    rerun the rebuild. The backup is kept under ``_rebuilds`` because it may contain windows that
    the topic no longer retains.
    """
    spark = usage.sparkSession
    rebuilds_dir = f"{output_dir}/_rebuilds"
    rebuild_id = (
        max(list_partition_values(spark, rebuilds_dir, "rebuild"), default=0) + 1
    )
    current = HouseholdOutput.found(spark, output_dir, file_format)
    staged = replace(current, path=f"{rebuilds_dir}/rebuild={rebuild_id}/new")
    with cached(usage):
        staged.publish(usage, 0, rules, console_rows=0)

    backup_dir = HadoopPath(spark, f"{rebuilds_dir}/rebuild={rebuild_id}/replaced")
    backup_dir.make_folder()
    for old in (
        get_usage_table(output_dir),
        get_alert_table(output_dir),
        current.usage,
        current.alerts,
    ):
        if HadoopPath(spark, old.path).exists():
            HadoopPath(spark, old.path).move_to(
                HadoopPath(spark, f"{backup_dir.path}/{basename(old.path)}")
            )
    for source, target in (
        (staged.usage, current.usage),
        (staged.alerts, current.alerts),
    ):
        HadoopPath(spark, source.path).move_to(HadoopPath(spark, target.path))
    return current


def rebuild_usage(
    messages: DataFrame,
    output_dir: str,
    rules: UsageRules = DEFAULT_RULES,
    file_format: FileFormat = CSV,
) -> HouseholdOutput:
    """Rebuild the outputs from ``messages``, including late readings and emitting every window."""
    usage = aggregate_usage(decode_valid_readings(messages), rules)
    return replace_outputs(usage, output_dir, rules, file_format)
