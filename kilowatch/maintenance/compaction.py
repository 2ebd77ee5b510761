"""Compact the household job's small CSV files into date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.filesystem import HadoopPath
from kilowatch.functions.numbers import rounded_sum
from kilowatch.functions.times import utc_date
from kilowatch.schemas import WINDOW_KEY
from kilowatch.sinks.batch_folder import BatchFolder, list_partition_values
from kilowatch.sinks.formats import CSV
from kilowatch.sinks.upsert_table import UpsertTable
from kilowatch.streaming.household import HouseholdOutput


def get_usage_table(tables: str) -> UpsertTable:
    """Return the table of usage windows."""
    return UpsertTable(
        f"{tables}/usage_table", schemas.USAGE_SCHEMA, WINDOW_KEY, "window_start"
    )


def get_alert_table(tables: str) -> UpsertTable:
    """Return the table of alerts."""
    return UpsertTable(
        f"{tables}/alert_table", schemas.ALERT_SCHEMA, WINDOW_KEY, "window_start"
    )


def compact_usage(spark: SparkSession, csv_dir: str, tables: str) -> None:
    """Insert new windows from a directory of usage CSV files into the usage table.

    Existing windows are never overwritten, so a rerun neither duplicates them nor reverts a repair.
    """
    get_usage_table(tables).insert_new(
        CSV.read(spark, csv_dir, schemas.USAGE_SCHEMA).drop("batch")
    )


def compact_outputs(spark: SparkSession, source: HouseholdOutput, tables: str) -> None:
    """Incrementally load the usage and alerts published since the last run.

    Usage-only jobs do not write numbered batches, so their whole directory is read.
    """
    _load_new_batches(spark, source.alerts, get_alert_table(tables))
    if source.usage.batch_ids(spark):
        _load_new_batches(spark, source.usage, get_usage_table(tables))
    elif HadoopPath(spark, source.usage.path).exists():
        compact_usage(spark, source.usage.path, tables)


def compute_daily_control_totals(usage: DataFrame) -> DataFrame:
    """Total rows, households, energy and readings per date to reconcile a load with its source."""
    by_date = usage.groupBy(utc_date("window_start").alias("usage_date"))
    return by_date.agg(
        F.count("*").alias("usage_rows"),
        F.count_distinct("household_id").alias("households"),
        rounded_sum("total_energy_kwh").alias("total_energy_kwh"),
        F.sum("reading_count").alias("reading_count"),
    )


def _load_new_batches(
    spark: SparkSession, source: BatchFolder, table: UpsertTable
) -> None:
    """Load new batches, then record the last batch id. A crash in between only causes a reread."""
    marker_dir = f"{table.path}/_loaded"
    last_loaded_id = max(
        list_partition_values(spark, marker_dir, "through"), default=-1
    )
    new_ids = [
        batch_id for batch_id in source.batch_ids(spark) if batch_id > last_loaded_id
    ]
    if new_ids:
        table.insert_new(source.read(spark, new_ids))
        HadoopPath(spark, f"{marker_dir}/through={new_ids[-1]}").make_folder()
