"""Backfills that run the household job on archived typed readings, per step and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators.usage import (
    filter_complete_readings,
    over_limit,
    build_usage_alerts,
    aggregate_usage,
    flatten_window_bounds,
    with_windows,
)
from kilowatch.plans import shared_sql as sql
from kilowatch.sources.tables import METER_READINGS
from kilowatch.streaming.household import HouseholdOutput
from kilowatch.workspace import create_scratch_folder


def archive_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived readings that have a household, an event time and a non-NaN energy value."""
    return filter_complete_readings(METER_READINGS.read(spark, data_dir))


COMPLETE_READINGS_SQL = (
    f"WITH {sql.ARCHIVE_READINGS_CTE} SELECT * EXCLUDE (window_start) FROM complete"
)


def archive_reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete reading with the bounds of its 15-minute window."""
    return flatten_window_bounds(
        with_windows(archive_complete_readings(spark, data_dir))
    )


READING_WINDOWS_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE} SELECT *, window_start + INTERVAL 15 MINUTE AS window_end FROM complete
"""


def archive_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill energy and reading count per household and 15-minute window from the archive."""
    return aggregate_usage(archive_complete_readings(spark, data_dir))


def archive_usage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backfilled usage to a CSV folder and read it back."""
    sink = HouseholdOutput(create_scratch_folder(spark, "export")).usage
    sink.append(archive_usage_windows(spark, data_dir))
    return sink.read(spark)


ARCHIVE_USAGE_SQL = f"WITH {sql.COMPLETE_WINDOWS_CTE} SELECT * FROM usage"


def archive_window_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the total energy per household and 15-minute window."""
    return archive_usage_windows(spark, data_dir).drop("reading_count")


WINDOW_ENERGY_SQL = (
    f"WITH {sql.COMPLETE_WINDOWS_CTE} SELECT * EXCLUDE (reading_count) FROM usage"
)


def archive_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the reading count per household and 15-minute window."""
    return archive_usage_windows(spark, data_dir).drop("total_energy_kwh")


WINDOW_COUNTS_SQL = (
    f"WITH {sql.COMPLETE_WINDOWS_CTE} SELECT * EXCLUDE (total_energy_kwh) FROM usage"
)


def archive_usage_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage rows above 2 kWh, including their reading counts."""
    return over_limit(archive_usage_windows(spark, data_dir))


USAGE_OVER_LIMIT_SQL = f"""
WITH {sql.COMPLETE_WINDOWS_CTE} SELECT * FROM usage WHERE total_energy_kwh > 2.0
"""


def archive_high_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an alert for every 15-minute window in which a household exceeded 2 kWh."""
    return build_usage_alerts(archive_usage_windows(spark, data_dir))


def archive_alerts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backfilled alerts to a CSV folder and read them back."""
    sink = HouseholdOutput(create_scratch_folder(spark, "export")).alerts
    sink.append(archive_high_usage_alerts(spark, data_dir))
    return sink.read(spark)


ARCHIVE_ALERTS_SQL = f"""
WITH {sql.COMPLETE_WINDOWS_CTE} SELECT {sql.ALERT_COLUMNS} FROM usage WHERE total_energy_kwh > 2.0
"""
