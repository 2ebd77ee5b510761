"""Data quality reports on the archived meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import load_usable_readings
from kilowatch.reports import quality


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate archived readings and classify them as exact repeats or conflicts."""
    return quality.find_duplicate_readings(load_usable_readings(spark, data_dir))


DUPLICATE_READINGS_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE}
SELECT household_id, event_time, count(*) AS copies, count(DISTINCT energy_kwh) AS distinct_values,
       min(energy_kwh) AS min_kwh, max(energy_kwh) AS max_kwh,
       if(min_kwh = max_kwh, 'REPEAT', 'CONFLICT') AS kind
FROM usable GROUP BY 1, 2 HAVING copies > 1
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter outages: gaps over an hour between a household's consecutive usable readings."""
    return quality.find_outages(load_usable_readings(spark, data_dir))


OUTAGES_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE}
SELECT household_id, lag(event_time) OVER series AS gap_start, event_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       date_diff('minute', lag(window_start) OVER series, window_start) // 15 - 1 AS missing_windows
FROM usable WINDOW series AS (PARTITION BY household_id ORDER BY event_time)
QUALIFY gap_seconds > 3600
"""


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a meter reports the same value at least eight times in a row."""
    return quality.find_stuck_runs(load_usable_readings(spark, data_dir))


STUCK_RUNS_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY event_time, energy_kwh)
              - row_number() OVER (PARTITION BY household_id, energy_kwh ORDER BY event_time) AS run
    FROM (SELECT DISTINCT * FROM usable)
)
SELECT household_id, min(event_time) AS run_start, max(event_time) AS run_end, energy_kwh,
       count(*) AS reading_count
FROM numbered GROUP BY household_id, energy_kwh, run HAVING reading_count >= 8
"""


def linked_household_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the household IDs of re-registered meters by matching days with identical readings."""
    return quality.find_linked_ids(load_usable_readings(spark, data_dir))


LINKED_IDS_SQL = f"""
WITH RECURSIVE {sql.ARCHIVE_READINGS_CTE}, days AS (
    SELECT household_id, list((event_time, energy_kwh) ORDER BY event_time, energy_kwh) AS day
    FROM (SELECT DISTINCT * FROM usable) GROUP BY household_id, event_time::DATE
    HAVING count(DISTINCT energy_kwh) >= 12
), links AS MATERIALIZED (
    SELECT DISTINCT one.household_id, other.household_id AS relative
    FROM days one JOIN days other USING (day) WHERE one.household_id <> other.household_id
), reach(household_id, relative) AS (
    SELECT * FROM links
    UNION
    SELECT reach.household_id, links.relative
    FROM reach JOIN links ON links.household_id = reach.relative
)
SELECT household_id, min(relative) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
"""
