"""Consumption reports over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import load_usable_readings, load_usage_windows
from kilowatch.reports import allocation, consumption
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sources.tables import HOUSEHOLDS, METER_READINGS, estimate_task_count
from kilowatch.workspace import create_scratch_folder


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up energy by hour, day and month at household, district and fleet level."""
    return consumption.rollup(
        load_usable_readings(spark, data_dir), HOUSEHOLDS.read(spark, data_dir)
    )


ROLLUP_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE}, grains AS (
    SELECT *, unnest(['HOUR', 'DAY', 'MONTH']) AS grain
    FROM usable LEFT JOIN households USING (household_id)
), scopes AS (
    SELECT *, unnest(['HOUSEHOLD', 'DISTRICT', 'FLEET']) AS scope,
           unnest([household_id, district, NULL]) AS scope_id
    FROM grains
)
SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start, scope, scope_id,
       round(fsum(energy_kwh), 6) AS total_energy_kwh, count(*) AS reading_count,
       count(DISTINCT household_id) AS households
FROM scopes GROUP BY ALL
"""


def household_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily household energy, completeness, min/max, alerts and week-over-week change."""
    return consumption.summarize_daily_usage(load_usage_windows(spark, data_dir))


DAILY_SUMMARY_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}, days AS (
    SELECT household_id, window_start::DATE AS usage_date, round(sum(kwh), 6) AS total_energy_kwh,
           count(*) AS window_count, max(kwh) AS peak_kwh,
           first(window_start ORDER BY kwh DESC, window_start) AS peak_start, min(kwh) AS min_kwh,
           count(*) FILTER (kwh > 2.0) AS alert_count
    FROM (SELECT * RENAME (total_energy_kwh AS kwh) FROM usage) GROUP BY 1, 2
)
SELECT days.*, round(days.total_energy_kwh - earlier.total_energy_kwh, 6) AS week_change_kwh
FROM days LEFT JOIN days earlier
  ON earlier.household_id = days.household_id AND earlier.usage_date = days.usage_date - 7
"""


def top_consumers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten households by energy usage for each day."""
    return consumption.find_top_consumers(load_usable_readings(spark, data_dir))


TOP_CONSUMERS_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE}, days AS (
    SELECT event_time::DATE AS usage_date, household_id,
           round(sum(energy_kwh), 6) AS total_energy_kwh,
           round(sum(sum(energy_kwh)) OVER (PARTITION BY usage_date), 6) AS day_kwh
    FROM usable GROUP BY 1, 2
)
SELECT usage_date,
       row_number() OVER (PARTITION BY usage_date ORDER BY total_energy_kwh DESC, household_id)::INT
           AS place,
       household_id, total_energy_kwh,
       CASE WHEN day_kwh > 0 THEN total_energy_kwh / day_kwh END AS share
FROM days QUALIFY place <= 10
"""


def fleet_peak_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's 15-minute window of peak fleet load and every household's share of it."""
    return consumption.find_peak_contributors(load_usable_readings(spark, data_dir))


PEAK_CONTRIBUTORS_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}, peaks AS (
    SELECT window_start::DATE AS usage_date, window_start,
           round(sum(total_energy_kwh), 6) AS fleet_kwh
    FROM usage GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY usage_date ORDER BY fleet_kwh DESC, window_start) = 1
)
SELECT usage_date, household_id, window_start AS peak_start, total_energy_kwh AS household_kwh,
       fleet_kwh, CASE WHEN fleet_kwh > 0 THEN total_energy_kwh / fleet_kwh END AS share
FROM usage JOIN peaks USING (window_start)
"""


def household_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's weekday and weekend load profiles in 15-minute slots."""
    return consumption.compute_load_profiles(load_usage_windows(spark, data_dir))


LOAD_PROFILE_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}
SELECT household_id, if(isodow(window_start) > 5, 'WEEKEND', 'WEEKDAY') AS day_type,
       (hour(window_start) * 4 + minute(window_start) // 15)::INT AS slot, count(*) AS window_count,
       round(avg(total_energy_kwh), 9) AS mean_kwh,
       round(median(total_energy_kwh), 9) AS median_kwh,
       round(max(total_energy_kwh), 9) AS max_kwh
FROM usage GROUP BY ALL
"""


def usage_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute household usage, with gaps of up to an hour interpolated and flagged."""
    return consumption.fill_gaps(load_usage_windows(spark, data_dir))


FILLED_USAGE_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}, pairs AS (
    SELECT household_id, window_start, total_energy_kwh AS a,
           lead(total_energy_kwh) OVER series AS b,
           date_diff('minute', window_end, lead(window_start) OVER series) // 15 AS n
    FROM usage WINDOW series AS (PARTITION BY household_id ORDER BY window_start)
)
SELECT household_id, window_start, total_energy_kwh, false AS is_estimated FROM usage
UNION ALL
SELECT household_id, window_start + to_minutes(15 * k), round(a + (b - a) * k / (n + 1), 9), true
FROM (SELECT *, unnest(range(1, n + 1)) AS k FROM pairs WHERE n BETWEEN 1 AND 4)
"""


def interval_energy_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each reading over the interval since the previous one to make meters comparable."""
    num_tasks = estimate_task_count(
        spark, METER_READINGS.size(spark, data_dir), allocation.TASK_BYTES
    )
    return allocation.allocate_energy(
        load_usable_readings(spark, data_dir), tasks=num_tasks
    )


ALLOCATED_ENERGY_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE}, standing AS (
    SELECT household_id, window_start, epoch_us(event_time) AS until, max(energy_kwh) AS kwh
    FROM usable GROUP BY ALL
), intervals AS (
    SELECT *, lag(until) OVER (PARTITION BY household_id ORDER BY until) AS since,
           coalesce(until - since <= 3600e6, false) AS is_spread
    FROM standing
), reached AS (
    SELECT * REPLACE (window_start - to_minutes(15 * unnest(range(5))) AS window_start)
    FROM intervals WHERE is_spread
), parts AS (
    SELECT household_id, window_start,
           least(until, epoch_us(window_start) + 900000000)
               - greatest(since, epoch_us(window_start)) AS overlap,
           kwh * (overlap / (until - since)) AS part_kwh
    FROM reached WHERE overlap > 0
    UNION ALL
    SELECT household_id, window_start, 0, kwh FROM intervals WHERE NOT is_spread
)
SELECT household_id, window_start, round(sum(part_kwh), 9) AS allocated_kwh,
       sum(overlap) / 1e6 AS covered_seconds
FROM parts GROUP BY ALL
"""


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of 15-minute usage, per household and overall."""
    return consumption.estimate_usage_quantiles(load_usage_windows(spark, data_dir))


def approx_active_households(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Store hourly sketches and use them to estimate active households per hour, day and month."""
    output_dir = sketch_dir or create_scratch_folder(spark, "sketches")
    sink = BatchFolder(output_dir, consumption.HOURLY_SKETCH_SCHEMA)
    sink.append(
        consumption.build_hourly_household_sketches(
            load_usable_readings(spark, data_dir)
        )
    )
    return consumption.estimate_active_households(sink.read_latest(spark))
