"""Reports on historical alerts computed from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import load_usable_readings, load_usage_windows
from kilowatch.reports import alerts


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each household's alerts in consecutive windows into episodes."""
    return alerts.find_alert_episodes(load_usage_windows(spark, data_dir))


EPISODES_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}, alerts AS (
    SELECT *, window_start IS DISTINCT FROM
              lag(window_end) OVER (PARTITION BY household_id ORDER BY window_start) AS opens
    FROM usage WHERE total_energy_kwh > 2.0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER series AS episode
    FROM alerts WINDOW series AS (PARTITION BY household_id ORDER BY window_start)
)
SELECT household_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS window_count, round(sum(numbered.total_energy_kwh), 6) AS total_energy_kwh,
       max(numbered.total_energy_kwh) AS peak_kwh
FROM numbered GROUP BY household_id, episode
"""


def alert_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert's cause: duplicate rows, a single large reading or accumulated usage."""
    return alerts.classify_alert_causes(load_usable_readings(spark, data_dir))


CAUSES_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}, once AS (
    SELECT household_id, window_start, round(sum(energy_kwh), 6) AS distinct_total_kwh,
           max(energy_kwh) AS largest_kwh,
           first(event_time ORDER BY energy_kwh DESC, event_time) AS largest_at
    FROM (SELECT DISTINCT * FROM usable) GROUP BY 1, 2
)
SELECT * EXCLUDE (window_end),
       CASE WHEN distinct_total_kwh <= 2.0 THEN 'REPEATS'
            WHEN largest_kwh > 2.0 THEN 'SINGLE_READING'
            ELSE 'ACCUMULATED' END AS cause
FROM usage JOIN once USING (household_id, window_start) WHERE total_energy_kwh > 2.0
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each limit from 0.5 to 5 kWh would have raised."""
    return alerts.sweep_limits(load_usage_windows(spark, data_dir))


LIMIT_SWEEP_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}
SELECT limit_kwh, count(household_id) AS alert_count, count(DISTINCT household_id) AS households,
       coalesce(round(fsum(total_energy_kwh - limit_kwh), 6), 0) AS excess_kwh,
       count(household_id) / nullif((SELECT count(*) FROM usage), 0) AS alert_share
FROM (SELECT unnest(range(1, 11)) / 2 AS limit_kwh) LEFT JOIN usage ON total_energy_kwh > limit_kwh
GROUP BY 1
"""


def household_alert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank households by alert count, including their longest streak of alert days."""
    return alerts.rank_households_by_alerts(load_usage_windows(spark, data_dir))


ALERT_RANKING_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}, counts AS (
    SELECT household_id, count(*) AS windows,
           count(*) FILTER (total_energy_kwh > 2.0) AS alert_count,
           max(window_start) FILTER (total_energy_kwh > 2.0) AS last_alert_start
    FROM usage GROUP BY 1
), days AS (
    SELECT household_id,
           day - row_number() OVER (PARTITION BY household_id ORDER BY day)::INT AS streak
    FROM (SELECT DISTINCT household_id, window_start::DATE AS day
          FROM usage WHERE total_energy_kwh > 2.0)
), streaks AS (
    SELECT household_id, sum(length)::BIGINT AS alert_days, max(length) AS longest_streak_days
    FROM (SELECT household_id, count(*) AS length FROM days GROUP BY household_id, streak)
    GROUP BY 1
)
SELECT household_id, alert_count, alert_count / windows AS alert_share, alert_days,
       longest_streak_days, last_alert_start, rank() OVER (ORDER BY alert_count DESC) AS alert_rank
FROM counts JOIN streaks USING (household_id)
"""
