"""Additional streaming queries on the meter topic: upserted, cleaned, fleet-wide and per meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import REPLAY_CUTOFFS, Cutoffs, create_meter_replay
from kilowatch.streaming import current_tables
from kilowatch.streaming.fleet import read_fleet_load, start_fleet_load_job
from kilowatch.streaming.guarded_usage import (
    start_clock_guarded_usage_job,
    start_distinct_usage_job,
)
from kilowatch.streaming.household import read_usage
from kilowatch.streaming.replay import delivery_number

# The default broker retention period is one week.
_RETENTION_HOURS = 7 * 24


def usage_upsert_stream(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Stream upserts into a usage table, including open windows and updates from late readings."""
    output = create_meter_replay(spark, data_dir, stops).play(
        current_tables.start_current_usage_job, delivery=delivery_number(stops)
    )
    return current_tables.read_current_usage(spark, output)


CURRENT_USAGE_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE}
SELECT household_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       round(sum(energy_kwh), 6) AS total_energy_kwh, count(*) AS reading_count,
       min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM numbered GROUP BY ALL
"""


def usage_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream usage for closed 15-minute windows, deduplicating producer retries."""
    return read_usage(
        spark, create_meter_replay(spark, data_dir).play(start_distinct_usage_job)
    )


DISTINCT_USAGE_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE},
once AS (SELECT DISTINCT household_id, event_time, energy_kwh, window_start FROM readings),
{sql.closed_usage_cte("once")}
SELECT * FROM closed
"""


def usage_clock_guard_stream(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Stream closed 15-minute windows, excluding future readings that would close them early."""
    replay = create_meter_replay(spark, data_dir, stops)
    return read_usage(spark, replay.play(start_clock_guarded_usage_job, console_rows=0))


CLOCK_GUARDED_USAGE_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE},
trusted AS (SELECT * FROM readings WHERE event_time <= arrived_at + INTERVAL 5 MINUTE),
{sql.delivered_readings_cte("trusted")}, {sql.closed_usage_cte("on_time")}
SELECT * FROM closed
"""


def fleet_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fleet load per 15-minute window, with counts of reporting and alerting households."""
    return read_fleet_load(
        spark, create_meter_replay(spark, data_dir).play(start_fleet_load_job)
    )


CLOSED_FLEET_LOAD_SQL = f"""
WITH {sql.CLOSED_USAGE_CTE}
SELECT window_start, window_end, round(sum(closed.total_energy_kwh), 6) AS total_energy_kwh,
       sum(reading_count)::BIGINT AS reading_count, count(*) AS households,
       count(*) FILTER (closed.total_energy_kwh > 2.0) AS alert_households,
       max(closed.total_energy_kwh) AS max_household_kwh
FROM closed GROUP BY 1, 2
"""


def household_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each household's latest reading and flag meters that have stopped reporting."""
    output = create_meter_replay(spark, data_dir).play(current_tables.start_status_job)
    return current_tables.read_status(spark, output)


HOUSEHOLD_STATUS_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}
SELECT household_id, max(event_time) AS last_event_time,
       last(energy_kwh ORDER BY event_time, arrived_at, partition_id, msg_offset)
           AS last_energy_kwh,
       max(arrived_at) AS last_arrived_at, count(*) AS reading_count,
       max(arrived_at) + INTERVAL 60 MINUTE < (SELECT max(arrived_at) FROM readings) AS is_silent
FROM readings GROUP BY household_id
"""


def approx_arrival_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly arrival delay percentiles against the 5-minute watermark delay."""
    replay = create_meter_replay(spark, data_dir, expected_keys=_RETENTION_HOURS)
    output = replay.play(current_tables.start_arrival_delay_job)
    return current_tables.arrival_delay_table(output).read(spark)
