"""Topic health queries: missing, invalid, duplicate and late messages, and sender activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import (
    load_appliance_messages,
    load_meter_messages,
    load_topic_readings,
)
from kilowatch.reports import lateness, topics
from kilowatch.sources.tables import APPLIANCE_MESSAGES, HOUSEHOLDS, METER_MESSAGES


def retained_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the retained offset range, time range and size of each meter topic partition."""
    return topics.summarize_partitions(METER_MESSAGES.read(spark, data_dir))


RETAINED_PARTITIONS_SQL = """
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       make_timestamp(epoch_us(min(arrived_at))) AS first_arrived_at,
       make_timestamp(epoch_us(max(arrived_at))) AS last_arrived_at, count(*) AS messages,
       sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes
FROM meter_messages GROUP BY 1
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing messages in both topics from gaps in their partition offsets."""
    return topics.find_offset_gaps(
        METER_MESSAGES.read(spark, data_dir), APPLIANCE_MESSAGES.read(spark, data_dir)
    )


OFFSET_GAPS_SQL = """
WITH messages AS (
    SELECT 'METER' AS topic, * FROM meter_messages
    UNION ALL SELECT 'APPLIANCE', * FROM appliance_messages
)
SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing_messages,
       make_timestamp(epoch_us(lag(arrived_at) OVER log)) AS arrived_before,
       make_timestamp(epoch_us(arrived_at)) AS arrived_after
FROM messages WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_messages > 0
"""


def topic_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic per topic, with counts of incomplete and duplicate messages."""
    meter_messages = load_meter_messages(spark, data_dir)
    appliance_messages = load_appliance_messages(spark, data_dir)
    return topics.compute_hourly_health(meter_messages, appliance_messages)


HOURLY_HEALTH_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}, {sql.APPLIANCE_RECORDS_CTE}, messages AS (
    SELECT 'METER' AS topic, partition_id, msg_offset, arrived_at, value, is_valid FROM decoded
    UNION ALL
    SELECT 'APPLIANCE', partition_id, msg_offset, arrived_at, value,
           coalesce(event_time IS NOT NULL AND appliance IS NOT NULL
                    AND NOT isnan(consumption), false)
    FROM records
), copies AS (
    SELECT *, coalesce(octet_length(value), 0) AS size, row_number() OVER (
        PARTITION BY topic, value ORDER BY arrived_at, partition_id, msg_offset
    ) AS copy
    FROM messages
)
SELECT topic, date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
       sum(size)::BIGINT AS payload_bytes, count(*) FILTER (NOT is_valid) AS incomplete,
       count(*) FILTER (size > 0 AND copy > 1) AS repeats
FROM copies GROUP BY 1, 2
"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropped readings, lost energy and affected windows per candidate watermark delay."""
    return lateness.compute_watermark_losses(load_topic_readings(spark, data_dir))


DELAY_LOSSES_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}, marked AS (
    SELECT *, max(event_time) OVER (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark
    FROM readings
)
SELECT delay_minutes, count(energy_kwh) AS lost_readings,
       coalesce(round(sum(energy_kwh), 6), 0) AS lost_energy_kwh,
       count(DISTINCT (household_id, window_start)) FILTER (is_valid) AS affected_windows,
       count(energy_kwh) / nullif((SELECT count(*) FROM readings), 0) AS lost_share
FROM (VALUES (0), (1), (5), (15), (60), (240), (1440)) delays(delay_minutes)
LEFT JOIN marked ON window_start + to_minutes(15 + delay_minutes) <= high_mark
GROUP BY 1
"""


def meter_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily lag per meter, flagging clock skew or network delay over five minutes."""
    return lateness.compute_clock_skew(load_topic_readings(spark, data_dir))


CLOCK_SKEW_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE},
lags AS (SELECT *, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS lag FROM readings)
SELECT household_id, arrived_at::DATE AS arrival_date, count(*) AS reading_count,
       min(lag) AS min_lag_seconds, median(lag) AS median_lag_seconds, max(lag) AS max_lag_seconds,
       CASE WHEN median(lag) < -300 THEN 'AHEAD' WHEN median(lag) > 300 THEN 'BEHIND' ELSE 'OK' END
           AS status
FROM lags GROUP BY 1, 2
"""


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile senders with the roster to find reporting, silent and unknown or misspelt IDs."""
    return topics.compute_roster_status(
        load_topic_readings(spark, data_dir), HOUSEHOLDS.read(spark, data_dir)
    )


_NORMALIZED_ID_TEMPLATE = (
    "translate(trim({}.household_id, ' '), "
    "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
)
ROSTER_COVERAGE_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}, senders AS (
    SELECT household_id, count(*) AS sent, max(arrived_at) AS last_arrived_at
    FROM readings GROUP BY 1
)
SELECT coalesce(senders.household_id, households.household_id) AS household_id,
       CASE WHEN households.household_id IS NULL THEN 'UNKNOWN'
            WHEN sent IS NULL THEN 'SILENT' ELSE 'REPORTING' END AS status,
       coalesce(sent, 0) AS reading_count, last_arrived_at,
       (SELECT min(alike.household_id) FROM households alike
        WHERE households.household_id IS NULL
          AND {_NORMALIZED_ID_TEMPLATE.format("alike")} = {_NORMALIZED_ID_TEMPLATE.format("senders")}) AS likely_id
FROM senders FULL JOIN households ON senders.household_id = households.household_id
"""


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households that send at least 1% of a day's readings, with approximate counts."""
    return topics.find_heavy_hitters(load_topic_readings(spark, data_dir))
