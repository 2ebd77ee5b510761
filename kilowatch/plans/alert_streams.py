"""Alert variants on the meter topic: early, sliding, per-household, rate-limited and enriched."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import REPLAY_CUTOFFS, Cutoffs, create_meter_replay
from kilowatch.rules import UsageRules
from kilowatch.sources.tables import ALERT_LIMITS, APPLIANCE_MESSAGES, HOUSEHOLDS
from kilowatch.streaming.early_alerts import read_early_alerts, start_early_alert_job
from kilowatch.streaming.fleet import read_alert_context, start_alert_context_job
from kilowatch.streaming.household import HouseholdOutput, start_alert_job
from kilowatch.streaming.notifications import read_notifications, start_notifier
from kilowatch.streaming.own_limits import (
    household_limit_alert_folder,
    start_own_limit_job,
)


def early_alerts_stream(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Alert as soon as a 15-minute window exceeds 2 kWh, without waiting for it to close."""
    output_dir = create_meter_replay(spark, data_dir, stops).play(start_early_alert_job)
    return read_early_alerts(spark, output_dir)


EARLY_ALERTS_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE}, running AS (
    SELECT household_id, window_start, arrived_at AS raised_at,
           round(sum(energy_kwh) OVER so_far, 6) AS energy_so_far_kwh,
           count(*) OVER so_far AS readings_so_far
    FROM on_time
    WINDOW so_far AS (
        PARTITION BY household_id, window_start ORDER BY arrived_at, partition_id, msg_offset
    )
)
SELECT * FROM running WHERE energy_so_far_kwh > 2.0
QUALIFY readings_so_far = min(readings_so_far) OVER (PARTITION BY household_id, window_start)
"""


def sliding_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 2 kWh limit to 15-minute windows that slide every 5 minutes."""
    rules = UsageRules(slide=timedelta(minutes=5))
    replay = create_meter_replay(
        spark, data_dir, keys_per_message=rules.window // rules.slide
    )
    output_dir = replay.play(start_alert_job, rules=rules, console_rows=0)
    return HouseholdOutput(output_dir).alerts.read(spark)


SLIDING_ALERTS_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}, overlapping AS (
    SELECT household_id, event_time, energy_kwh,
           time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10]))
               AS window_start
    FROM readings
), {sql.closed_usage_cte("overlapping")}
SELECT {sql.ALERT_COLUMNS} FROM closed WHERE total_energy_kwh > 2.0
"""


def household_limit_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert against each household's limit as of the window start, defaulting to 2 kWh."""
    output_dir = create_meter_replay(spark, data_dir).play(
        start_own_limit_job,
        load_changes=partial(ALERT_LIMITS.read, spark, data_dir),
        load_roster=partial(HOUSEHOLDS.read, spark, data_dir),
    )
    return household_limit_alert_folder(output_dir).read(spark)


OWN_LIMIT_ALERTS_SQL = f"""
WITH {sql.CLOSED_USAGE_CTE}, judged AS (
    SELECT *, coalesce((
        SELECT nullif(limit_kwh, 'NaN'::DOUBLE) FROM alert_limits
        WHERE alert_limits.household_id = closed.household_id
          AND epoch_us(valid_from) <= epoch_us(window_start)
        ORDER BY valid_from DESC, change_id DESC LIMIT 1
    ), 2.0) AS limit_kwh
    FROM closed
)
SELECT household_id, window_start, window_end, total_energy_kwh, 'HIGH_USAGE' AS alert_type,
       limit_kwh, district
FROM judged LEFT JOIN households USING (household_id) WHERE total_energy_kwh > limit_kwh
"""


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit the alert stream to at most one notification per household per hour."""
    replay = create_meter_replay(spark, data_dir)
    output_dir = replay.play(start_alert_job, console_rows=0)
    start_notifier(spark, output_dir, replay.launch.branch("notifier")).wait()
    return read_notifications(spark, output_dir)


NOTIFICATIONS_SQL = f"""
WITH RECURSIVE {sql.CLOSED_USAGE_CTE}, alerts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY window_start) AS number
    FROM closed WHERE total_energy_kwh > 2.0
), notified(household_id, window_start) AS (
    SELECT household_id, min(window_start) FROM alerts GROUP BY 1
    UNION ALL
    SELECT household_id, min(alerts.window_start) FROM notified JOIN alerts USING (household_id)
    WHERE alerts.window_start >= notified.window_start + INTERVAL 60 MINUTE GROUP BY 1
)
SELECT household_id, window_start, window_end, total_energy_kwh,
       number - 1 - lag(number, 1, 0) OVER (PARTITION BY household_id ORDER BY number)
           AS suppressed_before
FROM notified JOIN alerts USING (household_id, window_start)
"""


def alerts_with_appliances_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the meter and appliance streams to find the top-consuming appliance per alert window."""
    appliance_topic = APPLIANCE_MESSAGES.topic(spark, data_dir)
    output_dir = create_meter_replay(spark, data_dir).play(
        start_alert_context_job, appliance_topic=appliance_topic
    )
    return read_alert_context(spark, output_dir)


ALERT_CONTEXT_SQL = f"""
WITH {sql.CLOSED_USAGE_CTE}, {sql.APPLIANCE_RECORDS_CTE}, alerting AS (
    SELECT window_start, count(*) AS alert_households,
           round(sum(total_energy_kwh), 6) AS alert_energy_kwh
    FROM closed
    WHERE total_energy_kwh > 2.0
      AND window_end <= (SELECT max(event_time) - INTERVAL 5 MINUTE FROM timed)
    GROUP BY 1
), top AS (
    SELECT window_start, appliance AS top_appliance, round(sum(consumption), 6) AS top_consumption
    FROM timed GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY window_start ORDER BY top_consumption DESC, appliance
    ) = 1
)
SELECT * FROM alerting LEFT JOIN top USING (window_start)
"""
