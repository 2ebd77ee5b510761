"""Household job queries: batch, streaming, restart and audit runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.times import HOUR
from kilowatch.operators.usage import (
    build_usage_alerts,
    aggregate_usage,
    with_alert_type,
)
from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import (
    REPLAY_CUTOFFS,
    Cutoffs,
    load_appliance_messages,
    load_meter_messages,
    create_meter_replay,
    load_topic_readings,
)
from kilowatch.rules import UsageRules
from kilowatch.schemas import MESSAGE_KEY
from kilowatch.sinks.formats import CSV, PLAIN_TIMESTAMP_FORMAT, csv_format
from kilowatch.sources.tables import METER_READINGS
from kilowatch.sources.topics import APPLIANCE_TOPIC, METER_TOPIC, topic_at
from kilowatch.streaming.appliances import read_appliance_averages
from kilowatch.streaming.audit import (
    AuditOutput,
    read_audit_summaries,
    run_with_audit,
    start_audit_job,
)
from kilowatch.streaming.household import (
    HouseholdOutput,
    read_open_windows,
    read_usage,
    start_alert_job,
    start_household_job,
    start_usage_job,
)
from kilowatch.streaming.live import start_live_system
from kilowatch.streaming.replay import delivery_number


def household_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored meter messages into 15-minute household usage, including open windows."""
    return aggregate_usage(load_topic_readings(spark, data_dir))


HOUSEHOLD_USAGE_SQL = (
    f"WITH {sql.TOPIC_READINGS_CTE}, {sql.usage_cte('readings')} SELECT * FROM usage"
)


def high_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build alerts from stored meter messages for 15-minute household usage above 2 kWh."""
    return build_usage_alerts(household_usage(spark, data_dir))


HIGH_USAGE_ALERTS_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}, {sql.usage_cte("readings")}
SELECT {sql.ALERT_COLUMNS} FROM usage WHERE total_energy_kwh > 2.0
"""


def household_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter topic, appending each closed 15-minute window to a CSV folder."""
    return read_usage(spark, create_meter_replay(spark, data_dir).play(start_usage_job))


CLOSED_USAGE_SQL = f"WITH {sql.CLOSED_USAGE_CTE} SELECT * FROM closed"


def hourly_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter topic and return usage for closed one-hour windows."""
    replay = create_meter_replay(spark, data_dir)
    return read_usage(
        spark, replay.play(start_usage_job, rules=UsageRules(window=HOUR))
    )


CLOSED_HOURLY_USAGE_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}
SELECT household_id, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       round(sum(energy_kwh), 6) AS total_energy_kwh, count(*) AS reading_count
FROM readings GROUP BY 1, 2, 3
HAVING window_end <= (SELECT max(event_time) - INTERVAL 5 MINUTE FROM readings)
"""


def open_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter topic and return the windows not yet closed by the watermark."""
    replay = create_meter_replay(spark, data_dir)
    replay.play(start_usage_job)
    return read_open_windows(spark, replay.launch.checkpoint)


OPEN_WINDOWS_SQL = f"""
WITH {sql.CLOSED_USAGE_CTE}
SELECT * FROM all_closed ANTI JOIN closed USING (household_id, window_start)
"""


def high_usage_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter topic, writing closed 15-minute windows above 2 kWh to CSV and console."""
    return HouseholdOutput(
        create_meter_replay(spark, data_dir).play(start_alert_job)
    ).alerts.read(spark)


CLOSED_ALERTS_SQL = f"""
WITH {sql.CLOSED_USAGE_CTE} SELECT {sql.ALERT_COLUMNS} FROM closed WHERE total_energy_kwh > 2.0
"""


def usage_and_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the household job once and return the union of its usage and alert outputs."""
    return _read_usage_and_alerts(
        spark, create_meter_replay(spark, data_dir).play(start_household_job)
    )


_USAGE_ALERTS_UNION_SQL = """
SELECT 'USAGE' AS folder, *, NULL::VARCHAR AS alert_type FROM closed
UNION ALL
SELECT 'ALERTS', * REPLACE (NULL AS reading_count), 'HIGH_USAGE'
FROM closed WHERE total_energy_kwh > 2.0
"""
USAGE_AND_ALERT_FOLDERS_SQL = f"WITH {sql.CLOSED_USAGE_CTE} {_USAGE_ALERTS_UNION_SQL}"


def usage_and_alerts_restart(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Run the household job with restarts, recovering open windows and dropping late readings."""
    replay = create_meter_replay(spark, data_dir, stops, payloads_only=True)
    folders = HouseholdOutput(replay.play(start_household_job))
    return with_alert_type(folders.usage.read(spark), folders.alerts.read(spark))


RESTARTED_USAGE_AND_ALERTS_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE}, {sql.closed_usage_cte("on_time")}
SELECT *, {sql.ALERT_TYPE_EXPR} FROM closed
"""


def published_output_folders(
    spark: SparkSession,
    data_dir: str,
    stops: Cutoffs = REPLAY_CUTOFFS,
    time_format: str = PLAIN_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Write usage and alerts to flat CSV folders and return the records as consumers see them."""
    replay = create_meter_replay(spark, data_dir, stops, payloads_only=True)
    replay.launch = replace(replay.launch, checkpoint=f"{replay.output}/checkpoint")
    file_format = csv_format(timestamp_format=time_format)
    replay.play(start_household_job, file_format=file_format, flat=True)

    folders = HouseholdOutput(replay.output, CSV, flat=True)
    usage, alerts = (
        _with_folder_label(
            basename(folder.path),
            replace(folder, schema=folder.schema.replace("TIMESTAMP", "STRING")).read(
                spark
            ),
        )
        for folder in (folders.usage, folders.alerts)
    )
    return usage.unionByName(alerts, allowMissingColumns=True)


PUBLISHED_RECORDS_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE}, {sql.closed_usage_cte("on_time")}
SELECT * REPLACE (
    if(folder = 'USAGE', 'energy_aggregations', 'alerts') AS folder,
    strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
    strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end
)
FROM ({_USAGE_ALERTS_UNION_SQL})
"""


def usage_restart(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Run only the usage job with restarts; its file sink writes closed windows exactly once."""
    replay = create_meter_replay(spark, data_dir, stops, payloads_only=True)
    return read_usage(spark, replay.play(start_usage_job))


RESTARTED_USAGE_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE}, {sql.closed_usage_cte("on_time")} SELECT * FROM closed
"""


def usage_stream_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = REPLAY_CUTOFFS[0]
) -> DataFrame:
    """Start the usage job at the latest offsets, then resume from its checkpoint without loss."""
    replay = create_meter_replay(
        spark, data_dir, [first_start], from_latest=True, payloads_only=True
    )
    return read_usage(spark, replay.play(start_usage_job))


USAGE_AFTER_BACKLOG_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE}, fresh AS (SELECT * FROM numbered WHERE delivery > 1),
{sql.closed_usage_cte("fresh")}
SELECT * FROM closed
"""


def late_readings_dropped(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Return valid readings a restarted household job drops because their window has closed."""
    output = create_meter_replay(spark, data_dir, stops).play(
        start_audit_job, console_rows=0
    )
    return (
        AuditOutput(output)
        .late_readings.read(spark)
        .select(
            *MESSAGE_KEY,
            delivery_number(stops).alias("delivery"),
            "household_id",
            "event_time",
            "energy_kwh",
            "window_start",
        )
    )


LATE_READINGS_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE}
SELECT partition_id, msg_offset, delivery, household_id, event_time, energy_kwh, window_start
FROM delivered WHERE is_late
"""


def stream_delivery_progress(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Report each run's watermark and its invalid, late, written and pending message counts."""
    replay = create_meter_replay(spark, data_dir, stops)
    for _ in replay.deliveries():
        run_with_audit(spark, replay.topic, replay.output, replay.launch)
    return read_audit_summaries(spark, replay.output).withColumnRenamed(
        "run", "delivery"
    )


DELIVERY_AUDIT_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE}, {sql.usage_cte("on_time")},
intake AS (
    SELECT {sql.DELIVERY_EXPR}, count(*) AS messages, count(*) FILTER (NOT is_valid) AS invalid
    FROM decoded GROUP BY ALL
), written AS (
    SELECT delivery, count(*) AS usage_rows, sum(reading_count)::BIGINT AS written_readings
    FROM usage JOIN watermarks
      ON window_end <= watermark_after AND window_end > coalesce(watermark_before, '-infinity')
    GROUP BY ALL
)
SELECT delivery, coalesce(messages, 0) AS messages, coalesce(invalid, 0) AS invalid_messages,
       (SELECT count(*) FROM delivered
        WHERE is_late AND delivered.delivery = watermarks.delivery) AS late_readings,
       date_trunc('millisecond', watermark_after) AS watermark,
       coalesce(usage_rows, 0) AS usage_rows, coalesce(written_readings, 0) AS written_readings,
       (SELECT count(*) FROM on_time
        WHERE on_time.delivery <= watermarks.delivery
          AND window_start + INTERVAL 15 MINUTE > watermark_after) AS pending_readings
FROM watermarks LEFT JOIN intake USING (delivery) LEFT JOIN written USING (delivery)
"""


def live_broker_run(
    spark: SparkSession, data_dir: str, broker: str | None = None
) -> DataFrame:
    """Run the publisher, household job and appliance job concurrently from the latest offsets.

    The publisher sends the full archive, and the household job quarantines future-dated
    readings. Both stored topics are then replayed as live traffic.
    ``broker`` is a ``kafka://`` address. If omitted, the topics are backed by scratch folders.
    """
    replay = create_meter_replay(spark, data_dir)
    meter_topic, appliance_topic = (
        topic_at(f"{broker or replay.output}/{name}")
        for name in (METER_TOPIC, APPLIANCE_TOPIC)
    )
    archive = METER_READINGS.stream(spark, data_dir)
    launch_config = replace(
        replay.launch,
        from_latest=True,
        until_caught_up=False,
        interval=timedelta(seconds=0.1),
    )
    with start_live_system(
        spark, meter_topic, appliance_topic, replay.output, launch_config, archive
    ) as system:
        appliance_topic.send(load_appliance_messages(spark, data_dir))
        system.catch_up()
        meter_topic.send(load_meter_messages(spark, data_dir))
        system.catch_up()
    averages = _with_folder_label(
        "APPLIANCES", read_appliance_averages(spark, replay.output)
    )
    return _read_usage_and_alerts(spark, replay.output).unionByName(
        averages, allowMissingColumns=True
    )


LIVE_OUTPUTS_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}, {sql.ARCHIVE_READINGS_CTE}, {sql.APPLIANCE_RECORDS_CTE},
past AS (
    SELECT * FROM usable WHERE epoch(event_time) <= epoch(now()) + 300
), counted AS (
    SELECT * FROM past
    UNION ALL BY NAME
    SELECT * FROM readings
    WHERE epoch(event_time) <= epoch(now()) + 300
      AND window_start + INTERVAL 20 MINUTE
          > coalesce((SELECT max(event_time) FROM past), '-infinity')
), {sql.closed_usage_cte("counted")}
SELECT * FROM ({_USAGE_ALERTS_UNION_SQL})
UNION ALL BY NAME
SELECT 'APPLIANCES' AS folder, appliance, avg(consumption) AS avg_consumption
FROM records GROUP BY appliance
"""


def _with_folder_label(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(name).alias("folder"), "*")


def _read_usage_and_alerts(spark: SparkSession, output: str) -> DataFrame:
    folders = HouseholdOutput(output)
    usage = _with_folder_label("USAGE", folders.usage.read(spark))
    alerts = _with_folder_label("ALERTS", folders.alerts.read(spark))
    return usage.unionByName(alerts, allowMissingColumns=True)
