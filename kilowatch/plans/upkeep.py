"""Rebuild, merge and repair maintenance jobs, run against scratch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.maintenance.archive import (
    get_archive_table,
    create_archive,
    merge_messages,
)
from kilowatch.maintenance.compaction import compact_outputs
from kilowatch.maintenance.rebuild import rebuild_usage
from kilowatch.maintenance.repair import repair_usage
from kilowatch.operators.usage import with_alert_type
from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import (
    REPLAY_CUTOFFS,
    Cutoffs,
    load_meter_messages,
    create_meter_replay,
)
from kilowatch.sources.tables import METER_READINGS
from kilowatch.streaming.household import (
    HouseholdOutput,
    read_alerts,
    read_usage,
    start_household_job,
)
from kilowatch.workspace import create_scratch_folder


def usage_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the usage and alert outputs in one batch run over all retained messages."""
    output = output or create_scratch_folder(spark, "rebuild")
    rebuild_usage(load_meter_messages(spark, data_dir), output)
    return with_alert_type(read_usage(spark, output), read_alerts(spark, output))


REBUILT_USAGE_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}, {sql.usage_cte("readings")} SELECT *, {sql.ALERT_TYPE_EXPR} FROM usage
"""


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's readings into an archive table keyed by household and event time."""
    archive = get_archive_table(create_scratch_folder(spark, "merge"))
    create_archive(METER_READINGS.read(spark, data_dir), archive)
    merge_messages(load_meter_messages(spark, data_dir), archive)
    return archive.read(spark)


MERGED_ARCHIVE_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}, {sql.ARCHIVE_READINGS_CTE}, stored AS (
    SELECT household_id, event_time, max(energy_kwh) AS old_kwh FROM complete GROUP BY 1, 2
), incoming AS (
    SELECT household_id, event_time,
           last(energy_kwh ORDER BY arrived_at, partition_id, msg_offset) AS new_kwh
    FROM readings GROUP BY 1, 2
)
SELECT household_id, event_time, coalesce(new_kwh, old_kwh) AS energy_kwh,
       CASE WHEN old_kwh IS NULL THEN 'INSERTED' WHEN new_kwh <> old_kwh THEN 'UPDATED'
            ELSE 'KEPT' END AS outcome
FROM stored FULL JOIN incoming USING (household_id, event_time)
"""


def late_usage_repair(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Backfill dropped readings into a restarted job's usage and alerts, and return the changes."""
    replay = create_meter_replay(spark, data_dir, stops, payloads_only=True)
    output = replay.play(start_household_job, console_rows=0)
    compact_outputs(spark, HouseholdOutput(output), tables=output)
    return repair_usage(load_meter_messages(spark, data_dir), tables=output)


USAGE_CORRECTIONS_SQL = f"""
WITH {sql.DELIVERED_READINGS_CTE},
{sql.closed_usage_cte("on_time", "published")}, {sql.closed_usage_cte("readings", "whole")}
SELECT household_id, window_start,
       published.total_energy_kwh AS old_total_kwh, published.reading_count AS old_count,
       whole.total_energy_kwh AS new_total_kwh, whole.reading_count AS new_count,
       CASE WHEN new_total_kwh > 2.0 AND coalesce(old_total_kwh, 0) <= 2.0 THEN 'RAISED'
            WHEN old_total_kwh > 2.0 AND new_total_kwh <= 2.0 THEN 'WITHDRAWN'
            ELSE 'NONE' END AS alert_change
FROM whole LEFT JOIN published USING (household_id, window_start)
WHERE new_count > coalesce(old_count, 0)
"""
