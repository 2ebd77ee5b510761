"""Queries on the appliance topic: running and windowed averages, rankings and robust statistics."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.operators.appliances import compute_appliance_averages
from kilowatch.operators.messages import (
    decode_appliance_messages,
    decode_valid_appliance_records,
    decode_timestamped_appliance_records,
)
from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import (
    REPLAY_CUTOFFS,
    Cutoffs,
    load_appliance_messages,
    create_appliance_replay,
)
from kilowatch.reports.appliances import (
    rank_appliances_daily,
    find_outliers,
    compute_robust_averages,
)
from kilowatch.streaming.appliances import (
    read_appliance_averages,
    read_appliance_windows,
    snapshot_folder,
    start_appliance_job,
    start_appliance_window_job,
)
from kilowatch.workspace import create_scratch_folder


def appliance_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average consumption per appliance from the stored messages, without cleaning."""
    return compute_appliance_averages(
        decode_appliance_messages(load_appliance_messages(spark, data_dir))
    )


def appliance_average_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the appliance averages as a single CSV snapshot in batch mode."""
    output_dir = create_scratch_folder(spark, "snapshot")
    snapshot_folder(output_dir).append(appliance_average(spark, data_dir))
    return read_appliance_averages(spark, output_dir)


def appliance_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the appliance topic, publishing the running averages as a full CSV snapshot."""
    output_dir = create_appliance_replay(spark, data_dir).play(start_appliance_job)
    return read_appliance_averages(spark, output_dir)


def appliance_average_on_trigger(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Keep the appliance job running on a processing-time trigger as deliveries arrive."""
    replay = create_appliance_replay(spark, data_dir, stops)
    launch_config = replace(
        replay.launch, until_caught_up=False, interval=timedelta(seconds=0.1)
    )
    with start_appliance_job(spark, replay.topic, replay.output, launch_config) as job:
        for _ in replay.deliveries():
            job.catch_up()
    return read_appliance_averages(spark, replay.output)


APPLIANCE_AVERAGES_SQL = f"""
WITH {sql.APPLIANCE_RECORDS_CTE}
SELECT appliance, avg(consumption) AS avg_consumption FROM records GROUP BY 1
"""


def appliance_average_restart(
    spark: SparkSession, data_dir: str, stops: Cutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Stop and resume the appliance job, and return the latest snapshot after each run."""
    replay = create_appliance_replay(spark, data_dir, stops)
    snapshots = []
    for delivery in replay.deliveries():
        replay.run(start_appliance_job)
        snapshot_df = read_appliance_averages(spark, replay.output)
        snapshots.append(snapshot_df.select(F.lit(delivery).alias("delivery"), "*"))
    return reduce(DataFrame.union, snapshots)


AVERAGES_PER_DELIVERY_SQL = f"""
WITH {sql.APPLIANCE_RECORDS_CTE}, numbered AS (SELECT *, {sql.DELIVERY_EXPR} FROM records)
SELECT runs.delivery, appliance, avg(consumption) AS avg_consumption
FROM (VALUES (1), (2), (3)) runs(delivery) JOIN numbered ON numbered.delivery <= runs.delivery
GROUP BY 1, 2
"""


def appliance_window_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each appliance's average and maximum consumption per closed 15-minute window."""
    output_dir = create_appliance_replay(spark, data_dir).play(
        start_appliance_window_job
    )
    return read_appliance_windows(spark, output_dir)


CLOSED_APPLIANCE_WINDOWS_SQL = f"""
WITH {sql.APPLIANCE_RECORDS_CTE}
SELECT appliance, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       avg(consumption) AS avg_consumption, max(consumption) AS max_consumption,
       count(*) AS record_count
FROM timed WHERE window_start + INTERVAL 20 MINUTE <= (SELECT max(event_time) FROM timed)
GROUP BY ALL
"""


def appliance_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank appliances by daily consumption, with their average and share of the daily total."""
    return rank_appliances_daily(
        decode_timestamped_appliance_records(load_appliance_messages(spark, data_dir))
    )


DAILY_RANKING_SQL = f"""
WITH {sql.APPLIANCE_RECORDS_CTE}, days AS (
    SELECT event_time::DATE AS usage_date, appliance, count(*) AS record_count,
           round(sum(consumption), 6) AS total_consumption, avg(consumption) AS avg_consumption,
           round(sum(sum(consumption)) OVER (PARTITION BY usage_date), 6) AS day_total
    FROM timed GROUP BY 1, 2
)
SELECT * EXCLUDE (day_total),
       CASE WHEN day_total > 0 THEN total_consumption / day_total END AS share,
       rank() OVER (PARTITION BY usage_date ORDER BY total_consumption DESC) AS day_rank
FROM days
"""


def appliance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers far from each appliance's median, such as values in the wrong unit."""
    return find_outliers(
        decode_valid_appliance_records(load_appliance_messages(spark, data_dir))
    )


OUTLIERS_SQL = f"""
WITH {sql.APPLIANCE_RECORDS_CTE}, centred AS (
    SELECT partition_id, msg_offset, appliance, consumption,
           median(consumption) OVER (PARTITION BY appliance) AS median_consumption
    FROM measured
)
SELECT *, median(abs(consumption - median_consumption)) OVER (PARTITION BY appliance) AS mad
FROM centred QUALIFY round(abs(consumption - median_consumption), 6) > round(10 * mad, 6)
"""


def appliance_robust_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each appliance's simple average alongside one that is robust to outliers."""
    return compute_robust_averages(
        decode_valid_appliance_records(load_appliance_messages(spark, data_dir))
    )
