"""Queries that train and apply models on archived data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kilowatch.functions.times import DAY
from kilowatch.models import (
    baselines,
    disaggregation,
    forecast,
    level_shifts,
    peers,
    risk,
    shapes,
    unusual_days,
)
from kilowatch.operators.messages import decode_timestamped_appliance_records
from kilowatch.operators.usage import aggregate_hourly_usage
from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import (
    load_appliance_messages,
    load_circuit_samples,
    load_usable_readings,
    load_usage_windows,
)
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sources.tables import POWER_SAMPLES
from kilowatch.workspace import materialize, create_scratch_folder

# Default start of the holdout week, which is used for evaluation and excluded from training.
HOLDOUT_START = datetime(2025, 2, 3, tzinfo=UTC)
HOLDOUT_DURATION = 7 * DAY
# By default, predictions outside a backtest start immediately after the holdout week.
PREDICTION_START = HOLDOUT_START + HOLDOUT_DURATION


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 15-minute windows with unusually high or low usage for the household and hour."""
    return baselines.detect_anomalies(load_usage_windows(spark, data_dir))


ANOMALIES_SQL = f"""
WITH {sql.USABLE_WINDOWS_CTE}, lookbacks AS (
    SELECT *, date_trunc('hour', window_start) - to_days(unnest(range(1, 8))) AS hour_start
    FROM usage
), earlier AS (
    SELECT household_id, date_trunc('hour', window_start) AS hour_start, total_energy_kwh AS kwh
    FROM usage
)
SELECT household_id, window_start, total_energy_kwh, count(*) AS baseline_count,
       avg(kwh) AS baseline_mean_kwh, stddev_pop(kwh) AS baseline_sd_kwh,
       if(total_energy_kwh > baseline_mean_kwh, 'HIGH', 'LOW') AS direction
FROM lookbacks JOIN earlier USING (household_id, hour_start) GROUP BY 1, 2, 3
HAVING baseline_count >= 12
   AND abs(total_energy_kwh - baseline_mean_kwh) > 3 * baseline_sd_kwh + 1e-7
"""


def clipped_usage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alert threshold for each household from its sigma-clipped 15-minute usage."""
    return baselines.compute_clipped_baselines(load_usage_windows(spark, data_dir))


CLIPPED_BASELINES_SQL = f"""
WITH RECURSIVE {sql.USABLE_WINDOWS_CTE}, kept(pass, household_id, kwh) AS (
    SELECT 0, household_id, total_energy_kwh FROM usage
    UNION ALL
    SELECT pass + 1, household_id, kwh FROM kept WHERE pass < 10
    WINDOW own AS (PARTITION BY household_id)
    QUALIFY abs(kwh - avg(kwh) OVER own) <= 3 * stddev_pop(kwh) OVER own + 1e-7
), passes AS (
    SELECT household_id, pass, count(*) AS size, avg(kwh) AS mean, stddev_pop(kwh) AS sd
    FROM kept GROUP BY 1, 2
)
SELECT household_id, max(size) AS window_count, min(size) AS kept_count,
       (count(DISTINCT size) - 1)::INT AS rounds, arg_max(mean, pass) AS mean_kwh,
       arg_max(sd, pass) AS sd_kwh, mean_kwh + 3 * sd_kwh AS suggested_limit_kwh
FROM passes GROUP BY 1 HAVING window_count >= 30
"""


def usage_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each household's likeliest daily usage change point, e.g. a bypass or new heater."""
    daily_usage = level_shifts.aggregate_complete_days(
        load_usable_readings(spark, data_dir)
    )
    return level_shifts.find_change_points(daily_usage)


LEVEL_SHIFTS_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE}, days AS (
    SELECT household_id, event_time::DATE AS day, round(sum(energy_kwh), 6) AS kwh
    FROM usable GROUP BY 1, 2 HAVING count(DISTINCT hour(event_time)) = 24
), sides AS (
    SELECT household_id, split.day AS shift_date, days.kwh,
           if(days.day < split.day, days.kwh, NULL) AS earlier,
           if(days.day < split.day, NULL, days.kwh) AS later
    FROM days split JOIN days USING (household_id)
), splits AS (
    SELECT household_id, shift_date, count(earlier) AS days_before, count(later) AS days_after,
           avg(earlier) AS mean_before_kwh, avg(later) AS mean_after_kwh,
           var_pop(earlier) * days_before + var_pop(later) * days_after AS cost,
           var_pop(kwh) * count(*) AS undivided
    FROM sides GROUP BY 1, 2 HAVING least(days_before, days_after) >= 3
), best AS (
    FROM splits QUALIFY cost <= min(cost) OVER (PARTITION BY household_id) + 1e-6
)
SELECT * EXCLUDE (cost, undivided),
       if(undivided > 1e-6, round(1 - cost / undivided, 9), NULL) AS explained_share
FROM best QUALIFY shift_date = min(shift_date) OVER (PARTITION BY household_id)
"""


def similar_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each household's five nearest neighbors by daily load profile."""
    return peers.find_nearest_peers(load_usage_windows(spark, data_dir))


def load_shape_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save four daily load shape clusters, and assign each complete day to one."""
    daily_shapes = materialize(
        shapes.compute_daily_load_shapes(
            aggregate_hourly_usage(load_usable_readings(spark, data_dir))
        )
    )
    model = shapes.fit_load_shape_model(daily_shapes)
    model_folder = BatchFolder(
        model_dir or create_scratch_folder(spark, "shapes"), shapes.CLUSTER_SHAPE_SCHEMA
    )
    model_folder.append(model.learned_shapes(spark))
    return model.assign(daily_shapes)


def usage_forecast_day_ahead(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Backtest day-ahead hourly household forecasts against a flat baseline on a holdout week."""
    hourly_usage = aggregate_hourly_usage(load_usable_readings(spark, data_dir))
    return forecast.backtest_forecast(
        hourly_usage, held_out_from, held_out_from + HOLDOUT_DURATION
    )


def usage_forecast_coming_day(
    spark: SparkSession, data_dir: str, midnight: datetime = PREDICTION_START
) -> DataFrame:
    """Forecast hourly usage for every known household on a day with no readings yet."""
    return forecast.forecast_day(
        aggregate_hourly_usage(load_usable_readings(spark, data_dir)), midnight
    )


def alert_risk_next_window(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Backtest alert probabilities on a holdout week, as of each 15-minute window's start."""
    readings = load_usable_readings(spark, data_dir)
    return risk.backtest_risk_model(
        readings, held_out_from, held_out_from + HOLDOUT_DURATION
    )


def alert_risk_coming_window(
    spark: SparkSession, data_dir: str, start: datetime = PREDICTION_START
) -> DataFrame:
    """Predict each reporting household's alert probability for the next 15-minute window."""
    return risk.predict_next_window_risk(load_usable_readings(spark, data_dir), start)


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each household-day for signs of faults or tampering that do not trigger alerts."""
    return unusual_days.score_days(load_usage_windows(spark, data_dir))


def appliance_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each logged 15-minute high-usage window into estimated energy per appliance."""
    records = decode_timestamped_appliance_records(
        load_appliance_messages(spark, data_dir)
    )
    signatures = disaggregation.fit_appliance_signatures(records)
    return disaggregation.disaggregate(POWER_SAMPLES.read(spark, data_dir), signatures)


def clamp_trained_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate logged 15-minute high-usage windows using signatures fitted to clamp data."""
    signatures = disaggregation.fit_circuit_signatures(
        load_circuit_samples(spark, data_dir)
    )
    return disaggregation.disaggregate(POWER_SAMPLES.read(spark, data_dir), signatures)
