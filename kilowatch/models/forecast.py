"""Forecast each household's hourly energy usage one day ahead.

Hourly usage follows a daily pattern with rare, large spikes, so medians predict it better than
means. The forecast blends several statistics of the household's previous days, using weights fitted
across all households.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import is_finite
from kilowatch.functions.times import DAY, HOUR, HOURS_PER_DAY, is_weekend, slot_of_day
from kilowatch.functions.vectors import sorted_median
from kilowatch.workspace import materialize

# Each predictor is a rolling median for the same hour of day: over the last 28 days with data, the
# last 8 of the same day type (weekday or weekend), and the last 3, which tracks recent changes.
PREDICTORS = ("usual_kwh", "day_type_kwh", "recent_kwh")

_WEIGHT_STEPS = 5


def build_forecast_features(
    hourly_usage: DataFrame, train_until: datetime
) -> DataFrame:
    """Return ``actual_kwh``, the predictors and ``baseline_kwh`` per household and hour.

    The predictors use earlier dates only. The baseline is the household's median hourly usage
    before ``train_until``, and is the fallback for a predictor with no history.
    """
    actual = F.col("actual_kwh")
    by_household = Window.partitionBy("household_id")
    same_hour = Window.partitionBy("household_id", "hour").orderBy("hour_start")
    same_day_type = Window.partitionBy("household_id", "hour", "is_weekend").orderBy(
        "hour_start"
    )
    lookback_windows = {
        "usual_kwh": same_hour.rowsBetween(-28, -1),
        "day_type_kwh": same_day_type.rowsBetween(-8, -1),
        "recent_kwh": same_hour.rowsBetween(-3, -1),
    }
    training_actual = F.when(F.col("hour_start") < train_until, actual)
    finite_actual = F.when(is_finite(actual), actual)
    base_features = hourly_usage.select(
        "household_id",
        F.col("window_start").alias("hour_start"),
        F.col("total_energy_kwh").alias("actual_kwh"),
        slot_of_day("window_start", HOUR).alias("hour"),
        is_weekend("window_start").alias("is_weekend"),
    )
    return (
        base_features.withColumn(
            "baseline_kwh", F.percentile(training_actual, 0.5).over(by_household)
        )
        .withColumns(
            {
                name: F.collect_list(finite_actual).over(window)
                for name, window in lookback_windows.items()
            }
        )
        .withColumns({name: F.sort_array(name) for name in PREDICTORS})
        .withColumns({name: sorted_median(F.col(name)) for name in PREDICTORS})
        .withColumn("has_history", F.isnotnull("day_type_kwh"))
        .withColumns(
            {name: F.coalesce(name, "usual_kwh", "baseline_kwh") for name in PREDICTORS}
        )
        .drop("hour", "is_weekend")
    )


def fit_blend(training_features: DataFrame) -> dict[str, float]:
    """Find the predictor weights that minimize absolute error, using a single-pass grid search.

    Weights are non-negative and sum to 1, so a few outlier households cannot distort the fit as
    they could in an unconstrained regression.
    """
    steps = range(_WEIGHT_STEPS, -1, -1)
    weight_grid = [
        {name: step / _WEIGHT_STEPS for name, step in zip(PREDICTORS, combination)}
        for combination in product(steps, repeat=len(PREDICTORS))
        if sum(combination) == _WEIGHT_STEPS
    ]
    error_exprs = [
        F.sum(F.abs(F.col("actual_kwh") - blend_predictors(weights)))
        for weights in weight_grid
    ]
    errors = (
        training_features.where(F.col("has_history") & is_finite("actual_kwh"))
        .agg(*error_exprs)
        .first()
    )
    return min(zip(weight_grid, errors), key=lambda candidate: candidate[1] or 0)[0]


def blend_predictors(weights: Mapping[str, float]) -> Column:
    """Return the forecast as a weighted sum of the predictors."""
    return F.expr(
        " + ".join(f"{weight}D * {name}" for name, weight in weights.items() if weight)
    )


def backtest_forecast(
    hourly_usage: DataFrame, train_until: datetime, test_until: datetime
) -> DataFrame:
    """Train on data before ``train_until``, then forecast those households up to ``test_until``."""
    history = hourly_usage.where(F.col("window_start") < test_until)
    features = materialize(build_forecast_features(history, train_until))
    is_training = F.col("hour_start") < train_until
    forecast = blend_predictors(fit_blend(features.where(is_training)))
    return features.where(~is_training & F.isnotnull("baseline_kwh")).select(
        "household_id",
        "hour_start",
        "actual_kwh",
        "baseline_kwh",
        F.when(is_finite(forecast), forecast).otherwise(0.0).alias("predicted_kwh"),
    )


def forecast_day(hourly_usage: DataFrame, day_start: datetime) -> DataFrame:
    """Forecast the 24 hours from ``day_start`` for every household with earlier readings."""
    history = hourly_usage.where(F.col("window_start") < day_start)
    hours = F.array(*(F.lit(day_start + hour * HOUR) for hour in range(HOURS_PER_DAY)))
    future_rows = (
        history.select("household_id")
        .distinct()
        .withColumn("window_start", F.explode(hours))
    )
    timeline = history.unionByName(future_rows, allowMissingColumns=True)
    predictions = backtest_forecast(timeline, day_start, day_start + DAY)
    return predictions.select("household_id", "hour_start", "predicted_kwh")
