"""Logistic regression model for the probability of an alert in a household's next window."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import clamp
from kilowatch.functions.times import HOUR, slot_of_day
from kilowatch.operators.usage import aggregate_windows, is_over_limit, usage_aggregates
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.workspace import materialize

FEATURES = (
    "previous_level",
    "earlier_level",
    "closing_level",
    "previous_alerted",
    "both_alerted",
    "hour_level",
    "hour_log_odds",
)

# Pseudo-counts for smoothing alert rates: 0.5 alerts in 10 windows for each household, and
# 8 windows at the household's own rate for each hour of the day.
_PRIOR_ALERTS = 0.5
_PRIOR_WINDOWS = 10
_PRIOR_HOUR_WINDOWS = 8
# Energy is clamped to these multiples of the limit and log-scaled so that spikes cannot dominate.
_LEVEL_RANGE = (0.025, 4.0)
# Coefficients are rounded because their last digits depend on task completion order.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class RiskModel:
    """Models the log-odds of an alert as an intercept plus a weighted sum of features."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def risk(self) -> Column:
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def build_risk_features(
    readings: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Build features and the ``alerted`` label for each window that directly follows another.

    Features use only data available at the window start: usage and alerts in the previous two
    windows, the last reading, and the household's history for the same hour of the day.
    """

    def log_scale(energy: Column) -> Column:
        return F.log(clamp(energy / rules.limit_kwh, *_LEVEL_RANGE))

    last_reading = F.max(F.struct("event_time", "energy_kwh"))["energy_kwh"]
    aggregates = [*usage_aggregates(rules), last_reading.alias("last_kwh")]
    total = F.col("total_energy_kwh")
    alert_flag = is_over_limit(rules).cast("double")
    by_time = Window.partitionBy("household_id").orderBy("window_start")
    history_window = by_time.rowsBetween(Window.unboundedPreceding, -1)
    same_hour_window = history_window.partitionBy("household_id", "hour")

    def smoothed_alert_rate(
        window_spec: Window, prior_alerts: Column | float, prior_windows: int
    ) -> Column:
        alert_count = F.count_if(is_over_limit(rules)).over(window_spec)
        return (alert_count + prior_alerts) / (
            F.count("*").over(window_spec) + prior_windows
        )

    hour_rate = smoothed_alert_rate(
        same_hour_window, _PRIOR_HOUR_WINDOWS * F.col("rate"), _PRIOR_HOUR_WINDOWS
    )
    earlier_alerted = is_over_limit(rules, "earlier_kwh").cast("int")
    return (
        aggregate_windows(readings, "household_id", aggregates, rules)
        .withColumns(
            {
                "hour": slot_of_day("window_start", HOUR),
                "alerted": is_over_limit(rules),
                "follows": F.lag("window_end").over(by_time) == F.col("window_start"),
                "previous_kwh": F.lag(total).over(by_time),
                "earlier_kwh": F.coalesce(
                    *(F.lag(total, offset).over(by_time) for offset in (2, 1))
                ),
                "closing_kwh": F.lag(F.col("last_kwh") * F.col("reading_count")).over(
                    by_time
                ),
                "previous_alerted": F.lag(alert_flag).over(by_time),
                "rate": smoothed_alert_rate(
                    history_window, _PRIOR_ALERTS, _PRIOR_WINDOWS
                ),
            }
        )
        .withColumns(
            {
                "hour_rate": hour_rate,
                "hour_level": F.avg(log_scale(total)).over(same_hour_window),
            }
        )
        .where("follows")
        .withColumns(
            {
                "previous_level": log_scale(F.col("previous_kwh")),
                "earlier_level": log_scale(F.col("earlier_kwh")),
                "closing_level": log_scale(F.col("closing_kwh")),
                "both_alerted": F.col("previous_alerted") * earlier_alerted,
                "hour_level": F.coalesce(
                    "hour_level", log_scale(F.col("previous_kwh"))
                ),
                "hour_log_odds": F.log(F.col("hour_rate") / (1 - F.col("hour_rate"))),
            }
        )
        .select("household_id", "window_start", "previous_kwh", "alerted", *FEATURES)
    )


def fit_risk_model(training_data: DataFrame) -> RiskModel:
    """Fit the model, falling back to the smoothed base rate if either class is missing."""
    row_count, alert_count = training_data.agg(
        F.count("*"), F.count_if("alerted")
    ).first()
    if alert_count in (0, row_count):
        base_rate = (alert_count + _PRIOR_ALERTS) / (row_count + _PRIOR_WINDOWS)
        return RiskModel(math.log(base_rate / (1 - base_rate)))
    examples = training_data.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("alerted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / row_count, tol=1e-4).fit(examples)
    weights = [round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients]
    return RiskModel(
        round(model.intercept, _WEIGHT_DECIMALS), dict(zip(FEATURES, weights))
    )


def backtest_risk_model(
    readings: DataFrame,
    train_until: datetime,
    test_until: datetime,
    rules: UsageRules = DEFAULT_RULES,
) -> DataFrame:
    """Train on windows before ``train_until`` and predict ``risk`` from then to ``test_until``."""
    features = materialize(
        build_risk_features(readings.where(F.col("event_time") < test_until), rules)
    )
    model = fit_risk_model(
        features.where(F.col("window_start") <= train_until - rules.window)
    )
    test_data = features.where(F.col("window_start") >= train_until)
    return test_data.withColumn("risk", model.risk()).drop(*FEATURES)


def predict_next_window_risk(
    readings: DataFrame, start: datetime, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Predict ``risk`` in the window at ``start`` for households active in the previous window."""
    history = readings.where(F.col("event_time") < start)
    recent_readings = history.where(F.col("event_time") >= start - rules.window)
    placeholders = recent_readings.select(
        "household_id", F.lit(start).alias("event_time")
    )
    padded_readings = history.unionByName(placeholders, allowMissingColumns=True)
    return backtest_risk_model(
        padded_readings, start, start + rules.window, rules
    ).drop("alerted")
