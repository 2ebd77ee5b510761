"""Daily anomaly scoring to detect faults and tampering that stay below the alert limit.

Each day is represented by its deviations from the household's typical day, which controls for
household size and habits. The scale and correlation of these deviations are estimated across all
households, and the score is the day's Mahalanobis distance from that baseline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import clamp, rounded_sum
from kilowatch.functions.times import HOUR, slot_of_day, utc_date
from kilowatch.operators.usage import is_over_limit
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.workspace import materialize

# Daily signals, each mapped to the minimum spread used to standardize it:
#   level: typical window usage (lowered by a meter bypass)
#   base_load: minimum window usage (raised by a new constant load)
#   variation: variability within the day (absent for a stuck meter)
#   night_use: night usage relative to the whole day (shifted by a clock error)
#   reporting_rate: readings per window (lowered by a failing connection)
#   export: fraction of windows with net export
SIGNALS = {
    "level": 0.05,
    "base_load": 0.1,
    "variation": 0.1,
    "night_use": 0.05,
    "reporting_rate": 0.05,
    "export": 0.03,
}
ANOMALY_SCORE_THRESHOLD = 8.0

_NIGHT_HOURS = 6
# Window energy is clamped to these multiples of the household median and log-scaled,
# so that a single spike or idle window cannot dominate the day's score.
_RELATIVE_RANGE = (0.005, 50.0)
_MIN_VARIATION = 0.02
# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
# Clipping threshold (in spreads) and shrinkage factor for estimating correlations.
_LEARNING_CUT, _SHRINKAGE = 3.0, 0.2


@dataclass(frozen=True)
class DailyBaseline:
    """Deviation baseline: a centre and spread per signal, and the inverse correlation matrix."""

    centres: Sequence[float]
    spreads: Sequence[float]
    precision: Sequence[Sequence[float]]

    def standardized(self) -> dict[str, Column]:
        """Return a robust z-score expression for each signal."""
        signal_stats = zip(SIGNALS, self.centres, self.spreads)
        return {
            name: (F.col(name) - centre) / spread
            for name, centre, spread in signal_stats
        }

    def score(self, deviations: DataFrame) -> DataFrame:
        """Replace the signals with ``score``, the dominant ``main_signal`` and its ``direction``."""
        quadratic_form = " + ".join(
            f"{weight}D * {signal_a} * {signal_b}"
            for signal_a, weights in zip(SIGNALS, self.precision)
            for signal_b, weight in zip(SIGNALS, weights)
        )
        main_signal = F.greatest(
            *(
                F.struct(
                    F.abs(name),
                    F.lit(name.upper()).alias("name"),
                    F.col(name).alias("value"),
                )
                for name in SIGNALS
            )
        )
        return deviations.withColumns(self.standardized()).select(
            *deviations.drop(*SIGNALS).columns,
            F.sqrt(F.greatest(F.expr(quadratic_form), F.lit(0.0))).alias("score"),
            main_signal["name"].alias("main_signal"),
            F.when(main_signal["value"] < 0, "LOW")
            .otherwise("HIGH")
            .alias("direction"),
        )


def compute_daily_deviations(
    usage: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each signal's daily deviation from its median for the household.

    Days with few windows are less reliable, so deviations are weighted by the square root of the
    fraction of the day covered.
    """
    total = F.col("total_energy_kwh")
    household_window = Window.partitionBy("household_id")
    median = F.percentile(F.nullif(F.abs(total), F.lit(0.0)), 0.5).over(
        household_window
    )
    log_usage = F.log(clamp(F.abs(total) / F.col("median_kwh"), *_RELATIVE_RANGE))
    night_log_usage = F.avg(
        F.when(slot_of_day("window_start", HOUR) < _NIGHT_HOURS, log_usage)
    )
    daily_signals = (
        usage.withColumn("median_kwh", median)
        .groupBy("household_id", utc_date("window_start").alias("usage_date"))
        .agg(
            rounded_sum(total).alias("total_energy_kwh"),
            F.count("*").alias("window_count"),
            F.count_if(is_over_limit(rules)).alias("alert_count"),
            F.avg(log_usage).alias("level"),
            F.min(log_usage).alias("base_load"),
            F.log(F.stddev_pop(log_usage) + _MIN_VARIATION).alias("variation"),
            (night_log_usage - F.avg(log_usage)).alias("night_use"),
            F.log(F.avg("reading_count")).alias("reporting_rate"),
            F.avg((total < 0).cast("double")).alias("export"),
        )
    )
    coverage_weight = F.sqrt(F.col("window_count") / (24 * HOUR / rules.window))

    def weighted_deviation(signal: str) -> Column:
        signal_median = F.percentile(signal, 0.5, F.col("window_count")).over(
            household_window
        )
        return F.coalesce((F.col(signal) - signal_median) * coverage_weight, F.lit(0.0))

    return daily_signals.withColumns(
        {signal: weighted_deviation(signal) for signal in SIGNALS}
    )


def fit_daily_baseline(deviations: DataFrame) -> DailyBaseline:
    """Fit the baseline in two passes, using statistics that are robust to outliers."""
    summary = deviations.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in SIGNALS)
    ).first()
    q1, medians, q3 = np.array([quartiles or [0.0] * 3 for quartiles in summary]).T
    spreads = np.maximum((q3 - q1) / _STANDARD_NORMAL_IQR, list(SIGNALS.values()))
    identity = np.eye(len(SIGNALS))
    uncorrelated = DailyBaseline(medians.tolist(), spreads.tolist(), identity.tolist())

    clipped = {
        name: clamp(z_score, -_LEARNING_CUT, _LEARNING_CUT)
        for name, z_score in uncorrelated.standardized().items()
    }
    moment_exprs = [
        f"coalesce(avg({signal_a} * {signal_b}), 0)"
        for signal_a in SIGNALS
        for signal_b in SIGNALS
    ]
    moments = np.array(
        deviations.withColumns(clipped).selectExpr(*moment_exprs).first()
    ).reshape(identity.shape)
    scale = np.sqrt(np.maximum(moments.diagonal(), 1.0))
    correlation = (1 - _SHRINKAGE) * moments / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1.0)
    return DailyBaseline(
        medians.tolist(), spreads.tolist(), np.linalg.inv(correlation).tolist()
    )


def score_days(
    usage: DataFrame,
    threshold: float = ANOMALY_SCORE_THRESHOLD,
    rules: UsageRules = DEFAULT_RULES,
) -> DataFrame:
    """Score each household day. ``alert_count`` shows whether the fixed limit flagged it."""
    deviations = materialize(compute_daily_deviations(usage, rules))
    return (
        fit_daily_baseline(deviations)
        .score(deviations)
        .withColumn("is_unusual", F.col("score") > threshold)
    )
