"""Compute each household's usage baseline from its own history.

A household has at most one row per window, or 35,040 per year with 15-minute windows. Its history
therefore fits in one task, regardless of the number of underlying readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.binding import flatten_struct, let
from kilowatch.functions.times import DAY, HOUR, period_index, slot_of_day
from kilowatch.functions.vectors import array_sum

# Prevents a constant series from being flagged because of rounding error in its mean.
_TOLERANCE_KWH = 1e-7


def detect_anomalies(
    usage: DataFrame,
    lookback_days: int = 7,
    min_windows: int = 12,
    z_threshold: float = 3,
) -> DataFrame:
    """Return outlier windows, compared with the household's same hour in the lookback period."""
    total, mean, sd = map(
        F.col, ("total_energy_kwh", "baseline_mean_kwh", "baseline_sd_kwh")
    )
    baseline_window = (
        Window.partitionBy("household_id", slot_of_day("window_start", HOUR))
        .orderBy(period_index("window_start", DAY))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = usage.select(
        "household_id",
        "window_start",
        total,
        F.count(total).over(baseline_window).alias("baseline_count"),
        F.avg(total).over(baseline_window).alias("baseline_mean_kwh"),
        F.stddev_pop(total).over(baseline_window).alias("baseline_sd_kwh"),
    )
    return with_baseline.where(
        (F.col("baseline_count") >= min_windows)
        & _is_outlier(total, mean, sd, z_threshold)
    ).withColumn("direction", F.when(total > mean, "HIGH").otherwise("LOW"))


def compute_clipped_baselines(
    usage: DataFrame,
    min_windows: int = 30,
    z_threshold: float = 3,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute each household's sigma-clipped mean, standard deviation and suggested limit.

    Outliers are removed from the remaining totals until convergence or ``max_iterations``. All
    iterations run on a per-household array of totals, so only one shuffle is needed.
    """

    def clip(state: Column, _: Column) -> Column:
        inliers = F.filter(
            state.kept, lambda x: ~_is_outlier(x, state.mean, state.sd, z_threshold)
        )
        return F.when(state.is_settled, state).otherwise(
            let(inliers, lambda inliers: update_state(state, inliers))
        )

    def update_state(state: Column, inliers: Column) -> Column:
        converged_state = state.withField("is_settled", F.lit(True))
        is_unchanged = F.size(inliers) == F.size(state.kept)
        return F.when(is_unchanged, converged_state).otherwise(
            _clipping_state(inliers, state.passes + 1)
        )

    households = usage.groupBy("household_id").agg(
        F.count("*").alias("window_count"),
        F.collect_list("total_energy_kwh").alias("totals"),
    )
    iterations = F.array_repeat(F.lit(0), max_iterations)
    final_state = F.aggregate(
        iterations, _clipping_state(F.col("totals"), F.lit(0)), clip
    )
    return flatten_struct(
        households.where(F.col("window_count") >= min_windows), final_state
    ).select(
        "household_id",
        "window_count",
        F.size("kept").cast("long").alias("kept_count"),
        F.col("passes").alias("rounds"),
        F.col("mean").alias("mean_kwh"),
        F.col("sd").alias("sd_kwh"),
        (F.col("mean") + z_threshold * F.col("sd")).alias("suggested_limit_kwh"),
    )


def _is_outlier(total: Column, mean: Column, sd: Column, z_threshold: float) -> Column:
    return F.abs(total - mean) > z_threshold * sd + _TOLERANCE_KWH


def _clipping_state(inliers: Column, iteration_count: Column) -> Column:
    """Build the sigma-clipping state: the inlier totals with their mean and standard deviation."""

    def build_state(mean: Column) -> Column:
        sum_of_squares = F.aggregate(
            inliers, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        return F.struct(
            inliers.alias("kept"),
            mean.alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.size(inliers))).alias("sd"),
            iteration_count.alias("passes"),
            F.lit(False).alias("is_settled"),
        )

    return let(F.try_divide(array_sum(inliers), F.size(inliers)), build_state)
