"""Rankings and robust statistics of appliance consumption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.numbers import clamp, round_half_up, rounded_sum, safe_ratio
from kilowatch.functions.times import utc_date
from kilowatch.operators.joins import KeyLookup
from kilowatch.operators.medians import compute_exact_medians
from kilowatch.operators.sequences import SlicedOrder, with_rank
from kilowatch.schemas import MESSAGE_KEY
from kilowatch.workspace import materialize

_BREAKPOINT_SLICES = 1024


def rank_appliances_daily(records: DataFrame) -> DataFrame:
    """Rank appliances by daily total consumption, with record count, mean and share of the day."""
    appliance_totals = records.groupBy(
        utc_date("event_time").alias("usage_date"), "appliance"
    ).agg(
        F.count("*").alias("record_count"),
        F.sum("consumption").alias("consumption"),
        rounded_sum("consumption").alias("total_consumption"),
    )
    appliance_totals = materialize(appliance_totals)
    daily_totals = appliance_totals.groupBy("usage_date").agg(
        rounded_sum("consumption").alias("day_total")
    )
    ranked = with_rank(
        appliance_totals, "day_rank", "total_consumption", ["usage_date"]
    )
    # Safe to broadcast: one small row per date, regardless of the number of appliances.
    return ranked.join(F.broadcast(daily_totals), "usage_date").select(
        "usage_date",
        "appliance",
        "record_count",
        "total_consumption",
        (F.col("consumption") / F.col("record_count")).alias("avg_consumption"),
        safe_ratio(F.col("total_consumption"), F.col("day_total")).alias("share"),
        "day_rank",
    )


def find_outliers(records: DataFrame, mad_threshold: float = 10) -> DataFrame:
    """Find messages over ``mad_threshold`` median absolute deviations from the appliance median."""
    records = materialize(records.select(*MESSAGE_KEY, "appliance", "consumption"))
    is_outlier = round_half_up(F.abs(_deviation_from_median())) > round_half_up(
        mad_threshold * F.col("mad")
    )
    records_with_stats = _compute_robust_stats(records).attach(records)
    return records_with_stats.where(is_outlier).select(
        *records.columns, "median_consumption", "mad"
    )


def compute_robust_averages(records: DataFrame, mad_threshold: float = 2) -> DataFrame:
    """Compute each appliance's arithmetic mean and its outlier-resistant Huber mean.

    The Huber mean is the value at which the residuals sum to zero when each is clipped to
    ``mad_threshold`` median absolute deviations. It equals the median if that limit is 0.
    """
    records = materialize(records.select("appliance", "consumption"))
    stats_lookup = _compute_robust_stats(records)
    clip_limit = mad_threshold * F.col("mad")
    records_with_stats = stats_lookup.attach(records).where(clip_limit > 0)
    shifts = _solve_huber_shifts(
        records_with_stats.select(
            "appliance", (_deviation_from_median() / clip_limit).alias("score")
        )
    )
    huber_mean = F.col("median_consumption") + F.coalesce(
        F.col("shift") * clip_limit, F.lit(0)
    )
    return stats_lookup.table.join(shifts, "appliance", "left").select(
        "appliance",
        "record_count",
        "avg_consumption",
        huber_mean.alias("robust_consumption"),
    )


def _deviation_from_median() -> Column:
    return F.col("consumption") - F.col("median_consumption")


def _compute_robust_stats(records: DataFrame) -> KeyLookup:
    """Compute each appliance's count, mean, exact median and exact median absolute deviation."""
    keys = ["appliance"]
    count = F.count("*").alias("record_count")
    medians = compute_exact_medians(
        records, keys, F.col("consumption"), "median_consumption", [count]
    )
    records_with_median = KeyLookup(medians, keys, "record_count").attach(records)
    aggregates = [
        count,
        F.avg("consumption").alias("avg_consumption"),
        F.max("median_consumption").alias("median_consumption"),
    ]
    stats = compute_exact_medians(
        records_with_median, keys, F.abs(_deviation_from_median()), "mad", aggregates
    )
    return KeyLookup(stats, keys, "record_count")


def _solve_huber_shifts(scores: DataFrame) -> DataFrame:
    """Solve sum(clamp(score - t, -1, 1)) = 0 for each appliance and return t as ``shift``.

    Scores are centred on the median, so t lies in [-1, 1]. On that interval the sum is decreasing
    and piecewise linear, with one breakpoint (``kink``) per score: where a positive score's term
    drops below 1, or a non-positive score's term reaches -1. Cumulative sums over the breakpoints
    give each segment's slope and intercept, which yields the exact root in a single pass.
    """
    score = clamp(F.col("score"), -2.0, 2.0)
    is_positive = score > 0
    breakpoint_col = F.when(is_positive, score - 1).otherwise(score + 1)
    breakpoints = scores.groupBy("appliance", breakpoint_col.alias("kink")).agg(
        F.sum(F.when(is_positive, 1).otherwise(-1)).alias("slope_step"),
        F.sum(F.when(is_positive, score - 1).otherwise(-1 - score)).alias("level_step"),
        F.count_if(~is_positive).alias("first_slope"),
        F.sum(F.when(is_positive, 1).otherwise(score)).alias("first_level"),
    )
    breakpoints = materialize(breakpoints)
    initial_segments = breakpoints.groupBy("appliance").agg(
        F.lit(-2.0).alias("kink"),
        F.sum("first_slope").alias("slope_step"),
        F.sum("first_level").alias("level_step"),
    )
    by_breakpoint = SlicedOrder(
        ["appliance"], ["kink"], [F.floor(F.col("kink") * _BREAKPOINT_SLICES)]
    )
    segments = by_breakpoint.sum_before(
        initial_segments.unionByName(breakpoints.select(initial_segments.columns)),
        slope=F.col("slope_step"),
        level=F.col("level_step"),
    )
    # A segment equals level - slope * t up to its breakpoint. The first to reach zero has the root.
    root = F.try_divide("level", "slope")
    candidate_segments = segments.where(root <= F.col("kink"))
    return candidate_segments.groupBy("appliance").agg(
        F.min_by(root, "kink").alias("shift")
    )
