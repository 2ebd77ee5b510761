"""Exact medians for arbitrarily large groups.

Spark's ``median`` holds every distinct value of a group in the memory of one task. Clamping values
to a range that contains the middle values preserves the median, so large groups are clamped first.
The bounds are narrowed iteratively with histograms until few distinct values remain. Histograms
are partially aggregated before the shuffle, so no task receives a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import clamp
from kilowatch.operators.joins import KeyLookup

MAX_VALUES_IN_MEMORY = 1_000_000
_HISTOGRAM_BINS = 4096


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    aggregates: Sequence[Column] = (),
    max_values: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Compute the median of ``value`` per key as ``output_col``, plus any other ``aggregates``.

    The median of an even number of values is the mean of the middle two. Keys must not be null
    and values must be finite. ``df`` is scanned several times, so it should be materialized.
    """
    df = df.withColumn("_value", value)
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    large_groups = group_stats.where(F.col("_size") > max_values).withColumn(
        "_in_band", F.col("_size")
    )
    if large_groups.isEmpty():
        return df.groupBy(*keys).agg(F.median("_value").alias(output_col), *aggregates)

    bounds = KeyLookup(large_groups, keys, "_size")
    is_too_wide = (F.col("_in_band") > max_values) & (F.col("_low") < F.col("_high"))
    while not bounds.table.where(is_too_wide).isEmpty():
        bounds = KeyLookup(
            _narrow_median_bounds(bounds.attach(df), keys), keys, "_size"
        )
    rows_with_bounds = bounds.attach(df, "left")
    return rows_with_bounds.groupBy(*keys).agg(
        F.median(_clamped_value()).alias(output_col), *aggregates
    )


def _clamped_value() -> Column:
    return clamp(F.col("_value"), F.col("_low"), F.col("_high"))


def _narrow_median_bounds(
    rows_with_bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a histogram per group and narrow the bounds to the range containing the median."""
    value = _clamped_value()
    low = F.col("_low")
    high = F.col("_high")
    # Scale before subtracting to avoid overflow or underflow in the range width.
    scale = F.greatest(F.abs(low), F.abs(high))
    position = F.when(
        low < high, (value / scale - low / scale) / (high / scale - low / scale)
    )
    bins = rows_with_bounds.groupBy(
        *keys, "_size", F.floor(position * _HISTOGRAM_BINS).alias("_bin")
    ).agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("_value").between(low, high)).alias("_in_band"),
        F.min(value).alias("_least"),
        F.max(value).alias("_greatest"),
    )

    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_bin"))
    midpoint = F.col("_size") / 2
    median_bins = bins.withColumn("_through", cumulative_count).where(
        midpoint.between(F.col("_through") - F.col("_rows"), F.col("_through"))
    )
    # If the median falls between two bins, the middle values are the lower bin's maximum and
    # the upper bin's minimum.
    endpoints = (F.min("_greatest"), F.max("_least"))
    return median_bins.groupBy(*keys, "_size").agg(
        F.least(*endpoints).alias("_low"),
        F.greatest(*endpoints).alias("_high"),
        F.when(F.count("*") == 1, F.sum("_in_band")).otherwise(0).alias("_in_band"),
    )
