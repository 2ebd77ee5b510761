"""Numeric column expressions shared across jobs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meters report energy with at most this many decimals, so further digits of a sum are noise.
METER_DECIMALS = 6


def is_finite(col: Column | str) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one check works."""
    return F.abs(col) < math.inf


def round_half_up(col: Column, decimals: int | None = METER_DECIMALS) -> Column:
    """Round ``col`` half up to ``decimals`` places, or return it unchanged for ``None``.

    Spark's ``round`` converts via a decimal string, which takes a quarter of a usage aggregation's
    runtime. Plain arithmetic gives the same double unless the value is very large or near a tie.
    """
    if decimals is None:
        return col
    scale = 10.0**decimals
    scaled = col * scale
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.49) & (F.abs(rounded) < 1e12)
    return F.when(use_fast_path, rounded.try_cast("long") / scale).otherwise(
        F.round(col, decimals)
    )


def rounded_sum(col: Column | str, decimals: int | None = METER_DECIMALS) -> Column:
    """Sum ``col`` and round the result to remove order-dependent floating-point error."""
    return round_half_up(F.sum(col), decimals)


def sum_or_zero(col: Column | str) -> Column:
    """Sum ``col``, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def clamp(col: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``col`` between ``low`` and ``high``. Null bounds are ignored."""
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def deterministic_uniform(seed: int, salt: str, key: Column | str) -> Column:
    """Hash the arguments to a uniformly distributed number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.lit(salt), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32
