"""Reports on power samples from current clamps on large-appliance circuits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.numbers import is_finite
from kilowatch.functions.times import HOUR, MINUTE, period_start
from kilowatch.operators.usage import window_start
from kilowatch.rules import DEFAULT_RULES, UsageRules


def filter_usable_circuit_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a non-null household, appliance and timestamp, and a finite power value."""
    non_null_samples = samples.dropna(
        subset=["household_id", "appliance", "sampled_at"]
    )
    return non_null_samples.where(is_finite("power_kw"))


def aggregate_circuit_windows(
    samples: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute energy and the number of minutes with samples, per circuit and window.

    A clamp reports about once a minute, so samples are downsampled to the maximum power per clock
    minute. Minutes without samples contribute no energy.
    """
    circuit_keys = ["household_id", "appliance"]
    power_per_minute = samples.groupBy(
        *circuit_keys, period_start("sampled_at", MINUTE).alias("minute")
    ).agg(F.max("power_kw").alias("power_kw"))
    return power_per_minute.groupBy(*circuit_keys, window_start(rules, "minute")).agg(
        (F.sum("power_kw") / (HOUR / MINUTE)).alias("energy_kwh"),
        F.count("*").alias("covered_minutes"),
    )
