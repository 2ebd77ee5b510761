"""Synthetic readings for smoke testing and load testing a deployment.

Each tick produces one reading for a uniformly sampled household. Random values are derived from a
hash of the seed and the tick, so the same ticks produce the same readings on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.numbers import deterministic_uniform
from kilowatch.functions.times import to_micros
from kilowatch.operators.sequences import SlicedOrder


@dataclass(frozen=True)
class LoadProfile:
    """Readings are uniform in ``normal_kwh``, or ``spike_kwh`` with probability ``spike_chance``."""

    normal_kwh: tuple[float, float]
    spike_kwh: tuple[float, float]
    spike_chance: float
    decimals: int


# Built-in profiles: typical usage with rare spikes, and near-idle meters where every spike
# raises an alert. The default rate is one reading every 15 seconds across eight households.
PROFILES = {
    "coarse": LoadProfile((0.1, 0.8), (1.5, 3.0), spike_chance=0.05, decimals=2),
    "fine": LoadProfile((0.0005, 0.0015), (2.0, 2.5), spike_chance=0.15, decimals=6),
}
DEFAULT_HOUSEHOLDS = 8
DEFAULT_STEP = timedelta(seconds=15)


def generate_ticks(
    spark: SparkSession,
    count: int,
    start: datetime,
    step: timedelta = DEFAULT_STEP,
    per_step: int = 1,
) -> DataFrame:
    """Generate ``count`` evenly spaced ticks from ``start``, with ``per_step`` in each ``step``."""
    elapsed_micros = F.floor(F.col("id") / per_step * to_micros(step))
    event_time = F.timestamp_micros(F.unix_micros(F.lit(start)) + elapsed_micros)
    return spark.range(count).select(
        F.col("id").alias("tick"), event_time.alias("event_time")
    )


def stream_ticks(spark: SparkSession, per_batch: int = 1) -> DataFrame:
    """Stream ``per_batch`` ticks per micro-batch, using the batch timestamp as the event time."""
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=per_batch
    )
    return rate_stream.select(
        F.col("value").alias("tick"), F.current_timestamp().alias("event_time")
    )


def generate_readings(
    ticks: DataFrame,
    households: int = DEFAULT_HOUSEHOLDS,
    profile: LoadProfile = PROFILES["fine"],
    seed: int = 0,
) -> DataFrame:
    """Generate one reading per tick, with household IDs ``H001``, ``H002`` and so on."""
    household_id = F.format_string(
        "H%03d", _random_household_number(households, seed) + 1
    )
    return ticks.select(
        household_id.alias("household_id"), "event_time", _random_energy(profile, seed)
    )


def generate_roster_readings(
    roster: DataFrame,
    start: datetime,
    duration: timedelta,
    profile: LoadProfile = PROFILES["fine"],
    seed: int = 0,
) -> DataFrame:
    """Generate readings for ``roster`` over ``duration`` at the default per-household rate."""
    household_count = roster.count()
    step = DEFAULT_STEP * DEFAULT_HOUSEHOLDS
    tick_count = household_count * (duration // step)
    ticks = generate_ticks(
        roster.sparkSession, tick_count, start, step, per_step=max(household_count, 1)
    )

    digest = F.md5("household_id")
    hash_order = SlicedOrder([], [digest, "household_id"], [F.substring(digest, 1, 4)])
    numbered_roster = hash_order.sum_before(
        roster.select("household_id"), number=F.lit(1)
    )
    assigned_ticks = ticks.withColumn(
        "number", _random_household_number(household_count, seed)
    )
    household_ticks = assigned_ticks.join(numbered_roster, "number")
    return household_ticks.select(
        "household_id", "event_time", _random_energy(profile, seed)
    )


def _random_household_number(households: int, seed: int) -> Column:
    return F.floor(deterministic_uniform(seed, "household", "tick") * households)


def _random_energy(profile: LoadProfile, seed: int) -> Column:
    def sample_uniform(low: float, high: float) -> Column:
        return low + deterministic_uniform(seed, "energy", "tick") * (high - low)

    is_spike = deterministic_uniform(seed, "spike", "tick") < profile.spike_chance
    energy = F.when(is_spike, sample_uniform(*profile.spike_kwh)).otherwise(
        sample_uniform(*profile.normal_kwh)
    )
    return F.round(energy, profile.decimals).alias("energy_kwh")
