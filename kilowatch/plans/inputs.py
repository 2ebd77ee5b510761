"""Input loaders shared by the named queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators.messages import decode_valid_readings
from kilowatch.operators.usage import filter_finite_readings, aggregate_usage
from kilowatch.reports.circuits import filter_usable_circuit_samples
from kilowatch.sources.tables import (
    APPLIANCE_MESSAGES,
    CIRCUIT_SAMPLES,
    METER_MESSAGES,
    METER_READINGS,
)
from kilowatch.streaming.replay import Replay

# Default restart points for a replay. Both fall mid-window during the evening peak.
REPLAY_CUTOFFS = (
    datetime(2025, 2, 12, 18, 22, tzinfo=UTC),
    datetime(2025, 2, 14, 18, 22, tzinfo=UTC),
)

Cutoffs = Sequence[datetime]


def load_meter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored meter topic, partitioned for parallel decoding."""
    return METER_MESSAGES.topic(spark, data_dir).replay(spark)


def load_appliance_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored appliance topic, partitioned for parallel decoding."""
    return APPLIANCE_MESSAGES.topic(spark, data_dir).replay(spark)


def load_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings from the stored meter topic."""
    return decode_valid_readings(load_meter_messages(spark, data_dir))


def load_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived readings with a household ID, an event time and a finite energy value."""
    return filter_finite_readings(METER_READINGS.read(spark, data_dir))


def load_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usable archived readings and aggregate them into 15-minute usage windows."""
    return aggregate_usage(load_usable_readings(spark, data_dir))


def load_circuit_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usable samples from the current clamps on appliance circuits."""
    return filter_usable_circuit_samples(CIRCUIT_SAMPLES.read(spark, data_dir))


def create_meter_replay(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = (), **options
) -> Replay:
    """Create a replay of the stored meter topic, forwarding ``options`` to ``Replay``."""
    return Replay(spark, METER_MESSAGES.topic(spark, data_dir), cutoffs, **options)


def create_appliance_replay(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = ()
) -> Replay:
    """Create a replay of the stored appliance topic."""
    return Replay(
        spark, APPLIANCE_MESSAGES.topic(spark, data_dir), cutoffs, payloads_only=True
    )
