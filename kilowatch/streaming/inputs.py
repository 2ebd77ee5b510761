"""The meter and appliance input streams, each with its own data loss policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators.messages import decode_valid_readings
from kilowatch.sources.topics import Topic
from kilowatch.streaming.launch import LaunchConfig


def read_meter_stream(
    spark: SparkSession, topic: Topic, launch: LaunchConfig
) -> DataFrame:
    """Read raw meter messages. Data loss is tolerated because it affects only a few windows."""
    return launch.subscribe(spark, topic, tolerate_loss=True)


def read_valid_reading_stream(
    spark: SparkSession, topic: Topic, launch: LaunchConfig
) -> DataFrame:
    """Read and decode meter messages, keeping only valid readings."""
    return decode_valid_readings(read_meter_stream(spark, topic, launch))


def read_appliance_stream(
    spark: SparkSession, topic: Topic, launch: LaunchConfig
) -> DataFrame:
    """Read raw appliance messages. Fail on data loss, which permanently biases a running mean."""
    return launch.subscribe(spark, topic, tolerate_loss=False)
