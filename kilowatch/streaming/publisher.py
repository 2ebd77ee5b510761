"""Publish readings to the meter topic in the format that the household job consumes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kilowatch.operators.messages import encode_readings
from kilowatch.operators.usage import filter_finite_readings
from kilowatch.sources.topics import Topic
from kilowatch.streaming.launch import LaunchConfig, RunningJob


def publish_readings(readings: DataFrame, topic: Topic) -> None:
    """Publish a batch of readings, dropping incomplete and non-finite (invalid in JSON) ones."""
    topic.send(encode_readings(filter_finite_readings(readings)))


def start_publisher(
    readings: DataFrame, topic: Topic, launch: LaunchConfig
) -> RunningJob:
    """Publish a stream of readings with at-least-once delivery: a crash may resend a batch."""
    return launch.to_lazy_batches(
        readings, lambda batch_df, _: publish_readings(batch_df, topic)
    )
