"""Incrementally mirror a topic to Parquet so reports can read it beyond its retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch import schemas
from kilowatch.sinks.formats import PARQUET
from kilowatch.sources.topics import Topic
from kilowatch.streaming.launch import LaunchConfig, RunningJob


def start_mirror_job(
    spark: SparkSession, topic: Topic, output: str, launch: LaunchConfig
) -> RunningJob:
    """Start a job that appends each raw message exactly once. Data loss appears as offset gaps."""
    messages = launch.subscribe(spark, topic, tolerate_loss=True)
    return launch.to_folder(messages, f"{output}/messages", PARQUET)


def read_mirror(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages mirrored so far."""
    return PARQUET.read(spark, f"{output}/messages", schemas.MESSAGE_SCHEMA)
