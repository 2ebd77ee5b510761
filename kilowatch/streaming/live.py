"""Run the publisher, household job and appliance job in a single Spark application."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.sources.topics import Topic
from kilowatch.streaming.appliances import start_appliance_job
from kilowatch.streaming.guarded_usage import start_clock_guarded_usage_job
from kilowatch.streaming.launch import LaunchConfig, RunningJob, start_jobs
from kilowatch.streaming.publisher import start_publisher


def start_live_system(
    spark: SparkSession,
    meter_topic: Topic,
    appliance_topic: Topic,
    output: str,
    launch: LaunchConfig,
    readings: DataFrame,
    send_interval: timedelta | None = None,
    rules: UsageRules = DEFAULT_RULES,
) -> RunningJob:
    """Start both consumers, then a publisher that sends ``readings`` every ``send_interval``.

    The publisher waits until the consumers have resolved their starting offsets. A consumer that
    starts at the latest offset would otherwise skip the first readings as backlog. The household
    job uses the clock guard, so one far-future timestamp cannot permanently close every window.
    """
    usage_launch = launch.branch("household")
    consumers = start_jobs(
        lambda: start_clock_guarded_usage_job(
            spark, meter_topic, output, usage_launch, rules
        ),
        lambda: start_appliance_job(
            spark, appliance_topic, output, launch.branch("appliance")
        ),
    )
    publisher_launch = replace(launch.branch("publisher"), interval=send_interval)
    with consumers.stopping_on_error():
        consumers.wait_until_subscribed()
        return start_publisher(readings, meter_topic, publisher_launch) + consumers
