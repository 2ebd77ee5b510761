"""Check the physical plan properties that queries rely on to scale."""

from __future__ import annotations

import re
from functools import partial
from unittest import mock

import pytest
from pyspark import SparkContext

from kilowatch.filesystem import HadoopPath
from kilowatch.operators.joins import KeyLookup
from kilowatch.plans import (
    alert_history,
    backfill,
    consumption,
    household_job,
    learning,
    meter_faults,
    power_loggers,
    topic_health,
)
from kilowatch.reports import alerts
from tests.plans import capture_query_plans, count


@pytest.fixture
def plan_of(spark, tiny_dir):
    return lambda query: capture_query_plans(lambda: query(spark, tiny_dir))


def test_high_usage_alerts_decode_once_and_shuffle_once(plan_of):
    plan = plan_of(household_job.high_usage_alerts)
    assert plan.count("from_json(StructField(timestamp") == 1
    assert (
        plan.count("from_json(") == 3
    ), "two check incomplete payloads and infinite numbers"
    assert count("Exchange", plan) == 1
    assert "partial_sum" in plan
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize(("stored_bytes", "shuffles"), [(3 << 20, 2), (100 << 40, 1)])
def test_payloads_are_repartitioned_only_when_scan_parallelism_is_low(
    plan_of, stored_bytes, shuffles
):
    with (
        mock.patch.object(HadoopPath, "size", return_value=stored_bytes),
        mock.patch.object(SparkContext, "defaultParallelism", 8),
    ):
        assert count("Exchange", plan_of(household_job.high_usage_alerts)) == shuffles


def test_null_filters_are_pushed_down_to_archive_scan(plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)", plan_of(backfill.archive_usage_windows)
    )
    for column in ("household_id", "event_time", "energy_kwh"):
        assert f"IsNotNull({column})" in pushed_filters


def test_offset_gaps_prunes_payload_column(plan_of):
    assert "value" not in " ".join(
        re.findall(r"ReadSchema: .*", plan_of(topic_health.offset_gaps))
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (backfill.archive_high_usage_alerts, 1),
        (alert_history.alert_episodes, 2),
        (alert_history.alert_threshold_sweep, 3),
        (consumption.household_daily_summary, 2),
        (consumption.usage_gap_fill, 2),
        (consumption.interval_energy_allocation, 3),
        (learning.baseline_anomalies, 2),
        (learning.usage_level_shifts, 2),
        (learning.clipped_usage_baseline, 2),
        (meter_faults.reporting_gaps, 2),
        (power_loggers.power_to_usage, 2),
        (power_loggers.voltage_excursions, 3),
    ],
)
def test_reports_scan_once_without_python_udfs_or_cross_joins(plan_of, query, shuffles):
    plan = plan_of(query)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, shuffles)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_stuck_runs_scan_once_for_skew_detection_and_once_for_runs(plan_of):
    assert count("Scan parquet", plan_of(meter_faults.stuck_meter_runs)) == 2


def test_topic_health_scans_each_topic_once(plan_of):
    plan = plan_of(topic_health.topic_health_hourly)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (2, 2)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_alert_causes_scan_twice_with_or_without_broadcast(plan_of, max_broadcast):
    with mock.patch.object(
        alerts, "KeyLookup", partial(KeyLookup, max_broadcast=max_broadcast)
    ):
        assert count("Scan parquet", plan_of(alert_history.alert_causes)) == 2
