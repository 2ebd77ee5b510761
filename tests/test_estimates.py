"""Tests comparing sketches with exact results, and the Huber mean with a bisection reference."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatch.plans import appliances, consumption, topic_health, usage_streams
from kilowatch.plans import shared_sql as sql
from kilowatch.reports.appliances import compute_robust_averages
from kilowatch.reports.consumption import (
    estimate_active_households,
    build_hourly_household_sketches,
)
from kilowatch.reports.topics import find_heavy_hitters
from tests.comparing import run_sql
from tests.rows import utc_time, make_df, collect_sorted


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_grouped_values(query: str, data_dir: str) -> dict[object, np.ndarray]:
    """Run a SQL query and group the values of its second column by its first column."""
    groups = defaultdict(list)
    for key, value in zip(*run_sql(query, data_dir).to_pydict().values()):
        groups[key].append(value)
    return {key: np.array(values) for key, values in groups.items()}


def assert_quantiles(estimates, values: np.ndarray, rank_error: float) -> None:
    assert list(estimates) == sorted(estimates)
    for probability, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        assert estimate in values
        assert np.mean(values < estimate) <= probability + rank_error
        assert np.mean(values <= estimate) >= probability - rank_error


def test_usage_quantiles_are_within_rank_error(spark, data_dir):
    query = f"WITH {sql.USABLE_WINDOWS_CTE} SELECT household_id, total_energy_kwh FROM usage"
    totals = {
        ("HOUSEHOLD", key): values
        for key, values in query_grouped_values(query, data_dir).items()
    }
    totals["FLEET", None] = np.concatenate(list(totals.values()))
    result = consumption.approx_usage_quantiles(spark, data_dir)
    for scope, household, count, *estimates in collect_sorted(result):
        values = totals.pop((scope, household))
        assert count == len(values)
        assert_quantiles(estimates, values, rank_error=0.002)
    assert not totals


def test_arrival_delay_quantiles_are_within_rank_error(spark, data_dir):
    query = f"""WITH {sql.TOPIC_READINGS_CTE}
        SELECT date_trunc('hour', arrived_at), (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6
        FROM readings"""
    delays_by_hour = query_grouped_values(query, data_dir)
    result = usage_streams.approx_arrival_delay_stream(spark, data_dir)
    for hour, count, delayed_count, *estimates in collect_sorted(result):
        values = delays_by_hour.pop(hour.replace(tzinfo=None))
        assert (count, delayed_count) == (len(values), np.sum(values > 300))
        assert_quantiles(estimates, values, rank_error=0.005)
    assert not delays_by_hour


def test_active_household_estimates_are_within_five_percent(spark, data_dir):
    senders_by_period = {}
    for grain in ("HOUR", "DAY", "MONTH"):
        query = f"""WITH {sql.ARCHIVE_READINGS_CTE}
            SELECT date_trunc('{grain}', event_time)::TIMESTAMP, household_id FROM usable"""
        for start, senders in query_grouped_values(query, data_dir).items():
            senders_by_period[grain, start.replace(tzinfo=UTC)] = senders
    result = consumption.approx_active_households(spark, data_dir)
    for grain, start, count, estimate in collect_sorted(result):
        senders = senders_by_period.pop((grain, start))
        assert count == len(senders)
        assert 1 <= estimate == pytest.approx(len(set(senders)), rel=0.05, abs=2)
    assert not senders_by_period


def test_household_sketches_stay_accurate_at_high_cardinality(spark):
    readings_df = spark.range(600_000).select(
        (F.col("id") % 200_003).cast("string").alias("household_id"),
        F.timestamp_seconds(F.col("id") / 100_000 * 3600).alias("event_time"),
    )
    estimates = collect_sorted(
        estimate_active_households(build_hourly_household_sketches(readings_df)),
        "approx_households",
    )
    exact_counts = [100_000] * 6 + [200_003] * 2
    assert [estimate for (estimate,) in estimates] == pytest.approx(
        exact_counts, rel=0.05
    )


def assert_heavy_hitters(reported: list[tuple], senders: np.ndarray) -> None:
    exact_counts = dict(zip(*np.unique(senders, return_counts=True)))
    heavy_hitters = {
        sender for sender, count in exact_counts.items() if count * 100 >= len(senders)
    }
    assert heavy_hitters <= {sender for sender, _, _ in reported}
    for sender, daily_count, estimate in reported:
        assert daily_count == len(senders)
        assert exact_counts[sender] >= 0.005 * len(senders)
        assert abs(estimate - exact_counts[sender]) <= 0.005 * len(senders)


def test_finds_daily_heavy_hitters(spark, data_dir):
    query = f"WITH {sql.TOPIC_READINGS_CTE} SELECT arrived_at::DATE, household_id FROM readings"
    reported = collect_sorted(topic_health.approx_heavy_senders(spark, data_dir))
    for day, senders in query_grouped_values(query, data_dir).items():
        assert_heavy_hitters([row[1:] for row in reported if row[0] == day], senders)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    senders = (
        ["hot"] * 66_000
        + ["edge"] * 2_000
        + ["light"] * 999
        + list(map(str, range(131_001)))
    )
    Random(7).shuffle(senders)
    ids_df = make_df(spark, "household_id STRING", zip(senders))
    readings_df = ids_df.withColumn("arrived_at", F.lit(utc_time("10:00")))
    assert_heavy_hitters(
        [row[1:] for row in collect_sorted(find_heavy_hitters(readings_df))],
        np.array(senders),
    )


def huber_mean(values: np.ndarray) -> float:
    median = np.median(values)
    delta = 2 * np.median(np.abs(values - median))
    low, high = median - delta, median + delta
    for _ in range(80):
        mid = (low + high) / 2
        is_too_low = np.clip(values - mid, -delta, delta).sum() > 0
        low, high = (mid, high) if is_too_low else (low, mid)
    return low


def assert_robust_averages(result, groups: dict[str, np.ndarray]) -> None:
    assert {name: stats for name, *stats in collect_sorted(result)} == {
        name: pytest.approx(
            [len(values), values.mean(), huber_mean(values)], rel=1e-10, abs=1e-13
        )
        for name, values in groups.items()
    }


def test_robust_averages_match_reference_huber_mean(spark, data_dir):
    query = (
        f"WITH {sql.APPLIANCE_RECORDS_CTE} SELECT appliance, consumption FROM measured"
    )
    result = appliances.appliance_robust_average(spark, data_dir)
    assert_robust_averages(result, query_grouped_values(query, data_dir))


def test_robust_averages_handle_small_groups_with_ties_and_outliers(spark):
    rng = Random(8)
    choices = [-3.0, 0.0, 1.0, 2.0, 3.0, 4.0, 7.0, 1e15]
    groups = {str(n): np.array(rng.choices(choices, k=1 + n % 9)) for n in range(400)}
    rows = [(name, value) for name, values in groups.items() for value in values]
    records_df = make_df(spark, "appliance STRING, consumption DOUBLE", rows)
    assert_robust_averages(compute_robust_averages(records_df), groups)
