"""Test windowed usage aggregation and the alert threshold."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.functions.numbers import round_half_up
from kilowatch.operators.usage import (
    filter_complete_readings,
    filter_finite_readings,
    build_usage_alerts,
    aggregate_usage,
)
from kilowatch.rules import UsageRules
from tests.rows import utc_time, make_df, make_readings, collect_sorted


def test_window_end_and_alert_threshold_are_exclusive(spark):
    rows = (
        [("H1", utc_time("10:14:59.999999"), 1.0)] * 2
        + [("H1", utc_time("10:15"), 2.000001)]
        + [("H2", utc_time("10:05"), 0.75)] * 3
        + [("H3", utc_time("10:05"), 0.1)] * 20
    )
    usage = aggregate_usage(make_readings(spark, *rows))
    assert collect_sorted(usage) == [
        ("H1", utc_time("10:00"), utc_time("10:15"), 2.0, 2),
        ("H1", utc_time("10:15"), utc_time("10:30"), 2.000001, 1),
        ("H2", utc_time("10:00"), utc_time("10:15"), 2.25, 3),
        ("H3", utc_time("10:00"), utc_time("10:15"), 2.0, 20),
    ]
    assert collect_sorted(build_usage_alerts(usage)) == [
        ("H1", utc_time("10:15"), utc_time("10:30"), 2.000001, "HIGH_USAGE"),
        ("H2", utc_time("10:00"), utc_time("10:15"), 2.25, "HIGH_USAGE"),
    ]


def test_floating_point_error_triggers_alert_without_rounding(spark):
    readings = make_readings(spark, *[("H1", utc_time("10:05"), 0.1)] * 20).coalesce(1)
    rules = UsageRules(decimals=None, alert_type="RAW")
    alerts = build_usage_alerts(aggregate_usage(readings, rules), rules)
    assert collect_sorted(alerts, "total_energy_kwh", "alert_type") == [
        (2.0000000000000004, "RAW")
    ]


def test_opposite_infinities_trigger_alert_with_nan_total(spark):
    readings = make_readings(
        spark, ("H1", utc_time("10:00"), math.inf), ("H1", utc_time("10:01"), -math.inf)
    )
    [(total,)] = collect_sorted(
        build_usage_alerts(aggregate_usage(readings)), "total_energy_kwh"
    )
    assert math.isnan(total)


def test_filters_keep_negative_energy_and_only_finite_filter_drops_infinity(spark):
    energies = [None, math.nan, -1.0, math.inf]
    rows = [("", utc_time("10:00"), energy) for energy in energies]
    raw_readings = make_readings(
        spark, *rows, (None, utc_time("10:00"), 1.0), ("H1", None, 1.0)
    )
    assert collect_sorted(filter_complete_readings(raw_readings), "energy_kwh") == [
        (-1.0,),
        (math.inf,),
    ]
    assert collect_sorted(filter_finite_readings(raw_readings), "energy_kwh") == [
        (-1.0,)
    ]


@pytest.mark.parametrize("day", [0, -30_000])
def test_reading_falls_into_three_sliding_windows(spark, day):
    rules = UsageRules(slide=timedelta(minutes=5))
    usage = aggregate_usage(
        make_readings(spark, ("H1", utc_time("10:05", day), 1.0)), rules
    )
    expected_starts = [(utc_time(start, day),) for start in ("09:55", "10:00", "10:05")]
    assert collect_sorted(usage, "window_start") == expected_starts


@pytest.mark.parametrize(
    "wrong",
    [
        {"window": timedelta(0)},
        {"slide": timedelta(hours=1)},
        {"delay": timedelta(seconds=-1)},
        {"decimals": -1},
    ],
)
def test_invalid_rules_raise_value_error(wrong):
    with pytest.raises(ValueError):
        UsageRules(**wrong)


near_ties = st.integers(-(10**15), 10**15).map(lambda half_units: half_units / 2e6)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.floats() | near_ties | st.floats(-10, 10), min_size=100, max_size=200)
)
def test_round_half_up_matches_spark_round(spark, numbers):
    x = F.col("x")
    df = make_df(spark, "x DOUBLE", [(number,) for number in [*numbers, None]])
    is_mismatch = (
        ~round_half_up(x).cast("string").eqNullSafe(F.round(x, 6).cast("string"))
    )
    assert collect_sorted(df.where(is_mismatch)) == []
