"""Test topic, appliance and logger reports against hand-computed results. Payloads are synthetic."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from kilowatch import schemas
from kilowatch.operators.messages import decode_timestamped_appliance_records
from kilowatch.reports import appliances, circuits, lateness, power, topics
from tests.rows import (
    MONDAY,
    appliance_payload,
    utc_time,
    make_df,
    messages,
    meter_payload,
    make_readings,
    collect_sorted,
)

ARRIVED_READING_SCHEMA = f"{schemas.READING_SCHEMA}, arrived_at TIMESTAMP"


def time_at_second(seconds: float):
    return utc_time("10:00") + timedelta(seconds=seconds)


def samples(spark, *rows: tuple):
    """Build a power sample DataFrame for one household from ``(second, kW, volts)`` tuples."""
    sample_rows = [
        ("H1", time_at_second(second), kw, volts, None) for second, kw, volts in rows
    ]
    return make_df(spark, schemas.POWER_SAMPLE_SCHEMA, sample_rows)


def test_clock_skew_is_flagged_only_when_median_exceeds_five_minutes(spark):
    lags = {"edge": [0, 200, 400, 9000], "slow": [300.5], "fast": [-301, -301, 5]}
    rows = [
        (household, time_at_second(-lag), 1.0, time_at_second(0))
        for household in lags
        for lag in lags[household]
    ]
    assert collect_sorted(
        lateness.compute_clock_skew(make_df(spark, ARRIVED_READING_SCHEMA, rows))
    ) == [
        ("edge", MONDAY, 4, 0, 300, 9000, "OK"),
        ("fast", MONDAY, 3, -301, -301, 5, "AHEAD"),
        ("slow", MONDAY, 1, 300.5, 300.5, 300.5, "BEHIND"),
    ]


def test_watermark_losses_count_readings_arriving_strictly_after_window_closes(spark):
    rows = [
        ("a", utc_time("10:20"), 1.0, time_at_second(0)),
        ("b", utc_time("10:00"), 2.0, time_at_second(0)),
    ]
    rows += [
        ("b", utc_time(time), kwh, time_at_second(1))
        for time, kwh in (("10:01", 4.0), ("10:14", 8.0))
    ]
    losses = lateness.compute_watermark_losses(
        make_df(spark, ARRIVED_READING_SCHEMA, rows), [0, 5, 6]
    )
    assert collect_sorted(losses) == [
        (0, 2, 12, 1, 0.5),
        (5, 2, 12, 1, 0.5),
        (6, 0, 0, 0, 0),
    ]


def test_finds_small_and_large_offset_gaps_per_topic_and_partition(spark):
    def make_messages(*positions: tuple[int, int]):
        rows = [
            (*position, time_at_second(n), None) for n, position in enumerate(positions)
        ]
        return make_df(spark, schemas.MESSAGE_SCHEMA, rows)

    meter_messages = make_messages(
        (0, 65_535), (0, 65_536), (0, 65_538), (0, 1 << 40), (1, 7)
    )
    assert collect_sorted(
        topics.find_offset_gaps(meter_messages, make_messages((0, 65_537)))
    ) == [
        ("METER", 0, 65_537, 65_537, 1, time_at_second(1), time_at_second(2)),
        (
            "METER",
            0,
            65_539,
            (1 << 40) - 1,
            (1 << 40) - 65_539,
            time_at_second(2),
            time_at_second(3),
        ),
    ]


def test_hourly_health_detects_duplicates_per_topic_across_hours_ignoring_empty_payloads(
    spark,
):
    def make_messages(*arrivals: tuple):
        rows = [
            (0, offset, utc_time(time), value)
            for offset, (time, value) in enumerate(arrivals)
        ]
        return make_df(spark, schemas.MESSAGE_SCHEMA, rows)

    payload = meter_payload("H1", "10:00", 1)
    meter_messages = make_messages(
        *(("10:59:59", value) for value in (payload, b"junk", b"junk", b"", b"", None)),
        ("11:00", payload),
    )
    assert collect_sorted(
        topics.compute_hourly_health(meter_messages, make_messages(("11:00", b"junk")))
    ) == [
        ("APPLIANCE", utc_time("11:00"), 1, 4, 1, 0),
        ("METER", utc_time("10:00"), 6, len(payload) + 8, 5, 1),
        ("METER", utc_time("11:00"), 1, len(payload), 0, 1),
    ]


def test_roster_status_matches_unknown_ids_with_ascii_only_normalization(spark):
    rows = [
        (household, time_at_second(0), 1.0, time_at_second(n))
        for n, household in enumerate(["H1", "H1", " s2 ", "ſ2"])
    ]
    roster = make_df(
        spark, schemas.HOUSEHOLD, [("H1", None), ("s2", None), ("S2", None)]
    )
    assert collect_sorted(
        topics.compute_roster_status(
            make_df(spark, ARRIVED_READING_SCHEMA, rows), roster
        )
    ) == [
        (" s2 ", "UNKNOWN", 1, time_at_second(2), "S2"),
        ("H1", "REPORTING", 2, time_at_second(1), None),
        ("S2", "SILENT", 0, None, None),
        ("s2", "SILENT", 0, None, None),
        ("ſ2", "UNKNOWN", 1, time_at_second(3), None),
    ]


def test_tied_appliances_share_a_rank(spark):
    readings = [("oven", 1), ("oven", 3), ("Oven", 4), ("", 2)]
    payloads = [appliance_payload(name, "23:59", value) for name, value in readings]
    records = decode_timestamped_appliance_records(
        messages(spark, *payloads, appliance_payload("", utc_time("00:00", 1), 0))
    )
    assert collect_sorted(appliances.rank_appliances_daily(records)) == [
        (MONDAY, "", 1, 2, 2, 0.2, 3),
        (MONDAY, "Oven", 1, 4, 4, 0.4, 1),
        (MONDAY, "oven", 2, 4, 2, 0.4, 1),
        (MONDAY + timedelta(1), "", 1, 0, 0, None, 1),
    ]


def test_outliers_must_exceed_ten_median_absolute_deviations(spark):
    values = {"oven": [-5, 4, 4, 5, 6, 6, 15.5], "clock": [1, 1, 1.01]}
    payloads = [
        appliance_payload(name, "10:00", value)
        for name in values
        for value in values[name]
    ]
    outliers = appliances.find_outliers(
        decode_timestamped_appliance_records(messages(spark, *payloads))
    )
    assert collect_sorted(outliers) == [
        (0, 6, "oven", 15.5, 5, 1),
        (0, 9, "clock", 1.01, 1, 0),
    ]


def test_power_is_forward_filled_up_to_ten_seconds_and_split_at_window_boundaries(
    spark,
):
    power_rows = [
        (0, 720),
        (896, 0),
        (896, -9),
        (898, math.nan),
        (1795, 3600),
        (1802, -360),
    ]
    usage = power.aggregate_logger_usage(
        samples(spark, *((second, kw, None) for second, kw in power_rows))
    )
    assert collect_sorted(usage.drop("household_id", "window_end")) == [
        (utc_time("10:00"), 2, 14, 720, None),
        (utc_time("10:15"), 5, 11, 3600, "HIGH_USAGE"),
        (utc_time("10:30"), 1, 12, 3600, None),
    ]


def test_reconciliation_requires_at_least_one_sample_per_twelve_seconds(spark):
    meter_rows = [
        ("H1", time_at_second(second), kwh)
        for second, kwh in ((-12, 9.0), (12, 0.5), (37, 7.0))
    ]
    logger_samples = samples(
        spark, (-12, 100, None), (11, 200, None), (12, 999, None), (20, 999, None)
    )
    reconciliation = power.reconcile_meter_with_logger(
        make_readings(spark, *meter_rows), logger_samples
    )
    assert collect_sorted(reconciliation) == [
        ("H1", 1, 0.5, pytest.approx(1), pytest.approx(0.5))
    ]


def test_voltage_excursion_ends_on_normal_sample_type_change_or_gap(spark):
    voltage_rows = [(-15, 206), (15, 230), (15, 200), (46, 205)]
    voltage_rows += [(50, 207), (55, 206), (60, 254), (65, 253)]
    excursions = power.find_voltage_excursions(
        samples(spark, *((second, None, volts) for second, volts in voltage_rows))
    )
    assert collect_sorted(excursions.drop("household_id")) == [
        (time_at_second(-15), time_at_second(15), "SAG", 2, 200),
        (time_at_second(46), time_at_second(46), "SAG", 1, 205),
        (time_at_second(55), time_at_second(55), "SAG", 1, 206),
        (time_at_second(60), time_at_second(60), "SWELL", 1, 254),
    ]


def test_circuit_windows_use_max_sample_per_minute(spark):
    power_rows = [(0, 3.0), (59, 6.0), (60, math.nan), (899, 12.0), (900, 0.0)]
    rows = [("H1", "oven", time_at_second(second), kw) for second, kw in power_rows]
    circuit_samples = make_df(
        spark,
        schemas.CIRCUIT_SAMPLE_SCHEMA,
        [*rows, ("H1", None, time_at_second(0), 1.0)],
    )
    assert collect_sorted(
        circuits.aggregate_circuit_windows(
            circuits.filter_usable_circuit_samples(circuit_samples)
        )
    ) == [
        ("H1", "oven", utc_time("10:00"), 0.3, 2),
        ("H1", "oven", utc_time("10:15"), 0, 1),
    ]
