"""Test usage reports against hand-computed edge cases: ties, thresholds, midnight and gaps."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from kilowatch import schemas
from kilowatch.models import baselines, level_shifts
from kilowatch.operators.usage import aggregate_usage
from kilowatch.reports import alerts, allocation, consumption, quality
from tests.rows import MONDAY, utc_time, make_df, make_readings, collect_sorted

QUARTER_HOUR = timedelta(minutes=15)


def date_at_offset(days: int) -> date:
    return MONDAY + timedelta(days)


def usage(spark, *rows: tuple):
    return aggregate_usage(make_readings(spark, *rows))


def test_alert_episode_spans_midnight_and_ends_at_non_alerting_or_missing_window(spark):
    totals = {-1: 3.0, 0: 4.0, 1: 2.0, 2: 2.5, 4: 5.0}
    rows = [
        ("H1", utc_time("00:00") + n * QUARTER_HOUR, kwh) for n, kwh in totals.items()
    ]
    assert collect_sorted(alerts.find_alert_episodes(usage(spark, *rows))) == [
        ("H1", utc_time("23:45", -1), utc_time("00:15"), 2, 7, 4),
        ("H1", utc_time("00:30"), utc_time("00:45"), 1, 2.5, 2.5),
        ("H1", utc_time("01:00"), utc_time("01:15"), 1, 5, 5),
    ]


def test_classifies_alert_causes_at_two_kwh_boundary(spark):
    rows = [
        *[("copied", utc_time("10:01"), 2.0)] * 2,
        *[("spike", utc_time("10:01"), 2.5)] * 2,
        *(("steady", utc_time(time), 2.0) for time in ("10:09", "10:02")),
        ("calm", utc_time("10:01"), 2.0),
    ]
    assert collect_sorted(
        alerts.classify_alert_causes(make_readings(spark, *rows))
    ) == [
        ("copied", utc_time("10:00"), 4, 2, 2, 2, utc_time("10:01"), "REPEATS"),
        (
            "spike",
            utc_time("10:00"),
            5,
            2,
            2.5,
            2.5,
            utc_time("10:01"),
            "SINGLE_READING",
        ),
        ("steady", utc_time("10:00"), 4, 2, 4, 2, utc_time("10:02"), "ACCUMULATED"),
    ]


def test_sweep_uses_strict_comparison_and_includes_limits_with_no_alerts(spark):
    totals = [
        ("a", "10:00", 1.0),
        ("a", "11:00", 2.5),
        ("a", "12:00", 1.5),
        ("b", "10:00", 1.0),
    ]
    windows = usage(
        spark, *((household, utc_time(time), kwh) for household, time, kwh in totals)
    )
    assert collect_sorted(alerts.sweep_limits(windows, [0.5, 1, 2.5])) == [
        (0.5, 4, 2, 4, 1),
        (1, 2, 1, 2, 0.5),
        (2.5, 0, 0, 0, 0),
    ]


def test_tied_households_share_a_rank_and_day_without_alerts_ends_streak(spark):
    rows = [("a", utc_time("23:59", day), 3.0) for day in (0, 1, 3)] + [
        ("a", utc_time("10:00", 2), 2.0)
    ]
    rows += [("b", utc_time(time), 3.0) for time in ("08:00", "09:00", "10:00")]
    rows += [("c", utc_time("10:00"), 3.0)]
    assert collect_sorted(alerts.rank_households_by_alerts(usage(spark, *rows))) == [
        ("a", 3, 0.75, 3, 2, utc_time("23:45", 3), 1),
        ("b", 3, 1, 1, 1, utc_time("10:00"), 1),
        ("c", 1, 1, 1, 1, utc_time("10:00"), 3),
    ]


def test_rollup_splits_at_month_boundary_and_groups_unknown_districts(spark):
    month_end = utc_time("23:59:59", 18)
    next_month_start = utc_time("00:00", 19)
    rows = [
        ("north", month_end, 1.0),
        ("north", next_month_start, 2.0),
        ("none", next_month_start, 4.0),
    ]
    rows += [
        ("stranger", next_month_start, 8.0),
        ("stranger", utc_time("01:00", 19), 16.0),
    ]
    roster = make_df(
        spark, schemas.HOUSEHOLD, [("north", "N"), ("none", None), ("silent", "S")]
    )
    rollup = consumption.rollup(make_readings(spark, *rows), roster)
    assert collect_sorted(
        rollup.where("grain = 'MONTH' AND scope <> 'HOUSEHOLD'").drop("grain")
    ) == [
        (utc_time("00:00", -9), "DISTRICT", "N", 1, 1, 1),
        (utc_time("00:00", -9), "FLEET", None, 1, 1, 1),
        (next_month_start, "DISTRICT", "N", 2, 1, 1),
        (next_month_start, "DISTRICT", None, 28, 3, 2),
        (next_month_start, "FLEET", None, 30, 4, 3),
    ]
    level_totals = rollup.groupBy("grain", "scope").sum(
        "total_energy_kwh", "reading_count"
    )
    assert [row[2:] for row in collect_sorted(level_totals)] == [(31, 5)] * 9


def test_daily_summary_reports_earliest_peak_and_week_over_week_change(spark):
    totals = [
        ("23:45", 0, 2.0),
        ("09:00", 7, 3.0),
        ("00:00", 7, 3.0),
        ("05:00", 7, -1.0),
    ]
    rows = [
        ("H1", utc_time(time, day), kwh)
        for time, day, kwh in [*totals, ("00:00", 8, 1.0)]
    ]
    assert collect_sorted(consumption.summarize_daily_usage(usage(spark, *rows))) == [
        ("H1", date_at_offset(0), 2, 1, 2, utc_time("23:45"), 2, 0, None),
        ("H1", date_at_offset(7), 5, 3, 3, utc_time("00:00", 7), -1, 2, 3),
        ("H1", date_at_offset(8), 1, 1, 1, utc_time("00:00", 8), 1, 0, None),
    ]


def test_top_consumers_break_ties_by_id_and_report_share_of_daily_total(spark):
    rows = [
        (household, utc_time("10:00"), kwh)
        for household, kwh in {"a": 3.0, "B": 3.0, "c": 2.0}.items()
    ]
    top_consumers = consumption.find_top_consumers(
        make_readings(spark, *rows, ("a", utc_time("00:00", 1), -1.0)), places=2
    )
    assert collect_sorted(top_consumers) == [
        (date_at_offset(0), 1, "B", 3, 0.375),
        (date_at_offset(0), 2, "a", 3, 0.375),
        (date_at_offset(1), 1, "a", -1, None),
    ]


def test_peak_contributors_use_earliest_tied_fleet_peak_and_include_exporters(spark):
    rows = [
        ("a", utc_time("10:00"), 5.0),
        ("b", utc_time("10:14"), -1.0),
        ("c", utc_time("10:15"), 4.0),
    ]
    contributors = consumption.find_peak_contributors(
        make_readings(spark, *rows, ("a", utc_time("00:00", 1), 0.0))
    )
    assert collect_sorted(contributors) == [
        (date_at_offset(0), "a", utc_time("10:00"), 5, 4, 1.25),
        (date_at_offset(0), "b", utc_time("10:00"), -1, 4, -0.25),
        (date_at_offset(1), "a", utc_time("00:00", 1), 0, 0, None),
    ]


def test_load_profile_excludes_missing_days_and_starts_weekend_at_midnight(spark):
    rows = [
        ("H1", utc_time("23:59", day), kwh)
        for day, kwh in {0: 1, 1: 2, 3: 4, 4: 9}.items()
    ]
    assert collect_sorted(
        consumption.compute_load_profiles(
            usage(spark, *rows, ("H1", utc_time("00:00", 5), 7.0))
        )
    ) == [
        ("H1", "WEEKDAY", 95, 4, 4, 3, 9),
        ("H1", "WEEKEND", 0, 1, 7, 7, 7),
    ]


def test_interpolates_gaps_of_at_most_four_windows_across_midnight(spark):
    rows = [
        ("H1", utc_time("23:30") + n * QUARTER_HOUR, kwh)
        for n, kwh in {0: 1, 5: 6, 11: 0}.items()
    ]
    assert collect_sorted(consumption.fill_gaps(usage(spark, *rows))) == [
        *(
            ("H1", utc_time("23:30") + n * QUARTER_HOUR, 1 + n, 0 < n < 5)
            for n in range(6)
        ),
        ("H1", utc_time("02:15", 1), 0, False),
    ]


def test_energy_is_allocated_over_at_most_one_hour_to_overlapping_windows_only(spark):
    readings = [
        ("10:10", 1),
        ("10:20", 2),
        ("10:20", 4),
        ("10:25", 8),
        ("10:30", 16),
        ("11:30", -4),
    ]
    readings += [("12:30:00.000001", 0), ("12:30:00.500001", 32)]
    rows = [("H1", utc_time(time), kwh) for time, kwh in readings]
    allocations = allocation.allocate_energy(make_readings(spark, *rows))
    assert collect_sorted(allocations.drop("household_id")) == [
        (utc_time("10:00"), 3, 300),
        (utc_time("10:15"), 26, 900),
        *((utc_time(start), -1, 900) for start in ("10:30", "10:45", "11:00", "11:15")),
        (utc_time("12:30"), 32, 0.5),
    ]


def test_duplicate_detection_treats_signed_zeros_as_equal_and_requires_exact_timestamp(
    spark,
):
    rows = [("a", utc_time("10:00"), kwh) for kwh in (0.0, -0.0)] + [
        ("a", utc_time("10:00:00.000001"), 0.0)
    ]
    rows += [("b", utc_time("10:00"), kwh) for kwh in (1.0, 1.0, 3.0)]
    assert collect_sorted(
        quality.find_duplicate_readings(make_readings(spark, *rows))
    ) == [
        ("a", utc_time("10:00"), 2, 1, 0, 0, "REPEAT"),
        ("b", utc_time("10:00"), 3, 2, 1, 3, "CONFLICT"),
    ]


def test_outage_requires_gap_longer_than_one_hour(spark):
    times = [
        utc_time("22:14"),
        utc_time("23:14"),
        utc_time("23:14"),
        utc_time("00:14:00.5", 1),
    ]
    outages = quality.find_outages(
        make_readings(spark, *(("H1", time, 1.0) for time in times))
    )
    assert collect_sorted(outages) == [("H1", times[1], times[3], 3600.5, 3)]


def test_stuck_run_requires_eight_distinct_readings_and_spans_gaps(spark):
    energies = [1.0] * 7 + [2.0] + [1.0] * 8
    rows = [("H1", utc_time("10:00", 2 * n), kwh) for n, kwh in enumerate(energies)]
    stuck_runs = quality.find_stuck_runs(make_readings(spark, *rows, *rows))
    assert collect_sorted(stuck_runs) == [
        ("H1", utc_time("10:00", 16), utc_time("10:00", 30), 1, 8)
    ]


def test_ids_link_transitively_through_identical_days_with_twelve_distinct_values(
    spark,
):
    def make_day_rows(
        households: str, day: int, distinct_count: int = 12
    ) -> list[tuple]:
        hourly_readings = [
            (utc_time(f"{hour:02}:00", day), hour % distinct_count)
            for hour in range(12)
        ]
        return [
            (household, *reading)
            for household in households
            for reading in hourly_readings
        ]

    rows = (
        make_day_rows("cbb", 0)
        + make_day_rows("ba", 1)
        + make_day_rows("de", 2, distinct_count=11)
        + make_day_rows("fg", 3)
    )
    linked_ids = quality.find_linked_ids(
        make_readings(spark, *rows, ("g", utc_time("23:00", 3), 0.0))
    )
    assert collect_sorted(linked_ids) == [(household, "a", 3) for household in "abc"]


def test_anomaly_detection_requires_twelve_same_hour_windows_within_seven_days(spark):
    def make_history(household: str, window_count: int = 12) -> list[tuple]:
        starts = (
            utc_time("10:00", n // 4) + n % 4 * QUARTER_HOUR
            for n in range(window_count)
        )
        return [(household, start, kwh) for start, kwh in zip(starts, [4, 6] * 6)]

    current_kwh = {"high": 8.5, "low": 1.5, "at the limit": 8.0}
    rows = [row for household in current_kwh for row in make_history(household)]
    rows += [
        (household, utc_time("10:45", 7), kwh) for household, kwh in current_kwh.items()
    ]
    rows += [*make_history("too few", 11), ("too few", utc_time("10:00", 7), 99.0)]
    rows += [
        *make_history("too old"),
        ("too old", utc_time("10:00", 8), 99.0),
        ("high", utc_time("11:00", 7), 99.0),
    ]
    assert collect_sorted(baselines.detect_anomalies(usage(spark, *rows))) == [
        ("high", utc_time("10:45", 7), 8.5, 12, 5, pytest.approx(1), "HIGH"),
        ("low", utc_time("10:45", 7), 1.5, 12, 5, pytest.approx(1), "LOW"),
    ]


def test_sigma_clipping_removes_outliers_iteratively(spark):
    totals = {"H1": [1.0, 3.0] * 14 + [50.0, 5000.0], "short": [1.0] * 29}
    rows = [
        (household, utc_time("00:00") + n * QUARTER_HOUR, kwh)
        for household in totals
        for n, kwh in enumerate(totals[household])
    ]
    assert collect_sorted(baselines.compute_clipped_baselines(usage(spark, *rows))) == [
        ("H1", 30, 28, 2, 2, 1, 5)
    ]


def test_change_point_detection_skips_incomplete_days_and_picks_earliest_tied_split(
    spark,
):
    hourly_kwh = {
        "heater": [1, 1, 1, 1, 99, 3, 3, 3],
        "flat": [2] * 8,
        "short": [1, 1, 1, 5, 5],
    }
    rows = [
        (household, utc_time(f"{hour:02}:30", day), kwh)
        for household in hourly_kwh
        for day, kwh in enumerate(hourly_kwh[household])
        for hour in range(23 if kwh == 99 else 24)
    ]
    change_points = level_shifts.find_change_points(
        level_shifts.aggregate_complete_days(make_readings(spark, *rows))
    )
    assert collect_sorted(change_points) == [
        ("flat", date_at_offset(3), 3, 5, 48, 48, None),
        ("heater", date_at_offset(5), 4, 3, 24, 72, 1),
    ]
