"""Model tests: holdout accuracy, data leakage and recovery of synthetic patterns."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.models import disaggregation, forecast, peers, risk, shapes, unusual_days
from kilowatch.operators.usage import aggregate_hourly_usage, aggregate_usage
from kilowatch.plans import learning, power_loggers
from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import load_usable_readings
from kilowatch.rules import UsageRules
from kilowatch.sinks.batch_folder import BatchFolder
from tests.comparing import assert_matches_sql, run_sql
from tests.plans import capture_query_plans, count
from tests.rows import utc_time, make_df, make_readings, collect_sorted

HELD_OUT_RANGE = (
    learning.HOLDOUT_START,
    learning.HOLDOUT_START + learning.HOLDOUT_DURATION,
)
HOURS_CTE = f"""{sql.ARCHIVE_READINGS_CTE}, hours AS (
    SELECT household_id, date_trunc('hour', event_time) AS hour_start,
           round(sum(energy_kwh), 6) AS kwh
    FROM usable GROUP BY 1, 2
)"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_peer_distances_are_within_tolerance_of_brute_force(spark, data_dir):
    statement = f"""WITH {sql.USABLE_WINDOWS_CTE}
        SELECT household_id, list(mean ORDER BY hour) FROM (
            SELECT household_id, hour(window_start) AS hour, avg(total_energy_kwh) AS mean
            FROM usage GROUP BY 1, 2
        ) GROUP BY 1 HAVING count(*) = 24"""
    profiles = dict(zip(*run_sql(statement, data_dir).to_pydict().values()))
    result = collect_sorted(learning.similar_households(spark, data_dir))
    assert [row[:2] for row in result] == list(product(sorted(profiles), range(1, 6)))
    for household, rank, peer, distance in result:
        exact_distances = sorted(
            math.dist(profiles[household], other) for other in profiles.values()
        )
        assert peer != household
        assert distance == pytest.approx(math.dist(profiles[household], profiles[peer]))
        assert distance <= 1.1 * exact_distances[rank]


def test_peer_search_uses_cell_cogroup_for_small_input(spark, tiny_dir):
    plans = capture_query_plans(lambda: learning.similar_households(spark, tiny_dir))
    assert count("FlatMapCoGroupsInPandas", plans) and not count(
        "FlatMapGroupsInPandas", plans
    )


def test_hourly_profiles_exclude_households_with_missing_hours(spark):
    rows = [
        (household, utc_time(f"{hour:02}:00"), 1.0)
        for household in "ab"
        for hour in range(24)
    ]
    usage = aggregate_usage(make_readings(spark, *rows[:-1]))
    assert collect_sorted(peers.compute_hourly_profiles(usage)) == [("a", [1.0] * 24)]


def test_clustering_converges_and_beats_peak_block_baseline(spark, data_dir, tmp_path):
    statement = f"""WITH {HOURS_CTE}
        SELECT household_id, hour_start::DATE AS usage_date, list(kwh ORDER BY hour_start) AS hours
        FROM hours GROUP BY 1, 2 HAVING count(*) = 24 AND min(kwh) >= 0 AND sum(kwh) > 0
        ORDER BY 1, 2"""
    days = run_sql(statement, data_dir).to_pydict()
    result = collect_sorted(
        learning.load_shape_clusters(spark, data_dir, model_dir=str(tmp_path))
    )
    assert [row[:2] for row in result] == list(
        zip(days["household_id"], days["usage_date"])
    )

    points = np.array(days["hours"]) / np.sum(days["hours"], axis=1, keepdims=True)
    clusters, distances = (np.array(column) for column in list(zip(*result))[2:])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.99

    blocks = points.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_sse = sum(
        points[blocks == b].var(axis=0).sum() * np.sum(blocks == b) for b in set(blocks)
    )
    assert np.square(distances).sum() <= baseline_sse
    model_df = BatchFolder(str(tmp_path), shapes.CLUSTER_SHAPE_SCHEMA).read_latest(
        spark
    )
    assert np.array([shape for _, shape in collect_sorted(model_df)]) == pytest.approx(
        centroids
    )


def test_clustering_separates_shapes_with_same_peak_block(spark):
    rows = [
        (hour, np.eye(24)[hour].tolist()) for hour in (18, 19, 20, 21) for _ in range(5)
    ]
    days = make_df(spark, "peak BIGINT, shape ARRAY<DOUBLE>", rows)
    assignments = set(
        collect_sorted(
            shapes.fit_load_shape_model(days).assign(days), "cluster", "distance"
        )
    )
    assert assignments == {(cluster, 0.0) for cluster in range(4)}


def test_clustering_raises_when_not_converged(spark):
    rows = [
        (shape.tolist(),)
        for shape in np.random.default_rng(8).dirichlet(np.ones(24), 400)
    ]
    with pytest.raises(RuntimeError, match="not settled"):
        shapes.fit_load_shape_model(
            make_df(spark, "shape ARRAY<DOUBLE>", rows), max_steps=1
        )


def test_forecast_holdout_hours_and_baseline_match_sql(spark, data_dir):
    statement = f"""WITH {HOURS_CTE}, trained AS (
            SELECT household_id, median(kwh) AS baseline_kwh
            FROM hours WHERE hour_start < '2025-02-03' GROUP BY 1
        )
        SELECT household_id, hour_start, kwh AS actual_kwh, baseline_kwh
        FROM hours JOIN trained USING (household_id)
        WHERE hour_start >= '2025-02-03' AND hour_start < '2025-02-10'"""
    result = learning.usage_forecast_day_ahead(spark, data_dir)
    assert_matches_sql(result.drop("predicted_kwh"), statement, data_dir)


def test_risk_holdout_windows_and_labels_match_sql(spark, data_dir):
    statement = f"""WITH {sql.USABLE_WINDOWS_CTE}
        SELECT usage.household_id, usage.window_start, earlier.total_energy_kwh AS previous_kwh,
               usage.total_energy_kwh > 2.0 AS alerted
        FROM usage JOIN usage earlier
          ON earlier.household_id = usage.household_id AND earlier.window_end = usage.window_start
        WHERE usage.window_start >= '2025-02-03' AND usage.window_start < '2025-02-10'"""
    result = learning.alert_risk_next_window(spark, data_dir)
    assert_matches_sql(result.drop("risk"), statement, data_dir)


def test_forecast_beats_median_baseline_on_holdout(spark, sample_dir):
    result = learning.usage_forecast_day_ahead(spark, sample_dir).toArrow().to_pandas()
    assert len(result) > 1000
    forecast_error = (result.predicted_kwh - result.actual_kwh).abs().sum()
    baseline_error = (result.baseline_kwh - result.actual_kwh).abs().sum()
    assert forecast_error <= 0.65 * baseline_error


def test_risk_meets_auc_and_brier_score_thresholds_on_holdout(spark, sample_dir):
    result = learning.alert_risk_next_window(spark, sample_dir).toArrow().to_pandas()
    positives = result.alerted.sum()
    negatives = (~result.alerted).sum()
    assert positives >= 100 and result.risk.between(0, 1).all()
    roc_auc = (
        result.risk.rank()[result.alerted].mean() - (positives + 1) / 2
    ) / negatives
    assert roc_auc >= 0.78
    assert np.square(result.risk - result.alerted).mean() < 0.9 * result.alerted.var()


def perturb_readings_from(readings, cutoff):
    energy = F.col("energy_kwh")
    perturbed = F.when(F.col("event_time") >= cutoff, energy * 7 + 3).otherwise(energy)
    return readings.withColumn("energy_kwh", perturbed)


def test_forecast_has_no_leakage_from_target_day(spark, tiny_dir):
    def collect_predictions(readings):
        backtest = forecast.backtest_forecast(
            aggregate_hourly_usage(readings), *HELD_OUT_RANGE
        )
        return collect_sorted(backtest, "hour_start", "predicted_kwh")

    original = load_usable_readings(spark, tiny_dir)
    midnight = utc_time("00:00", -5)
    before = collect_predictions(original)
    after = collect_predictions(perturb_readings_from(original, midnight))
    unaffected_count = sum(start < midnight + timedelta(days=1) for start, _ in before)
    assert before[:unaffected_count] == after[:unaffected_count]
    assert before[unaffected_count:] != after[unaffected_count:]


def test_risk_has_no_leakage_from_target_window(spark, tiny_dir):
    def collect_predictions(readings):
        return collect_sorted(
            risk.backtest_risk_model(readings, *HELD_OUT_RANGE), "window_start", "risk"
        )

    original = load_usable_readings(spark, tiny_dir)
    cutoff = utc_time("12:00", -5)
    before = collect_predictions(original)
    after = collect_predictions(perturb_readings_from(original, cutoff))
    unaffected_count = sum(start <= cutoff for start, _ in before)
    assert before[:unaffected_count] == after[:unaffected_count]
    assert before[unaffected_count:] != after[unaffected_count:]


def test_forecast_inference_matches_backtest(spark, sample_dir):
    columns = ("household_id", "hour_start", "predicted_kwh")
    midnight = learning.HOLDOUT_START
    predictions = collect_sorted(
        learning.usage_forecast_coming_day(spark, sample_dir, midnight), *columns
    )
    backtest = learning.usage_forecast_day_ahead(spark, sample_dir)
    expected = collect_sorted(
        backtest.where(F.col("hour_start") < midnight + timedelta(days=1)), *columns
    )
    assert expected and set(expected) <= set(predictions)
    assert set(Counter(household for household, _, _ in predictions).values()) == {24}


def test_risk_inference_matches_backtest(spark, sample_dir):
    columns = ("household_id", "risk")
    start = learning.HOLDOUT_START
    predictions = dict(
        collect_sorted(
            learning.alert_risk_coming_window(spark, sample_dir, start), *columns
        )
    )
    backtest = learning.alert_risk_next_window(spark, sample_dir)
    expected = dict(
        collect_sorted(backtest.where(F.col("window_start") == start), *columns)
    )
    assert expected and {key: predictions[key] for key in expected} == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("scale", [1, 5000, 0.01], ids=["homes", "estates", "sheds"])
def test_injected_faults_are_flagged_at_any_usage_scale(spark, scale):
    rng = Random(9)
    faults = {
        ("H0", 5): (lambda kwh, slot: kwh * 0.2, "LEVEL"),
        ("H1", 9): (lambda kwh, slot: 0.13, "VARIATION"),
        ("H2", 3): (lambda kwh, slot: -kwh, "EXPORT"),
        ("H3", 12): (lambda kwh, slot: kwh * (6 if slot < 24 else 0.55), "NIGHT_USE"),
    }
    rows = []
    for household_index in range(12):
        for day in range(14):
            apply_fault, _ = faults.get(
                (f"H{household_index}", day), (lambda kwh, slot: kwh, None)
            )
            daily_factor = rng.lognormvariate(0, 0.08) * (1 + household_index) / 2
            for slot in range(96):
                kwh = (
                    daily_factor
                    * (0.05 if slot < 24 else 0.18)
                    * rng.lognormvariate(0, 0.3)
                )
                time = utc_time("00:00", day) + slot * timedelta(minutes=15)
                rows.append(
                    (f"H{household_index}", time, scale * apply_fault(kwh, slot))
                )

    unusual_df = unusual_days.score_days(
        aggregate_usage(make_readings(spark, *rows))
    ).where("is_unusual")
    assert collect_sorted(unusual_df, "household_id", "usage_date", "main_signal") == [
        (household, utc_time("00:00", day).date(), signal)
        for (household, day), (_, signal) in faults.items()
    ]
    assert scale > 1 or unusual_df.where("alert_count > 0").isEmpty()


def test_unusual_day_rate_is_low_on_sample_data(spark, sample_dir):
    days = learning.unusual_day_scores(spark, sample_dir).toArrow().to_pandas()
    assert np.isfinite(days.score).all()
    assert days.is_unusual.mean() < 0.05


def run_disaggregation(spark, samples: list[tuple], records: list[tuple]):
    records_df = make_df(
        spark, "appliance STRING, event_time TIMESTAMP, consumption DOUBLE", records
    )
    signatures = disaggregation.fit_appliance_signatures(records_df)
    return disaggregation.disaggregate(
        make_df(spark, schemas.POWER_SAMPLE_SCHEMA, samples), signatures
    )


def test_disaggregation_recovers_appliances_from_synthetic_load(spark):
    rng = Random(10)
    draws_kw = {"car_charger": 10.0, "oven": 2.5, "washer": 1.0}
    records = []
    for (appliance_type, kw), device in product(draws_kw.items(), range(200)):
        time = utc_time(f"{rng.randrange(24):02}:00")
        records.append(
            (f"{appliance_type}-{device:06}", time, kw / 4 * rng.lognormvariate(0, 0.2))
        )
    active_steps = {
        "car_charger": range(90, 270),
        "oven": range(120, 156),
        "furnace": range(200, 209),
    }
    samples = []
    for step in range(360):
        kw = 0.3 + sum(
            draws_kw.get(name, 60)
            for name, steps in active_steps.items()
            if step in steps
        )
        time = utc_time("10:00") + timedelta(seconds=10 * step)
        samples.append(("H1", time, kw * rng.gauss(1, 0.01), 230.0, 0.0))

    result = run_disaggregation(spark, samples, records)
    estimates = collect_sorted(result, "window_start", "appliance", "energy_kwh")
    estimated_kwh = {(start, appliance): kwh for start, appliance, kwh in estimates}
    expected_kwh = {
        (utc_time("10:15"), "ALWAYS_ON"): 0.075,
        (utc_time("10:15"), "car_charger"): 2.5,
        (utc_time("10:15"), "oven"): 0.25,
        (utc_time("10:30"), "ALWAYS_ON"): 0.075,
        (utc_time("10:30"), "car_charger"): 2.5,
        (utc_time("10:30"), "UNKNOWN"): 1.5,
    }
    assert estimated_kwh == pytest.approx(expected_kwh, rel=0.05)


def test_disaggregation_recovers_rare_appliance_and_large_base_load(spark):
    records = [(f"gadget {i % 300}", utc_time("10:00"), 0.1) for i in range(30_000)]
    records += [("kiln", utc_time("03:00"), 5.0)] * 3
    samples = [
        (
            "H1",
            utc_time("10:00") + timedelta(seconds=10 * step),
            4.0 + 20 * (step >= 45),
            230.0,
            0.0,
        )
        for step in range(90)
    ]
    result = run_disaggregation(spark, samples, records)
    assert collect_sorted(result, "appliance", "energy_kwh") == [
        ("ALWAYS_ON", 1),
        ("kiln", 2.5),
    ]


def test_circuit_signatures_distinguish_appliances_in_unseen_household(spark):
    rng = Random(11)
    draws_kw = [("shower", 9.0)] + [("car_charger", 10.5), ("shower", 0.0)] * 6
    circuit_samples = [
        ("clamped", circuit, utc_time("10:00"), kw * rng.gauss(1, 0.03))
        for circuit, kw in draws_kw * 30
    ]
    load_curve = [0.0] * 10 + [9.0] * 80 + [0.0] * 10 + [10.5] * 80
    samples = [
        ("other", utc_time("10:00") + timedelta(seconds=10 * step), kw, 230.0, 0.0)
        for step, kw in enumerate(load_curve)
    ]
    signatures = disaggregation.fit_circuit_signatures(
        make_df(spark, schemas.CIRCUIT_SAMPLE_SCHEMA, circuit_samples)
    )
    result = disaggregation.disaggregate(
        make_df(spark, schemas.POWER_SAMPLE_SCHEMA, samples),
        signatures,
        UsageRules(limit_kwh=1),
    )
    assert collect_sorted(result, "window_start", "appliance", "share") == [
        (utc_time("10:00"), "shower", pytest.approx(1)),
        (utc_time("10:15"), "car_charger", pytest.approx(1)),
    ]


def test_disaggregated_energy_sums_to_alert_window_total(spark, data_dir):
    estimates = learning.appliance_disaggregation(spark, data_dir)
    sums = collect_sorted(estimates.groupBy(*schemas.WINDOW_KEY).sum("energy_kwh"))
    alerts = power_loggers.power_to_usage(spark, data_dir).dropna(subset="alert_type")
    totals = collect_sorted(alerts, *schemas.WINDOW_KEY, "total_energy_kwh")
    assert {row[:2]: row[2] for row in sums} == pytest.approx(
        {row[:2]: row[2] for row in totals}
    )
