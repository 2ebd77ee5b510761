"""Compare the skew-handling operators with naive reference implementations."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kilowatch.functions.times import period_index
from kilowatch.operators.components import connected_components
from kilowatch.operators.joins import KeyLookup
from kilowatch.operators.medians import compute_exact_medians
from kilowatch.operators.neighbours import find_nearest_neighbours
from kilowatch.operators.sequences import (
    SlicedOrder,
    find_runs,
    with_rank,
    with_time_slice,
)
from tests.plans import capture_query_plans, count
from tests.rows import utc_time, make_df, collect_sorted


@pytest.mark.parametrize("slice_bits", [(), (3,), (2, 5, 7)])
def test_sliced_running_aggregates_match_window_functions(spark, slice_bits):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, rng.randrange(-50, 50)]))
        for position in rng.sample(range(-600, 600), 400)
    ]
    df = make_df(spark, "key STRING, place BIGINT, value BIGINT", rows)
    value = F.col("value")
    order = SlicedOrder(
        ["key"], ["place"], [F.shiftright("place", bits) for bits in slice_bits]
    )
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reference_exprs = {
        order.sum_before: F.coalesce(F.sum(value).over(window), F.lit(0)),
        order.min_before: F.min(value).over(window),
        order.max_before: F.max(value).over(window),
    }
    for sliced_agg, expected in reference_exprs.items():
        assert collect_sorted(sliced_agg(df, before=value)) == collect_sorted(
            df.withColumn("before", expected)
        )


def test_tied_values_get_same_rank(spark):
    rng = Random(2)
    values = [0.0, -0.0, 1e300, -1e300, 1e-300, 5.0, 5.0000001]
    rows = [
        (rng.choice("ab"), rng.choice([*values, rng.gauss(0, 9)])) for _ in range(500)
    ]
    expected = [
        (key, x, 1 + sum(k == key and y > x for k, y in rows)) for key, x in rows
    ]
    ranked_df = with_rank(
        make_df(spark, "key STRING, x DOUBLE", rows), "rank", "x", ["key"]
    )
    assert collect_sorted(ranked_df) == sorted(expected)


@pytest.mark.parametrize("day", [0, -30_000])
def test_time_slicing_splits_only_days_over_max_rows(spark, day):
    timestamps = [
        utc_time("00:00", day) + timedelta(minutes=minute) for minute in range(2 * 1440)
    ]
    rows = [("hot", time) for time in timestamps[:1450]]
    rows += [("calm", time) for time in timestamps[::60]]
    df = make_df(spark, "key STRING, time TIMESTAMP", rows)
    slices = defaultdict(list)
    for key, _, time_slice in collect_sorted(
        with_time_slice(df, "key", "time", max_rows=100)
    ):
        slices[key].append(time_slice)

    assert all(slice_ids == sorted(slice_ids) for slice_ids in slices.values())
    assert list(Counter(slices["calm"]).values()) == [24, 24]
    assert list(Counter(slices["hot"]).values()) == [100] * 14 + [40, 10]


@pytest.mark.parametrize("slice_minutes", [1, 7, 10_000])
@pytest.mark.parametrize("max_step", [None, timedelta(seconds=40)])
@pytest.mark.parametrize("min_rows", [1, 3])
def test_runs_are_independent_of_slice_size(spark, slice_minutes, max_step, min_rows):
    rng = Random(3)
    rows = {
        (
            rng.choice("aaab"),
            utc_time("10:00") + timedelta(seconds=10 * rng.randrange(900)),
            label,
        )
        for label in rng.choices("xy", weights=[6, 1], k=900)
    }
    expected = []
    for key, time, label in sorted(rows):
        last_run = expected[-1] if expected else [None, None]
        if last_run[:2] == [key, label] and (
            max_step is None or time - last_run[3] <= max_step
        ):
            last_run[3:] = time, last_run[4] + 1
        else:
            expected.append([key, label, time, time, 1])

    runs = find_runs(
        make_df(spark, "key STRING, time TIMESTAMP, label STRING", rows),
        *("key", "time", "label"),
        time_slice=period_index("time", timedelta(minutes=slice_minutes)),
        min_rows=min_rows,
        max_step=max_step,
    )
    assert collect_sorted(runs) == sorted(
        tuple(run) for run in expected if run[4] >= min_rows
    )


@pytest.mark.parametrize("max_values", [4, 100_000])
def test_medians_are_exact_regardless_of_max_values(spark, max_values):
    rng = Random(4)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(3001)],
        "even": [rng.lognormvariate(0, 4) for _ in range(3000)],
        "two humps": [rng.gauss(mean, 1) for mean in (-1e6, 1e6) for _ in range(200)],
        "tight": [1 + step * 2**-52 for step in range(300)] + [1.7e308, -1.7e308],
        "ties": [float(rng.randrange(3)) for _ in range(500)],
        "constant": [0.0] * 50,
        "tiny": [step * 5e-324 for step in range(9)],
        "small": [1.0, 4.0],
    }
    df = make_df(
        spark, "key STRING, x DOUBLE", [(key, x) for key in groups for x in groups[key]]
    )
    medians = compute_exact_medians(
        df, ["key"], F.col("x"), "median", [F.max("x")], max_values
    )
    expected = [
        (key, statistics.median(values), max(values)) for key, values in groups.items()
    ]
    assert collect_sorted(medians) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_matches_regular_join(spark, how):
    df = make_df(spark, "key BIGINT, x BIGINT", [(min(x, 20), x) for x in range(60)])
    key_counts = df.where("key > 2").groupBy("key").count()
    lookup = KeyLookup(key_counts, ["key"], "count", max_broadcast=3, rows_per_task=10)
    assert collect_sorted(lookup.attach(df, how)) == collect_sorted(
        df.join(key_counts, "key", how)
    )


def test_non_broadcast_lookup_scans_input_once_and_salts_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 8000, numPartitions=8).select(
        F.least("id", F.lit(99)).alias("key")
    )
    lookup = KeyLookup(
        df.groupBy("key").count(), ["key"], "count", 3, rows_per_task=1000
    )
    assert count("Range", capture_query_plans(lambda: lookup.attach(df))) == 1
    partition_sizes = (
        lookup.attach(df)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in collect_sorted(partition_sizes)) <= 4100


def test_spread_column_salts_hot_key_from_single_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 8000, numPartitions=1).withColumn(
        "key", F.least("id", F.lit(99))
    )
    lookup = KeyLookup(
        df.groupBy("key").count(), ["key"], "count", 3, rows_per_task=1000
    )
    joined_df = lookup.attach(df, spread=F.col("id"))
    partition_sizes = [
        size
        for _, size in collect_sorted(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 4100


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(5).sample(range(100), 100)
    star_edges = [(300, leaf) for leaf in range(200, 300)]
    edges = [*zip(chain, chain[1:]), *star_edges, (7, 7), (900, 900)]
    components = connected_components(
        make_df(spark, "one BIGINT, other BIGINT", edges * 2)
    )
    expected = [(node, 0) for node in range(100)] + [
        (node, 200) for node in range(200, 301)
    ]
    assert collect_sorted(components) == expected


def collect_neighbours(spark, vectors: np.ndarray, **options) -> dict[int, list[tuple]]:
    rows = [(str(i), vector.tolist()) for i, vector in enumerate(vectors)]
    result = find_nearest_neighbours(
        make_df(spark, "id STRING, vector ARRAY<DOUBLE>", rows), 5, **options
    )
    neighbours_by_point = defaultdict(list)
    for point, rank, neighbour, distance in collect_sorted(result):
        neighbours_by_point[int(point)].append((rank, int(neighbour), distance))
    return neighbours_by_point


@pytest.mark.parametrize(
    ("tolerance", "smallest_cell", "block_rows"),
    [(1.0, 8, 12), (1.1, 60, 1000), (1.0, 5000, 5000)],
)
def test_neighbour_distances_are_within_tolerance(
    spark, tolerance, smallest_cell, block_rows
):
    rng = np.random.default_rng(6)
    clusters = rng.normal(size=(12, 6)).repeat(40, axis=0) * 3 + rng.normal(
        size=(480, 6)
    )
    vectors = np.vstack([clusters, np.zeros((240, 6)), np.full((1, 6), 1e6)])
    neighbours_by_point = collect_neighbours(
        spark,
        vectors,
        tolerance=tolerance,
        smallest_cell=smallest_cell,
        block_rows=block_rows,
    )
    for point, vector in enumerate(vectors):
        exact_distances = np.linalg.norm(vectors - vector, axis=1)
        ranks, neighbours, distances = map(list, zip(*neighbours_by_point[point]))
        assert ranks == [1, 2, 3, 4, 5]
        assert len({point, *neighbours}) == 6
        assert distances == pytest.approx(sorted(exact_distances[neighbours]))
        assert np.all(
            distances <= tolerance * np.sort(exact_distances)[1:6] * (1 + 1e-9)
        )


@pytest.mark.parametrize("points", [1, 3])
def test_all_other_points_are_neighbours_when_fewer_than_k(spark, points):
    neighbours_by_point = collect_neighbours(spark, np.eye(points), smallest_cell=1)
    assert sum(map(len, neighbours_by_point.values())) == points * (points - 1)
