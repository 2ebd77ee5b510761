"""K-means clustering of daily household load shapes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.binding import flatten_struct
from kilowatch.functions.numbers import is_finite
from kilowatch.functions.times import HOURS_PER_DAY, utc_date
from kilowatch.functions.vectors import (
    array_sum,
    squared_distance,
    collect_vector,
    vectors_literal,
)

CLUSTER_SHAPE_SCHEMA = "cluster INT, shape ARRAY<DOUBLE>"

Shapes = list[list[float]]
MeanByCluster = dict[int, list[float]]


@dataclass(frozen=True)
class LoadShapeModel:
    """Fitted model: ``centres`` define the clusters and ``means`` hold each cluster's mean shape."""

    centres: Shapes
    means: Shapes

    def assign(self, shapes: DataFrame) -> DataFrame:
        """Replace each day's ``shape`` with its ``cluster`` and distance to the cluster mean."""
        cluster_mean = F.get(vectors_literal(self.means), "cluster")
        return (
            shapes.withColumn("cluster", _nearest_cluster(self.centres))
            .withColumn(
                "distance", F.sqrt(squared_distance(F.col("shape"), cluster_mean))
            )
            .drop("shape")
        )

    def learned_shapes(self, spark: SparkSession) -> DataFrame:
        """Return the mean shapes as a DataFrame with ``CLUSTER_SHAPE_SCHEMA``."""
        shapes = F.posexplode(vectors_literal(self.means)).alias("cluster", "shape")
        return spark.range(1, numPartitions=1).select(shapes)


def compute_daily_load_shapes(hourly_usage: DataFrame) -> DataFrame:
    """Compute the ``shape`` per household and day: 24 hourly totals normalized to sum to 1.

    Days with a missing hour, an hour of net export or zero usage are excluded.
    """
    daily_usage = hourly_usage.groupBy(
        "household_id", utc_date("window_start").alias("usage_date")
    ).agg(
        collect_vector("window_start", "total_energy_kwh").alias("hours"),
        F.min("total_energy_kwh").alias("least_kwh"),
        F.sum("total_energy_kwh").alias("day_kwh"),
    )
    day_kwh = F.col("day_kwh")
    has_valid_hours = (F.size("hours") == HOURS_PER_DAY) & (F.col("least_kwh") >= 0)
    return daily_usage.where(
        has_valid_hours & (day_kwh > 0) & is_finite(day_kwh)
    ).select(
        "household_id",
        "usage_date",
        F.transform("hours", lambda kwh: kwh / day_kwh).alias("shape"),
    )


def fit_load_shape_model(
    shapes: DataFrame,
    num_clusters: int = 4,
    min_stable_ratio: float = 0.99,
    max_steps: int = 500,
) -> LoadShapeModel:
    """Run Lloyd's algorithm until at least ``min_stable_ratio`` of assignments are unchanged.

    Clusters are initialized by grouping days by their peak usage period. This needs no random
    seed and is robust to outliers, and iterations can only improve on the initial grouping.
    Each iteration scans ``shapes`` once and collects one mean per cluster, so the input should be
    materialized. Raises ``RuntimeError`` if the fit does not converge within ``max_steps``.
    """
    if HOURS_PER_DAY % num_clusters:
        raise ValueError(
            f"the number of clusters must divide {HOURS_PER_DAY}, not be {num_clusters}"
        )
    initial_means, _ = _run_lloyd_iteration(
        shapes, _peak_period_index(num_clusters), previous=F.lit(None)
    )
    if not initial_means:
        return LoadShapeModel([], [])
    centroids = list(initial_means.values())
    while len(centroids) < num_clusters:
        centroids.append(_find_farthest_shape(shapes, centroids))

    means = _update_centroids(
        centroids,
        _run_lloyd_iteration(shapes, _nearest_cluster(centroids), previous=F.lit(None))[
            0
        ],
    )
    for _ in range(max_steps):
        next_means, stable_ratio = _run_lloyd_iteration(
            shapes, _nearest_cluster(means), previous=_nearest_cluster(centroids)
        )
        if stable_ratio >= min_stable_ratio:
            return LoadShapeModel(centroids, means)
        centroids = means
        means = _update_centroids(means, next_means)
    raise RuntimeError(f"the shapes have not settled after {max_steps} steps")


def _run_lloyd_iteration(
    shapes: DataFrame, cluster: Column, previous: Column
) -> tuple[MeanByCluster, float]:
    """Return the mean of each non-empty cluster and the fraction of unchanged assignments."""
    assignments = flatten_struct(
        shapes, F.struct(cluster.alias("cluster"), previous.alias("previous"))
    )
    mean_sql = ", ".join(f"avg(shape[{hour}])" for hour in range(HOURS_PER_DAY))
    cluster_stats = sorted(
        assignments.groupBy("cluster")
        .agg(
            F.expr(f"array({mean_sql})").alias("mean"),
            F.count("*").alias("days"),
            F.count_if(F.col("cluster") == F.col("previous")).alias("unmoved"),
        )
        .collect()
    )
    stable_ratio = sum(row.unmoved for row in cluster_stats) / max(
        1, sum(row.days for row in cluster_stats)
    )
    return {row.cluster: row.mean for row in cluster_stats}, stable_ratio


def _update_centroids(centroids: Shapes, means: MeanByCluster) -> Shapes:
    return [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]


def _squared_distances(centroids: Shapes) -> Column:
    shape = F.col("shape")
    return F.transform(
        vectors_literal(centroids), lambda centroid: squared_distance(shape, centroid)
    )


def _argmin(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the minimum value."""
    indexed_values = F.transform(
        values, lambda value, index: F.struct(value, index.alias("place"))
    )
    return F.array_min(indexed_values)["place"]


def _nearest_cluster(centroids: Shapes) -> Column:
    return _argmin(_squared_distances(centroids))


def _peak_period_index(num_periods: int) -> Column:
    period_hours = HOURS_PER_DAY // num_periods
    period_totals = [
        array_sum(F.slice("shape", i * period_hours + 1, period_hours))
        for i in range(num_periods)
    ]
    return _argmin(F.array(*(-total for total in period_totals)))


def _find_farthest_shape(shapes: DataFrame, centroids: Shapes) -> list[float]:
    return (
        shapes.orderBy(F.array_min(_squared_distances(centroids)).desc(), "shape")
        .first()
        .shape
    )
