"""Find households with similar usage profiles for peer comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.times import HOUR, HOURS_PER_DAY, slot_of_day
from kilowatch.functions.vectors import collect_vector
from kilowatch.operators.neighbours import find_nearest_neighbours


def compute_hourly_profiles(usage: DataFrame) -> DataFrame:
    """Compute the mean window total by hour of day for households with data for all 24 hours."""
    hourly_means = usage.groupBy(
        "household_id", slot_of_day("window_start", HOUR).alias("hour")
    ).agg(F.avg("total_energy_kwh").alias("mean_kwh"))
    profiles = hourly_means.groupBy("household_id").agg(
        collect_vector("hour", "mean_kwh").alias("profile")
    )
    return profiles.where(F.size("profile") == HOURS_PER_DAY)


def find_nearest_peers(
    usage: DataFrame, num_peers: int = 5, tolerance: float = 1.1
) -> DataFrame:
    """Find each household's nearest peers, within ``tolerance`` times the optimal distance."""
    points = compute_hourly_profiles(usage).toDF("id", "vector")
    neighbours = find_nearest_neighbours(points, num_peers, tolerance)
    return neighbours.withColumnsRenamed({"id": "household_id", "neighbour": "peer_id"})
