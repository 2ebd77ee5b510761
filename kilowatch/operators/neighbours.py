"""Approximate k-nearest-neighbour search with bounded error, avoiding an all-pairs comparison.

The space is partitioned into Voronoi cells around sampled pivots, as in Lu et al., "Efficient
Processing of k Nearest Neighbor Joins using MapReduce" (2012). Each point first searches its own
cell to obtain a search radius, then probes every other cell whose boundary is close enough to hold
a neighbour that is nearer by the tolerance factor. No other pruning is applied, and cells are split
into blocks of bounded size regardless of data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.operators.joins import with_group_size
from kilowatch.workspace import materialize, distribute_library

MIN_CELL_SIZE = 64
MAX_BLOCK_ROWS = 50_000
MAX_PIVOTS = 100_000

_MAX_MATRIX_ENTRIES = 2_000_000
_PAIR_SCHEMA = "id STRING, neighbour STRING, distance DOUBLE"


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    tolerance: float = 1.0,
    smallest_cell: int = MIN_CELL_SIZE,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point (string ``id``, ``vector``), excluding itself.

    Returns ``id``, ``place`` (rank), ``neighbour`` and Euclidean ``distance``. Each distance is at
    most ``tolerance`` times that of the true neighbour at the same rank; use 1 for an exact search.
    """
    distribute_library(points.sparkSession)
    points = materialize(points.select("id", "vector"))
    # Only the first k + 1 duplicates of a vector are ever needed as neighbours.
    by_id = Window.partitionBy("vector").orderBy("id")
    numbered = points.withColumn("copy", F.row_number().over(by_id))
    search_points = materialize(numbered.where(F.col("copy") <= k + 1).drop("copy"))
    exact_matches = search_points.select(
        F.col("id").alias("neighbour"), "vector", F.lit(0.0).alias("distance")
    )
    duplicate_pairs = (
        points.join(search_points, "id", "left_anti")
        .join(exact_matches, "vector")
        .drop("vector")
    )

    pairs = _find_candidate_pairs(
        search_points, k, tolerance, smallest_cell, block_rows
    ).unionByName(duplicate_pairs)
    by_distance = Window.partitionBy("id").orderBy("distance", "neighbour")
    rank = F.row_number().over(by_distance).alias("place")
    return pairs.select("id", rank, "neighbour", "distance").where(F.col("place") <= k)


def _find_candidate_pairs(
    points: DataFrame, k: int, tolerance: float, smallest_cell: int, block_rows: int
) -> DataFrame:
    """Generate candidate pairs that include neighbours within ``tolerance`` for every point."""
    num_points = points.count()
    # Balance routing cost, which grows with the cell count, against search cost, which shrinks.
    num_cells = min(
        math.ceil(num_points / smallest_cell),
        math.ceil(3 * math.sqrt(num_points)),
        MAX_PIVOTS,
    )
    sample = points.orderBy(F.xxhash64("id"), "id").limit(num_cells).collect()
    pivots = points.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in sample])
    )
    assigned_points = materialize(points.withColumn("cell", _nearest_pivot(pivots)))
    candidates = _assign_blocks(assigned_points, "shard", block_rows)
    same_cell_pairs = materialize(
        _search_cells(
            _assign_blocks(assigned_points, "lane", block_rows), candidates, k
        )
    )

    by_distance = Window.partitionBy("id").orderBy("distance")
    radii = same_cell_pairs.select(
        "id", "distance", F.row_number().over(by_distance).alias("place")
    )
    search_radius = F.coalesce(F.col("distance") / tolerance, F.lit(math.inf))
    queries = assigned_points.join(
        radii.where(F.col("place") == k), "id", "left"
    ).select(
        "id", "vector", F.explode(_cells_within(pivots, search_radius)).alias("cell")
    )
    cross_cell_pairs = _search_cells(
        _assign_blocks(materialize(queries), "lane", block_rows), candidates, k
    )
    return same_cell_pairs.unionByName(cross_cell_pairs)


def _assign_blocks(points: DataFrame, block_col: str, block_rows: int) -> DataFrame:
    """Hash-partition each cell into as few blocks as needed, adding the block id and block count."""
    num_blocks = F.ceil(F.col("group_size") / block_rows)
    return with_group_size(points, ["cell"]).select(
        *points.columns,
        F.pmod(F.xxhash64("id"), num_blocks).alias(block_col),
        num_blocks.alias(f"{block_col}s"),
    )


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest candidates in every shard of its cell.

    Each task compares one query block (``lane``) with one candidate block (``shard``).
    """

    def replicate_to_blocks(
        block_col: str, df: DataFrame, other: DataFrame
    ) -> DataFrame:
        # Safe to broadcast: one row per cell, and at most MAX_PIVOTS cells.
        block_counts = F.broadcast(other.select("cell", f"{block_col}s").distinct())
        block_ids = F.explode(F.sequence(F.lit(0), F.col(f"{block_col}s") - 1))
        return (
            df.join(block_counts, "cell")
            .withColumn(block_col, block_ids)
            .toDF("cell", *df.drop("cell").columns, f"{block_col}s", block_col)
        )

    group_keys = ["cell", "shard", "lane"]
    query_groups = replicate_to_blocks("shard", queries, candidates).groupBy(
        *group_keys
    )
    candidate_groups = replicate_to_blocks("lane", candidates, queries).groupBy(
        *group_keys
    )
    return query_groups.cogroup(candidate_groups).applyInPandas(
        lambda left, right: _brute_force_knn(left, right, k), _PAIR_SCHEMA
    )


def _nearest_pivot(pivots: Broadcast) -> Column:
    """Return the index of the pivot nearest to ``vector``."""

    @F.pandas_udf("INT")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        chunks = _iter_squared_distances(np.stack(vectors), pivots.value)
        return pd.Series(
            np.concatenate([sq_dists.argmin(axis=1) for _, sq_dists in chunks])
        )

    return assign_cell("vector")


def _cells_within(pivots: Broadcast, radius: Column) -> Column:
    """Return the other cells whose boundary with ``cell`` is within ``radius`` of ``vector``."""

    @F.pandas_udf("ARRAY<INT>")
    def find_probe_cells(
        vectors: pd.Series, cell_ids: pd.Series, radii: pd.Series
    ) -> pd.Series:
        cell_ids = cell_ids.to_numpy()
        radii = radii.to_numpy()
        probe_cells = []
        point_chunks = _iter_squared_distances(np.stack(vectors), pivots.value)
        pivot_chunks = _iter_squared_distances(pivots.value[cell_ids], pivots.value)
        for (row_slice, sq_dists), (_, pivot_sq_dists) in zip(
            point_chunks, pivot_chunks
        ):
            excess_sq_dists = sq_dists - sq_dists.min(axis=1, keepdims=True)
            with np.errstate(invalid="ignore"):
                is_pruned = (
                    excess_sq_dists
                    > 2 * np.sqrt(pivot_sq_dists) * radii[row_slice, None]
                )
            is_pruned[np.arange(len(sq_dists)), cell_ids[row_slice]] = True
            probe_cells += [
                np.flatnonzero(~mask).astype(np.int32) for mask in is_pruned
            ]
        return pd.Series(probe_cells)

    return find_probe_cells("vector", "cell", radius)


def _brute_force_knn(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return at least ``k`` nearest candidates per query where available, excluding self-matches."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    query_vectors = np.stack(queries["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    num_nearest = min(k + 1, len(candidate_vectors))
    chunks = _iter_squared_distances(query_vectors, candidate_vectors)
    nearest_indices = np.concatenate(
        [
            sq_dists.argpartition(num_nearest - 1)[:, :num_nearest].copy()
            for _, sq_dists in chunks
        ]
    )
    pairs = pd.DataFrame(
        {
            "id": queries["id"].to_numpy().repeat(num_nearest),
            "neighbour": candidates["id"].to_numpy()[nearest_indices.ravel()],
            "distance": np.linalg.norm(
                query_vectors[:, None] - candidate_vectors[nearest_indices], axis=2
            ).ravel(),
        }
    )
    return pairs[pairs["id"] != pairs["neighbour"]]


def _iter_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the squared distance matrix in row chunks of bounded size, each with its row slice."""
    # Centre the vectors to avoid catastrophic cancellation when large vectors are close together.
    centre = np.median(candidates, axis=0)
    candidates = candidates - centre
    candidate_sq_norms = np.square(candidates).sum(axis=1)
    chunk_size = max(1, _MAX_MATRIX_ENTRIES // len(candidates))
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size] - centre
        sq_dists = (
            np.square(chunk).sum(axis=1)[:, None]
            + candidate_sq_norms
            - 2 * chunk @ candidates.T
        )
        yield slice(start, start + chunk_size), np.maximum(sq_dists, 0)
