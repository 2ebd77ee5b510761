"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.joins import KeyLookup
from kilowatch.workspace import materialize, materialize_as_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths shrink geometrically, the edge count never grows,
    and no node's adjacency list is collected in a single task.
    """
    src, dst = edge_list.columns
    edges = materialize_as_table(
        _to_distinct_edges(edge_list.select(F.greatest(src, dst), F.least(src, dst)))
    )
    max_nodes = 2 * edges.count()
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges, max_nodes))
        edges = materialize_as_table(_small_star(edges, max_nodes))
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def _to_distinct_edges(pairs: DataFrame) -> DataFrame:
    """Convert (larger id, smaller id) pairs to distinct ``(node, root)`` edges without self-loops."""
    return pairs.toDF("node", "root").where(F.col("node") != F.col("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _with_min_neighbour(pairs: DataFrame, max_nodes: int) -> DataFrame:
    """Add ``least``, the minimum id among each pair's ``centre`` and all of its neighbours."""
    node_stats = pairs.groupBy("centre").agg(
        F.count("*").alias("degree"),
        F.min(F.least("centre", "neighbour")).alias("least"),
    )
    return KeyLookup(node_stats, ["centre"], "degree", size=max_nodes).attach(pairs)


def _large_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its closed neighbourhood."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges), max_nodes)
    larger_neighbours = neighbours.where(F.col("neighbour") > F.col("centre"))
    return _to_distinct_edges(larger_neighbours.select("neighbour", "least"))


def _small_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    smaller_neighbours = _with_min_neighbour(
        edges.toDF("centre", "neighbour"), max_nodes
    )
    return _to_distinct_edges(
        smaller_neighbours.select(F.explode(F.array("centre", "neighbour")), "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.where(
        (F.col("least") < F.col("centre")) & (F.col("degree") > 1)
    ).isEmpty()
