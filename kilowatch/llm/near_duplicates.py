"""Cluster near-duplicate documents using BagMinHash LSH and exact multiset overlap.

1. Signatures are computed before any shuffle. Exact duplicates then collapse into a single node.
2. Nodes whose signatures match in a band share a bucket.
3. Each bucket's members are verified only against its most central member. This is linear in the
   bucket size and connects even very large clusters of near duplicates.
4. A bucket is resolved if its other members now belong to one component. Members of unresolved
   buckets go through an exact prefix join, which finds the remaining edges without capping bucket
   sizes or comparing all pairs.
5. The connected components of the verified edges are the duplicate classes.

Band and shingle tables grow with the corpus, so they always use salted shuffle joins.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.bag_minhash import hash_bands, build_shingle_bags, compute_signatures
from kilowatch.llm.columns import content_hash, map_texts
from kilowatch.llm.prefix_join import find_cross_group_candidates
from kilowatch.operators.components import connected_components
from kilowatch.operators.joins import KeyLookup
from kilowatch.workspace import materialize_as_table

# Keep batches small: each signature samples a few thousand points, even for a short text.
_SIGNATURE_BATCH_SIZE = 128
# Each pair carries a full text's shingles, so a high-degree node's pairs are salted into small
# groups. Each salt value replicates that node's own shingles once, adding at most 1% overhead.
_PAIRS_PER_TASK = 100


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two texts match if the
    weighted Jaccard similarity of their shingle multisets is at least ``threshold``. Texts with
    similarity ``s`` share no band with probability ``(1 - s ** rows) ** bands``. With the defaults,
    this false negative rate is 6 in 100,000 at the threshold and 3 in 10,000,000 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"counts must be positive, and the threshold in (0, 1]: {self}"
            )


def near_duplicate_classes(
    docs: DataFrame, nearness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add ``class_id`` (the minimum ``doc_id`` in the connected component) and ``class_size``.

    A text shorter than a shingle is treated as one shingle, so it only matches texts with the same
    words. All null, empty and blank texts form one class. Null ids sort last, so a class id is
    null only if all member ids are null. Rows that share an id are each classified by their own
    text.
    """
    row = (
        F.col("row")
        .withField("class_id", F.coalesce("first.doc_id", "row.doc_id"))
        .withField("class_size", F.coalesce("class_size", F.lit(1)))
    )
    classified = _find_duplicate_classes(docs, nearness).attach(
        _pack_rows(docs), "left"
    )
    return classified.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per duplicate class, unchanged: the one with the minimum ``doc_id``.

    Ties on both id and text are broken arbitrarily. Only those rows need an additional shuffle.
    """
    classes = _find_duplicate_classes(docs, nearness)
    packed = _pack_rows(docs)
    has_canonical_id = F.col("row.doc_id").eqNullSafe(F.col("first.doc_id"))
    is_canonical = has_canonical_id & (F.col("content") == F.col("first.content"))
    is_repeated = F.col("first.is_repeated")
    unique = classes.attach(packed, "left").where(
        F.isnull("first") | (is_canonical & ~is_repeated)
    )
    repeated = KeyLookup(
        classes.table.where(is_repeated), ["content"], "copies"
    ).attach(packed)
    return unique.union(
        repeated.where(is_canonical).dropDuplicates(["content"])
    ).select("row.*")


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        content_hash("text").alias("content"), F.struct("*").alias("row")
    )


def _find_duplicate_classes(
    docs: DataFrame, nearness: NearDuplicateConfig
) -> KeyLookup:
    """Map each ``content`` in a multi-row class to its ``class_size`` and canonical ``first``."""
    text_nodes = materialize_as_table(_build_text_nodes(docs, nearness))
    members = materialize_as_table(
        _find_bucket_members(text_nodes).where(F.col("node") != F.col("centre"))
    )
    star_pairs = materialize_as_table(
        members.select("node", "centre").toDF("one", "other").distinct()
    )
    bags = materialize_as_table(
        _add_shingle_tokens(
            _count_pairs_per_node(star_pairs), text_nodes, docs, nearness
        )
    )
    components = connected_components(_verified(star_pairs, bags, nearness))

    unresolved = _find_unresolved_nodes(_assign_groups(members, components)).hint(
        "shuffle_hash"
    )
    unresolved_bags = materialize_as_table(
        bags.select("node", "tokens").join(unresolved, "node")
    )
    candidate_pairs = materialize_as_table(
        find_cross_group_candidates(unresolved_bags, nearness.threshold)
    )
    candidate_bags = materialize_as_table(
        unresolved_bags.join(_count_pairs_per_node(candidate_pairs), "node")
    )
    new_edges = materialize_as_table(
        _verified(candidate_pairs, candidate_bags, nearness)
    )
    if not new_edges.isEmpty():
        components = connected_components(components.union(new_edges))
    return _build_class_lookup(_assign_groups(text_nodes, components))


def _build_text_nodes(docs: DataFrame, nearness: NearDuplicateConfig) -> DataFrame:
    """Build one ``node`` per ``content``, with its minimum ``doc_id``, ``copies`` and ``bands``.

    ``is_repeated`` is true if more than one row has that id and text.
    """

    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, nearness.shingle_words)
        signatures = compute_signatures(bags, nearness.bands * nearness.rows)
        return hash_bands(signatures, nearness.bands).to_arrow()

    bands = map_texts(
        "text", compute_band_hashes, "array<bigint>", block_rows=_SIGNATURE_BATCH_SIZE
    )
    row_id = F.col("serial")
    first_row_id, last_row_id = (
        F.min_by(row_id, F.struct(F.isnull("doc_id"), "doc_id", tiebreaker))
        for tiebreaker in (row_id, -row_id)
    )
    return (
        docs.select(
            "doc_id", content_hash("text").alias("content"), bands.alias("bands")
        )
        .withColumn("serial", F.monotonically_increasing_id())
        .groupBy("content")
        .agg(
            F.min("doc_id"), first_row_id != last_row_id, F.count("*"), F.first("bands")
        )
        .toDF("content", "doc_id", "is_repeated", "copies", "bands")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_members(text_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's ``centre``.

    The centre is the member whose shared buckets have the largest total size.
    """
    entries = text_nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    bucket_sizes = KeyLookup(shared_buckets, ["bucket"], "count", max_broadcast=0)
    members = materialize_as_table(
        bucket_sizes.attach(entries).withColumn("met", centrality).drop("count")
    )
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("met", "node"))["node"].alias("centre"),
        F.count("*").alias("count"),
    )
    members_with_centre = KeyLookup(centres, ["bucket"], "count").attach(members)
    return members_with_centre.select("bucket", "node", "centre")


def _count_pairs_per_node(pairs: DataFrame) -> DataFrame:
    """Count how often each ``node`` appears on either side, in ``as_one`` and ``as_other``."""
    endpoints = pairs.select(
        F.posexplode(F.array("one", "other")).alias("is_other", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum(1 - F.col("is_other")).alias("as_one"),
        F.sum("is_other").alias("as_other"),
    )


def _add_shingle_tokens(
    nodes: DataFrame,
    text_nodes: DataFrame,
    docs: DataFrame,
    nearness: NearDuplicateConfig,
) -> DataFrame:
    """Add shingle ``tokens`` to ``nodes``, recomputing shingles for those nodes only."""

    def compute_tokens(texts: pa.Array) -> pa.Array:
        return build_shingle_bags(texts, nearness.shingle_words).as_sets().to_arrow()

    selected_nodes = text_nodes.select("content", "node", "copies").join(nodes, "node")
    return (
        KeyLookup(selected_nodes, ["content"], "copies")
        .attach(docs.select(content_hash("text").alias("content"), "text"))
        .dropDuplicates(["node"])
        .select(
            *nodes.columns,
            map_texts("text", compute_tokens, "array<bigint>").alias("tokens"),
        )
    )


def _verified(
    pairs: DataFrame, bags: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    Both inputs should be materialized, since each is read more than once. To avoid skew, the pairs
    of a high-degree node are spread across tasks, whichever side the node is on.
    """
    max_nodes = pairs.count()
    for side in ("one", "other"):
        side_bags = bags.select("node", "tokens", f"as_{side}").toDF(
            side, f"{side}_tokens", "partners"
        )
        lookup = KeyLookup(
            side_bags.where(F.col("partners") > 0),
            [side],
            "partners",
            max_broadcast=0,
            size=max_nodes,
            rows_per_task=_PAIRS_PER_TASK,
        )
        pairs = lookup.attach(pairs, spread=F.xxhash64("one", "other")).drop("partners")
    overlap = F.size(F.array_intersect("one_tokens", "other_tokens"))
    overlap_ratio = overlap / (F.size("one_tokens") + F.size("other_tokens"))
    # Equivalent to overlap / union >= threshold, but evaluates the expensive intersection once.
    is_similar = overlap_ratio >= nearness.threshold / (1 + nearness.threshold) - 1e-12
    return pairs.where(is_similar).select("one", "other")


def _assign_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``group``: its component root, or its own id if it has no component."""
    nodes_with_root = nodes.join(components, "node", "left")
    return nodes_with_root.withColumn("group", F.coalesce("root", "node")).drop("root")


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return each ``node`` and ``group`` in buckets whose non-centre members span multiple groups."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            (F.min("group") < F.max("group")).alias("is_mixed"),
        )
        .where("is_mixed")
    )
    return (
        KeyLookup(mixed_buckets, ["bucket"], "count")
        .attach(members)
        .select("node", "group")
        .distinct()
    )


def _build_class_lookup(text_nodes: DataFrame) -> KeyLookup:
    canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "content", "is_repeated"))
    groups = text_nodes.groupBy("group").agg(
        F.count("*").alias("texts"),
        F.sum("copies").alias("class_size"),
        canonical.alias("first"),
    )
    classes = KeyLookup(groups.where(F.col("class_size") > 1), ["group"], "texts")
    content_classes = classes.attach(text_nodes).select(
        "content", "copies", "class_size", "first"
    )
    return KeyLookup(content_classes, ["content"], "copies")
