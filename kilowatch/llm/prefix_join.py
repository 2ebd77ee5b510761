"""Generate candidate pairs for a Jaccard similarity join without comparing all pairs of sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.operators.joins import KeyLookup
from kilowatch.workspace import materialize_as_table

_EPSILON = 1e-6


def find_cross_group_candidates(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs (``one``, ``other``) covering all similar sets in different groups.

    ``token_sets`` has a ``node`` id, its ``group`` and its distinct ``tokens``. This implements the
    prefix and positional filters of Xiao et al., "Efficient similarity joins for near duplicate
    detection" (2008). With tokens sorted rarest first, the overlap of two sets is bounded by the
    number of tokens from their first common token onward. Each token therefore has a ``reach``:
    the size of the largest set that could still meet the threshold if this were the first common
    token. Tokens that occur in only one group are excluded, so a set with enough of them yields no
    candidates, no matter how many sets share its other tokens.
    """
    size = F.size("tokens").alias("size")
    tokens = token_sets.select(
        "node", "group", size, F.explode("tokens").alias("token")
    )
    cross_group_tokens = (
        tokens.groupBy("token")
        .agg(
            F.count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("crosses"),
        )
        .where("crosses")
        .drop("crosses")
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "token")
    )
    max_match_size = (
        max_overlap * (1 + threshold) / threshold - F.col("size") + _EPSILON
    )
    prefixes = materialize_as_table(
        KeyLookup(cross_group_tokens, ["token"], "holders", max_broadcast=0)
        .attach(tokens)
        .select("token", "node", "group", "size", max_match_size.alias("reach"))
        .where(F.col("reach") >= threshold * F.col("size"))
    )
    # Join against per-group aggregates first to avoid generating pairs within a group.
    index_prefixes = prefixes.where(F.col("reach") >= F.col("size")).toDF(
        "token", "other", "other_group", "other_size", "other_reach"
    )
    group_bounds = index_prefixes.groupBy("token", "other_group").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    # Materialize first: AQE only splits a skewed token if no aggregation feeds the join directly.
    return (
        prefixes.join(materialize_as_table(group_bounds), "token")
        .where((F.col("group") != F.col("other_group")) & _passes_size_filter())
        .drop("other_size", "other_reach")
        .join(index_prefixes, ["token", "other_group"])
        .where(_passes_size_filter())
        .select(
            F.least("node", "other").alias("one"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _passes_size_filter() -> Column:
    size = F.col("size")
    other_size = F.col("other_size")
    return (other_size <= F.least(size, "reach")) & (size <= F.col("other_reach"))
