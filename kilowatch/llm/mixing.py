"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

Each source is assigned a target word count. Whole multiples of the source size are met by
replicating all of its documents. The remainder is sampled with probability proportional to size
(Rosén, "On sampling with probability proportional to size", 1997): documents with inclusion
probability 1 are always selected, and the rest are ranked by random odds divided by inclusion odds.
The sample size is fixed in advance. By default it is measured in words, like the targets, so a
source deviates from its target by at most half a document.

To avoid sorting a source in a single task, its rank cutoff is located in a histogram of about √n
bins, then among the roughly √n documents in one bin. Sampling a document only requires one plan row
for its source, so texts are not shuffled unless there are too many sources to broadcast. Only the
per-source rows are sorted globally, to assign weights and redistribute the excess.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.columns import or_empty
from kilowatch.operators.joins import KeyLookup
from kilowatch.workspace import materialize, materialize_as_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 52


@dataclass(frozen=True)
class MixtureConfig:
    """Size and source composition of the data mixture.

    Args:
        weights: A mapping of source name to weight, where unlisted sources get 0; or a sequence
            of weights assigned round-robin to the sources in code point order, nulls last.
        share: Mixture size as a multiple of the total word count of the corpus.
        max_copies: Maximum copies per document. A source's shortfall is redistributed to the
            other sources by weight. If all are exhausted, the mixture is smaller than requested.
        fixed: Unit in which the sample size is fixed. With ``"documents"``, the sample size is the
            sum of the inclusion probabilities, and a source meets its target only in expectation.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fixed: Literal["words", "documents"] = "words"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                f"weights and share must be 0 or more, and copies 1 or more: {self}"
            )


def allocate_copies(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each document's copy count in the mixture, in a single pass over the texts.

    Returns one row per input row with only these columns: ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, the source's ``target``, ``copies`` and ``taken`` (words contributed).
    Null is treated as a regular source. Null or blank texts have size 0 and are never selected.
    Rows with the same id and text share a random draw, so they are selected or skipped together.
    """
    sized_docs = materialize_as_table(_add_sampling_columns(docs, config.seed))
    allocations = (
        _build_sampling_plan(sized_docs, config)
        .attach(sized_docs)
        .withColumn("copies", _copy_count())
    )
    selected_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocations.select(
        "doc_id", "source", "size", "source_size", "target", "copies", selected_words
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row by its ``allocate_copies`` count, adding a 1-based ``copy`` index."""
    plan = _build_sampling_plan(
        materialize_as_table(_add_sampling_columns(docs, config.seed)), config
    )
    docs_with_plan = plan.attach(
        _add_sampling_columns(docs, config.seed, F.struct("*").alias("row"))
    )
    copy_indices = F.slice(
        F.sequence(F.lit(0), _copy_count().cast("int")), 2, config.max_copies
    )
    mixed = docs_with_plan.select("row", F.explode(copy_indices).alias("copy"))
    return mixed.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _add_sampling_columns(docs: DataFrame, seed: int, *extra_cols: Column) -> DataFrame:
    """Derive a non-null source key ``stratum``, a word count ``size`` and a ``draw`` in (0, 1)."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    return docs.select(
        "doc_id",
        "source",
        or_empty(F.concat(F.lit(":"), "source")).alias("stratum"),
        F.regexp_count(or_empty("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
        ((hash_bits + 0.5) / float(1 << _DRAW_BITS)).alias("draw"),
        *extra_cols,
    )


def _inclusion_probability() -> Column:
    return F.least(F.col("size") * F.col("chance_per_word"), F.lit(1.0))


def _sampling_rank() -> Column:
    """Return the Pareto rank, random odds / inclusion odds. It is 0 at inclusion probability 1."""
    draw = F.col("draw")
    probability = _inclusion_probability()
    return F.try_divide(draw * (1 - probability), (1 - draw) * probability)


def _copy_count() -> Column:
    sampled = F.when(_sampling_rank() <= F.col("last_rank"), 1).otherwise(0)
    return F.when(F.col("size") > 0, F.col("whole_copies") + sampled).otherwise(0)


def _build_sampling_plan(sized_docs: DataFrame, config: MixtureConfig) -> KeyLookup:
    """Build a per-source lookup of the parameters that determine a document's copy count."""
    size_counts = materialize(sized_docs.groupBy("stratum", "source", "size").count())
    sources = size_counts.groupBy("stratum", "source").agg(
        F.sum("count").alias("documents"),
        F.sum(F.col("count") * F.col("size")).alias("source_size"),
    )
    quotas = KeyLookup(
        _add_sampling_rates(_compute_targets(sources, config), size_counts),
        ["stratum"],
        "documents",
    )
    amount, quota = {
        "words": (F.col("size"), F.col("remainder")),
        "documents": (F.lit(1), F.rint("sum_of_chances")),
    }[config.fixed]
    plan = quotas.table.join(
        _find_rank_cutoffs(quotas.attach(sized_docs), amount, quota), "stratum", "left"
    )
    return KeyLookup(plan, ["stratum"], "documents")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        return F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    strata = ["" if source is None else f":{source}" for source in weights]
    weight_map = F.map_from_arrays(
        F.lit(strata), F.lit([float(w) for w in weights.values()])
    )
    return F.coalesce(F.try_element_at(weight_map, "stratum"), F.lit(0.0))


def _water_filling_levels(
    budget: Column, capacity: Column, weight: Column, *keys: str
) -> Column:
    """Return levels whose maximum per group solves ``sum(min(capacity, level * weight)) = budget``.

    Each row's level assumes that all rows that saturate earlier are at capacity and the rest split
    the remaining budget. Every level is a lower bound, and that of the first unsaturated row is
    exact.
    """
    asc_window = Window.partitionBy(*keys).orderBy(
        F.try_divide(capacity, weight), "stratum"
    )
    desc_window = Window.partitionBy(*keys).orderBy(
        F.try_divide(capacity, weight).desc(), F.desc("stratum")
    )
    allocated = (
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.try_divide(budget - allocated, remaining_weight)


def _compute_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``target``, split into ``whole_copies`` and a word ``remainder``."""
    size = F.col("source_size")
    weight = F.col("weight")
    global_window = Window.partitionBy()
    capacity = F.when(weight > 0, size * config.max_copies).otherwise(0)
    budget = F.sum(size).over(global_window) * float(config.share)
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return (
        sources.withColumn("weight", _source_weight(config.weights))
        .withColumn("level", _water_filling_levels(budget, capacity, weight))
        .withColumn("target", F.least(capacity, level * weight))
        .withColumn(
            "whole_copies", F.floor(F.col("target") / F.greatest(size, F.lit(1)))
        )
        .withColumn("remainder", F.col("target") - F.col("whole_copies") * size)
        .drop("source", "weight", "level")
    )


def _add_sampling_rates(targets: DataFrame, size_counts: DataFrame) -> DataFrame:
    """Add the ``chance_per_word`` that makes a source's expected sample size its remainder."""
    words = F.col("count") * F.col("size")
    level = _water_filling_levels(
        F.col("remainder"), words, words.cast("double") * F.col("size"), "stratum"
    )
    rates = (
        size_counts.where(F.col("size") > 0)
        .join(targets, "stratum")
        .withColumn("level", level)
        .withColumn(
            "chance_per_word", F.max("level").over(Window.partitionBy("stratum"))
        )
        .groupBy("stratum", "chance_per_word")
        .agg(F.sum(F.col("count") * _inclusion_probability()).alias("sum_of_chances"))
    )
    return targets.join(rates, "stratum", "left")


def _find_rank_cutoffs(
    candidates: DataFrame, amount: Column, quota: Column
) -> DataFrame:
    """Find each source's ``last_rank``, where the cumulative amount is closest to the quota."""
    ranked = candidates.where(
        (F.col("size") > 0) & (F.col("chance_per_word") > 0)
    ).select(
        "stratum",
        amount.alias("amount"),
        quota.alias("quota"),
        _sampling_rank().alias("rank"),
        F.floor((1 - 1 / (1 + _sampling_rank())) * F.sqrt("documents")).alias("bin"),
    )
    cutoff_bins = _find_quota_bin(
        ranked.withColumn("earlier_rank", F.lit(None).cast("double")), "bin"
    )
    bin_lookup = KeyLookup(
        cutoff_bins.drop("rank", "amount"), ["stratum", "bin"], "documents"
    )
    cutoffs = _find_quota_bin(bin_lookup.attach(ranked.drop("quota")), "rank")
    include_boundary = 2 * F.col("quota") >= F.col("amount")
    last_rank = F.when(include_boundary, F.col("rank")).otherwise(F.col("earlier_rank"))
    return cutoffs.select("stratum", last_rank.alias("last_rank"))


def _find_quota_bin(ranked: DataFrame, bin_col: str) -> DataFrame:
    """Find each source's ``bin_col`` value at which the running ``amount`` reaches the ``quota``.

    The value is returned as ``bin``, with the remaining quota and the last rank before that bin.
    """
    bins = ranked.groupBy("stratum", F.col(bin_col).alias("bin")).agg(
        F.count("*").alias("documents"),
        F.sum("amount").alias("amount"),
        *(F.max(name).alias(name) for name in ("rank", "quota", "earlier_rank")),
    )
    bin_window = Window.partitionBy("stratum").orderBy("bin")
    amount_before = F.sum("amount").over(bin_window) - F.col("amount")
    bins = bins.withColumns(
        {
            "quota": F.col("quota") - amount_before,
            "earlier_rank": F.coalesce(F.lag("rank").over(bin_window), "earlier_rank"),
        }
    )
    return bins.where((F.col("quota") > 0) & (F.col("quota") <= F.col("amount")))
