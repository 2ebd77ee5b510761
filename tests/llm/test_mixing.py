"""Test source mixing against hand-computed and iterative targets and expected sampling rates."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from kilowatch.llm.mixing import MixtureConfig, allocate_copies, mix_documents
from kilowatch.llm.queries import compute_source_mix
from tests.rows import make_df, collect_sorted

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def make_corpus(spark, sizes: dict[str | None, list[int]]):
    rows = [
        (source, "word " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return make_df(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def redistribute_capped_targets(sizes: dict, weights: dict, cap: int = 3) -> dict:
    """Cap each source's target and redistribute the excess until no target exceeds its cap."""
    capped: dict = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: remaining * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: cap * sizes[s] for s, share in shares.items() if share > cap * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_redistributes_capped_excess_and_orders_null_source_last(spark):
    docs = make_corpus(spark, {"B": [4, 6], "a": [90], None: [50, 50], "é": [800]})
    allocation_df = allocate_copies(docs, MixtureConfig((5, 2, 1)))
    targets = dict(collect_sorted(allocation_df, "source", "target"))
    assert targets == pytest.approx({"B": 30, "a": 270, "é": 400, None: 300})
    assert collect_sorted(
        allocation_df.where("source = 'B'"), "size", "source_size", "copies", "taken"
    ) == [
        (4, 10, 3, 12),
        (6, 10, 3, 18),
    ]


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_dir):
    mix = compute_source_mix(spark, sample_dir).toArrow().to_pandas()
    sources = mix.groupby("source")
    sizes = sources["size"].sum().to_dict()
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    assert sources.target.first().to_dict() == pytest.approx(
        redistribute_capped_targets(sizes, weights)
    )
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
    assert (
        sources.copies.max() - sources.copies.min() <= 1
    ).all() and mix.copies.max() <= 3


def test_inclusion_probability_is_proportional_to_size_and_capped_at_one(spark):
    docs = make_corpus(spark, {"web": [1] * 4000 + [3] * 4000 + [100] * 40})
    # The 40 long documents are always selected. The remaining budget of 4,000 words gives an
    # inclusion probability of 0.1 per word.
    allocation_df = allocate_copies(docs, MixtureConfig({"web": 1}, share=0.4))
    sampling_rates = dict(collect_sorted(allocation_df.groupBy("size").avg("copies")))
    assert sampling_rates == {
        1: pytest.approx(0.1, abs=0.02),
        3: pytest.approx(0.3, abs=0.02),
        100: 1,
    }
    assert abs(allocation_df.groupBy().sum("taken").first()[0] - 8000) <= 1.5


def test_fixed_document_count_equals_sum_of_inclusion_probabilities(spark):
    docs = make_corpus(
        spark, {f"source {n}": [1] * 40 + [3] * 40 + [40] for n in range(30)}
    )
    allocation_df = allocate_copies(
        docs, MixtureConfig((1,), share=0.4, fixed="documents")
    )
    assert set(
        collect_sorted(allocation_df.groupBy("source").sum("copies"), "sum(copies)")
    ) == {(4 + 12 + 1,)}
    sampling_rates = dict(collect_sorted(allocation_df.groupBy("size").avg("copies")))
    assert sampling_rates == {
        1: pytest.approx(0.1, abs=0.03),
        3: pytest.approx(0.3, abs=0.03),
        40: 1,
    }


def test_mix_matches_allocated_copies_regardless_of_partitioning(spark):
    rng = Random(1)
    docs = make_corpus(
        spark, {name: [rng.randint(0, 30) for _ in range(60)] for name in "abc"}
    )
    config = MixtureConfig({"a": 7, "b": 2})
    copies = dict(collect_sorted(allocate_copies(docs, config), "doc_id", "copies"))
    mixed_rows = collect_sorted(
        mix_documents(docs.repartition(5), config), "doc_id", "copy"
    )
    assert mixed_rows == [
        (doc_id, copy + 1)
        for doc_id in sorted(copies)
        for copy in range(copies[doc_id])
    ]
    assert not any(
        copies[doc_id] for doc_id in range(120, 180)
    ), "source c has no weight"
    reseeded_df = allocate_copies(docs, MixtureConfig({"a": 7, "b": 2}, seed=1))
    assert dict(collect_sorted(reseeded_df, "doc_id", "copies")) != copies


def test_samples_duplicate_rows_together_and_skips_blank_texts(spark):
    rows = [(n, "web", "a\tb\xa0c\v") for n in range(40)] * 2
    blank_rows = [(None, "web", None), (41, "blank", " \r\n"), (42, "blank", "")]
    allocation_df = allocate_copies(
        make_df(spark, SCHEMA, rows + blank_rows), MixtureConfig((1,), share=0.5)
    )
    row_counts = Counter(
        collect_sorted(allocation_df.where("size = 2"), "doc_id", "copies")
    )
    assert (
        set(row_counts.values()) == {2}
        and sum(copies for _, copies in row_counts) == 20
    )
    assert collect_sorted(
        allocation_df.where("size = 0"), "doc_id", "target", "copies"
    ) == [
        (41, 0, 0),
        (42, 0, 0),
        (None, 80, 0),
    ]


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": (1, -1)}, {"max_copies": 0}]
)
def test_rejects_invalid_mixture_config(options):
    with pytest.raises(ValueError):
        MixtureConfig(**{"weights": (1,), **options})
