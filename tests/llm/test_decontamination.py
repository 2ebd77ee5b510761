"""Test winnowing-based decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import re
from random import Random
from unittest import mock

import pyarrow as pa
import pytest

from kilowatch.llm import decontamination, fingerprint_join
from kilowatch.llm.decontamination import drop_contaminated, find_contamination
from kilowatch.llm.ragged import Ragged, hash_words
from kilowatch.llm.tables import BENCHMARK, DOCUMENTS
from kilowatch.llm.winnowing import winnow
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, items, prose
from tests.rows import make_df, collect_sorted

SHUFFLE_JOIN_OPTIONS = {"max_broadcast_bytes": -1}
parametrize_join_strategies = pytest.mark.parametrize(
    "options", [{}, SHUFFLE_JOIN_OPTIONS], ids=["broadcast", "shuffled"]
)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, benchmark: list[str | None]
) -> tuple[int, int, list[str]]:
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, benchmark)):
        window_size = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + window_size])
            for start in range(len(item_words) - window_size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + window_size]) in windows:
                matched_positions.update(range(start, start + window_size))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "options", [{}, {"gram": 1}, {"gram": 10}, SHUFFLE_JOIN_OPTIONS]
)
def test_contamination_matches_brute_force(spark, options):
    rng = Random(6)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice("aBé") + rng.choice(" ,\n_") for _ in range(num_words)
        )

    benchmark = [generate_text(rng.randint(4, 30)) for _ in range(14)] + [
        None,
        "?!",
        "the " * 12,
        "X",
    ]
    texts = [generate_text(rng.randrange(200)) for _ in range(40)] + EDGE_CASE_TEXTS
    texts += [
        generate_text(5) + item[rng.randrange(20) :] + generate_text(5)
        for item in benchmark[:14]
    ]
    result_df = find_contamination(
        make_documents(spark, texts), items(spark, benchmark), **options
    )
    assert collect_sorted(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (doc_id, *brute_force_contamination(text, benchmark))
        for doc_id, text in enumerate(texts)
    ]


@parametrize_join_strategies
def test_match_requires_ten_consecutive_words_in_one_document(spark, options):
    item_words = [f"w{i}" for i in range(30)]
    doc_words = [
        item_words[3:12],
        ["x", *item_words[3:13], "x", *item_words[10:25]],
        item_words[:5],
        item_words[5:10],
    ]
    docs = make_documents(spark, map(" ".join, doc_words)).coalesce(1)
    benchmark_df = items(spark, [" ".join(item_words).upper()])
    contaminated_df = find_contamination(docs, benchmark_df, **options).where(
        "contaminated"
    )
    assert collect_sorted(contaminated_df, "doc_id", "spans") == [
        (1, [{"start": 1, "end": 11}, {"start": 12, "end": 27}])
    ]
    clean_df = drop_contaminated(docs, benchmark_df, **options)
    assert collect_sorted(clean_df) == collect_sorted(docs.where("doc_id <> 1"))


@parametrize_join_strategies
def test_handles_null_ids_duplicate_ids_and_empty_benchmark(spark, options):
    def collect_matches(benchmark_df) -> list[tuple]:
        docs = make_documents(spark, ["a b c"])
        return collect_sorted(
            find_contamination(docs, benchmark_df, **options), "n_hit", "item_ids"
        )

    benchmark_df = make_df(
        spark, BENCHMARK.schema, [(None, "a"), (7, "b"), (7, "b"), (7, "c")]
    )
    assert collect_matches(benchmark_df) == [(3, ["7"])]
    assert collect_matches(items(spark, [])) == [(0, [])]


@pytest.mark.parametrize("sieve_bits", [64, fingerprint_join.MAX_SIEVE_BITS])
def test_large_benchmark_avoids_collect_and_matches_broadcast_result(
    spark, sample_dir, sieve_bits
):
    docs = DOCUMENTS.read(spark, sample_dir)
    benchmark_df = BENCHMARK.read(spark, sample_dir)
    with (
        mock.patch.object(fingerprint_join, "MAX_SIEVE_BITS", sieve_bits),
        mock.patch.object(
            decontamination, "BenchmarkIndex", side_effect=AssertionError
        ),
    ):
        shuffle_df = find_contamination(docs, benchmark_df, max_broadcast_bytes=1000)
    broadcast_df = find_contamination(docs, benchmark_df)
    assert not broadcast_df.where("contaminated").isEmpty()
    assert shuffle_df.dtypes == broadcast_df.dtypes
    assert collect_sorted(shuffle_df) == collect_sorted(broadcast_df)


def test_winnowing_density_is_about_two_sevenths():
    word_hashes = hash_words(Ragged.of_bytes(pa.array([prose(Random(7), 20_000)])))
    fingerprints, _ = winnow(word_hashes, window=10, gram=5)
    assert len(fingerprints) / 20_000 == pytest.approx(2 / 7, rel=0.05)
