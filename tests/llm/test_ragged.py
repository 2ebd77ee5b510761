"""Test the vectorised helpers against plain Python implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kilowatch.llm.columns import map_texts
from kilowatch.llm.ragged import Ragged, count_distinct, hash_words, sliding_minimum
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.rows import collect_sorted

texts = st.lists(st.text(st.sampled_from("aAb \n\x00é"), max_size=30), max_size=8)


@settings(database=None, deadline=None)
@given(texts)
def test_hashes_match_iff_words_match(batch):
    hashes = hash_words(Ragged.of_bytes(pa.array(["cut off", *batch], pa.string())[1:]))
    words = [text.encode().lower().split() for text in batch]
    assert hashes.lengths.tolist() == [len(row) for row in words]
    pairs = set(zip((word for row in words for word in row), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))

    distinct, frequencies = count_distinct(hashes)
    row_frequencies = Ragged(frequencies, distinct.bounds)
    assert [sorted(row_frequencies[row]) for row in range(len(batch))] == [
        sorted(Counter(row).values()) for row in words
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-9, 9), max_size=40), st.integers(1, 12))
def test_sliding_minimum_matches_brute_force(values, width):
    expected = [min(values[start : start + width]) for start in range(len(values))]
    assert sliding_minimum(np.array(values), width).tolist() == expected


def test_block_is_within_size_limits_or_holds_single_text(spark):
    def get_block_sizes(block: pa.Array) -> pa.Array:
        sizes = [len(text.encode()) for text in block.to_pylist()]
        return pa.array([[size, sum(sizes), len(sizes)] for size in sizes])

    sizes_col = map_texts(
        "text", get_block_sizes, "array<bigint>", block_bytes=40, block_rows=3
    )
    actual = collect_sorted(
        make_documents(spark, EDGE_CASE_TEXTS).coalesce(1).select("doc_id", sizes_col)
    )
    assert [size for _, (size, _, _) in actual] == [
        len((text or "").encode()) for text in EDGE_CASE_TEXTS
    ]
    assert all(
        num_rows == 1 or (num_bytes <= 40 and num_rows <= 3)
        for _, (_, num_bytes, num_rows) in actual
    )
