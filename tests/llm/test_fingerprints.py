"""Test feature selection against a naive per-window reference, and similarity on known overlaps."""

from __future__ import annotations

import base64
import math
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from kilowatch.llm import fingerprints
from kilowatch.llm.fingerprints import (
    compare_digests,
    fingerprint_similarity,
    with_fingerprints,
)
from kilowatch.llm.ragged import Ragged
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tests.rows import make_df, collect_sorted

WIDTH = fingerprints.WINDOW_BYTES
UNITS_PER_BIT = 256 * WIDTH


def digest(text: str) -> str:
    return fingerprints.digest_texts(pa.array([text]))[0].as_py()


def test_entropies_and_features_match_naive_implementation():
    text = prose(Random(10), 100) + "=" * 80 + prose(Random(11), 100)
    text_bytes = text.encode()
    num_windows = len(text) - WIDTH + 1
    scaled_entropies = fingerprints.compute_window_entropies(
        np.frombuffer(text_bytes, np.uint8)
    )[:num_windows].tolist()
    for start in range(num_windows):
        probabilities = [
            count / WIDTH
            for count in Counter(text_bytes[start : start + WIDTH]).values()
        ]
        entropy = -sum(p * math.log2(p) for p in probabilities)
        assert scaled_entropies[start] / UNITS_PER_BIT == pytest.approx(
            entropy, abs=1e-3
        )

    typical_entropy = round(fingerprints.TYPICAL_ENTROPY * UNITS_PER_BIT)
    rarity = [
        abs(value - typical_entropy) * (value >= UNITS_PER_BIT)
        for value in scaled_entropies
    ]
    popularity = Counter(
        max(range(start, start + fingerprints.NEIGHBOURHOOD), key=rarity.__getitem__)
        for start in range(num_windows - fingerprints.NEIGHBOURHOOD + 1)
    )
    popular_offsets = sorted(
        start
        for start, score in popularity.items()
        if score >= fingerprints.MIN_POPULARITY
    )
    block = Ragged.of_bytes(pa.array(["a neighbour", text, "another"]))
    selected_offsets = fingerprints.select_features(block)[1] - block.bounds[1]
    assert selected_offsets.tolist() == [0, *popular_offsets, num_windows - 1]


@pytest.mark.parametrize("words", [300, 20_000])
def test_similarity_tracks_overlap_regardless_of_position(words):
    text = prose(Random(12), words)
    unrelated_text = prose(Random(13), words)
    for overlap_ratio in (0, 0.25, 0.5, 0.75, 1):
        overlap_length = round(overlap_ratio * len(text))
        shifted_digest = digest(
            unrelated_text[: len(text) - overlap_length] + text[:overlap_length]
        )
        similarity = compare_digests(digest(text), shifted_digest)
        assert 0.5 * overlap_ratio <= similarity <= overlap_ratio + 0.1
        assert similarity == compare_digests(shifted_digest, digest(text))


def test_bloom_filter_chain_grows_to_cover_entire_text():
    text = prose(Random(14), 20_000)
    filters = np.frombuffer(base64.b64decode(digest(text)), np.uint8).reshape(-1, 256)
    assert len(filters) > 20 and np.bitwise_count(filters).sum(axis=1).max() <= 5 * 160
    assert 0.99 < compare_digests(digest(text), digest(text + "!")) < 1


def test_digest_is_independent_of_block_size():
    text = prose(Random(14), 3000)
    with mock.patch.object(fingerprints, "_BLOCK_BYTES", 101):
        chunked_digest = digest(text)
    assert chunked_digest == digest(text)


def test_fingerprint_depends_only_on_document_text(spark):
    texts = [*EDGE_CASE_TEXTS, prose(Random(15), 500), "", "y", *EDGE_CASE_TEXTS]
    actual = collect_sorted(
        with_fingerprints(make_documents(spark, texts).coalesce(1)),
        "doc_id",
        "fingerprint",
    )
    assert actual == [(doc_id, digest(text or "")) for doc_id, text in enumerate(texts)]
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {text or "" for text in texts}
    )


def test_similarity_handles_short_empty_and_null_fingerprints(spark):
    rows = [
        (0, digest(""), digest("")),
        (1, digest(""), digest("x")),
        (2, digest("x"), None),
    ]
    pairs_df = make_df(spark, "n BIGINT, one STRING, other STRING", rows)
    assert collect_sorted(
        pairs_df.select("n", fingerprint_similarity("one", "other"))
    ) == [(0, 1), (1, 0), (2, None)]
