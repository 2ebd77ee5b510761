"""Text similarity digests built from statistically improbable features.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each byte window is ranked
by the rarity of its entropy. A window that is the rarest in enough of its neighbourhoods becomes a
feature, regardless of which text contains the passage or where. Features are added in text order
to a chain of small Bloom filters, and digests are compared by the bits their filters share.

Rarity uses a fixed rule rather than corpus statistics, so digests are comparable across runs.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kilowatch.llm.columns import make_arrow_udf, map_texts
from kilowatch.llm.ragged import (
    Ragged,
    changes,
    ragged_arange,
    hash_spans,
    sliding_minimum,
)

WINDOW_BYTES = 32
NEIGHBOURHOOD = 32
MIN_POPULARITY = 8

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# In bits per byte. Prose entropy is bell-shaped around TYPICAL_ENTROPY, so values farther away are
# rarer. Windows below MIN_ENTROPY are separator lines and padding: common and not distinctive.
TYPICAL_ENTROPY = 3.7
MIN_ENTROPY = 1.0

# Use fixed-point entropy so the cumulative sum gives a window the same value at any offset.
_UNITS_PER_BIT = 256 * WINDOW_BYTES
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_LOSS = np.round(256 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(
    np.int32
)
_ENTROPY_LOSS_DELTA = np.diff(_ENTROPY_LOSS)

_FILTER_BYTES = FILTER_BITS // 8
_BLOCK_BYTES = 128 << 10
_COMPARISON_BATCH_SIZE = 1 << 15
_NOISE_DEVIATIONS = 2


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Return the Base64-encoded Bloom filter chain, with 256 bytes for roughly every 4 KB of text.

    Identical texts have identical fingerprints. The first and last windows are always features. A
    text shorter than a window, including an empty or null text, is a single feature.
    """
    return map_texts(text, digest_texts, "string", _BLOCK_BYTES)


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of features that two fingerprints share, from 0 to 1.

    The score is symmetric: 1 for identical fingerprints, near 0 for unrelated texts, and null if
    either input is null.
    """

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(compare_digests, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return make_arrow_udf(compare_batch, "double")(one, other)


def compute_window_entropies(content: np.ndarray) -> np.ndarray:
    """Return the fixed-point entropy of the window starting at each byte, zero-padding the end."""
    padded = np.concatenate([content, np.zeros(WINDOW_BYTES, np.uint8)])
    equal_before = np.zeros_like(padded)
    equal_after = np.zeros_like(padded)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (padded[distance:] == padded[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    # A repeated byte lowers the entropy when it enters the window and raises it when it leaves.
    deltas = _ENTROPY_LOSS_DELTA.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_LOSS_DELTA.take(equal_after[:-WINDOW_BYTES])
    return _ENTROPY_LOSS[-1] - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 : -1]


def select_features(texts: Ragged) -> Ragged:
    """Return the start offsets of each text's features, in ascending order."""
    block_starts = range(0, len(texts.values) + 1, _BLOCK_BYTES)
    popular = np.concatenate(
        [_find_popular_windows(texts, start) for start in block_starts]
    )
    rows = np.arange(len(texts))
    offsets = texts.bounds[:-1]
    text_indices = np.concatenate(
        [rows, np.searchsorted(texts.bounds, popular, "right") - 1, rows]
    )
    starts = np.concatenate(
        [offsets, popular, np.maximum(offsets, texts.bounds[1:] - WINDOW_BYTES)]
    )
    return Ragged.of_lengths(
        starts[np.argsort(text_indices, kind="stable")], np.bincount(text_indices)
    )


def digest_texts(block: pa.Array) -> pa.Array:
    """Compute the fingerprint of each text in a block."""
    texts = Ragged.of_bytes(block)
    features = select_features(texts)
    ends = np.minimum(features.values + WINDOW_BYTES, texts.bounds[1:][features.owners])
    hashes = hash_spans(texts.values, features.values, ends)

    chain_bytes = -(-features.lengths // FEATURES_PER_FILTER) * _FILTER_BYTES
    chains = Ragged.of_lengths(np.zeros(chain_bytes.sum(), np.uint8), chain_bytes)
    filter_indices = ragged_arange(features.lengths) // FEATURES_PER_FILTER
    filter_starts = chains.bounds[features.owners] + filter_indices * _FILTER_BYTES
    for _ in range(BITS_PER_FEATURE):
        bit_indices = (hashes % FILTER_BITS).view(np.int64)
        masks = (1 << (bit_indices & 7)).astype(np.uint8)
        np.bitwise_or.at(chains.values, filter_starts + (bit_indices >> 3), masks)
        hashes //= FILTER_BITS
    return pa.array(
        [base64.b64encode(chains[row]) for row in range(len(chains))], pa.string()
    )


def compare_digests(one: str | None, other: str | None) -> float | None:
    """Score similarity using each filter's best bit overlap with any filter in the other digest."""
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    left, right = (_decode_filters(digest) for digest in sorted((one, other)))
    left_bits = _count_set_bits(left)
    right_bits = _count_set_bits(right)
    left_score = 0.0
    right_scores = np.zeros(len(right))
    step = max(1, _COMPARISON_BATCH_SIZE // len(right))
    for start in range(0, len(left), step):
        overlap = _count_set_bits(left[start : start + step, None] & right)
        corrected = _correct_for_chance(
            overlap, left_bits[start : start + step, None], right_bits
        )
        left_score += corrected.max(axis=1).sum()
        right_scores = np.maximum(right_scores, corrected.max(axis=0))
    return min(
        1.0, (left_score + right_scores.sum()) / (left_bits.sum() + right_bits.sum())
    )


def _find_popular_windows(texts: Ragged, first: int) -> np.ndarray:
    """Return the offsets of windows that reach ``MIN_POPULARITY`` in the block at ``first``.

    The result depends only on the block and a margin on either side.
    """
    start = max(0, first - NEIGHBOURHOOD)
    block_end = first + _BLOCK_BYTES
    end = block_end + NEIGHBOURHOOD + WINDOW_BYTES
    chunk = Ragged(texts.values[start:end], texts.bounds.clip(start, end) - start)
    entropy = compute_window_entropies(chunk.values)
    rarity = np.abs(entropy - round(TYPICAL_ENTROPY * _UNITS_PER_BIT))
    rarity[entropy < MIN_ENTROPY * _UNITS_PER_BIT] = 0
    # Pack the position into the low bits so the minimum key is the leftmost of the rarest windows.
    keys = np.arange(len(rarity)) - (rarity.astype(np.int64) << 32)
    minima = sliding_minimum(keys, NEIGHBOURHOOD)[
        chunk.room >= WINDOW_BYTES + NEIGHBOURHOOD - 1
    ]
    run_starts = np.flatnonzero(changes(minima))
    popularity = np.diff(run_starts, append=len(minima))
    popular = start + (minima[run_starts[popularity >= MIN_POPULARITY]] & 0xFFFFFFFF)
    return popular[(first <= popular) & (popular < block_end)]


def _decode_filters(digest: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.float64)


def _correct_for_chance(
    overlap: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray
) -> np.ndarray:
    """Rescale the overlap so chance level maps to 0 and the maximum possible value is unchanged."""
    max_overlap = np.minimum(left_bits, right_bits)
    expected = left_bits * right_bits / FILTER_BITS
    noise_floor = np.minimum(
        expected + _NOISE_DEVIATIONS * np.sqrt(expected), max_overlap - 0.5
    )
    return (
        max_overlap * np.maximum(overlap - noise_floor, 0) / (max_overlap - noise_floor)
    )
