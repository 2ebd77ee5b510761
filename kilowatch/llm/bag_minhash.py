"""BagMinHash signatures (Ertl, 2018) for the word-shingle multisets of a batch of texts.

Weights are discretised into unit levels, and each level of each element runs a Poisson process
whose points are assigned to random signature components. Each component stores its earliest point.
Two bags match in a component if and only if that point comes from a shared level, which happens
with probability equal to their weighted Jaccard similarity.

Levels are traversed hierarchically. One process represents a whole range of levels, and is split
in half only if its first point is early enough to affect the signature. The computation is
vectorised across all bags in a batch. Tracking the signature's running maximum would force
sequential processing of elements, so each bag instead has a time threshold that is doubled until
all its components fall below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kilowatch.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    count_distinct,
    ragged_arange,
    hash_grams,
    hash_words,
    mix64,
)

# This many low bits of a random draw select a component; the rest give the inter-arrival time.
_COMPONENT_CHOICE_BITS = 24
# The initial threshold is exceeded with a probability of about exp(-_SAFETY_MARGIN).
_SAFETY_MARGIN = 3.0


class WeightedBags(NamedTuple):
    """Non-empty multisets, stored as the distinct ``elements`` of each bag and their weights."""

    elements: Ragged
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        return self.elements.totals(self.weights)

    def as_sets(self) -> Ragged:
        """Expand to one token per occurrence, so that set overlap equals multiset overlap."""
        repeated = np.repeat(self.elements.values, self.weights)
        tokens = mix64(
            repeated + ragged_arange(self.weights).view(np.uint64) * GOLDEN_GAMMA
        )
        return Ragged.of_lengths(tokens.view(np.int64), self.sizes())


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> WeightedBags:
    """Build each text's multiset of word shingles. Short or empty texts pad to one shingle."""
    word_hashes = hash_words(Ragged.of_bytes(texts))
    pad_lengths = np.maximum(shingle_size - word_hashes.lengths, 0)
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.bounds[1:], pad_lengths), 0
    )
    shingles = Ragged.of_lengths(
        hash_grams(padded, shingle_size), word_hashes.lengths + pad_lengths
    )
    return WeightedBags(*count_distinct(shingles.where(shingles.room >= shingle_size)))


def compute_signatures(bags: WeightedBags, num_components: int) -> np.ndarray:
    """Return one signature row per bag, holding the earliest arrival time in each component."""
    signatures = np.full((len(bags.elements), num_components), np.inf)
    thresholds = (
        num_components * (np.log(num_components) + _SAFETY_MARGIN) / bags.sizes()
    )
    while (is_pending := signatures.max(axis=1) >= thresholds / 2).any():
        element_mask = is_pending[bags.elements.owners]
        bag_ids = bags.elements.owners[element_mask]
        elements = bags.elements.values[element_mask]
        element_idx, seeds, times = _find_active_levels(
            elements, bags.weights[element_mask], thresholds[bag_ids]
        )
        for point_bag_ids, draws, points in _generate_points(
            bag_ids[element_idx], seeds, times, thresholds
        ):
            component_idx = (draws & (1 << _COMPONENT_CHOICE_BITS) - 1).view(
                np.int64
            ) * num_components >> _COMPONENT_CHOICE_BITS
            np.minimum.at(
                signatures.ravel(),
                (point_bag_ids * num_components + component_idx).ravel(),
                points.ravel(),
            )
        thresholds[is_pending] *= 2
    return signatures


def hash_bands(signatures: np.ndarray, num_bands: int) -> Ragged:
    """Compute one LSH hash per bag and band from the band's index and components."""
    # Single precision masks cross-platform differences in the last digit of the logarithm.
    components = (
        signatures.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signatures), num_bands, -1)
    )
    hashes = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(components.shape[2]):
        hashes = mix64(hashes + components[:, :, row])
    return Ragged.of_lengths(
        hashes.ravel().view(np.int64), np.full(len(signatures), num_bands)
    )


def _find_active_levels(
    elements: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, seed and first arrival time of each level below its threshold.

    The top-level ranges are (0, 1], (1, 2], (2, 4] and so on. When a range is split, a random bit
    selects the half that inherits its first point. The other half samples its own first arrival
    starting from that time.
    """

    def compute_seeds(
        element_idx: np.ndarray, low: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        return mix64(
            elements[element_idx] + (2 * low + width).view(np.uint64) * GOLDEN_GAMMA
        )

    range_counts = np.frexp(weights - 1)[1].astype(np.int64) + 1
    element_idx, low = (
        np.repeat(np.arange(len(elements)), range_counts),
        1 << ragged_arange(range_counts) >> 1,
    )
    width = np.maximum(low, 1)
    times = _to_exponential(compute_seeds(element_idx, low, width)) / width
    levels = []
    while len(element_idx):
        active_idx = np.flatnonzero(
            (times < thresholds[element_idx]) & (low < weights[element_idx])
        )
        element_idx, low, width, times = (
            arr[active_idx] for arr in (element_idx, low, width, times)
        )
        range_seeds, is_range = compute_seeds(element_idx, low, width), width > 1
        levels.append([arr[~is_range] for arr in (element_idx, range_seeds, times)])
        element_idx, low, half_width, times = (
            arr[is_range] for arr in (element_idx, low, width >> 1, times)
        )
        split_bit = (range_seeds[is_range] & 1).view(np.int64)
        selected_low = low + half_width * split_bit
        sibling_low = low + half_width * (1 - split_bit)
        sibling_times = (
            times
            + _to_exponential(compute_seeds(element_idx, sibling_low, half_width))
            / half_width
        )
        element_idx, width = np.tile(element_idx, 2), np.tile(half_width, 2)
        low, times = np.concatenate([selected_low, sibling_low]), np.concatenate(
            [times, sibling_times]
        )
    return [np.concatenate(column) for column in zip(*levels)]


def _generate_points(
    bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bag IDs, random draws and arrival times until every level reaches its threshold."""
    yield bag_ids, seeds, times
    num_draws = 0
    while len(bag_ids):
        counters = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 4, dtype=np.uint64
        )
        draws = mix64(seeds + counters[:, None] * GOLDEN_GAMMA)
        points = _to_exponential(draws)
        for row in points:
            row += times
            times = row
        yield bag_ids, draws, points
        active_idx = np.flatnonzero(times < thresholds[bag_ids])
        bag_ids = bag_ids[active_idx]
        seeds = seeds[active_idx]
        times = times[active_idx]
        num_draws += len(counters)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert random 64-bit draws to exponentially distributed samples with mean 1."""
    return -np.log(
        ((draws >> _COMPONENT_CHOICE_BITS) + 0.5) * 2.0 ** (_COMPONENT_CHOICE_BITS - 64)
    )
