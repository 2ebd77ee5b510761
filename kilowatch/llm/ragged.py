"""NumPy ragged arrays for batches of text, with vectorised word and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\v\f\r "

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# High bits of the sort key reserved for the row index, so all rows can be sorted at once.
_ROW_BITS = 12
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_set(members: Iterable[int]) -> bytes:
    """Build a membership lookup table of the given byte values for ``Ragged.among``."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_WHITE_SPACE = byte_set(set(range(256)) - set(WHITE_SPACE))


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Build one row of UTF-8 bytes per text. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values, bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.bounds[1:], self.lengths) - np.arange(len(self.values))

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Sum integer ``amounts``, aligned with ``values``, by row."""
        totals = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            amounts, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return totals

    def where(self, mask: np.ndarray) -> Ragged:
        return Ragged.of_lengths(self.values[mask], self.totals(mask))

    def translate(self, table: bytes) -> Ragged:
        """Return a copy with each byte replaced by its entry in ``table``."""
        return Ragged(
            np.frombuffer(self.values.tobytes().translate(table), np.uint8), self.bounds
        )

    def among(self, members: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_set``."""
        return self.translate(members).values.view(bool)

    def runs(self, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the start and exclusive end offsets of each row's maximal runs of True."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        non_empty = self.lengths > 0
        first = self.bounds[:-1][non_empty]
        last = self.bounds[1:][non_empty] - 1
        is_start[first], is_end[last] = mask[first], mask[last]
        starts = np.flatnonzero(is_start)
        return (
            Ragged(starts, np.searchsorted(starts, self.bounds)),
            np.flatnonzero(is_end) + 1,
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(length)`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and every position where any column changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the window starting at each position, truncated at the array's end."""
    minima, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixer with good avalanche behaviour."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_chunks = np.maximum((ends - starts + 7) >> 3, 1)
    positions = np.repeat(starts, n_chunks) + 8 * ragged_arange(n_chunks)
    remaining = np.repeat(ends, n_chunks) - positions
    chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.cumsum(mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA))
    return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))


def hash_words(texts: Ragged, word_bytes: bytes = NOT_WHITE_SPACE) -> Ragged:
    """Hash each text's words, defined as runs of ``word_bytes`` after ASCII lowercasing."""
    lowered = texts.translate(bytes(range(256)).lower())
    starts, ends = lowered.runs(lowered.among(word_bytes))
    return Ragged(hash_spans(lowered.values, starts.values, ends), starts.bounds)


def hash_grams(
    word_hashes: np.ndarray, n: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the word n-gram at each of ``starts``, or at every position by default."""
    padded = np.concatenate([word_hashes, np.zeros(n, np.uint64)])
    positions = slice(len(word_hashes)) if starts is None else starts
    hashes = padded[positions].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset:][positions]
    return mix64(hashes)


def count_distinct(hashes: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct hashes, truncated to 52 bits, and counts (max 4,096 rows)."""
    if len(hashes) > 1 << _ROW_BITS:
        raise ValueError(f"{len(hashes)} rows are too many for one block")
    keys = np.sort(
        hashes.owners.view(np.uint64) << (64 - _ROW_BITS) | hashes.values >> _ROW_BITS
    )
    starts = np.flatnonzero(changes(keys))
    distinct = Ragged(keys[starts] << _ROW_BITS, np.searchsorted(starts, hashes.bounds))
    return distinct, np.diff(starts, append=len(keys))
