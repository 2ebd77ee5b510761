"""Detect benchmark contamination in training documents using winnowing.

Identical windows select identical fingerprints, so joining document and benchmark fingerprints
finds every shared span that is at least one window long. Each matching fingerprint is expanded to
the windows in which it is the minimum, and those windows are verified against the benchmark.

The join strategy depends on the benchmark size. A small benchmark is broadcast and joined map-side
to avoid shuffling the documents. A larger one uses a shuffle join, with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.binding import get_unused_column_name
from kilowatch.llm.columns import content_hash, map_texts
from kilowatch.llm.fingerprint_join import join_fingerprints
from kilowatch.llm.ragged import Ragged, changes, ragged_arange, hash_grams
from kilowatch.llm.winnowing import hash_normalised_words, winnow
from kilowatch.operators.joins import KeyLookup

# Measured in bytes of benchmark text. The broadcast index is about four times as large.
MAX_BROADCAST_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCHES_TYPE = (
    f"struct<n_words: bigint, spans: {_SPANS_TYPE}, item_ids: array<string>>"
)
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the word spans in each document that match a window of a benchmark item.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Words are
    compared by 64-bit hashes. ``gram`` and ``max_broadcast_bytes`` only affect performance.

    Adds ``n_words``, ``spans`` (matched words as half-open, zero-based ranges), ``n_hit`` (matched
    word count), ``item_ids`` (distinct, sorted strings) and ``contaminated``. Null text is treated
    as empty in both inputs. An item with a null ID still matches but is omitted from ``item_ids``,
    and items that share an ID are listed once.
    """
    if window < 1 or gram < 1:
        raise ValueError(f"window and gram must be 1 or more, not {window} and {gram}")
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    items = items.distinct()
    n_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    join_func = (
        _broadcast_join if (n_bytes or 0) <= max_broadcast_bytes else _shuffle_join
    )
    matches_col = get_unused_column_name("found", docs)
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )
    return (
        join_func(docs, items, window, gram, matches_col)
        .withColumn("n_words", F.col(matches_col).n_words)
        .withColumn("spans", F.col(matches_col).spans)
        .withColumn("item_ids", F.sort_array(F.col(matches_col).item_ids))
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", F.size("spans") > 0)
        .drop(matches_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    annotated = find_contamination(packed, benchmark, **options)
    return annotated.where(~F.col("contaminated")).select("row.*")


def _broadcast_join(
    docs: DataFrame, items: DataFrame, window: int, gram: int, found: str
) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), window, gram)
    )
    matches = map_texts("text", lambda texts: index.value.match(texts), _MATCHES_TYPE)
    return docs.withColumn(found, matches)


def _shuffle_join(
    docs: DataFrame, items: DataFrame, window: int, gram: int, found: str
) -> DataFrame:
    text_hits = join_fingerprints(docs, items, window, gram)
    n_words = map_texts(
        "row.text",
        lambda texts: pa.array(hash_normalised_words(texts).lengths),
        "bigint",
    )
    matches = F.struct(
        n_words.alias("n_words"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
    packed = docs.select(
        content_hash("text").alias("content"), F.struct("*").alias("row")
    )
    joined = KeyLookup(text_hits, ["content"], "copies", max_broadcast=0).attach(
        packed, "left"
    )
    return joined.select("row.*", matches.alias(found))


@dataclass(frozen=True)
class _WindowIndex:
    """Index of same-length benchmark windows: sorted fingerprints, sorted hashes and their items."""

    length: int
    gram: int
    fingerprints: np.ndarray
    hashes: np.ndarray
    items: Ragged

    @classmethod
    def of(cls, words: Ragged, length: int, gram: int) -> _WindowIndex:
        fingerprints, starts = winnow(words, length, gram)
        hashes = hash_grams(words.values, length, starts.values)
        items = words.owners[starts.values]
        order = np.lexsort((items, hashes))
        order = order[changes(hashes[order], items[order])]
        group_starts = np.flatnonzero(changes(hashes[order]))
        postings = Ragged(
            items[order].astype(np.int32), np.append(group_starts, len(order))
        )
        return cls(
            length, gram, np.unique(fingerprints), hashes[order][group_starts], postings
        )

    def occurrences(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending start positions of matches in ``words`` and their window indices."""
        fingerprints, starts = winnow(words, self.length, self.gram)
        is_hit, _ = _search_sorted(self.fingerprints, fingerprints)
        candidates = starts.values[np.repeat(is_hit, starts.lengths)]
        is_match, indices = _search_sorted(
            self.hashes, hash_grams(words.values, self.length, candidates)
        )
        return candidates[is_match], indices[is_match]

    def items_with(self, window_indices: np.ndarray) -> np.ndarray:
        window_indices = np.unique(window_indices)
        starts = self.items.bounds[window_indices]
        counts = self.items.bounds[window_indices + 1] - starts
        return np.unique(
            self.items.values[np.repeat(starts, counts) + ragged_arange(counts)]
        )


class BenchmarkIndex:
    """Winnowing index for a small benchmark. Items shorter than a window are indexed by length."""

    def __init__(self, items: pa.Table, window: int, gram: int) -> None:
        self._item_ids = items["item_id"].to_pylist()
        words = hash_normalised_words(items["text"].combine_chunks())
        lengths = np.minimum(words.lengths, window)[words.owners]
        self._by_length = [
            _WindowIndex.of(words.where(lengths == length), length, gram)
            for length in np.unique(lengths).tolist()
        ]

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, maximal matched spans and matching item IDs for each text."""
        words = hash_normalised_words(texts)
        is_hit = np.zeros(len(words.values), bool)
        item_ids: list[set[str | None]] = [set() for _ in range(len(words))]
        for index in self._by_length:
            starts, window_indices = index.occurrences(words)
            for offset in range(index.length):
                is_hit[starts + offset] = True
            text_hits = Ragged(window_indices, np.searchsorted(starts, words.bounds))
            for row in np.flatnonzero(text_hits.lengths):
                item_ids[row].update(
                    self._item_ids[i] for i in index.items_with(text_hits[row])
                )
        item_id_lists = pa.array(
            [list(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        )
        fields = pa.array(words.lengths), _build_spans(words, is_hit), item_id_lists
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])


def _build_spans(words: Ragged, is_hit: np.ndarray) -> pa.ListArray:
    starts, ends = words.runs(is_hit)
    offsets = words.bounds[starts.owners]
    spans = pa.StructArray.from_arrays(
        [starts.values - offsets, ends - offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        starts.bounds.astype(np.int32), spans, _ARROW_SPANS_TYPE
    )


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up targets in a non-empty sorted array, returning a found mask and their indices."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return sorted_values[indices] == targets, indices
