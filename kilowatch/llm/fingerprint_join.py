"""Shuffle join on winnowed fingerprints, for benchmarks that are too large to broadcast.

The benchmark stays on the executors. Only a size-capped Bloom filter is broadcast, which drops
most fingerprints of clean documents before the shuffle. Duplicate texts are aggregated before the
shuffle, and fingerprints and windows shared by many texts are salted to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.columns import content_hash, map_texts
from kilowatch.llm.ragged import Ragged, hash_grams
from kilowatch.llm.winnowing import hash_normalised_words, winnow
from kilowatch.operators.joins import KeyLookup
from kilowatch.workspace import materialize_as_table

# 32 MiB. A fuller Bloom filter shuffles more false positives, but never drops a true match.
MAX_SIEVE_BITS = 1 << 28
_FILTER_BITS_PER_FINGERPRINT = 64

_ENTRY_TYPE = (
    "struct<fingerprint: bigint, start: bigint, length: bigint, hashes: array<bigint>>"
)


def join_fingerprints(
    docs: DataFrame, items: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return ``copies``, ``spans`` and ``item_ids`` per ``content`` hash with a matching window."""
    item_entries = materialize_as_table(_fingerprint_items(items, window, gram))
    candidates = materialize_as_table(
        _fingerprint_documents(docs, item_entries, window, gram)
    )
    shared_fingerprints = (
        candidates.groupBy("fingerprint")
        .count()
        .join(item_entries.select("fingerprint").distinct(), "fingerprint")
    )
    hits = KeyLookup(shared_fingerprints, ["fingerprint"], "count").attach(candidates)
    doc_windows = materialize_as_table(_expand_to_windows(hits, "content", "copies"))
    # The item IDs collected per window are a subset of those returned for any text containing it.
    matches = (
        _expand_to_windows(item_entries, "item_id")
        .join(materialize_as_table(doc_windows.groupBy("hash").count()), "hash")
        .groupBy("hash", "count")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return _merge_windows(
        KeyLookup(matches, ["hash"], "count", max_broadcast=0).attach(doc_windows)
    )


def _fingerprint_items(items: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_block(texts: pa.Array) -> pa.Array:
        words = hash_normalised_words(texts)
        window_lengths = np.minimum(words.lengths, window)[words.owners]
        lengths = np.unique(window_lengths).tolist() or [window]
        return _group_by_text(
            (
                _build_entries(words.where(window_lengths == n), n, gram)
                for n in lengths
            ),
            len(texts),
        )

    return _explode_fingerprints(items, F.col("item_id"), fingerprint_block)


def _fingerprint_documents(
    docs: DataFrame, item_entries: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the document fingerprints that pass the Bloom filter, for each item window length."""
    lengths = [
        row.length for row in item_entries.select("length").distinct().collect()
    ] or [window]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_entries)
    )

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        words = hash_normalised_words(texts)
        return _group_by_text(
            (_build_entries(words, n, gram, bloom_filter.value) for n in lengths),
            len(texts),
        )

    entries = _explode_fingerprints(
        docs, content_hash("text").alias("content"), fingerprint_block
    )
    return entries.groupBy(*entries.columns).agg(F.count("*").alias("copies"))


def _explode_fingerprints(
    df: DataFrame, key: Column, fingerprint_func: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    entries = df.select(
        key,
        F.inline_outer(map_texts("text", fingerprint_func, f"array<{_ENTRY_TYPE}>")),
    )
    return entries.dropna(subset="fingerprint")


def _build_bloom_filter(item_entries: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of fingerprints in a power-of-two number of 64-bit words."""
    n_bits = min(
        MAX_SIEVE_BITS,
        _FILTER_BITS_PER_FINGERPRINT << item_entries.count().bit_length(),
    )
    nonzero_cells = (
        item_entries.groupBy(
            F.shiftright(F.pmod("fingerprint", F.lit(n_bits)), 6).alias("cell")
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset.view(np.uint64)


def _build_entries(
    words: Ragged, length: int, gram: int, bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the text index and entry for each fingerprint.

    An entry holds the ``hashes`` of the windows that select the fingerprint, from ``start`` on.
    """
    fingerprints, starts = winnow(words, length, gram)
    if bloom_filter is not None:
        is_candidate = (
            bloom_filter[(fingerprints >> 6) % len(bloom_filter)] >> (fingerprints & 63)
            & 1
        ).astype(bool)
        candidate_starts = starts.values[np.repeat(is_candidate, starts.lengths)]
        fingerprints = fingerprints[is_candidate]
        starts = Ragged.of_lengths(candidate_starts, starts.lengths[is_candidate])
    first_starts = starts.values[starts.bounds[:-1]]
    text_indices = words.owners[first_starts]
    hashes = hash_grams(words.values, length, starts.values).view(np.int64)
    fields = {
        "fingerprint": fingerprints.view(np.int64),
        "start": first_starts - words.bounds[text_indices],
        "length": np.full(len(first_starts), length),
        "hashes": Ragged(hashes, starts.bounds).to_arrow(),
    }
    return text_indices, pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _group_by_text(
    parts: Iterable[tuple[np.ndarray, pa.StructArray]], n_texts: int
) -> pa.ListArray:
    text_indices, entries = zip(*parts)
    text_indices = np.concatenate(text_indices)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(n_texts + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(entries).take(order))


def _expand_to_windows(entries: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each fingerprint into one row per window, with ``hash``, ``start`` and ``end``."""
    exploded = entries.select(
        *keep_cols, "start", "length", F.posexplode("hashes").alias("offset", "hash")
    )
    start = F.col("start") + F.col("offset")
    return exploded.select(
        *keep_cols, "hash", start.alias("start"), (start + F.col("length")).alias("end")
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping windows into spans and collect their item IDs."""
    window_spec = Window.partitionBy("content").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")
    return (
        windows.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("follows_gap").over(window_spec))
        .groupBy("content", "copies", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), item_ids)
        .groupBy("content", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            item_ids,
        )
    )
