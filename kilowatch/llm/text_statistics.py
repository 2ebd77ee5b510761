"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from kilowatch.llm.columns import map_texts
from kilowatch.llm.ragged import (
    NOT_WHITE_SPACE,
    Ragged,
    byte_set,
    count_distinct,
    hash_grams,
    hash_spans,
)

STATISTICS = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "lettered_word_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "words_per_line",
    "closed_line_share",
    "repeated_line_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
PHRASE_WORDS = 5

_LETTERS = byte_set([*string.ascii_letters.encode(), *range(0x80, 0x100)])
_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "letter_share": _LETTERS,
    "capital_share": byte_set(string.ascii_uppercase.encode()),
    "digit_share": byte_set(string.digits.encode()),
    "punctuation_share": byte_set(_PUNCTUATION),
    "symbol_share": byte_set(set(string.punctuation.encode()) - set(_PUNCTUATION)),
}
_SENTENCE_ENDS = byte_set(b'.!?"')
_NOT_LINE_END = byte_set(set(range(256)) - set(b"\r\n"))


def text_statistics(text: Column | str) -> Column:
    """Return a struct with one double per name in ``STATISTICS``. Texts with no words get zeros."""
    return map_texts(
        text, measure_texts, ", ".join(f"{name} double" for name in STATISTICS)
    )


def measure_texts(block: pa.Array) -> pa.StructArray:
    """Compute the statistics for each text in a batch."""
    texts = Ragged.of_bytes(block)
    starts, ends = texts.runs(texts.among(NOT_WHITE_SPACE))
    words = Ragged(hash_spans(texts.values, starts.values, ends), starts.bounds)
    word_lengths = ends - starts.values
    total_word_bytes = words.totals(word_lengths)
    line_starts, line_ends = texts.runs(texts.among(_NOT_LINE_END))
    lines = Ragged(
        hash_spans(texts.values, line_starts.values, line_ends), line_starts.bounds
    )
    vocabulary, frequencies = count_distinct(words)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, vocabulary.owners, frequencies)

    stats = {
        "words": words.lengths.astype(np.float64),
        "mean_word_bytes": _safe_ratio(total_word_bytes, words.lengths),
        "short_word_share": _marked_share(words, word_lengths <= SHORT_WORD_BYTES),
        "long_word_share": _marked_share(words, word_lengths >= LONG_WORD_BYTES),
        "lettered_word_share": _marked_share(
            words, texts.among(_LETTERS)[starts.values]
        ),
        "words_per_line": _safe_ratio(words.lengths, lines.lengths),
        "closed_line_share": _marked_share(
            lines, texts.among(_SENTENCE_ENDS)[line_ends - 1]
        ),
        "repeated_line_share": _repeated_share(lines),
        "top_word_share": _safe_ratio(top_word_count, words.lengths),
        "repeated_word_share": _safe_ratio(
            words.lengths - vocabulary.lengths, words.lengths
        ),
        "repeated_pair_share": _repeated_share(_build_ngrams(words, 2)),
        "repeated_phrase_share": _repeated_share(_build_ngrams(words, PHRASE_WORDS)),
    }
    for name, byte_class in _BYTE_CLASSES.items():
        stats[name] = _safe_ratio(
            texts.totals(texts.among(byte_class)), total_word_bytes
        )
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _marked_share(rows: Ragged, mask: np.ndarray) -> np.ndarray:
    return _safe_ratio(rows.totals(mask), rows.lengths)


def _build_ngrams(words: Ragged, n: int) -> Ragged:
    return Ragged(hash_grams(words.values, n), words.bounds).where(words.room >= n)


def _repeated_share(hashes: Ragged) -> np.ndarray:
    distinct, _ = count_distinct(hashes)
    return _safe_ratio(hashes.lengths - distinct.lengths, hashes.lengths)
