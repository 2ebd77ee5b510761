"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference built from labelled text. A document is greedily parsed into the
longest phrases found in each reference. Each phrase costs the bits of a pointer into the reference,
which normalises for reference length. The language with the shortest code length is predicted.

Only the references are broadcast. Each worker builds the suffix automata once and parses its
documents locally, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.columns import map_texts
from kilowatch.llm.ragged import Ragged, ragged_arange
from kilowatch.llm.suffix_automaton import PADDING, CrossParser
from kilowatch.operators.joins import KeyLookup
from kilowatch.workspace import distribute_library

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorised parsing. Phrases never span lanes.
LANE_BYTES = 256

# The automata use about 250 bytes of worker memory per byte of reference text.
MAX_TOTAL_REFERENCE_BYTES = 1 << 20

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_BYTES = 128
# Before the shuffle, each language is downsampled to about this multiple of the sample size.
_OVERSAMPLING = 2
_SPACE = ord(" ")
_LETTERS_OR_SPACE = bytes(
    n if n >= 0x80 or chr(n).isalpha() else _SPACE for n in range(256)
)
# Pointer costs overstate the evidence, so the score scales each saved bit by this factor.
_EVIDENCE_PER_BIT = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier backed by one normalised reference text per language."""

    references: Mapping[str, bytes]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each document's full text.

        Predicts ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the first language in code point order.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            LanguageModel(self.references)
        )
        prediction = map_texts(
            "text",
            lambda texts: broadcast_model.value.classify(texts),
            "lang string, score double",
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text in a block."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.references:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            bits = self._code_lengths(normalise(texts))[:, has_letter]
            labels[has_letter] = np.array(list(self._parsers), object)[
                bits.argmin(axis=0)
            ]
            odds = np.exp2((bits.min(axis=0) - bits) * _EVIDENCE_PER_BIT)
            scores[has_letter] = 1 / odds.sum(axis=0)
        fields = pa.array(labels, pa.string()), pa.array(scores)
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    @cached_property
    def _parsers(self) -> dict[str, CrossParser]:
        return {
            lang: CrossParser(self.references[lang]) for lang in sorted(self.references)
        }

    def _code_lengths(self, texts: Ragged) -> np.ndarray:
        """Return the code length in bits for each language and text.

        A pointer encodes either a position in the reference or a literal byte.
        """
        n_lanes = -(-texts.lengths // LANE_BYTES)
        remaining = Ragged.of_lengths(
            np.repeat(texts.lengths, n_lanes) - LANE_BYTES * ragged_arange(n_lanes),
            n_lanes,
        )
        lanes = np.full((len(remaining.values), LANE_BYTES), PADDING, np.uint8)
        lanes[np.arange(LANE_BYTES) < remaining.values[:, None]] = texts.values
        steps = np.ascontiguousarray(lanes.T)
        return np.array(
            [
                remaining.totals(parser.count_phrases(steps))
                * np.log2(len(self.references[lang]) + 256)
                for lang, parser in self._parsers.items()
            ]
        )


def fit_language_model(
    labelled_docs: DataFrame, sample_rows: int = 256, reference_bytes: int = 64 << 10
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Up to ``sample_rows`` rows per language are sampled by a hash of ``doc_id`` and text. Their
    passages are interleaved into a reference of at most ``reference_bytes``, so long or duplicate
    texts cannot dominate it. ``MAX_TOTAL_REFERENCE_BYTES`` is split evenly across languages, and
    ``ValueError`` is raised if that leaves less than one passage per language.
    """
    distribute_library(labelled_docs.sparkSession)
    valid_docs = labelled_docs.where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = KeyLookup(valid_docs.groupBy("lang").count(), ["lang"], "count")
    bytes_per_lang = MAX_TOTAL_REFERENCE_BYTES // max(
        1, n_languages := lang_counts.table.count()
    )
    if bytes_per_lang < _PASSAGE_BYTES:
        raise ValueError(f"{n_languages} languages are too many to learn")

    def build_reference(group: pa.Table) -> pa.Table:
        texts = normalise(group.sort_by("turn")["text"].combine_chunks())
        reference = _interleave_passages(texts, min(reference_bytes, bytes_per_lang))
        return pa.table({"lang": group["lang"][:1], "reference": [reference]})

    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / 2.0**63
    sample = (
        lang_counts.attach(valid_docs.select("lang", "text", sample_key.alias("draw")))
        .where(F.col("draw") * F.col("count") <= _OVERSAMPLING * sample_rows)
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("turn") <= sample_rows)
    )
    references = sample.groupBy("lang").applyInArrow(
        build_reference, "lang string, reference binary"
    )
    return LanguageModel(
        {lang: bytes(reference) for lang, reference in references.collect()}
    )


def normalise(texts: pa.Array) -> Ragged:
    """Return lowercase, space-padded UTF-8, collapsing runs of ASCII non-letters to one space."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    symbols = Ragged.of_bytes(padded).translate(_LETTERS_OR_SPACE)
    keep_mask = symbols.values != _SPACE
    keep_mask[1:] |= symbols.values[:-1] != _SPACE
    keep_mask[symbols.bounds[:-1]] = True
    return symbols.where(keep_mask)


def _interleave_passages(texts: Ragged, size: int) -> bytes:
    """Return up to ``size`` bytes of distinct passages, taken round-robin from the texts."""
    distinct_texts = dict.fromkeys(texts[row].tobytes() for row in range(len(texts)))
    passages = [
        [
            text[start : start + _PASSAGE_BYTES]
            for start in range(0, len(text), _PASSAGE_BYTES)
        ]
        for text in distinct_texts
    ]
    interleaved = dict.fromkeys(
        chain.from_iterable(zip_longest(*passages, fillvalue=b""))
    )
    return bytes(islice(chain.from_iterable(interleaved), size))
