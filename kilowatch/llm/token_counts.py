"""Count byte-pair encoding (BPE) tokens without materialising them.

A text's symbols are stored in a linked list and the candidate merges in a min-heap. The
lowest-ranked pair is merged until no candidates remain. The token count is the number of initial
symbols minus the number of merges, so token IDs are never looked up or stored.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kilowatch.llm.columns import to_utf8_bytes, map_texts, or_empty

MAX_MODEL_BYTES = 64 << 20

# SentencePiece's whitespace marker.
_SPACE_MARKER = "▁"
# Code point offset for byte symbols that have the vocabulary's end-of-word suffix.
_WORD_END = 0x10000
_MAX_CACHED_CHUNKS = 1 << 20
_MAX_CACHED_CHUNK_BYTES = 48
_SELF_CHECK_PIECES = 1000


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) columns.

    ``model_path`` is a local path on the driver. A ``.json`` file is loaded as a ``tokenizers``
    byte-level BPE model, and any other file as a SentencePiece BPE model. Counts match the
    respective library, excluding BOS and EOS tokens: a special token's string counts as one token
    with ``tokenizers`` and as ordinary text with SentencePiece. Null or empty text has zero bytes
    and zero tokens.
    """
    model_file = Path(model_path)
    if model_file.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large for a vocabulary")
    model_bytes = model_file.read_bytes()
    counter_cls = ByteLevelCounter if model_file.suffix == ".json" else PieceCounter
    counter_cls(model_bytes).check_model()
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        counter_cls(model_bytes)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_counter.value.count, to_utf8_bytes(texts)), pa.int64()
        )

    return (
        docs.withColumn("n_bytes", F.octet_length(or_empty("text")).cast("long"))
        .withColumn("n_tokens", map_texts("text", count_batch, "bigint"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def count_merges(symbols: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges of adjacent symbols, applied lowest rank first and leftmost on ties."""
    size, get_rank = len(symbols), ranks.get
    # Symbols are indexed by start offset. A symbol merged into its predecessor has next_pos -1.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(symbols[left : left + 2])) is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        if left and (rank := get_rank(symbols[prev_pos[left] : end])) is not None:
            heapq.heappush(heap, (rank, prev_pos[left], left, end))
        if end < size and (rank := get_rank(symbols[left : next_pos[end]])) is not None:
            heapq.heappush(heap, (rank, left, end, next_pos[end]))
    return n_merges


class PieceCounter:
    """Token counter for BPE with byte fallback. Uses SentencePiece only to load and normalise."""

    def __init__(self, model_bytes: bytes) -> None:
        self._model = model_bytes

    def count(self, text: bytes) -> int:
        chunks = self._chunk_pattern.findall(self._library.normalize(text))
        return sum(map(self._chunk_counts.__getitem__, chunks))

    def check_model(self) -> None:
        """Reject models whose token count differs from SentencePiece's, such as unigram models."""
        pieces = list(self._ranks)
        sample = pieces[:: 1 + len(pieces) // _SELF_CHECK_PIECES]
        probe = "".join([*pieces[:_SELF_CHECK_PIECES], *sample, "\U0010fffd"]).replace(
            _SPACE_MARKER, " "
        )
        if self.count(probe.encode()) != len(self._library.encode(probe)):
            raise ValueError(
                "only BPE models with byte fallback and no user symbols are supported"
            )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ranks(self) -> dict[str, float]:
        sp = self._library
        special_checks = sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused
        return {
            sp.id_to_piece(piece_id): -sp.get_score(piece_id)
            for piece_id in range(sp.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }

    @cached_property
    def _chunk_pattern(self) -> re.Pattern[bytes]:
        """Regex that chunks text at newlines and before spaces, unless a piece could span them."""
        if any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}|\n", piece)
            for piece in self._ranks
        ):
            return re.compile(rb".+", re.DOTALL)
        space = _SPACE_MARKER.encode()
        word_pattern = rb"[^%b\n]++|(?!%b)[^\n]" % (space[:1], space)
        return re.compile(
            rb"(?:%b)*+(?:%b)++|(?:%b)++|\n" % (space, word_pattern, space)
        )

    @cached_property
    def _chunk_counts(self) -> _ChunkCountCache:
        return _ChunkCountCache(self._count_chunk)

    def _count_chunk(self, chunk: bytes) -> int:
        """Count a chunk's tokens. Out-of-vocabulary characters fall back to one symbol per byte."""
        characters, ranks = chunk.decode(), self._ranks
        n_symbols = sum(
            1 if char in ranks else len(char.encode()) for char in characters
        )
        return n_symbols - count_merges(characters, ranks)


class ByteLevelCounter:
    """Byte-level BPE token counter. Uses ``tokenizers`` only to load, normalise and split words."""

    def __init__(self, model_bytes: bytes) -> None:
        self._model = model_bytes

    def count(self, text: bytes) -> int:
        normaliser = self._library.normalizer
        split = self._library.pre_tokenizer.pre_tokenize_str
        parts = self._added_tokens[False].split(text.decode())
        normalised = map(normaliser.normalize_str, parts) if normaliser else parts
        parts = [
            part
            for segment in normalised
            for part in self._added_tokens[True].split(segment)
        ]
        words = (word.encode() for part in parts for word, _ in split(part))
        n_added_tokens = len(parts) - 1
        return n_added_tokens + sum(map(self._word_counts.__getitem__, words))

    def check_model(self) -> None:
        """Reject models with an incomplete byte alphabet or a count that differs from encode()."""
        tokenizer = self._library
        token_ids = range(
            0, size := tokenizer.get_vocab_size(), 1 + size // _SELF_CHECK_PIECES
        )
        added = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"{tokenizer.decode(list(token_ids))} {added} \U0010fffd"
        if (
            "merges" not in self._settings
            or tokenizer.pre_tokenizer is None
            or None in map(tokenizer.token_to_id, ByteLevel.alphabet())
            or self.count(probe.encode())
            != len(tokenizer.encode(probe, add_special_tokens=False))
        ):
            raise ValueError(
                "only byte-level BPE models with plain added tokens are supported"
            )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _settings(self) -> dict:
        """The model config, re-serialised by ``tokenizers`` so that each merge is a pair."""
        return json.loads(self._library.to_str())["model"]

    @cached_property
    def _added_tokens(self) -> dict[bool, re.Pattern[str]]:
        """Regexes for the added tokens, keyed by whether they apply to normalised text."""
        tokens = self._library.get_added_tokens_decoder().values()

        def compile_pattern(normalised: bool) -> re.Pattern[str]:
            contents = [
                token.content for token in tokens if token.normalized == normalised
            ]
            longest_first = sorted(contents, key=len, reverse=True)
            return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        return {False: compile_pattern(False), True: compile_pattern(True)}

    @cached_property
    def _ranks(self) -> dict[str, float]:
        merges = reversed(list(enumerate(self._settings["merges"])))
        return {self._symbols(left + right): rank for rank, (left, right) in merges}

    @cached_property
    def _word_counts(self) -> _ChunkCountCache:
        return _ChunkCountCache(self._count_word)

    def _count_word(self, word: bytes) -> int:
        symbols = self._symbols(
            word.decode() + (self._settings["end_of_word_suffix"] or "")
        )
        return len(symbols) - count_merges(symbols, self._ranks)

    def _symbols(self, token: str) -> str:
        """Return one character per initial symbol, encoding any end-of-word suffix in the last."""
        suffix = self._settings["end_of_word_suffix"]
        stem = token.removesuffix(suffix) if suffix else token
        return (
            token if stem in (token, "") else stem[:-1] + chr(ord(stem[-1]) + _WORD_END)
        )


class _ChunkCountCache(dict):
    """A cache of token counts for short chunks, cleared when it reaches capacity."""

    def __init__(self, count_fn: Callable[[bytes], int]) -> None:
        self._compute = count_fn

    def __missing__(self, chunk: bytes) -> int:
        count = self._compute(chunk)
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            if len(self) >= _MAX_CACHED_CHUNKS:
                self.clear()
            self[chunk] = count
        return count
