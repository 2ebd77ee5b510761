"""Test token counts against tokenizer libraries and BPE merges against a quadratic reference."""

from __future__ import annotations

import os
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from kilowatch.llm.queries import TOKENIZER_FILE, token_counts
from kilowatch.llm.tables import DOCUMENTS
from kilowatch.llm.token_counts import (
    ByteLevelCounter,
    PieceCounter,
    count_merges,
    count_tokens,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.rows import collect_sorted

EDGE_CASE_CHARACTERS = st.sampled_from("  ▁▂—\n\r\t;.theing01é語😀\x00\U0010fffd")
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<|StartOfText|>",
        "</w>",
        "'ll",
        "The",
    ]
)


@pytest.fixture(scope="module")
def model() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def counter(model) -> PieceCounter:
    return PieceCounter(model.read_bytes())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def byte_level(request) -> tuple[Path, ByteLevelCounter, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return path, ByteLevelCounter(path.read_bytes()), Tokenizer.from_file(str(path))


@settings(database=None, deadline=None, max_examples=500)
@given(text=st.text() | st.text(EDGE_CASE_CHARACTERS, max_size=80))
def test_token_count_matches_sentencepiece(counter, library, text):
    assert counter.count(text.encode()) == len(library.encode(text))


@settings(database=None, deadline=None)
@given(
    st.text("ab", max_size=25),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(text, ranks):
    symbols = list(text)
    while pairs := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(zip(symbols, symbols[1:]))
        if left + right in ranks
    ]:
        _, i = min(pairs)
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    assert count_merges(text, ranks) == len(text) - len(symbols)


def test_counts_edge_case_texts_and_flags_over_limit(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, " ".join(["the"] * 4096), " ".join(["the"] * 4097)]
    counts_df = count_tokens(make_documents(spark, texts), str(model))
    lengths = [len(library.encode(text or "")) for text in texts]
    assert lengths[-2:] == [4096, 4097]
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (doc_id, len((text or "").encode()), length, length > 4096)
        for doc_id, (text, length) in enumerate(zip(texts, lengths))
    ]


def test_sample_token_counts_match_sentencepiece(spark, sample_dir, library):
    texts = collect_sorted(DOCUMENTS.read(spark, sample_dir), "doc_id", "text")
    expected = [(doc_id, len(library.encode(text))) for doc_id, text in texts]
    assert (
        collect_sorted(token_counts(spark, sample_dir), "doc_id", "n_tokens")
        == expected
    )


def test_rejects_model_with_mismatched_segmentation(counter):
    with mock.patch.object(SentencePieceProcessor, "encode", return_value=[1]):
        with pytest.raises(ValueError, match="BPE"):
            counter.check_model()


@settings(database=None, deadline=None, max_examples=500)
@given(
    text=st.text()
    | st.lists(EDGE_CASE_CHARACTERS | EDGE_CASE_FRAGMENTS, max_size=30).map("".join)
)
def test_byte_level_count_matches_tokenizers(byte_level, text):
    _, counter, tokenizer = byte_level
    assert counter.count(text.encode()) == len(
        tokenizer.encode(text, add_special_tokens=False)
    )


def test_byte_level_counts_match_tokenizers_on_sample_and_edge_cases(
    spark, sample_dir, byte_level
):
    path, _, tokenizer = byte_level
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for [text] in collect_sorted(DOCUMENTS.read(spark, sample_dir), "text")),
    ]
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    counts_df = count_tokens(make_documents(spark, texts), str(path))
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, encodings))
    )


def test_rejects_vocabulary_without_merges():
    word_level_tokenizer = Tokenizer(WordLevel({"?": 0}, unk_token="?"))
    with pytest.raises(ValueError, match="BPE"):
        ByteLevelCounter(word_level_tokenizer.to_str().encode()).check_model()
