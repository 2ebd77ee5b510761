"""Test cross-parsing against substring search, and language detection on held-out documents."""

from __future__ import annotations

from random import Random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.llm import language
from kilowatch.llm.language import fit_language_model
from kilowatch.llm.queries import language_predictions
from kilowatch.llm.suffix_automaton import PADDING, CrossParser
from kilowatch.llm.tables import DOCUMENTS
from tests.llm.corpus import SYLLABLES, make_documents, prose
from tests.rows import make_df, collect_sorted

LABELLED_SCHEMA = "doc_id BIGINT, lang STRING, text STRING"
# Synthetic languages; the first two share an alphabet.
LANGUAGES = {
    "forward": SYLLABLES,
    "backward": [syllable[::-1] for syllable in SYLLABLES],
    "cyrillic": "да не мы ро ли ск ов ят".split(),
}


def make_labelled_documents(
    spark, documents_per_language: dict[str, int], *extra_rows: tuple
):
    rng = Random(16)
    rows = [
        (doc_id, lang, prose(rng, 100, LANGUAGES[lang]))
        for lang, count in documents_per_language.items()
        for doc_id in range(count)
    ]
    return make_df(spark, LABELLED_SCHEMA, [*rows, *extra_rows])


@settings(database=None, deadline=None, max_examples=300)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_phrase_count_matches_greedy_substring_search(reference, text):
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    padded_bytes = np.array([*text.encode(), PADDING, PADDING], np.uint8)[:, None]
    assert CrossParser(reference.encode()).count_phrases(padded_bytes).tolist() == [
        num_phrases
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions_df = language_predictions(spark, sample_dir)
    labelled_df = predictions_df.join(DOCUMENTS.read(spark, sample_dir), "doc_id")
    held_out = labelled_df.where("held_out").toArrow().to_pandas()
    assert (held_out.lang == held_out.lang_pred).groupby(
        held_out.lang
    ).mean().min() >= 0.95
    assert held_out.score.between(0.25, 1).all()

    masked_lang = F.when(F.col("held_out"), "secret").otherwise(F.col("lang"))
    labelled_df.withColumn("lang", masked_lang).repartition(3).write.parquet(
        DOCUMENTS.path(str(tmp_path))
    )
    assert collect_sorted(language_predictions(spark, str(tmp_path))) == collect_sorted(
        predictions_df
    )


def test_prediction_handles_class_imbalance_and_uses_entire_text(spark):
    model = fit_language_model(
        make_labelled_documents(spark, {"forward": 200, "backward": 2, "cyrillic": 2})
    )
    rng = Random(17)
    texts = [prose(rng, 30, syllables).upper() for syllables in LANGUAGES.values()]
    texts.append(f"{prose(rng, 5000)} {prose(rng, 30_000, LANGUAGES['backward'])}")
    predictions = collect_sorted(
        model.predict(make_documents(spark, texts)), "doc_id", "lang_pred"
    )
    assert predictions == list(enumerate([*LANGUAGES, "backward"]))


def test_predicts_undetermined_for_non_alphabetic_text_or_empty_model(spark):
    invalid_rows = (
        (1, None, "no label"),
        (2, "digits", "12 345"),
        (None, "silent", None),
    )
    docs = make_documents(spark, [None, "", "12, 3 😀 —", "語"])
    model = fit_language_model(
        make_labelled_documents(spark, {"forward": 1}, *invalid_rows)
    )
    assert collect_sorted(model.predict(docs), "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in range(3)),
        (3, "forward", 1),
    ]
    empty_model = fit_language_model(make_labelled_documents(spark, {}, *invalid_rows))
    assert set(collect_sorted(empty_model.predict(docs), "lang_pred", "score")) == {
        ("und", 0)
    }


def test_breaks_ties_by_language_name(spark):
    model = fit_language_model(
        make_labelled_documents(spark, {}, (1, "b", "same"), (2, "a", "same"))
    )
    assert collect_sorted(
        model.predict(make_documents(spark, ["same"])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_references_are_size_limited_and_not_dominated_by_duplicates(spark):
    duplicate_rows = [(doc_id, "forward", "zzz " * 5000) for doc_id in range(30)]
    train_df = make_labelled_documents(
        spark, {"forward": 30, "backward": 1}, *duplicate_rows
    )
    reference = fit_language_model(train_df, reference_bytes=8000).references["forward"]
    assert len(reference) == 8000 and reference.count(b"z") < 200
    with mock.patch.object(language, "MAX_TOTAL_REFERENCE_BYTES", 600):
        assert list(map(len, fit_language_model(train_df).references.values())) == [
            300,
            300,
        ]
        with pytest.raises(ValueError, match="too many"):
            fit_language_model(
                train_df.withColumn("lang", F.col("doc_id").cast("string"))
            )
