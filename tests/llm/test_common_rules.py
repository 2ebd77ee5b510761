"""Test all operators and pipeline stages on edge cases, column name conflicts and empty input."""

from __future__ import annotations

import os
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from kilowatch.llm.decontamination import drop_contaminated, find_contamination
from kilowatch.llm.extraction import extract_articles
from kilowatch.llm.fingerprints import with_fingerprints
from kilowatch.llm.language import fit_language_model
from kilowatch.llm.line_dedup import drop_common_lines
from kilowatch.llm.mixing import MixtureConfig, allocate_copies, mix_documents
from kilowatch.llm.near_duplicates import near_duplicate_classes
from kilowatch.llm.quality import fit_quality_classifier
from kilowatch.llm.queries import TOKENIZER_FILE
from kilowatch.llm.tables import DOCUMENTS
from kilowatch.llm.token_counts import count_tokens
from kilowatch.llm.warc_reader import read_archives, resolve_revisits
from kilowatch.llm.warc_writer import write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, items
from tests.rows import make_df, collect_sorted

# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row row_ found numbers hash content first host paths pages size draw stratum copy Score "
    "predicted label statistics spans n_hit item_ids n_tokens n_lines fingerprint lang_pred turn "
    "class_id class_size node bands count record payload original a.b x`y"
).split()


def scored(docs: DataFrame) -> DataFrame:
    labels_df = make_df(
        docs.sparkSession, "doc_id BIGINT, quality BIGINT", [(1, 0), (4, 1), (6, 1)]
    )
    return fit_quality_classifier(docs, labels_df).score(docs)


def counted(docs: DataFrame) -> DataFrame:
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


# Row-preserving operators and the columns each one adds.
COLUMN_ADDING_STAGES = {
    "quality": (scored, "score predicted"),
    "contamination": (
        lambda docs: find_contamination(docs, items(docs.sparkSession, ["the the"])),
        "n_words spans item_ids n_hit contaminated",
    ),
    "contamination by a shuffle": (
        lambda docs: find_contamination(
            docs, items(docs.sparkSession, ["the the"]), max_broadcast_bytes=0
        ),
        "n_words spans item_ids n_hit contaminated",
    ),
    "clean": (
        lambda docs: drop_contaminated(docs, items(docs.sparkSession, ["absent"])),
        "",
    ),
    "tokens": (counted, "n_bytes n_tokens over_limit"),
    "lines": (
        partial(drop_common_lines, min_documents=2, batches=1),
        "text n_lines n_dropped",
    ),
    "articles": (extract_articles, "text n_chars"),
    "fingerprints": (with_fingerprints, "fingerprint"),
    "language": (
        lambda docs: fit_language_model(docs).predict(docs),
        "lang_pred score",
    ),
    "duplicates": (near_duplicate_classes, "class_id class_size"),
}


@pytest.fixture(params=["odd rows", "no rows"])
def docs(request, spark) -> DataFrame:
    """Return a DataFrame with both document and page columns."""
    rows = [
        (doc_id, text, "xx", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None,) * 5, (None, "no id", None, None, 5), (4, "y", "", "", 1)] * 2
    df = make_df(spark, DOCUMENTS.schema, rows if request.param == "odd rows" else [])
    page_columns = {
        "page_id": F.col("doc_id"),
        "url": F.col("source"),
        "html": F.col("text"),
    }
    return df.withColumns(
        page_columns | {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_without_columns(df: DataFrame, excluded_columns: set[str]) -> list[tuple]:
    selected_columns = sorted(
        name for name in df.columns if name.lower() not in excluded_columns
    )
    return collect_sorted(
        df, *(f"`{name.replace('`', '``')}`" for name in selected_columns)
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_STAGES)
def test_operator_preserves_rows_and_unrelated_columns(docs, name):
    operator = COLUMN_ADDING_STAGES[name][0]
    added_columns = set(COLUMN_ADDING_STAGES[name][1].split())
    result_df = operator(docs)
    assert sorted(map(str.lower, result_df.columns)) == sorted(
        {*map(str.lower, docs.columns), *added_columns}
    )
    assert result_df.toArrow().num_rows == docs.count()
    assert collect_without_columns(result_df, added_columns) == collect_without_columns(
        docs, added_columns
    )


def test_full_mixture_includes_every_non_blank_document(docs):
    config = MixtureConfig((1,), max_copies=1)
    non_blank_df = docs.where(F.col("text").rlike(r"\S"))
    assert collect_without_columns(
        mix_documents(docs, config), {"copy"}
    ) == collect_without_columns(non_blank_df, {"copy"})
    assert collect_sorted(allocate_copies(docs, config), "doc_id") == collect_sorted(
        docs, "doc_id"
    )


def test_warc_round_trip_preserves_all_rows(spark, docs, tmp_path):
    write_archives(docs, f"{tmp_path}/out")
    actual_df = resolve_revisits(read_archives(spark, f"{tmp_path}/out"), "payload")
    expected_df = docs.fillna("", "html").select(
        "page_id", F.col("html").cast("binary")
    )
    assert collect_sorted(actual_df, "page_id", "payload") == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_subset_of_input_documents(spark, docs, tiny_dir, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, tiny_dir)
    assert result_df.drop("copy").dtypes == DOCUMENTS.read(spark, tiny_dir).dtypes
    output_keys = set(collect_sorted(result_df, "doc_id", "lang", "source"))
    assert output_keys <= set(collect_sorted(docs, "doc_id", "lang", "source"))
    assert bool(output_keys) != docs.isEmpty()
