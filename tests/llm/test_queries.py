"""The corpus queries against their SQL, and the plans on which running at scale depends."""

from __future__ import annotations

import re
from unittest import mock

import pytest

import corpus_pipeline
from kilowatch.llm import queries
from kilowatch.llm.tables import BENCHMARK, CORPUS_TABLES, DOCUMENTS, LABELS, PAGES
from kilowatch.operators.joins import KeyLookup
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, items, make_pages
from tests.plans import capture_query_plans, count
from tests.rows import make_df

SQL_BY_QUERY = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.line_dedup_report: queries.LINE_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("odd_corpus"))
    texts = [*EDGE_CASE_TEXTS, *(f"X \nown {number}\n\nÉ" for number in range(9))]
    filled = {
        DOCUMENTS: make_documents(spark, texts),
        PAGES: make_pages(spark, texts * 2),
        BENCHMARK: items(spark, [None, *["x own"] * 10, "THE " * 11, "語"]),
        LABELS: make_df(
            spark, LABELS.schema, [(n, n // 10, 0) for n in range(len(texts))]
        ),
    }
    for table, rows in filled.items():
        rows.write.parquet(table.path(folder))
    return folder


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_returns_what_its_sql_states(request, spark, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_BY_QUERY[query], data_dir, CORPUS_TABLES)
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.page_articles,
        queries.language_predictions,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_the_salted_joins_of_a_large_corpus_give_the_same_rows(spark, tiny_dir, query):
    start = KeyLookup.__init__

    def start_as_if_large(lookup, per_key, keys, weight, *_, size=None, **__) -> None:
        start(
            lookup, per_key, keys, weight, max_broadcast=-1, size=size, rows_per_task=2
        )

    with mock.patch.object(KeyLookup, "__init__", start_as_if_large):
        salted = query(spark, tiny_dir).toArrow()
    assert_same_rows(salted, query(spark, tiny_dir).toArrow())


def test_mixing_stays_in_the_jvm_and_reads_the_texts_once(spark, tiny_dir):
    plans = capture_query_plans(lambda: queries.compute_source_mix(spark, tiny_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
    assert len(re.findall("ReadSchema: .*text", plans)) == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.benchmark_overlap,
        queries.token_counts,
        queries.page_articles,
        queries.language_predictions,
    ],
    ids=lambda query: query.__name__,
)
def test_texts_visit_python_once_and_are_not_shuffled(spark, odd_dir, capsys, query):
    query(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (count("ArrowEvalPython", plan), count("Exchange", plan)) == (1, 0)
    assert plan.count("on_batch(") == 1
