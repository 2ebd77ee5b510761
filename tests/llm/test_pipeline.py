"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

from collections import Counter
from random import Random
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from kilowatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpus import make_documents, items, prose
from tests.rows import make_df, collect_sorted


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng, data_dir = Random(22), str(tmp_path)
    clean_texts = [f"{prose(rng, 120)}." for _ in range(60)]
    question = prose(rng, 15)
    boilerplate = f"{prose(rng, 100)}."
    texts = [
        f"{text}\n{boilerplate}" if n < 12 else text
        for n, text in enumerate(clean_texts)
    ]
    # The first text only becomes a near-duplicate of its original after boilerplate removal.
    texts += [
        f"one more {clean_texts[0]}",
        clean_texts[20],
        f"{prose(rng, 99)} {question}.",
    ]
    spam_texts = [f"{prose(rng, 3)} $$$ " * 40 for _ in range(30)]
    make_documents(spark, texts + spam_texts).write.parquet(DOCUMENTS.path(data_dir))
    items(spark, [question]).write.parquet(BENCHMARK.path(data_dir))
    labels = [(n, int(n < len(texts)), 0) for n in range(0, len(texts + spam_texts), 2)]
    make_df(spark, LABELS.schema, labels).write.parquet(LABELS.path(data_dir))

    mix_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted(mix_df, "doc_id", "text", "n_chars", "copy") == [
        (doc_id, text, len(text), 1) for doc_id, text in enumerate(clean_texts)
    ]


def test_mixing_stage_resamples_sources_by_weight(spark, tiny_dir):
    rows = [(n, "five words in each one", "xx", "abc"[n % 3], 22) for n in range(240)]
    mix_df = corpus_pipeline.mix_sources(
        spark, make_df(spark, DOCUMENTS.schema, rows), tiny_dir
    )
    assert Counter(collect_sorted(mix_df, "source")) == {
        ("a",): 150,
        ("b",): 60,
        ("c",): 30,
    }


def test_crashed_run_resumes_after_last_completed_stage(spark, tmp_path, tiny_dir):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/output"
    make_documents(spark, "abc").write.parquet(DOCUMENTS.path(data_dir))

    def run_stages(**suffixes):
        stages = [
            (
                name,
                lambda _, docs, __, suffix=suffix: docs.withColumn(
                    "text", F.concat("text", suffix)
                ),
            )
            for name, suffix in suffixes.items()
        ]
        with mock.patch.object(corpus_pipeline, "STAGES", stages):
            return collect_sorted(
                corpus_pipeline.run(spark, data_dir, output_dir), "text"
            )

    failing_expr = F.when(F.col("doc_id") < 2, "?").otherwise(F.raise_error("crash"))
    with pytest.raises(SparkRuntimeException, match="crash"):
        run_stages(first=F.lit("1"), second=failing_expr)
    assert run_stages(first=failing_expr, second=F.lit("2")) == [
        ("a12",),
        ("b12",),
        ("c12",),
    ]
    assert run_stages(expired=failing_expr, second=failing_expr) == [
        ("a12",),
        ("b12",),
        ("c12",),
    ]
    for input_dir, existing_dir in ((tiny_dir, output_dir), (data_dir, data_dir)):
        with pytest.raises(FileExistsError, match="was not begun for"):
            corpus_pipeline.run(spark, input_dir, existing_dir)


def test_empty_input_produces_empty_mix(spark, tmp_path, capsys):
    for table in (DOCUMENTS, BENCHMARK, LABELS):
        make_df(spark, table.schema, []).write.parquet(table.path(str(tmp_path)))
    with mock.patch.object(corpus_pipeline, "build_session", return_value=spark):
        corpus_pipeline.main(
            ["--data", str(tmp_path), "--output", f"{tmp_path}/output"]
        )
    assert capsys.readouterr().out == f"0 rows in {tmp_path}/output/source_mixing\n"
    mix_df = spark.read.parquet(f"{tmp_path}/output/source_mixing")
    assert mix_df.columns == [*corpus_pipeline.COLUMNS, "copy"]
