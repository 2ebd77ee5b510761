"""Test line deduplication against brute force, and the run store across batches and crashes."""

from __future__ import annotations

import re
from collections import Counter
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from kilowatch.filesystem import HadoopPath
from kilowatch.llm.line_dedup import dedup_batch, drop_common_lines
from kilowatch.llm.line_runs import LineRunStore
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.rig import Crash
from tests.rows import make_df, collect_sorted

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(
    texts: list[str | None], corpus: list[str | None], min_documents: int
) -> list[tuple]:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_counts = Counter(
        key
        for text in corpus
        for key in set(map(normalize_line, (text or "").split("\n")))
    )
    results = []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize_line(line)
            or doc_counts[normalize_line(line)] < min_documents
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def random_texts(rng: Random, count: int) -> list[str]:
    def generate_line() -> str:
        word = rng.choice(["Line", "line", "LINE", "Élan", "élan"])
        body = f"{word} {int(rng.paretovariate(0.5))}" if rng.random() < 0.9 else ""
        return (
            rng.choice(["", " ", "\t", "\xa0"]) + body + rng.choice(["", "\r", "\v\f"])
        )

    return [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8)))
        for _ in range(count)
    ]


def make_hash_counts(spark, **documents_per_hash: int):
    rows = [
        (line_hash.encode(), doc_count)
        for line_hash, doc_count in documents_per_hash.items()
    ]
    return make_df(spark, "hash BINARY, documents BIGINT", rows)


@pytest.mark.parametrize("batches", [1, 4])
def test_removes_all_common_lines_regardless_of_batch_count(spark, batches):
    texts = random_texts(Random(8), 150) + EDGE_CASE_TEXTS + ["line 1\n" * 50_000]
    deduped_df = drop_common_lines(make_documents(spark, texts), batches=batches)
    assert collect_sorted(deduped_df, *RESULT_COLUMNS) == brute_force_line_dedup(
        texts, texts, 10
    )


def test_threshold_counts_rows_not_occurrences(spark):
    rows = [(None, "ten\nnine\nnine")] * 9 + [(1, " TEN ")]
    deduped_df = drop_common_lines(make_df(spark, "doc_id BIGINT, text STRING", rows))
    assert (
        collect_sorted(deduped_df, *RESULT_COLUMNS)
        == [(1, "", 1, 1)] + [(None, "nine\nnine", 3, 1)] * 9
    )


def test_batch_dedup_is_incremental_and_idempotent(spark, tmp_path):
    rng, cumulative_texts = Random(9), []
    for batch_id in range(3):
        texts = random_texts(rng, 20)
        cumulative_texts += texts
        store = LineRunStore(
            spark, f"{tmp_path}/it's here", threshold=3, fanout=2, buckets=2
        )
        for _ in range(2):
            deduped_df = dedup_batch(make_documents(spark, texts), store, batch_id)
        assert collect_sorted(deduped_df, *RESULT_COLUMNS) == brute_force_line_dedup(
            texts, cumulative_texts, 3
        )


def test_runs_are_sorted_compacted_and_stop_counting_common_lines(
    spark, tmp_path, capsys
):
    store = LineRunStore(spark, str(tmp_path), threshold=3, fanout=2, buckets=2)
    assert collect_sorted(store.common()) == []
    for batch_id in range(7):
        store.add(
            batch_id,
            make_hash_counts(
                spark, hot=2, **{f"rare{batch_id}{n}": 1 for n in range(9)}
            ),
        )
    assert [run[:3] for run in store.live()] == [(2, 0, 3), (1, 4, 5), (0, 6, 6)]
    assert collect_sorted(store.common()) == [(b"hot", 4)]
    for file in tmp_path.glob("level*/*.parquet"):
        hashes = pq.read_table(file)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    store.common().explain()
    assert not re.search("Exchange", capsys.readouterr().out)
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="count only up to 3"):
        LineRunStore(spark, str(tmp_path), threshold=10)


def test_retry_after_compaction_crash_does_not_lose_or_duplicate_counts(
    spark, tmp_path
):
    store = LineRunStore(spark, str(tmp_path), threshold=2, fanout=2, buckets=1)
    original_move_to = HadoopPath.move_to

    def crash_at_level_one(source: HadoopPath, target: HadoopPath) -> None:
        if "level1" in target.path:
            raise Crash
        original_move_to(source, target)

    store.add(0, make_hash_counts(spark, a=1))
    with mock.patch.object(HadoopPath, "move_to", crash_at_level_one), pytest.raises(
        Crash
    ):
        store.add(1, make_hash_counts(spark, a=1, b=1))
    store.add(1, make_hash_counts(spark, a=1, b=1))
    assert [run.level for run in store.live()] == [1]
    assert collect_sorted(store.common()) == [(b"a", 2)]
