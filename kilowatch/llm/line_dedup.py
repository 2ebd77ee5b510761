"""Remove boilerplate lines shared by many documents, such as menus, notices and licence lines.

Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
lowercased, and keys are compared by 128-bit hashes. Only hashes and line numbers are counted and
joined, after map-side aggregation, so a line found in most documents does not become a hot key.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kilowatch.functions.binding import let, get_unused_column_name
from kilowatch.llm.columns import to_utf8_bytes, map_texts, or_empty
from kilowatch.llm.line_runs import LineRunStore
from kilowatch.operators.joins import KeyLookup
from kilowatch.workspace import create_scratch_folder, materialize_as_table

_LINE_KEYS_TYPE = "array<struct<hash: binary, numbers: array<int>>>"
_ARROW_LINE_KEYS_TYPE = pa.list_(
    pa.struct([("hash", pa.binary()), ("numbers", pa.list_(pa.int32()))])
)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove all lines whose key occurs in at least ``min_documents`` documents.

    The corpus is loaded into a new run store in ``batches`` steps, each shuffling only its own
    rows, and is then filtered against all runs. The number of batches does not affect the result.

    Replaces ``text`` with the remaining lines, and adds ``n_lines`` (the original count) and
    ``n_dropped``. Blank lines are always kept. A null or empty text counts as one blank line, and
    a text with all lines removed becomes empty. Every row counts as a document, including
    duplicate rows, but a line repeated within a document counts only once.
    """
    if batches < 1:
        raise ValueError(f"there must be at least one batch, not {batches}")
    spark = docs.sparkSession
    store = LineRunStore(
        spark, create_scratch_folder(spark, "line-runs"), min_documents
    )
    lines = materialize_as_table(_explode_line_keys(docs))
    for batch_id in range(batches):
        store.add(
            batch_id,
            _count_documents_per_line(
                lines.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == batch_id)
            ),
        )
    return _remove_common_lines(docs, lines, store)


def dedup_batch(docs: DataFrame, store: LineRunStore, batch_id: int) -> DataFrame:
    """Add a batch to a persistent run store and remove its common lines incrementally.

    For these documents, the result matches ``drop_common_lines`` over this and all earlier batches.
    """
    lines = materialize_as_table(_explode_line_keys(docs))
    store.add(batch_id, _count_documents_per_line(lines))
    return _remove_common_lines(docs, lines, store)


def _row_key() -> Column:
    """Build a row's join key. Duplicate texts with different IDs are spread across tasks."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _hash_lines(texts: pa.Array) -> pa.Array:
    def group_lines_by_hash(text: bytes) -> list[tuple[bytes, list[int]]]:
        line_numbers: dict[bytes, list[int]] = {}
        for line_number, line in enumerate(text.lower().split(b"\n")):
            if key := line.strip():
                line_numbers.setdefault(xxh3_128_digest(key), []).append(line_number)
        return list(line_numbers.items())

    return pa.array(
        [group_lines_by_hash(text) for text in to_utf8_bytes(texts)],
        _ARROW_LINE_KEYS_TYPE,
    )


def _explode_line_keys(docs: DataFrame) -> DataFrame:
    """Return ``row``, ``hash`` and line ``numbers`` for each document and distinct line key."""
    hashed = docs.select(
        _row_key().alias("row"),
        F.inline_outer(map_texts("text", _hash_lines, _LINE_KEYS_TYPE)),
    )
    return hashed.dropna(subset="hash")


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    return lines.groupBy("hash").agg(F.count("*").alias("documents"))


def _remove_common_lines(
    docs: DataFrame, lines: DataFrame, store: LineRunStore
) -> DataFrame:
    row_col = get_unused_column_name("row", docs)
    numbers_col = get_unused_column_name("numbers", docs)
    lines_to_drop = (
        KeyLookup(store.common(), ["hash"], "documents")
        .attach(lines)
        .groupBy(F.col("row").alias(row_col))
        .agg(F.flatten(F.collect_set("numbers")).alias(numbers_col))
    )
    # A shuffled hash join streams the texts as the probe side, so they are not sorted or spilled.
    joined = docs.join(
        lines_to_drop.hint("shuffle_hash"), _row_key() == F.col(row_col), "left"
    )
    drop_indices = F.coalesce(numbers_col, F.array().cast("array<int>"))

    def rebuild_text(all_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), drop_indices
        )
        text = F.array_join(F.transform(keep_indices, lambda i: all_lines[i]), "\n")
        return F.struct(
            text.alias("text"), F.size(all_lines).cast("long").alias("n_lines")
        )

    result = F.col(row_col)
    return (
        joined.withColumn(row_col, let(F.split(or_empty("text"), "\n"), rebuild_text))
        .withColumns({"text": result["text"], "n_lines": result["n_lines"]})
        .withColumn("n_dropped", F.size(drop_indices).cast("long"))
        .drop(row_col, numbers_col)
    )
