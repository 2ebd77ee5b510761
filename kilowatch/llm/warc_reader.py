"""Read WARC archives and reassemble segmented records.

A record's segments may be spread across files in any order. Spark partitions them by origin id and
sorts them by segment number. Unsegmented records bypass that shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kilowatch.llm import warc_format
from kilowatch.llm.warc_format import CorruptRecordError, parse_int_field
from kilowatch.operators.joins import MAX_BROADCAST_KEYS, KeyLookup
from kilowatch.workspace import materialize_as_table, distribute_library

_HEADER_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("date", pa.string()),
    ("original_id", pa.string()),
    ("payload_digest", pa.string()),
    ("archive", pa.string()),
]
_CAPTURE_SCHEMA = pa.schema(
    [*_HEADER_FIELDS, ("payload", pa.binary()), ("problem", pa.string())]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        ("origin_id", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
        ("head", pa.struct(_HEADER_FIELDS)),
        ("block", pa.binary()),
    ]
)

_CAPTURE_TYPES = {"response", "resource", "revisit"}
_BATCH_ROWS, _BATCH_BYTES = 2048, 8 << 20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ``*.warc`` and ``*.warc.gz`` under ``path``, one row per response, resource or revisit.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``original_id`` (the
    record a revisit refers to), ``payload_digest`` (SHA-1 in Base32), ``archive``, ``payload``
    (null for revisits) and ``problem``. Corrupt data never fails the job. Missing or conflicting
    segments, a length or digest mismatch, malformed chunks and the unreadable remainder of a file
    each produce a row with ``problem`` set and a null payload. A task loads one file at a time,
    and Spark limits its stored size to 2 GB.
    """
    distribute_library(spark)
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options).select("path", "content")
    reassembled = (
        files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .repartition("origin_id")
        .sortWithinPartitions("origin_id", "number")
        .mapInArrow(_reassemble_captures, from_arrow_schema(_CAPTURE_SCHEMA))
    )
    return files.mapInArrow(
        _read_unsegmented_captures, from_arrow_schema(_CAPTURE_SCHEMA)
    ).union(reassembled)


def resolve_revisits(captures: DataFrame, *shared_cols: str) -> DataFrame:
    """Copy ``shared_cols`` to each revisit from its response, and add ``refers_to``.

    ``refers_to`` is the response's page id. It is null for other record types and for revisits
    whose response is missing. The captures are materialized, so drop the payload first if it is
    not needed.
    """
    captures = materialize_as_table(captures.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = captures.where(is_revisit)
    non_revisits = captures.where(~is_revisit)
    reference_cols = F.col("record_id").alias("original_id"), F.col("page_id").alias(
        "refers_to"
    )
    originals = (
        non_revisits.select(*reference_cols, *shared_cols)
        .join(
            revisits.groupBy("original_id").agg(F.count("*").alias("revisits")),
            "original_id",
        )
        .dropDuplicates(["original_id"])
    )
    is_wide = any(
        dtype in ("binary", "string")
        for _, dtype in non_revisits.select(*shared_cols).dtypes
    )
    lookup = KeyLookup(
        originals, ["original_id"], "revisits", 0 if is_wide else MAX_BROADCAST_KEYS
    )
    packed = revisits.drop(*shared_cols).select(
        "original_id", F.struct("*").alias("row")
    )
    resolved = lookup.attach(packed, "left").select("row.*", *shared_cols, "refers_to")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _read_unsegmented_captures(
    files: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_captures(archive: str, content: bytes) -> Iterator[dict]:
        try:
            for fields, block in warc_format.decode_records(content):
                if fields.get("warc-type") in _CAPTURE_TYPES and not _is_segment(
                    fields
                ):
                    yield _build_capture_row(_parse_header(fields, archive), block)
        except CorruptRecordError as exc:
            yield {"archive": archive, "problem": str(exc)}

    return _to_record_batches(
        (row for file in _iter_files(files) for row in iter_captures(*file)),
        _CAPTURE_SCHEMA,
        "payload",
    )


def _read_segments(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_segments(archive: str, content: bytes) -> Iterator[dict]:
        try:
            for fields, block in warc_format.decode_records(content):
                if _is_segment(fields):
                    yield _build_segment_row(fields, block, archive)
        except CorruptRecordError:
            # The pass over unsegmented records reports this error.
            return

    return _to_record_batches(
        (row for file in _iter_files(files) for row in iter_segments(*file)),
        _SEGMENT_SCHEMA,
        "block",
    )


def _reassemble_captures(ordered: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (row for batch in ordered for row in batch.to_pylist())
    records = groupby(segments, itemgetter("origin_id"))
    return _to_record_batches(
        (row for _, group in records for row in _assemble_record(group)),
        _CAPTURE_SCHEMA,
        "payload",
    )


def _assemble_record(segments: Iterable[dict]) -> Iterator[dict]:
    """Yield one capture per copy of the first segment. Duplicates are counted, not buffered."""
    blocks: dict[int | None, bytes] = {}
    header_counts, is_consistent = Counter(), True
    for segment in segments:
        is_consistent &= (
            blocks.setdefault(segment["number"], segment["block"]) == segment["block"]
        )
        if segment["number"] == 1:
            header_counts[tuple(segment["head"].items())] += 1

    error = (
        _find_segment_error(blocks, segment["total_length"])
        if is_consistent
        else "conflicting segments"
    )
    if not header_counts:
        yield segment["head"] | {"record_id": segment["origin_id"], "problem": error}
    for fields, count in header_counts.items():
        header = dict(fields)
        if error:
            yield from repeat(header | {"problem": error}, count)
        elif header["record_type"] in _CAPTURE_TYPES:
            yield from repeat(
                _build_capture_row(header, b"".join(blocks.values())), count
            )


def _find_segment_error(
    blocks: dict[int | None, bytes], total_length: int | None
) -> str | None:
    """Return an error if the blocks, sorted by number, are incomplete or of the wrong length."""
    if list(blocks) != list(range(1, len(blocks) + 1)) or total_length is None:
        return "missing segment"
    return (
        None if sum(map(len, blocks.values())) == total_length else "wrong total length"
    )


def _build_capture_row(header: dict, block: bytes) -> dict:
    if header["record_type"] == "revisit":
        return header
    is_response = header["record_type"] == "response"
    try:
        body, is_chunked = (
            warc_format.extract_http_body(block) if is_response else (block, False)
        )
        payload = warc_format.decode_chunked(body) if is_chunked else body
    except CorruptRecordError as exc:
        return header | {"problem": str(exc)}
    expected_digest = header["payload_digest"]
    digest = warc_format.sha1_base32(payload)
    # Some crawlers compute the digest over the raw body, including its chunk framing.
    if expected_digest not in (
        None,
        digest,
    ) and expected_digest != warc_format.sha1_base32(body):
        return header | {"problem": "wrong payload digest"}
    return header | {"payload": payload, "payload_digest": digest}


def _is_segment(fields: dict[str, str]) -> bool:
    return "warc-segment-number" in fields


def _build_segment_row(fields: dict[str, str], block: bytes, archive: str) -> dict:
    return {
        "origin_id": fields.get("warc-segment-origin-id")
        or fields.get("warc-record-id"),
        "number": parse_int_field(fields, "warc-segment-number"),
        "total_length": parse_int_field(fields, "warc-segment-total-length"),
        "head": _parse_header(fields, archive),
        "block": block,
    }


def _parse_header(fields: dict[str, str], archive: str) -> dict:
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int_field(fields, "page-id"),
        "url": warc_format.strip_uri_brackets(fields.get("warc-target-uri")),
        "date": fields.get("warc-date"),
        "original_id": fields.get("warc-refers-to"),
        "payload_digest": digest if algorithm == "SHA1" and len(digest) == 32 else None,
        "archive": archive,
    }


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path.as_py(), content.as_py()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield record batches bounded by row count and by the byte size of ``binary_col``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(binary_col, b""))
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
