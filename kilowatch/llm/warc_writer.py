"""Write pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import UUID, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath
from kilowatch.llm import warc_format
from kilowatch.llm.columns import content_hash, or_empty
from kilowatch.operators.joins import KeyLookup
from kilowatch.sinks.batch_folder import drafting
from kilowatch.workspace import distribute_library

# Each record is a separate gzip member, which ends with the high byte of the record's length.
# Below 16 MiB that byte is 0, so Spark's text writer can append it as the line separator. This
# lets the archives use Spark's commit protocol, which makes task retries safe.
_LAST_BYTE = "\0"
_MAX_RECORD_BYTES = 1 << 24
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for splitting pages into records and files.

    Args:
        segment_bytes: Longer blocks are split into a first record and continuation records.
        chunk_bytes: Chunk size of an HTTP body.
        min_revisit_bytes: Smaller payloads are not deduplicated into revisit records.
        records_per_file: Together with ``segment_bytes``, limits file size. A record's segments
            may span files.
    """

    segment_bytes: int = 8 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 0
    records_per_file: int = 10_000

    def __post_init__(self) -> None:
        sizes = self.segment_bytes, self.chunk_bytes, self.records_per_file
        if min(sizes) < 1 or self.segment_bytes > _MAX_RECORD_BYTES // 2:
            raise ValueError(
                f"sizes must be positive, and segments at most 8 MiB: {self}"
            )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one capture per row to ``*.warc.gz`` files in ``output_dir``, which must not exist.

    The payload is ``html`` encoded as UTF-8, or empty if it is null. Among pages with identical
    payloads, the one with the lowest ``page_id`` (nulls last) is written as a response and the rest
    as revisits. Rows with the same id, URL and html produce duplicate records. A null id or URL is
    omitted from the record. Spaces, angle brackets and control characters in a URL are
    percent-encoded. Other columns are ignored. Empty input produces an empty archive.

    The directory is published atomically, so a failed call exposes no output and can be retried.
    """
    spark = pages.sparkSession
    if HadoopPath(spark, output_dir).exists():
        raise FileExistsError(output_dir)
    distribute_library(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                members = [
                    _to_gzip_member(record)
                    for row in rows
                    for record in _encode_page_records(row, layout, date)
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = _add_originals(pages, layout).mapInArrow(encode_batches, "member binary")
    writer = members.select(F.col("member").cast("string")).write
    with drafting(spark, output_dir) as staging_dir:
        writer.option("maxRecordsPerFile", layout.records_per_file).text(
            staging_dir, "none", _LAST_BYTE
        )
        for name in HadoopPath(spark, staging_dir).child_names():
            if name.endswith(".txt"):
                archive = HadoopPath(
                    spark, f"{staging_dir}/{name.removesuffix('.txt')}.warc.gz"
                )
                HadoopPath(spark, f"{staging_dir}/{name}").move_to(archive)


def _add_originals(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Add an ``original`` column identifying the canonical page for each duplicated payload."""
    hashed_pages = pages.select(
        "page_id",
        "url",
        or_empty("html").cast("binary").alias("payload"),
        content_hash("html").alias("content"),
    ).withColumn(
        "record", content_hash(F.to_json(F.struct("page_id", "url", "content")))
    )
    canonical_page = F.min(
        F.struct(F.isnull("page_id").alias("is_last"), "page_id", "record", "url")
    )
    duplicate_payloads = (
        hashed_pages.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.count("*").alias("pages"), canonical_page.alias("original"))
        .where(F.col("pages") > 1)
    )
    return (
        KeyLookup(duplicate_payloads, ["content"], "pages")
        .attach(hashed_pages, "left")
        .drop("content", "pages")
    )


def _encode_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    """Yield a revisit record, or a response record followed by any continuation records."""
    record_id = UUID(bytes=page["record"], version=5)
    original = page["original"]
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.escape_uri(page["url"]),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original and original["record"] != page["record"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD,
            "WARC-Refers-To": f"<{UUID(bytes=original['record'], version=5).urn}>",
            "WARC-Refers-To-Target-URI": warc_format.escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield warc_format.encode_record(fields | revisit_fields, warc_format.HTTP_HEAD)
        return
    block = warc_format.HTTP_HEAD + warc_format.encode_chunked(
        page["payload"], layout.chunk_bytes
    )
    size = layout.segment_bytes
    fields["WARC-Segment-Number"] = 1 if len(block) > size else None
    yield warc_format.encode_record(fields, block[:size])
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(record_id, str(segment_number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield warc_format.encode_record(
            continuation_fields, block[start : start + size]
        )


def _to_gzip_member(record: bytes) -> bytes:
    """Compress the record into a gzip member, omitting the last byte."""
    if len(record) >= _MAX_RECORD_BYTES:
        raise ValueError("a page has a URL of several megabytes")
    return gzip.compress(record, compresslevel=1, mtime=0)[:-1]
