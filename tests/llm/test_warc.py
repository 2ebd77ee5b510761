"""Test lossless WARC round trips and parsing of hand-built records. All corruption is synthetic."""

from __future__ import annotations

import gzip
import zlib
from random import Random
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kilowatch.filesystem import HadoopPath
from kilowatch.llm import warc_format
from kilowatch.llm.tables import PAGES
from kilowatch.llm.warc_reader import read_archives, resolve_revisits
from kilowatch.llm.warc_writer import ArchiveLayout, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, make_pages
from tests.rig import Crash
from tests.rows import make_df, collect_sorted

CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"2;x=1\r\nhe\r\n3\r\nllo\r\n0\r\nA: b\r\n\r\n"
)


def make_warc_record(block: bytes, **fields: object) -> bytes:
    headers = {
        f"WARC-{name.replace('_', '-')}": value for name, value in fields.items()
    }
    return warc_format.encode_record(headers, block)


def segments(
    record_id: str,
    block: bytes = CHUNKED_HTTP_RESPONSE,
    total: int = len(CHUNKED_HTTP_RESPONSE),
) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(
            block[:30], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        make_warc_record(block[30:55], **continuation_fields, Segment_Number=2),
        make_warc_record(
            block[55:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


def test_payloads_round_trip_when_segments_span_files(spark, tmp_path):
    html_pages = [
        *EDGE_CASE_TEXTS,
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "a" * 70_000,
    ]
    layout = ArchiveLayout(segment_bytes=500, chunk_bytes=37, records_per_file=40)
    write_archives(make_pages(spark, html_pages), f"{tmp_path}/out", layout)
    assert len(list(tmp_path.glob("out/*.warc.gz"))) > 10

    resolved_df = resolve_revisits(read_archives(spark, f"{tmp_path}/out"), "payload")
    payloads = [(html or "").encode() for html in html_pages]
    assert collect_sorted(
        resolved_df, "page_id", "payload", "payload_digest", "problem"
    ) == [
        (page_id, payload, warc_format.sha1_base32(payload), None)
        for page_id, payload in enumerate(payloads)
    ]
    revisits_df = resolved_df.where("record_type = 'revisit'")
    assert collect_sorted(revisits_df, "page_id", "refers_to") == [(1, 0), (11, 7)]


def test_handles_null_ids_unsafe_urls_duplicate_rows_and_small_payloads(
    spark, tmp_path
):
    long_text = "long enough " * 20
    rows = [
        (None, None, long_text),
        (5, "a b\r\nX: é", long_text),
        (5, "a b\r\nX: é", long_text),
    ]
    rows += [(6, "", "tiny"), (7, "u", "tiny")]
    layout = ArchiveLayout(segment_bytes=100, min_revisit_bytes=5)
    write_archives(make_df(spark, PAGES.schema, rows), f"{tmp_path}/out", layout)
    resolved_df = resolve_revisits(read_archives(spark, f"{tmp_path}/out"))
    assert collect_sorted(
        resolved_df, "page_id", "url", "record_type", "refers_to", "problem"
    ) == [
        (5, "a%20b%0D%0AX:%20é", "response", None, None),
        (5, "a%20b%0D%0AX:%20é", "response", None, None),
        (6, "", "response", None, None),
        (7, "u", "response", None, None),
        (None, None, "revisit", 5, None),
    ]


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    write_archives(make_pages(spark, ["x" * 9000]).coalesce(1), f"{tmp_path}/out")
    [archive] = tmp_path.glob("out/*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    first = decompressor.decompress(archive.read_bytes())
    second = gzip.decompress(decompressor.unused_data)
    assert first.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and first.endswith(
        b"\r\n\r\n"
    )
    assert b"WARC-Segment-Number: 2\r\nWARC-Segment-Total-Length: " in second
    assert second.endswith(b"\r\n0\r\n\r\n\r\n\r\n")


def test_crashed_write_exposes_no_pages_and_can_be_retried(spark, tmp_path):
    pages_df = make_pages(spark, "abc").coalesce(1)
    output_dir = f"{tmp_path}/out"
    original_move_to = HadoopPath.move_to
    moved_paths = []

    def crash_on_second_move(source: HadoopPath, target: HadoopPath) -> None:
        if moved_paths:
            raise Crash
        original_move_to(source, target)
        moved_paths.append(target)

    with mock.patch.object(HadoopPath, "move_to", crash_on_second_move), pytest.raises(
        Crash
    ):
        write_archives(pages_df, output_dir, ArchiveLayout(records_per_file=1))
    assert read_archives(spark, str(tmp_path)).isEmpty()
    write_archives(pages_df, output_dir)
    assert collect_sorted(read_archives(spark, str(tmp_path)), "payload") == [
        (b"a",),
        (b"b",),
        (b"c",),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_reassembles_and_validates_out_of_order_segments(spark, tmp_path):
    records = [
        *segments("whole"),
        segments("whole")[1],
        *segments("no middle")[::2],
        *segments("no end")[:2],
        *segments("no start")[1:],
        *segments("short", total=len(CHUNKED_HTTP_RESPONSE) + 1),
        *segments("conflict"),
        segments("conflict", CHUNKED_HTTP_RESPONSE.upper())[1],
        make_warc_record(
            CHUNKED_HTTP_RESPONSE[:-12], Type="response", Record_ID="cut chunks"
        ),
        make_warc_record(
            CHUNKED_HTTP_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_warc_record(
            b"HTTP/1.0 200 OK\n\n5\r\nplain", Type="response", Record_ID="unchunked"
        ),
        make_warc_record(b"software: x", Type="warcinfo", Record_ID="no capture"),
    ]
    Random(2).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    assert collect_sorted(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        ("conflict", None, "conflicting segments"),
        ("cut chunks", None, "broken chunks"),
        ("digest", None, "wrong payload digest"),
        ("no end", None, "missing segment"),
        ("no middle", None, "missing segment"),
        ("no start", None, "missing segment"),
        ("short", None, "wrong total length"),
        ("unchunked", b"5\r\nplain", None),
        ("whole", b"hello", None),
    ]


def test_accepts_chunked_body_digest_and_bracketed_url(spark, tmp_path):
    chunked_digest = warc_format.sha1_base32(
        CHUNKED_HTTP_RESPONSE.partition(b"\r\n\r\n")[2]
    )
    fields = {
        "Target_URI": "<https://a.example/>",
        "Payload_Digest": f"sha1:{chunked_digest}",
    }
    (tmp_path / "a.warc").write_bytes(
        make_warc_record(CHUNKED_HTTP_RESPONSE, Type="response", **fields)
    )
    assert collect_sorted(
        read_archives(spark, str(tmp_path)), "url", "payload", "payload_digest"
    ) == [("https://a.example/", b"hello", warc_format.sha1_base32(b"hello"))]
    assert (
        warc_format.strip_uri_brackets(warc_format.escape_uri("<own>")) == "%3Cown%3E"
    )


def test_corrupt_file_yields_valid_records_and_one_error_row(spark, tmp_path):
    valid_record = make_warc_record(
        CHUNKED_HTTP_RESPONSE, Type="response", Record_ID="intact"
    )
    (tmp_path / "a.warc").write_bytes(valid_record + valid_record[:-20])
    (tmp_path / "b.warc").write_bytes(valid_record + b"garbage\r\n")
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:15]
    )
    assert collect_sorted(
        read_archives(spark, str(tmp_path)), "payload", "problem"
    ) == [
        *[(b"hello", None)] * 3,
        (None, "broken compression"),
        (None, "not a record"),
        (None, "record is cut off"),
    ]


@settings(database=None, deadline=None)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        warc_format.decode_chunked(warc_format.encode_chunked(payload, chunk_bytes))
        == payload
    )


def test_empty_payload_digest():
    assert warc_format.sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
