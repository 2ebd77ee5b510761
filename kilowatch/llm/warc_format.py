"""Encode and decode WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

# WARC-Profile of a revisit record that omits a payload already stored in another record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t\r]*$", re.I | re.M
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")


class CorruptRecordError(ValueError):
    """Raised when a record, or the rest of an archive, cannot be parsed."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_uri(url: str | None) -> str | None:
    """Percent-encode angle brackets and characters that would break a header line."""
    return url and _UNSAFE_URI_CHAR_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", url
    )


def strip_uri_brackets(uri: str | None) -> str | None:
    """Strip the angle brackets that WARC 1.0 puts around a URI."""
    return uri[1:-1] if uri and uri.startswith("<") and uri.endswith(">") else uri


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a 64-bit integer, or return None if it is missing or invalid."""
    text = fields.get(name, "")
    return (
        int(text)
        if _INTEGER_PATTERN.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record in a plain or gzip archive, lowercasing field names."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise CorruptRecordError("not a record")
    except (EOFError, OSError, zlib.error) as error:
        raise CorruptRecordError("broken compression") from error


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    chunks = (
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, discarding chunk extensions and trailers."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = min(size_line.end() + size, len(body))
        if not (line_end := _LINE_END_PATTERN.match(body, end)):
            break
        chunks.append(body[size_line.end() : end])
        position = line_end.end()
    raise CorruptRecordError("broken chunks")


def extract_http_body(block: bytes) -> tuple[bytes, bool]:
    """Return the HTTP response body and whether it is chunked. Non-HTTP blocks pass through."""
    if not block.startswith(b"HTTP/"):
        return block, False
    if not (sep := _HEADER_END_PATTERN.search(block)):
        raise CorruptRecordError("unfinished HTTP head")
    return block[sep.end() :], bool(
        _CHUNKED_HEADER_PATTERN.search(block, 0, sep.start())
    )


def _read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes]:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", b"".join(lines).decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n") if line)
    fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
    length = parse_int_field(fields, "content-length")
    if length is None or not 0 <= length < 1 << 31:
        raise CorruptRecordError("no usable content length")
    block = stream.read(length)
    if len(block) < length:
        raise CorruptRecordError("record is cut off")
    return fields, block
