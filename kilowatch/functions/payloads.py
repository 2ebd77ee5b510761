"""Parse and serialize JSON message payloads. These expressions never fail on malformed input."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.functions.binding import let
from kilowatch.functions.numbers import is_finite
from kilowatch.schemas import column_names

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTES_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_SECONDS_PATTERN = rf"{_MINUTES_PATTERN}:\d\d(?:\.\d+)?"

# Accepted formats, most common first, mapped to the suffix that completes a zoned timestamp.
_TIMESTAMP_SUFFIX_BY_PATTERN = {
    _SECONDS_PATTERN: "Z",
    rf"{_SECONDS_PATTERN}(?:Z|[+-]\d\d(?::?\d\d)?)": "",
    _DATE_PATTERN: "T00:00:00Z",
    _MINUTES_PATTERN: ":00Z",
}

# JSON values that can be extracted verbatim: ASCII strings without escapes, and decimals.
_SIMPLE_STRING_PATTERN = r'"[\w .-]{0,200}"'
_SIMPLE_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d{0,20})\.\d{1,20}(?:[eE]-?\d\d?)?"
# Matches any JSON string and captures its content.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Epoch seconds of the first and last second of the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# Producers write UTC without an offset. Spark's default format would truncate to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def decode_payload(payload: Column) -> Column:
    """Decode a payload as UTF-8 without altering it. Return null if the encoding is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def payload_size(payload: Column) -> Column:
    """Return the payload size in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length(payload), F.lit(0)).cast("long")


def encode_json_payload(*fields: Column) -> Column:
    """Serialize the named ``fields`` as a UTF-8 encoded JSON object."""
    return F.to_json(F.struct(*fields), _JSON_TIMESTAMP_OPTIONS).cast("binary")


def parse_json_payload(payload: Column, schema: str) -> Column:
    """Parse a payload into a ``schema`` struct, or null if malformed. Mistyped fields are null.

    Spark treats a syntax error inside a field as a type mismatch and continues parsing, so the
    entire payload is validated whenever a field is null.
    """
    text = decode_payload(payload)

    def nullify_if_malformed(fields: Column) -> Column:
        has_all_fields = reduce(
            and_, (F.isnotnull(fields[name]) for name in column_names(schema))
        )
        return F.when(has_all_fields | is_json_object(text), fields)

    return let(F.from_json(text, schema), nullify_if_malformed)


def parse_simple_record(payload: Column, id_field: str, measure_field: str) -> Column:
    """Extract ``event_time``, ``id_field`` and ``measure_field`` from a simple payload, else null.

    Nearly all producers write only a timestamp without an offset, a name and a decimal, in that
    order and with no escapes. Splitting such a payload on quotes is twice as fast as JSON parsing.
    """
    text = payload.cast("string")
    fields_pattern = f'"timestamp": ?"{_SECONDS_PATTERN}", ?"{id_field}": ?{_SIMPLE_STRING_PATTERN}, ?"{measure_field}": ?{_SIMPLE_DECIMAL_PATTERN}'
    record = F.struct(
        F.concat(_text_before_quote(text, 4), F.lit("Z"))
        .try_cast("timestamp")
        .alias("event_time"),
        _text_before_quote(text, 8).alias(id_field),
        F.substring_index(F.substring_index(text, ":", -1), "}", 1)
        .cast("double")
        .alias(measure_field),
    )
    return F.when(text.rlike(rf"\A\{{{fields_pattern}\}}\z"), record)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a well-formed JSON object, regardless of its schema."""
    parsed = F.from_json(
        text, "_unreadable STRING", {"columnNameOfCorruptRecord": "_unreadable"}
    )
    return parsed.eqNullSafe(F.struct(F.lit(None).cast("string").alias("_unreadable")))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because a plain cast also reads bare digits as a year and a
    time-only string as today. One such reading would push a stream's watermark past every window.
    """
    candidates = [
        F.when(text.rlike(rf"\A{pattern}\z"), F.concat(text, F.lit(suffix)))
        for pattern, suffix in _TIMESTAMP_SUFFIX_BY_PATTERN.items()
    ]
    return F.coalesce(*candidates).try_cast("timestamp")


def parse_epoch_timestamp(payload: Column, fields: Column, name: str) -> Column:
    """Parse ``fields[name]`` as epoch seconds if it is a JSON integer in ``payload``, else null."""
    seconds = F.when(fields[name].rlike(r"\A-?\d{1,12}\z"), fields[name]).cast("long")
    is_epoch = F.when(seconds.between(*_EPOCH_RANGE), _is_json_number(payload, name))
    return F.when(is_epoch, F.timestamp_seconds(seconds))


def extract_json_number(payload: Column, fields: Column, name: str) -> Column:
    """Return ``fields[name]`` if it is a JSON number in ``payload``, else null.

    Spark rejects quoted digits but would parse the strings "NaN" and "Infinity" as numbers.
    """
    number = fields[name]
    return F.when(
        F.isnull(number) | is_finite(number) | _is_json_number(payload, name), number
    )


def _text_before_quote(text: Column, quote_index: int) -> Column:
    """Return the text between double quote ``quote_index`` (1-based) and the previous one."""
    return F.substring_index(F.substring_index(text, '"', quote_index), '"', -1)


def _is_json_number(payload: Column, name: str) -> Column:
    """Check whether a top-level field is a number. Strings are prefixed so none parses as one."""
    prefixed_json = F.regexp_replace(
        payload.cast("string"), _JSON_STRING_PATTERN, '"_$1"'
    )
    return F.isnotnull(F.from_json(prefixed_json, f"_{name} DOUBLE")[f"_{name}"])
