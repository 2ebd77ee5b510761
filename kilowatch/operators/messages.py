"""Convert between raw messages and typed records in batch and streaming DataFrames.

The decoders preserve all input columns so that a record can be traced to its source message.
Catalyst prunes any columns that a job does not use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.functions.binding import flatten_struct, let
from kilowatch.functions.numbers import is_finite
from kilowatch.functions.payloads import (
    parse_epoch_timestamp,
    is_json_object,
    parse_iso_timestamp,
    parse_json_payload,
    extract_json_number,
    encode_json_payload,
    payload_size,
    decode_payload,
    parse_simple_record,
)


def with_payload_fields(messages: DataFrame, schema: str) -> DataFrame:
    """Add the raw payload fields declared in ``schema``. Malformed or mistyped fields are null."""
    value = F.col("value")
    measure_col = schemas.column_names(schema)[-1]

    def validate_measure(fields: Column) -> Column:
        return fields.withField(
            measure_col, extract_json_number(value, fields, measure_col)
        )

    return flatten_struct(
        messages, let(parse_json_payload(value, schema), validate_measure)
    )


def decode_meter_messages(messages: DataFrame) -> DataFrame:
    """Add ``event_time``, ``household_id``, ``energy_kwh`` and ``is_valid`` to each message."""
    decoded = _decode(
        messages,
        schemas.METER_PAYLOAD_SCHEMA,
        lambda fields: parse_iso_timestamp(fields["timestamp"]),
    )
    return decoded.withColumn("is_valid", is_complete("household_id", "energy_kwh"))


def decode_appliance_messages(messages: DataFrame) -> DataFrame:
    """Add ``event_time``, ``appliance`` and ``consumption`` to each message.

    Unlike meters, appliances may send timestamps as epoch seconds.
    """

    def parse_event_time(fields: Column) -> Column:
        epoch_timestamp = parse_epoch_timestamp(F.col("value"), fields, "timestamp")
        return F.coalesce(parse_iso_timestamp(fields["timestamp"]), epoch_timestamp)

    return _decode(messages, schemas.APPLIANCE_PAYLOAD_SCHEMA, parse_event_time)


def is_complete(id_col: str, measure_col: str) -> Column:
    """Check that the event time, sender id and measure are non-null and the measure is not NaN."""
    has_measure = F.isnotnull(measure_col) & ~F.isnan(measure_col)
    return F.isnotnull("event_time") & F.isnotnull(id_col) & has_measure


def decode_valid_readings(messages: DataFrame) -> DataFrame:
    """Decode meter messages, keeping only complete readings."""
    return decode_meter_messages(messages).where("is_valid").drop("is_valid")


def decode_valid_appliance_records(messages: DataFrame) -> DataFrame:
    """Decode appliance messages, keeping records with an appliance and a finite consumption."""
    return decode_appliance_messages(messages).where(
        F.isnotnull("appliance") & is_finite("consumption")
    )


def decode_timestamped_appliance_records(messages: DataFrame) -> DataFrame:
    """Decode appliance messages, keeping valid records with a non-null ``event_time``."""
    return decode_valid_appliance_records(messages).where(F.isnotnull("event_time"))


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid meter messages, with the first failed check as ``reason``."""
    value = F.col("value")
    reason = (
        F.when(payload_size(value) == 0, "EMPTY")
        .when(~is_json_object(decode_payload(value)), "NOT_OBJECT")
        .when(F.isnull("event_time"), "BAD_TIME")
        .when(F.isnull("household_id"), "NO_HOUSEHOLD")
        .otherwise("BAD_ENERGY")
    )
    invalid = decode_meter_messages(messages).where(~F.col("is_valid"))
    return invalid.select(*messages.columns, reason.alias("reason"))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading to an unkeyed message ``value`` that round-trips through decoding."""
    fields = (
        F.col("event_time").alias("timestamp"),
        F.col("household_id"),
        F.col("energy_kwh"),
    )
    return readings.select(encode_json_payload(*fields).alias("value"))


def _decode(
    messages: DataFrame, schema: str, parse_event_time: Callable[[Column], Column]
) -> DataFrame:
    """Add ``event_time`` and the sender id and measure columns of ``schema``.

    Full JSON parsing is only used for payloads that do not match the fast path.
    """
    value = F.col("value")
    _, id_col, measure_col = schemas.column_names(schema)

    def to_typed_record(fields: Column) -> Column:
        return F.struct(
            parse_event_time(fields).alias("event_time"),
            fields[id_col].alias(id_col),
            extract_json_number(value, fields, measure_col).alias(measure_col),
        )

    parsed = let(parse_json_payload(value, schema), to_typed_record)
    record = F.coalesce(parse_simple_record(value, id_col, measure_col), parsed)
    # Use a separate projection: a generator containing the JSON parser would run without codegen.
    return flatten_struct(
        messages.withColumn("_record", record), F.col("_record"), messages.columns
    )
