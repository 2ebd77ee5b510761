"""Helpers for building small test inputs and collecting results. All messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kilowatch import schemas

MONDAY = date(2025, 2, 10)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def utc_time(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return the UTC datetime at ``time_of_day``, ``day_offset`` days after ``MONDAY``."""
    return datetime.combine(
        MONDAY + timedelta(day_offset), time.fromisoformat(time_of_day), UTC
    )


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_readings(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a readings DataFrame from ``(household, time, kWh)`` tuples."""
    return make_df(spark, schemas.READING_SCHEMA, rows)


def messages(spark: SparkSession, *payloads: bytes | None) -> DataFrame:
    """Build messages for one topic partition, with offsets from 0 and arrivals one second apart."""
    rows = [
        (0, n, utc_time("12:00") + timedelta(seconds=n), value)
        for n, value in enumerate(payloads)
    ]
    return make_df(spark, schemas.MESSAGE_SCHEMA, rows)


def meter_payload(household_id: str, event_time: str | datetime, kwh: float) -> bytes:
    """Return the JSON payload for a meter reading."""
    return _encode_payload(event_time, household_id=household_id, energy_kwh=kwh)


def appliance_payload(
    name: str | None, event_time: str | datetime, consumption: float | None
) -> bytes:
    """Return the JSON payload for an appliance record."""
    return _encode_payload(event_time, appliance=name, consumption=consumption)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, selecting only ``columns`` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _encode_payload(event_time: str | datetime, **fields) -> bytes:
    timestamp = utc_time(event_time) if isinstance(event_time, str) else event_time
    return json.dumps(
        {"timestamp": timestamp.replace(tzinfo=None).isoformat(), **fields}
    ).encode()
