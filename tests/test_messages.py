"""Tests for message decoding, validation and encoding. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
import math
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.functions.payloads import parse_simple_record
from kilowatch.operators.messages import (
    decode_appliance_messages,
    decode_meter_messages,
    encode_readings,
    find_rejected_messages,
    decode_valid_readings,
)
from kilowatch.plans.inputs import load_usable_readings
from kilowatch.plans.messages import encoded_readings, readings_publish
from tests.awkward_tables import EDGE_CASE_IDS
from tests.rows import utc_time, messages, make_readings, collect_sorted

TEN_AM = utc_time("10:00")
READING_COLUMNS = ("household_id", "event_time", "energy_kwh")


def raw_meter_payload(
    timestamp='"2025-02-10T10:00:00"', household='"H1"', energy="0.5"
) -> bytes:
    return f'{{"timestamp":{timestamp},"household_id":{household},"energy_kwh":{energy}}}'.encode()


VALID_CASES = [
    (
        raw_meter_payload('"2025-02-10T10:00:00.123456"'),
        ("H1", utc_time("10:00:00.123456"), 0.5),
    ),
    (
        raw_meter_payload('"2025-02-10T10:00:00.1234569"'),
        ("H1", utc_time("10:00:00.123456"), 0.5),
    ),
    (
        raw_meter_payload(
            '"2025-02-10 10:00:00"', energy='1,"extra":{"energy_kwh":"9"}'
        ),
        ("H1", TEN_AM, 1.0),
    ),
    (
        raw_meter_payload('"2025-02-10T12:00:00+02:00"', household="7"),
        ("7", TEN_AM, 0.5),
    ),
    (
        raw_meter_payload('"2025-02-10T10:00:00Z"', energy="9e-05"),
        ("H1", TEN_AM, 0.00009),
    ),
    (raw_meter_payload('"2025-02-10T10:00"'), ("H1", TEN_AM, 0.5)),
    (
        raw_meter_payload('"2025-02-10"', household='""', energy="-1"),
        ("", utc_time("00:00"), -1.0),
    ),
    (raw_meter_payload('"2025-03-09T02:30:00"'), ("H1", utc_time("02:30", 27), 0.5)),
    (raw_meter_payload(energy="-Infinity"), ("H1", TEN_AM, -math.inf)),
    (
        b'{\n "energy_kwh": 2,\n "household_id": " h ", "timestamp": "2025-02-10 10:00:00"}',
        (" h ", TEN_AM, 2),
    ),
]

REJECTED_CASES = [
    (None, "EMPTY"),
    (b"", "EMPTY"),
    (b" ", "NOT_OBJECT"),
    (b"null", "NOT_OBJECT"),
    (b"not json", "NOT_OBJECT"),
    (raw_meter_payload()[:-1], "NOT_OBJECT"),
    (b"[" + raw_meter_payload() + b"]", "NOT_OBJECT"),
    (raw_meter_payload().replace(b"H1", b"H\xff"), "NOT_OBJECT"),
    (b"{}", "BAD_TIME"),
    (raw_meter_payload('"2025-02-30T00:00:00"'), "BAD_TIME"),
    (raw_meter_payload("1739181600"), "BAD_TIME"),
    (raw_meter_payload("202502"), "BAD_TIME"),
    (raw_meter_payload('"10:00:00"'), "BAD_TIME"),
    (raw_meter_payload('"now"', household="null"), "BAD_TIME"),
    (raw_meter_payload().replace(b"household_id", b"HOUSEHOLD_ID"), "NO_HOUSEHOLD"),
    (raw_meter_payload(household="null", energy="null"), "NO_HOUSEHOLD"),
    (raw_meter_payload(energy='"1.5"'), "BAD_ENERGY"),
    (raw_meter_payload(energy='"Infinity"'), "BAD_ENERGY"),
    (raw_meter_payload(energy='"Infinity","previous":{"energy_kwh":1}'), "BAD_ENERGY"),
    (raw_meter_payload(energy="NaN"), "BAD_ENERGY"),
    (raw_meter_payload(energy="null"), "BAD_ENERGY"),
    (raw_meter_payload(energy="true"), "BAD_ENERGY"),
]


def test_valid_payloads_decode_to_expected_readings(spark):
    decoded_df = decode_valid_readings(
        messages(spark, *(payload for payload, _ in VALID_CASES))
    )
    expected = [(offset, *reading) for offset, (_, reading) in enumerate(VALID_CASES)]
    assert collect_sorted(decoded_df, "msg_offset", *READING_COLUMNS) == expected


def test_invalid_payloads_are_rejected_with_first_matching_reason(spark):
    raw_df = messages(
        spark, *(payload for payload, _ in REJECTED_CASES), raw_meter_payload()
    )
    expected = [(offset, *case) for offset, case in enumerate(REJECTED_CASES)]
    assert (
        collect_sorted(find_rejected_messages(raw_df), "msg_offset", "value", "reason")
        == expected
    )
    assert collect_sorted(decode_valid_readings(raw_df), "msg_offset") == [
        (len(REJECTED_CASES),)
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    decoded_df = decode_meter_messages(
        messages(
            spark, raw_meter_payload(energy='{"a":[1]}'), raw_meter_payload('"soon"')
        )
    )
    assert collect_sorted(decoded_df, *READING_COLUMNS) == [
        ("H1", TEN_AM, None),
        ("H1", None, 0.5),
    ]


def test_simple_payload_fast_path_matches_json_parser(spark):
    dates = ["2025-02-10T", "2025-02-10 ", "2025-02-30T", "0000-01-01T", "9999-12-31T"]
    times = [
        "10:00:00",
        "23:59:59.9999999",
        "10:00:60",
        "24:00:00",
        "10:00:00.",
        "10:00:00Z",
    ]
    household_ids = ["H1", "", " h-1. ", "a:b}", "H\\u0031"]
    energies = [
        "0.1",
        "-0.0",
        "1.5e-7",
        "1.0E22",
        "01.5",
        ".5",
        "1.",
        "0.30000000000000004",
    ]
    simple_payloads = [
        raw_meter_payload(f'"{date}{time}"', f'"{household_id}"', energy)
        for date, time, household_id, energy in product(
            dates, times, household_ids, energies
        )
    ]
    fast_path_record = parse_simple_record(F.col("value"), "household_id", "energy_kwh")
    assert (
        0
        < messages(spark, *simple_payloads).where(F.isnotnull(fast_path_record)).count()
        < len(simple_payloads)
    )

    def decode_payloads(payloads: list[bytes]) -> list[tuple]:
        return collect_sorted(
            decode_meter_messages(messages(spark, *payloads)),
            "msg_offset",
            *READING_COLUMNS,
        )

    # Leading whitespace is insignificant in JSON, but forces a fallback to the full parser.
    assert decode_payloads(simple_payloads) == decode_payloads(
        [b" " + payload for payload in simple_payloads]
    )


FIELD_NAMES = ["timestamp", "household_id", "energy_kwh", "appliance", "consumption"]
field_names = st.sampled_from(
    [*FIELD_NAMES, *(f"_{name}" for name in FIELD_NAMES), 'a"energy_kwh']
)
json_values = st.recursive(
    st.none()
    | st.integers()
    | st.floats()
    | st.sampled_from(["NaN", "\\", '"energy_kwh":1']),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(field_names, children, max_size=3),
    max_leaves=6,
)
extra_names = field_names.filter(lambda name: name not in FIELD_NAMES)
extra_fields = st.dictionaries(extra_names, json_values)


@settings(max_examples=5, deadline=None, database=None)
@given(extras=st.lists(extra_fields, min_size=20, max_size=30))
@example(extras=[{"previous": dict.fromkeys(FIELD_NAMES, 1)}, {"log": '\\"' * 100_000}])
def test_decoding_ignores_extra_fields(spark, extras):
    timestamps = ["2025-02-10T10:00:00", 1739181600, "1739181600"]
    numbers = [1.5, "1.5", math.inf, "Infinity", "-INF", math.nan, "NaN", None]
    base_records = [
        dict(zip(FIELD_NAMES, (ts, "H1", n, "oven", n)))
        for ts in timestamps
        for n in numbers
    ]

    def decode_payloads(payloads: list[dict]) -> list[str]:
        raw_df = messages(
            spark, *(json.dumps(payload).encode() for payload in payloads)
        )
        decoders = decode_meter_messages, decode_appliance_messages
        return [
            repr(row)
            for decode in decoders
            for row in collect_sorted(decode(raw_df).drop("value"))
        ]

    pairs = list(product(extras, base_records))
    extended_records = [
        left | right for pair in pairs for left, right in (pair, pair[::-1])
    ]
    assert decode_payloads(extended_records) == decode_payloads(
        [fields for _, fields in pairs for _ in range(2)]
    )


def is_malformed(payload: bytes) -> bool:
    """Return whether Python's JSON parser rejects the payload, ignoring trailing data as Spark does."""
    try:
        json.JSONDecoder().raw_decode(payload.decode().lstrip())
    except ValueError:
        return True
    return False


def test_malformed_json_nulls_all_fields(spark):
    well_formed_payloads = [
        raw_meter_payload(),
        raw_meter_payload(household='"H\\u00e9"'),
        raw_meter_payload('{"a":[1]}', energy='[1],"more":"x"'),
    ]
    mutated_payloads = [
        payload[:position] + inserted + payload[position + num_deleted :]
        for payload in well_formed_payloads
        for position in range(len(payload))
        for inserted in (b"", b"\xff", b"\t", b"\\", b'"', b",", b"{", b"\x00")
        for num_deleted in (0, 1, len(payload))
    ]
    decoded_df = decode_meter_messages(
        messages(spark, *filter(is_malformed, mutated_payloads))
    )
    assert set(collect_sorted(decoded_df, *READING_COLUMNS)) == {(None, None, None)}


def test_large_or_deeply_nested_payload_does_not_fail_job(spark):
    large_payload = raw_meter_payload(energy=f'1,"log":"{"x" * 500_000}"')
    nested_payload = raw_meter_payload(energy=f'1,"log":{"[" * 50_000}')
    assert collect_sorted(
        decode_valid_readings(messages(spark, large_payload, nested_payload)),
        "msg_offset",
    ) == [(0,)]


@pytest.mark.parametrize(
    ("timestamp", "expected"),
    [
        ("2025-02-10T10:00:00", TEN_AM),
        (1739181600, TEN_AM),
        ("1739181600", None),
        (1739181600000, None),
        (10**30, None),
        ("bad", None),
    ],
)
def test_appliance_decoder_accepts_epoch_seconds(spark, timestamp, expected):
    payload = json.dumps(
        {"timestamp": timestamp, "appliance": "oven", "consumption": 3}
    ).encode()
    decoded_df = decode_appliance_messages(messages(spark, payload))
    assert collect_sorted(decoded_df, "event_time", "appliance", "consumption") == [
        (expected, "oven", 3.0)
    ]


def test_encodes_json_with_timezone_naive_microsecond_timestamp(spark):
    [(value,)] = collect_sorted(
        encode_readings(make_readings(spark, ("H1", utc_time("10:00:00.000001"), 0.25)))
    )
    assert value == raw_meter_payload('"2025-02-10T10:00:00.000001"', energy="0.25")


def test_encode_decode_round_trip(spark):
    energies = [0.1 + 0.2, -1e-300, 1.7e308, 5e-324]
    rows = [
        (household, TEN_AM, energy)
        for household in [*EDGE_CASE_IDS, "\x00"]
        for energy in energies
    ]
    assert collect_sorted(
        decode_valid_readings(encode_readings(make_readings(spark, *rows))),
        *READING_COLUMNS,
    ) == sorted(rows)


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_published_archive_round_trip(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    published_df = readings_publish(spark, data_dir)
    assert collect_sorted(published_df, *READING_COLUMNS) == collect_sorted(
        load_usable_readings(spark, data_dir)
    )
    assert collect_sorted(published_df, "message") == collect_sorted(
        encoded_readings(spark, data_dir)
    )
