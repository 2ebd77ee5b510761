"""Generate a small synthetic dataset with a high density of edge cases.

The data is skewed: one household has a third of the rows. IDs and names contain quotes, line breaks
and padding; numbers include NaN, both infinities and negative zero; timestamps repeat and fall on
window boundaries; offsets are not in arrival order; and many payloads are deliberately malformed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from kilowatch.sources import tables
from tests.rows import make_arrow_table, utc_time

PLAIN_IDS = [f"H{number}" for number in range(1, 8)]
EDGE_CASE_IDS = [
    "",
    " H2",
    "h3 ",
    'H"4',
    "H,5",
    "H\n6",
    "H\\",
    "\u041d7",
    "household_id",
    "\U0001f3e0",
]
APPLIANCES = [
    "fridge",
    "Fridge",
    " oven",
    "",
    "lamp, hall",
    'tv "den"',
    "th\u00e9",
    "the\u0301",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]

TRUNCATED_PAYLOAD = b'{"timestamp": "20'
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"modem ready",
    b"\x9f\xc3(",
    b"[1]",
    b"12",
    TRUNCATED_PAYLOAD,
    b"{}",
]
EDGE_CASE_SENDERS = [None, 7]
MISTYPED_NUMBERS = ["1", "Infinity", [1]]
INVALID_TIMESTAMPS = [
    None,
    "2025-02-30T10:00:00",
    "clock not set",
    "2025-02-10T25:00:00",
    202502,
    "",
]
RESET_CLOCK_TIMESTAMP = "1970-01-01T00:07:00+01:00"
LOGGER_LINES = [
    "",
    "datetime,power_kW,voltage,intensity",
    "2025-02-10 10:00:00,0.5,230.1,2",
    " 2025-02-10 10:00:10 , -1.25, 229, 5.5 ",
    "2025-02-10 10:00:20,?,,1e3",
    "2025-02-10 10:00:30,1.,.5,+2",
    "2025-02-10 10:00:40,0,5,230,1,2",
    "2025-02-10 10:00:50,0.5",
    "2025-02-30 10:00:00,1,2,3",
    "2025-02-10T10:00:00,1,2,3",
    "2025-02-10 24:00:00,1,2,3",
    "2025-03-09 02:30:00,1,2,3\r",
    "\ufeff2025-02-10 10:01:00,1,2,3",
    ",,,",
    " ",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    rows_by_table = {
        tables.METER_MESSAGES: _generate_messages(
            rng, "household_id", PLAIN_IDS + EDGE_CASE_IDS, "energy_kwh"
        ),
        tables.APPLIANCE_MESSAGES: _generate_messages(
            rng, "appliance", APPLIANCES, "consumption"
        ),
        tables.METER_READINGS: _generate_readings(rng),
        tables.POWER_SAMPLES: _generate_power_samples(rng),
        tables.POWER_FILES: _generate_logger_files(rng),
        tables.HOUSEHOLDS: _generate_roster(rng),
        tables.ALERT_LIMITS: _generate_limit_changes(rng),
        tables.CIRCUIT_SAMPLES: _generate_circuit_samples(rng),
    }
    for table, rows in rows_by_table.items():
        shuffled = sorted(rows, key=lambda _: rng.random())
        pq.write_table(
            make_arrow_table(table.schema, shuffled), table.path(str(data_dir))
        )
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write empty tables as Parquet directories rather than single files."""
    for table in tables.ALL_TABLES:
        path = Path(table.path(str(data_dir)))
        path.mkdir()
        pq.write_table(make_arrow_table(table.schema, []), path / "part-0.parquet")
    return str(data_dir)


def _should_use_normal_value(rng: Random) -> bool:
    return rng.random() < 0.97


def _random_sender(rng: Random, senders: list[str]) -> str:
    return senders[0] if rng.random() < 1 / 3 else rng.choice(senders)


def _random_amount(rng: Random) -> float | None:
    if rng.random() < 0.04:
        return rng.choice([*EDGE_CASE_NUMBERS, 750.0])
    return rng.choice(
        [0.0, -0.0, 0.1, 0.5, 1.0, 2.0, -1.5, round(rng.uniform(0, 1.4), 6)]
    )


def _generate_messages(
    rng: Random, sender_field: str, senders: list[str], value_field: str
) -> Iterator[tuple]:
    """Yield message bursts around the replay cutoffs, with offsets spanning a block boundary."""
    offsets = rng.sample(range(2**36 - 1700, 2**36 + 1700), 3000)
    payload = None
    for offset in offsets:
        arrival_time = utc_time("17:30", rng.choice([2, 4, 6])) + timedelta(
            minutes=rng.randrange(110)
        )
        lag = rng.choice(
            [0, 0, 0, 0.000001, 59.5, 300, 301, -300, 900, 4000, 2 * 86_400]
        )
        event_time = arrival_time - timedelta(
            seconds=-1500 if rng.random() < 0.01 else lag
        )
        iso_timestamps = [
            event_time.replace(tzinfo=None).isoformat(rng.choice("T ")),
            event_time.astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
            event_time.replace(tzinfo=None).isoformat() + "Z",
        ]
        edge_case_timestamps = [
            event_time.date().isoformat(),
            int(event_time.timestamp()),
            RESET_CLOCK_TIMESTAMP,
            *INVALID_TIMESTAMPS,
        ]
        fields = {
            "timestamp": rng.choice(
                iso_timestamps if rng.random() < 0.93 else edge_case_timestamps
            ),
            sender_field: (
                _random_sender(rng, senders)
                if _should_use_normal_value(rng)
                else rng.choice(EDGE_CASE_SENDERS)
            ),
            value_field: (
                _random_amount(rng)
                if _should_use_normal_value(rng)
                else rng.choice(MISTYPED_NUMBERS)
            ),
        }
        if rng.random() < 0.03:
            payload = rng.choice(MALFORMED_PAYLOADS)
        elif rng.random() < 0.9:
            payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        yield offset % 7 // 6, offset, arrival_time, payload


def _generate_readings(rng: Random) -> Iterator[tuple]:
    """Yield three weeks of half-hourly data, edge cases and households chained by duplicate days."""
    start = utc_time("00:00", -21)
    for household in PLAIN_IDS:
        energy = 0.2
        for step in range(21 * 48):
            if rng.random() < (0.1 if household == "H2" else 0.9):
                energy = round(rng.lognormvariate(-1.5 + step % 48 / 32, 0.7), 6)
            if rng.random() < 0.97:
                yield household, start + timedelta(minutes=30 * step), energy
    for _ in range(2500):
        day = rng.choice([-21, -14, -14, -13, -7, 2, -9172, 26_000, -25_000])
        seconds = rng.choice(
            [0, 899.999999, 900, 3600, 4500.5, 86_399, rng.randrange(9000)]
        )
        event_time = (
            utc_time("22:30", day) + timedelta(seconds=seconds)
            if rng.random() < 0.98
            else None
        )
        row = (
            _random_sender(rng, [*PLAIN_IDS[:1], *EDGE_CASE_IDS, None]),
            event_time,
            _random_amount(rng),
        )
        yield from [row] * rng.choice([1, 1, 1, 3])
    for minute in range(0, 110, 2):
        yield "H1", utc_time("17:30", 2) + timedelta(minutes=minute), _random_amount(
            rng
        )
    yield "H1", utc_time("23:59:59.999999", -1), 2.5
    linked_households = ["L5", "L1", "L4", "L3", "L6", "L2"]
    for day, pair in enumerate(zip(linked_households, linked_households[1:])):
        values = [round(rng.random(), 6) for _ in range(12)]
        for household in pair:
            for hour, value in enumerate(values):
                yield household, utc_time(f"{hour:02}:00", day - 20), value


def _generate_power_samples(rng: Random) -> Iterator[tuple]:
    for household in ["H1", "H1", "H2", "", None, "H3"]:
        event_time: datetime = utc_time("22:20", -14)
        power, voltage = 1.0, 230.0
        for _ in range(900):
            event_time += timedelta(
                seconds=rng.choice([0, 2.5, 5, 10, 10, 10, 10, 10, 10, 30, 30.5])
            )
            if rng.random() < 0.05:
                power = rng.choice([-0.5, 0.0, 0.3, 2.9, 11.0, 22.0, 31.0])
            if rng.random() < 0.2:
                voltage = rng.choice([206.9, 207.0, 230.0, 253.0, 253.1, 180.0])
            measurements = [power, voltage, 4.0]
            if rng.random() < 0.03:
                measurements = [rng.choice(EDGE_CASE_NUMBERS) for _ in measurements]
            yield household, event_time if rng.random() < 0.99 else None, *measurements


def _generate_logger_files(rng: Random) -> Iterator[tuple]:
    yield from [(1, "H1", None), (2, None, ""), (3, "H1", "\ufeff")]
    for file_id in range(4, 24):
        lines = rng.choice(["\n", "\r\n"]).join(rng.choices(LOGGER_LINES, k=12))
        content = rng.choice(["", "\ufeff"]) + lines + rng.choice(["", "\n", "\r"])
        yield file_id, rng.choice([*PLAIN_IDS, None]), content


def _generate_roster(rng: Random) -> Iterator[tuple]:
    for household in [*PLAIN_IDS[:6], "", "h2", " H3 ", "H99"]:
        yield household, rng.choice(["North", "north", "", None])


def _generate_limit_changes(rng: Random) -> Iterator[tuple]:
    for change_id in range(120):
        minutes = rng.choice([0, 1e-6 / 60, 14, 15, 45, 60])
        valid_from = utc_time("17:30", rng.choice([2, 4, 9])) + timedelta(
            minutes=minutes
        )
        limit = rng.choice([*EDGE_CASE_NUMBERS, 0.0, 0.5, 4.5, -1.0])
        household = _random_sender(rng, [*PLAIN_IDS[:4], "", None])
        yield change_id, household, valid_from if rng.random() < 0.9 else None, limit


def _generate_circuit_samples(rng: Random) -> Iterator[tuple]:
    for household, event_time, power, *_ in _generate_power_samples(rng):
        yield household, rng.choice([*APPLIANCES[:4], None]), event_time, power
