"""Synthetic input tables covering the worst edge cases their schemas allow.

Readings are skewed toward one sensor, and many share a single timestamp. Timestamps range from
year 1 to 9999 and fall on window boundaries, IDs are negative or very large, values reach the
32-bit limits, and rows are stored in random order.
"""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table, to_messages
from tidemark.functions.time import (
    DAY_MS,
    EARLIEST_MS,
    HOUR_MS,
    LATEST_MS,
    MINUTE_MS,
    WINDOW_MS,
)
from tidemark.functions.values import INT_MAX, INT_MIN
from tidemark.schemas import INPUT_SCHEMAS

# Center the readings on the Unix epoch so that half of the timestamps are negative.
_START_MS = -3 * DAY_MS
_DAYS = 6
_MAX_SENSOR_ID = 2**63 - 1

_SENSORS = [
    (1, 10, "North ", "Light", "America/St_Johns", 900_000),
    (2, 10, "North", "  LIGHT", "Asia/Kathmandu", 1),
    (3, 10, "north", "light", "Africa/Monrovia", _MAX_SENSOR_ID),
    (5, 10, "", None, "europe/berlin", 0),
    (-4, 10, None, "", " UTC", -5),
    (_MAX_SENSOR_ID, 10, "Żarów\t", "ÄTHER", "+02:00", None),
    (6, None, "unknown", "light", "EST", 3_600_001),
    (7, 11, "South", "light", None, 900_000),
]
_READING_SENSOR_IDS = [1, 2, 3, 5, -4, _MAX_SENSOR_ID, 6, 8]

# Synthetic payloads that are deliberately malformed or unusual.
_PAYLOADS = [
    None,
    b"",
    b" ",
    b"42",
    b"42 ",
    b" 42 1000",
    b"42  1000",
    b"42\t1000",
    b"42 1000\n",
    b"4.2 1000",
    b"+ 1000",
    b"2147483648 1000",
    b"1 9223372036854775808",
    b"1 253402300800000",
    "٤٢ 1000".encode(),
    b"\xff\xfe",
    b"\xe2 1000",
    b"7 \xc3",
    b"+7 -1 \xff",
    b"-007 +0001000 x",
    b"0" * 5000 + b"5 -259200000",
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    messages = [
        (
            seq,
            sensor,
            rng.choice(_PAYLOADS) if seq > 0 and rng.random() < 0.1 else payload,
            ms,
        )
        for seq, sensor, payload, ms in to_messages(readings)
    ]
    tables = {
        "readings": readings,
        "messages": messages,
        "sensors": list(_SENSORS),
        "partials": _with_duplicates(
            rng, [_generate_partial_aggregate(rng, seq) for seq in range(-50, 250)]
        ),
        "statistics_writes": _with_duplicates(
            rng, [_write(rng, seq) for seq in range(-50, 450)]
        ),
        "late_writes": _with_duplicates(
            rng,
            [
                (
                    seq,
                    rng.choice([1, 2]),
                    rng.randrange(-30, 30),
                    rng.choice([None, _value(rng)]),
                )
                for seq in range(100)
            ],
        ),
        "late_epoch": [(0, 0)] * 3
        + [(rng.randrange(-60, 60), _value(rng)) for _ in range(80)],
        "inspections": [
            (
                i,
                rng.choice(_READING_SENSOR_IDS),
                rng.randrange(-4, 4),
                rng.choice([0, 0, 1, None, 7]),
            )
            for i in range(60)
        ],
        "events": _with_duplicates(rng, [_generate_event(rng) for _ in range(600)]),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet; any missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _value(rng: random.Random) -> int:
    return rng.choice(
        [INT_MIN, INT_MAX, INT_MAX, -7, -1, 0, 99, 100, rng.randrange(-500, 500)]
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)


def _random_window_start(rng: random.Random) -> int:
    return rng.choice([0, 0, 0, rng.randrange(-12, 12), -9000]) * WINDOW_MS


def _generate_readings(rng: random.Random) -> list[tuple]:
    measurements = [
        (1, _START_MS + DAY_MS + 5, rng.randrange(40, 60)) for _ in range(500)
    ]
    for sensor in _READING_SENSOR_IDS:
        for _ in range(900 if sensor == 1 else 110):
            ts = _START_MS + rng.randrange(_DAYS * DAY_MS)
            ts -= rng.choice(
                [0, 0, ts % (15 * MINUTE_MS), ts % WINDOW_MS, ts % WINDOW_MS + 1]
            )
            measurements.append((sensor, ts, _generate_sensor_value(rng, sensor, ts)))

    arrivals = []
    for sensor, ts, value in measurements:
        delay = rng.choices(
            [
                rng.randrange(999),
                WINDOW_MS,
                rng.randrange(2 * DAY_MS),
                -rng.randrange(3 * HOUR_MS),
            ],
            weights=[85, 7, 7, 1],
        )[0]
        event_ts = rng.choices([ts, EARLIEST_MS, -(10**13)], weights=[300, 1, 1])[0]
        arrivals.append((ts + delay, sensor, event_ts, value))
    end_ms = _START_MS + _DAYS * DAY_MS
    arrivals = [arrival for arrival in arrivals if arrival[0] < end_ms]
    arrivals += [
        (end_ms - 5 * HOUR_MS, 8, LATEST_MS - 2 * DAY_MS, value) for value in (1, 2)
    ]

    rows, seq = [], -(10**12)
    for ms, sensor, ts, value in sorted(arrivals):
        seq += rng.choice([1, 1, 2, 10**10])
        rows.append(
            (seq, sensor, ts, value, None if sensor == 6 or rng.random() < 0.05 else ms)
        )
    return rows


def _generate_sensor_value(rng: random.Random, sensor: int, ts: int) -> int:
    if sensor == 5 or (sensor == 1 and 0 <= ts < 2 * DAY_MS):
        return 33
    if rng.random() < 0.1:
        return _value(rng)
    shift = 30 if sensor == -4 and ts >= 0 else 0
    return round(
        35 + shift + 25 * math.sin(2 * math.pi * ts / DAY_MS) + rng.gauss(0, 2)
    )


def _generate_partial_aggregate(rng: random.Random, seq: int) -> tuple:
    values = [_value(rng) for _ in range(rng.randrange(4))]
    stats = (
        len(values),
        sum(values),
        min(values, default=INT_MAX),
        max(values, default=INT_MIN),
    )
    return (
        seq,
        rng.choice(_READING_SENSOR_IDS),
        _random_window_start(rng),
        *stats,
        rng.randrange(-999, 999),
    )


def _write(rng: random.Random, seq: int) -> tuple:
    edge_cases = [
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        1e7,
        1.25e7,
        5e-4,
        2e23,
        1 / 3,
        2.0**-44,
        20.0,
    ]
    stats = [
        rng.randrange(-(2**40), 2**40),
        _value(rng),
        _value(rng),
        rng.choice(edge_cases),
    ]
    sensor = rng.choice([1] * 6 + _READING_SENSOR_IDS)
    return (
        seq,
        sensor,
        _random_window_start(rng),
        *(None if rng.random() < 0.1 else stat for stat in stats),
    )


def _generate_event(rng: random.Random) -> tuple:
    edge_cases = [
        None,
        math.nan,
        math.inf,
        1e300,
        21474836.47,
        21474836.48,
        0.125,
        -0.125,
        1.005,
    ]
    ts = None if rng.random() < 0.03 else _START_MS + rng.randrange(72) * 2 * HOUR_MS
    value = (
        rng.choice(edge_cases) if rng.random() < 0.2 else round(rng.uniform(-50, 50), 3)
    )
    return rng.choice([1, 7, 30]) * rng.randrange(-40, 40), ts, value
