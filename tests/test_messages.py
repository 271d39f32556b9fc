"""Tests for the message wire format and text line formatting. All payloads are synthetic."""

import math
import random
import re
import struct
import time
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, to_sorted_rows
from tests.support import at, frame, make_readings
from tidemark import schemas
from tidemark.functions import lines
from tidemark.functions.time import EARLIEST_MS, LATEST_MS
from tidemark.operators import messages
from tidemark.sources.events import events_as_readings
from tidemark.sources.kafka import records_as_messages
from tidemark.sources.tables import read_table

VALID_PAYLOADS = {
    b"42 1000": (1000, 42),
    b"+7 +1000": (1000, 7),
    b"-7 -1": (-1, -7),
    b"-0 -0": (0, 0),
    b"0" * 30000 + b"7 " + b"0" * 30 + b"1000": (1000, 7),
    b"42 1000 ": (1000, 42),
    b"42 1000 x \xff\n": (1000, 42),
    b"-2147483648 -62135596800000": (EARLIEST_MS, -(2**31)),
    b"2147483647 253402300799999": (LATEST_MS, 2**31 - 1),
}

MALFORMED_PAYLOADS = {
    None: "empty",
    b"": "empty",
    b"42": "one_token",
    b"42\t1000": "one_token",
    "42\N{NO-BREAK SPACE}1000".encode(): "one_token",
    b" ": "bad_value",
    b" 42 1000": "bad_value",
    b"\n42 1000": "bad_value",
    b"42\n 1000": "bad_value",
    b"4.2 1000": "bad_value",
    b"1e2 1000": "bad_value",
    b"- 1000": "bad_value",
    b"2147483648 1000": "bad_value",
    "٤٢ 1000".encode(): "bad_value",
    b"\xf0 1000": "bad_value",
    b"x y": "bad_value",
    b"42 ": "bad_time",
    b"42  1000": "bad_time",
    b"42 1000\n": "bad_time",
    b"42 1000\x00": "bad_time",
    b"42 1000\xe2 x": "bad_time",
    b"42 253402300800000": "bad_time",
    b"42 -62135596800001": "bad_time",
    b"1 9223372036854775808": "bad_time",
}


def queue(spark, payloads):
    rows = [(seq, 1, payload, None) for seq, payload in enumerate(payloads)]
    return frame(spark, rows, schemas.MESSAGES_SCHEMA)


@pytest.mark.parametrize("quarantine", [False, True])
def test_decodes_valid_edge_case_payloads(spark, quarantine):
    readings_df = messages.decoded(
        messages.parse_messages(queue(spark, VALID_PAYLOADS), quarantine)
    )
    decoded_rows = to_sorted_rows(readings_df.select("arrival_seq", "ts_ms", "value"))
    assert [row[1:] for row in decoded_rows] == list(VALID_PAYLOADS.values())


def test_malformed_payloads_are_quarantined_with_reason(spark):
    parsed_df = messages.parse_messages(
        queue(spark, MALFORMED_PAYLOADS), quarantine=True
    )
    assert (
        dict(
            to_sorted_rows(
                messages.select_rejected(parsed_df).select("payload", "reason")
            )
        )
        == MALFORMED_PAYLOADS
    )
    assert messages.decoded(parsed_df).count() == 0


def reference_decode(payload):
    def is_int_in_range(token, low, high):
        return re.fullmatch(rb"[+-]?[0-9]+", token) and low <= int(token) <= high

    tokens = payload.split(b" ")
    if len(tokens) < 2:
        return None, None, "one_token" if payload else "empty"
    if not is_int_in_range(tokens[0], -(2**31), 2**31 - 1):
        return None, None, "bad_value"
    if not is_int_in_range(tokens[1], EARLIEST_MS, LATEST_MS):
        return None, None, "bad_time"
    return int(tokens[0]), int(tokens[1]), None


def test_parser_matches_reference_decoder_on_random_payloads(spark):
    rng = random.Random(10)
    common_fragments = [
        b" ",
        b" ",
        b"-",
        b"0",
        b"000000",
        b"7",
        b"2147483647",
        b"922337203685477580",
    ] * 3
    rare_fragments = [
        b"+",
        b".",
        b"\t",
        b"\n",
        b"\r",
        b"\x00",
        b"\x80",
        b"\xc0\xa0",
        b"\xe2",
        b"\xf0\x9f",
    ]
    payloads = [
        b"".join(rng.choices(common_fragments + rare_fragments, k=rng.randrange(8)))
        for _ in range(20_000)
    ]
    parsed_df = messages.parse_messages(queue(spark, payloads), quarantine=True)
    expected = [
        (seq, *reference_decode(payload)) for seq, payload in enumerate(payloads)
    ]
    assert_same_rows(
        parsed_df.select("arrival_seq", "value", "ts_ms", "reason"), expected
    )


def test_malformed_payload_raises_by_default(spark):
    readings_df = messages.decoded(
        messages.parse_messages(queue(spark, [b"1 2", b"1 x"]))
    )
    with pytest.raises(Exception, match="malformed message 1: bad_time"):
        readings_df.count()


def test_encode_decode_round_trip(spark, hostile_dir):
    readings_df = read_table(spark, hostile_dir, "readings")
    decoded_df = messages.decoded(messages.parse_messages(messages.encode(readings_df)))
    assert_same_rows(decoded_df.select(readings_df.columns), readings_df)


def test_new_measurements_are_encoded_with_current_timestamp(spark):
    before_ms = time.time_ns() // 10**6
    ((payload,),) = to_sorted_rows(
        messages.encode(
            messages.add_current_timestamp(frame(spark, [(42,)], "value INT"))
        )
    )
    value, ts_ms = map(int, payload.split(b" "))
    assert value == 42 and before_ms <= ts_ms <= time.time_ns() // 10**6


def test_validation_summary_reports_first_malformed_message(spark):
    summary_df = messages.summarize_validation(
        queue(spark, [b"1 1", b"2 2", None, b"3 3", b"x"])
    )
    assert to_sorted_rows(summary_df) == [(1, 5, 2, 2, 2)]


def test_converts_kafka_records_to_messages(spark):
    rows = [(b"12", b"1 2", 5, at(0)), (None, b"\xff", 6, at(1))]
    records_df = frame(
        spark, rows, "key BINARY, value BINARY, offset BIGINT, timestamp TIMESTAMP"
    )
    assert to_sorted_rows(records_as_messages(records_df)) == [
        (5, 12, b"1 2", at(0)),
        (6, 1, b"\xff", at(1)),
    ]


def test_event_conversion_floors_timestamps_and_rounds_half_away_from_zero(spark):
    events_df = spark.sql(
        """SELECT id AS event_id, timestamp_micros(micros) AS ts, double(value) AS value
        FROM VALUES (1, -1, '0.125'), (2, 1999, '-0.125'), (3, 0, '1.005'), (4, 0, 'NaN'),
            (5, NULL, '1'), (6, 0, '21474836.475'), (7, 0, '0.004999999999999999')
        AS made (id, micros, value)"""
    )
    assert to_sorted_rows(events_as_readings(events_df)) == [
        (1, -1, 13),
        (2, 1, -13),
        (3, 0, 100),
        (7, 0, 0),
    ]


def test_formats_log_lines(spark):
    readings_df = frame(
        spark, make_readings((at(5) + 999, 99), (-1, -7), (EARLIEST_MS, 0))
    )
    assert to_sorted_rows(
        readings_df.select(
            "arrival_seq", lines.format_reading_line(), lines.format_late_line()
        )
    ) == [
        (1, "(1704085200999,99)", "(Mon Jan 01 05:00:00 UTC 2024,99)"),
        (2, "(-1,-7)", "(Wed Dec 31 23:59:59 UTC 1969,-7)"),
        (3, "(-62135596800000,0)", "(Mon Jan 01 00:00:00 UTC 0001,0)"),
    ]


def format_doubles(spark, numbers):
    df = frame(spark, list(enumerate(numbers)), "place INT, number DOUBLE")
    return [
        text
        for _, text in to_sorted_rows(df.select("place", lines.format_double("number")))
    ]


def test_format_double_uses_shortest_representation(spark):
    expected = {
        20.0: "20.0",
        -0.0: "-0.0",
        0.001: "0.001",
        5e-4: "5.0E-4",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
        -1.25e7: "-1.25E7",
        2e23: "2.0E23",
        2.82879384806159e17: "2.82879384806159E17",
        5e-324: "5.0E-324",
        1e100: "1.0E100",
        math.nan: "NaN",
        -math.inf: "-Infinity",
    }
    assert format_doubles(spark, expected) == list(expected.values())


def test_random_doubles_round_trip_with_fewest_digits(spark):
    rng = random.Random(3)
    numbers = [
        rng.randrange(-(2**33), 2**33) / rng.randrange(1, 10**6) for _ in range(3000)
    ]
    numbers += filter(math.isfinite, struct.unpack("1000d", rng.randbytes(8000)))

    def count_digits(text):
        return len(Decimal(text).normalize().as_tuple().digits)

    for number, text in zip(numbers, format_doubles(spark, numbers), strict=True):
        assert float(text) == number and count_digits(text) == count_digits(
            repr(number)
        ), text
