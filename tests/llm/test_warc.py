"""Tests for WARC round trips and segment reassembly. All corrupt records are synthetic."""

import gzip
import hashlib
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_text
from tidemark.llm.queries import warc_round_trip
from tidemark.llm.warc import (
    RecordLayout,
    read_captures,
    resolve_revisits,
    write_archives,
)
from tidemark.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    FramingError,
    encode_chunked,
    format_record,
    extract_http_payload,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE = (
    HTTP_RESPONSE_HEADER
    + b"5;note=1\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"
)


def segments(record_id, message=CHUNKED_RESPONSE, total=None, **extra_headers):
    """Build a three-segment WARC record, split inside the HTTP header and inside a chunk."""
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    last_headers = continuation_headers | {
        "WARC-Segment-Total-Length": total or len(message)
    }
    parts = zip(
        [first_headers | extra_headers, continuation_headers, last_headers],
        [message[:30], message[30:-25], message[-25:]],
    )
    return [
        format_record(headers | {"WARC-Segment-Number": segment_number}, block)
        for segment_number, (headers, block) in enumerate(parts, 1)
    ]


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert (
        extract_http_payload(
            HTTP_RESPONSE_HEADER + encode_chunked(payload, chunk_bytes)
        )
        == payload
    )
    assert extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + payload) == payload


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhello\r\n", b"9\r\nhello\r\n0\r\n\r\n", b"-1\r\n"]
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(FramingError):
        extract_http_payload(HTTP_RESPONSE_HEADER + body)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    records = [
        *segments("whole"),
        segments("whole")[1],
        *segments("gap")[::2],
        *segments("headless")[1:],
        *segments("endless")[:2],
        *segments("length", total=999),
        *segments("conflict"),
        segments("conflict", CHUNKED_RESPONSE.upper())[1],
        *segments("framing", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
        *segments("digest", **{"WARC-Payload-Digest": f"sha256:{'0' * 64}"}),
    ][::-1]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]) + records[0][:-20])
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    captures = read_captures(spark, str(tmp_path)).collect()
    assert {
        row.record_id: row.payload or row.problem.split(": ")[-1] for row in captures
    } == {
        "whole": b"hello, archive!",
        "gap": "missing segment",
        "headless": "missing segment",
        "endless": "missing segment",
        "length": "wrong total length",
        "conflict": "conflicting segments",
        "framing": "broken chunk framing",
        "digest": "wrong payload digest",
        None: "the file ends inside a record",
    }


def test_edge_case_pages_round_trip_with_small_segments(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        generate_text(1, 20_000),
        *[generate_text(2, 99)] * 3,
    ]
    urls = [None, "https://example.org/a b\r\nWARC-Type: x"]
    rows = [(page_id, urls[page_id % 2], text) for page_id, text in enumerate(texts)]
    pages_df = spark.createDataFrame(
        [*rows, rows[-1], (None, None, "no id")], PAGES_SCHEMA
    )
    archive_dir = tmp_path / "web [archive]"
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    write_archives(
        pages_df.withColumns(extra_columns),
        str(archive_dir),
        RecordLayout(segment_bytes=97, chunk_bytes=13),
    )
    captures_df = resolve_revisits(
        read_captures(spark, str(archive_dir)), ["payload"]
    ).orderBy("page_id")
    captures = captures_df.collect()
    assert [row.payload for row in captures] == [
        (text or "").encode() for text in texts
    ]
    assert captures[0].url == "urn:page:0"
    assert captures[1].url == "https://example.org/a%20b%0D%0AWARC-Type:%20x"
    for archive_path in archive_dir.glob("*.warc.gz"):
        gzip_member = zlib.decompressobj(wbits=31).decompress(archive_path.read_bytes())
        assert (
            gzip_member.startswith(b"WARC/1.1\r\n")
            and gzip_member.count(b"WARC-Record-ID") == 1
        )


@pytest.mark.parametrize(
    "texts", [[], ["é" * 50, "x" * 99, None, "", generate_text(1, 9000)] * 70]
)
def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path, texts):
    rows = [(index - 3, None, text) for index, text in enumerate(texts)]
    spark.createDataFrame(rows[::-1], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected, first_id_by_payload = [], {}
    for page_id, _, text in rows:
        payload = (text or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("revisit", first_id)
            if first_id < page_id and len(payload) >= 100
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(warc_round_trip(spark, str(tmp_path)).collect()) == expected
