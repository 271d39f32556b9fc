"""Write pages as WARC web archives, and read captures back from segmented records.

A long record may be split into a first segment and ``continuation`` records, spread across files
in any order. The reader groups segments by origin record, sorts them by segment number, validates
their total length and decodes the chunked transfer encoding. Only segmented records are shuffled.
"""

import gzip
import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import files
from tidemark.llm.batches import ROW_BYTES, SLICE_BYTES, cast_id_to_long
from tidemark.llm.groups import deduplicate_by_id, with_group_totals
from tidemark.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    FramingError,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from tidemark.scratch import materialize_as_table
from tidemark.sinks.folder import escape_glob

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORDS_SCHEMA = pa.schema(
    [
        ("fields", pa.map_(pa.string(), pa.string())),
        ("block", pa.binary()),
        ("problem", pa.string()),
    ]
)


@dataclass(frozen=True)
class RecordLayout:
    """Size settings for WARC segments, HTTP chunks and revisit deduplication."""

    segment_bytes: int = 16_384
    chunk_bytes: int = 4_096
    min_revisit_bytes: int = 100

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes) < 1:
            raise ValueError("segments and chunks must hold at least one byte")


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: RecordLayout = RecordLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to an empty ``folder``, one WARC file per task.

    Each record is a separate gzip member, and the ``Page-ID`` field identifies its page. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written as the
    response and the rest as revisits. A Parquet ``manifest`` listing the files is written last.

    Null html becomes an empty payload, a missing url becomes ``urn:page:<id>``, and whitespace in
    a url is percent-encoded. Rows with a null id are dropped; for duplicate ids, the first row by
    digest and url is kept. Other columns are ignored, and empty input produces no archive.
    """
    files.require_empty(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    id_namespace = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}#{date}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page.as_py() for batch in batches for page in batch.to_struct_array())
        if (first_page := next(rows, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
        n_records = 0
        with files.atomic_write(folder, filename) as stream:
            for page in itertools.chain([first_page], rows):
                for record in _serialize_page(page, layout, id_namespace, date):
                    stream.write(gzip.compress(record, compresslevel=6, mtime=0))
                    n_records += 1
        yield pa.record_batch({"file": [filename], "n_records": [n_records]})

    marked_pages = _mark_revisits(pages, layout.min_revisit_bytes)
    marked_pages.mapInArrow(
        write_partition, "file string, n_records long"
    ).write.parquet(f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's header ``fields`` and ``block`` from ``.warc`` and ``.warc.gz`` files.

    Files are streamed, so they may be of any size. Parsing of a malformed file stops with a final
    row that reports the error in ``problem``. Storage and decompression errors fail the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for row in itertools.chain.from_iterable(
                map(_read_file_records, batch["path"].to_pylist())
            ):
                rows.append(row)
                buffered_bytes += len(row["block"]) + ROW_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    return (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .load(escape_glob(folder))
        .select("path")
        .mapInArrow(
            read_partition, "fields map<string, string>, block binary, problem string"
        )
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Return one row per logical record: the first segment's ``fields`` and the ordered ``blocks``.

    Identical segments are deduplicated. A record whose segments are missing, conflict or do not
    add up to the declared length is still returned, with the reason in ``problem``.
    """
    is_segment = F.expr("map_contains_key(fields, 'warc-segment-number')")
    unsegmented = records.filter(~is_segment).selectExpr(
        "fields", "array(block) AS blocks", "problem"
    )
    reassembled = (
        records.filter(is_segment)
        .selectExpr(
            "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id']) AS origin",
            "try_cast(fields['warc-segment-number'] AS int) AS number",
            "try_cast(fields['warc-segment-total-length'] AS long) AS declared",
            "fields",
            "block",
        )
        .groupBy("origin")
        .agg(
            F.expr("min_by(fields, coalesce(number, 2147483647)) AS fields"),
            F.expr("sort_array(collect_set(struct(number, block))) AS segments"),
            F.expr("max(declared) AS declared"),
        )
        .selectExpr(
            "fields",
            "segments.block AS blocks",
            """CASE WHEN size(array_distinct(segments.number)) < size(segments)
                    THEN 'conflicting segments'
                    WHEN declared IS NULL OR segments.number != sequence(1, size(segments))
                    THEN 'missing segment'
                    WHEN declared != aggregate(segments, 0L, (n, part) -> n + length(part.block))
                    THEN 'wrong total length'
               END AS problem""",
        )
    )
    return unsegmented.unionByName(reassembled)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read every logical record from the archives in ``folder`` and decode its ``payload``.

    The other columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a
    record id) and ``problem``. SHA-256 payload digests are verified. The payload is null for
    revisits and for records where ``problem`` is set.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 256):
                batch_slice = batch.slice(offset, 256)
                payloads, problems = zip(
                    *(_decode_payload(**record) for record in batch_slice.to_pylist())
                )
                columns = [
                    pa.array(payloads, pa.binary()),
                    pa.array(problems, pa.string()),
                ]
                yield pa.record_batch(
                    [batch_slice["fields"], *columns], ["fields", "payload", "problem"]
                )

    return (
        reassemble_segments(read_records(spark, folder))
        .mapInArrow(
            decode_batches, "fields map<string, string>, payload binary, problem string"
        )
        .selectExpr(
            "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id']) AS record_id",
            "fields['warc-type'] AS record_type",
            "try_cast(fields['page-id'] AS long) AS page_id",
            "fields['warc-target-uri'] AS url",
            "fields['warc-refers-to'] AS refers_to",
            "payload",
            "problem",
        )
    )


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Populate each revisit's ``columns`` and ``original_page_id`` from the record it refers to.

    The values are null if that record is missing. Other records keep their own values.
    """
    is_revisit = "record_type <=> 'revisit'"
    keyed_captures = materialize_as_table(captures).withColumn(
        "_original",
        F.expr(f"coalesce(IF({is_revisit}, refers_to, NULL), record_id, '')"),
    )
    aliases = {name: f"_original_{name}" for name in ["page_id", *columns]}
    aggs = [
        f"min(IF({is_revisit}, NULL, `{name}`)) AS `{alias}`"
        for name, alias in aliases.items()
    ]
    return (
        with_group_totals(keyed_captures, "_original", "record_id", aggs)
        .withColumn(
            "original_page_id", F.expr(f"IF({is_revisit}, _original_page_id, NULL)")
        )
        .withColumns(
            {c: F.expr(f"IF({is_revisit}, `{aliases[c]}`, `{c}`)") for c in columns}
        )
        .drop("_original", *aliases.values())
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page's payload and the id of the ``original`` page it duplicates, if any."""
    payloads = pages.select(
        cast_id_to_long("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.expr("binary(coalesce(html, '')) AS payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests = payloads.selectExpr("page_id", "digest", "length(payload) AS size")
    eligible = materialize_as_table(
        deduplicate_by_id(digests, "page_id", "digest").filter(f"size >= {min_bytes}")
    )
    aggs = ["min(page_id) AS original", "count(*) AS copies"]
    revisits = (
        with_group_totals(eligible, "digest", "page_id", aggs, having="copies > 1")
        .filter("page_id > original")
        .select("page_id", "original")
    )
    return deduplicate_by_id(payloads, "page_id", "digest", "url").join(
        revisits, "page_id", "left"
    )


def _serialize_page(
    page: dict, layout: RecordLayout, id_namespace: uuid.UUID, date: str
) -> Iterator[bytes]:
    def make_record_id(page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(id_namespace, f'{page_id}/{segment_number}').urn}>"

    url = page["url"] or f"urn:page:{page['page_id']}"
    capture_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url
        ),
    }
    first_fields = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        **capture_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is not None:
        revisit_fields = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
        yield format_record(first_fields | revisit_fields, HTTP_RESPONSE_HEADER)
        return
    block = HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    segment_starts = range(0, len(block), layout.segment_bytes)
    for segment_number, start in enumerate(segment_starts, 1):
        fields = first_fields
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id(page["page_id"], segment_number),
                **capture_fields,
                "WARC-Segment-Origin-ID": first_fields["WARC-Record-ID"],
            }
        if len(segment_starts) > 1:
            fields["WARC-Segment-Number"] = segment_number
            if segment_number == len(segment_starts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield format_record(fields, block[start : start + layout.segment_bytes])


def _read_file_records(path: str) -> Iterator[dict]:
    with files.open_stream(path) as stream:
        try:
            for fields, block in parse_records(io.BufferedReader(stream, 2**16)):
                yield {"fields": fields, "block": block}
        except FramingError as error:
            yield {"fields": {}, "block": b"", "problem": f"{path}: {error}"}


def _decode_payload(
    fields: list[tuple[str, str]], blocks: list[bytes], problem: str | None
) -> tuple[bytes | None, str | None]:
    """Decode and verify a logical record's payload, returning ``(payload, problem)``."""
    header = dict(fields)
    if problem or header.get("warc-type") == "revisit":
        return None, problem
    payload = b"".join(blocks)
    if header.get("content-type", "").lower().startswith("application/http"):
        try:
            payload = extract_http_payload(payload)
        except FramingError as error:
            return None, str(error)
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", header.get("warc-payload-digest", "").lower()
    )
    if digest_match and digest_match[1] != hashlib.sha256(payload).hexdigest():
        return None, "wrong payload digest"
    return payload, None
