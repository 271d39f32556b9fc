"""Exact substring deduplication that keeps the first occurrence of each long byte string.

A byte is removed if it lies in a substring of ``length`` bytes that also occurs earlier: in a
document with a smaller id, or at a lower offset in the same document. These are the suffixes whose
longest previous factor reaches ``length``. No global suffix array is built. Equal substrings have
the same *anchor* (minimizer), the smallest hash among their k-grams, so the suffixes of each
anchor can be sorted independently.

1. Exact duplicate documents are removed first. The rest are reduced to runs of consecutive start
   offsets that share an anchor. Only this compact metadata is shuffled, and a run whose anchor
   occurs nowhere else cannot contain a duplicate.
2. The bytes of the remaining runs are bucketed by anchor. To limit skew, the suffixes of a frequent
   anchor are bucketed by a hash of the full substring, and each task emits equal bytes only once.
3. Each bucket's suffix array gives the longest previous factors, and hence the spans to remove.

Anchors are only used for partitioning. Equality is always checked on the bytes themselves.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.batches import (
    split_ranges_by_size,
    get_bytes_and_offsets,
    cast_id_to_long,
    sizes_to_offsets,
    expand_ranges,
    split_text_batches,
)
from tidemark.llm.groups import deduplicate_by_id, with_group_totals
from tidemark.llm.suffixes import longest_previous_factors, suffix_array
from tidemark.llm.words import HASH_BASE
from tidemark.scratch import materialize_as_table

_ANCHOR_BITS = 48

# Limits on how much data a task holds in memory at once.
_STARTS_PER_PASS = 2**15
_RUNS_PER_CHUNK = 2**18
_MAX_CACHED_SNIPPETS = 2**17
_SNIPPETS_PER_BATCH = 2**14
_SUFFIXES_PER_SORT = 2**13


class _Snippet(NamedTuple):
    """The bytes spanning ``count`` consecutive substrings, or None if all are known duplicates."""

    bucket: int
    doc_id: int
    start: int
    count: int
    bytes: bytes | None

    def repeats_up_to(self, doc_id: int, start: int) -> bool:
        return (
            self.bytes is None
            and self.doc_id == doc_id
            and self.start + self.count == start
        )


def _long_fields(*names: str) -> list[pa.Field]:
    return [pa.field(name, pa.int64()) for name in names]


_RUNS_SCHEMA = "anchor long, lot long, doc_id long, start long, count long"
_SNIPPETS_SCHEMA = pa.schema(
    [*_long_fields(*_Snippet._fields[:-1]), ("bytes", pa.binary())]
)
_SPANS_SCHEMA = pa.schema(_long_fields("doc_id", "start", "end"))
_SPAN_LIST_TYPE = pa.list_(pa.struct(_long_fields("start", "end")))
_RESULT_SCHEMA = pa.schema(
    [
        *_long_fields("doc_id", "n_bytes"),
        ("spans", _SPAN_LIST_TYPE),
        ("kept", pa.binary()),
    ]
)


def remove_repeats(
    documents: DataFrame, length: int = 100, bucket_suffixes: int = 200_000
) -> DataFrame:
    """Return each document's ``n_bytes``, maximal removed ``spans``, and remaining ``kept`` bytes.

    Texts are treated as UTF-8. Substrings never cross documents, and duplicates are detected on
    the original input. Null and empty texts have no bytes. Rows with a null id are dropped, and
    duplicate ids resolve to the text with the smallest ``xxhash64``. Other columns are ignored.
    ``bucket_suffixes`` is the size above which an anchor's bucket is split; it does not affect
    the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    binary_texts = documents.select(
        cast_id_to_long(), F.expr("binary(coalesce(text, '')) AS text")
    )
    texts = deduplicate_by_id(binary_texts, "doc_id", F.xxhash64("text"))
    exact_duplicate_spans = _find_exact_duplicate_spans(binary_texts, length)

    originals = (
        texts.join(exact_duplicate_spans, "doc_id", "left")
        .where("end IS NULL")
        .select(texts.columns)
    )
    runs = originals.mapInArrow(
        lambda batches: _extract_runs_with_counts(batches, length), _RUNS_SCHEMA
    )
    candidate_runs = (
        _with_anchor_sizes(runs)
        .withColumn(
            "bucket", F.when(F.col("suffixes") <= bucket_suffixes, F.col("anchor"))
        )
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(start, count, bucket))) AS runs"))
    )
    repeated_spans = (
        texts.join(candidate_runs, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            lambda batches: _extract_snippets(batches, length),
            from_arrow_schema(_SNIPPETS_SCHEMA),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _find_repeated_spans(batches, length),
            from_arrow_schema(_SPANS_SCHEMA),
        )
        .unionByName(exact_duplicate_spans)
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(start, end)) AS spans"))
    )
    return texts.join(repeated_spans, "doc_id", "left").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_exact_duplicate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return a full span for each document of ``length`` or more bytes equal to an earlier one."""
    digests = texts.selectExpr(
        "doc_id",
        "xxhash64(text) version",
        "unhex(sha2(text, 256)) digest",
        "length(text) size",
    )
    eligible = materialize_as_table(
        deduplicate_by_id(digests, "doc_id", "version").where(f"size >= {length}")
    )
    agg_exprs = ["min(doc_id) AS first", "count(*) AS n"]
    grouped = with_group_totals(eligible, "digest", "doc_id", agg_exprs, having="n > 1")
    duplicates = grouped.where("doc_id > first")
    return materialize_as_table(
        duplicates.selectExpr("doc_id", "0L AS start", "bigint(size) AS end")
    )


def _with_anchor_sizes(runs: DataFrame) -> DataFrame:
    """Return the runs that may repeat, with their anchor's total suffix count in ``suffixes``.

    To limit skew, runs of a recurring anchor are salted with their chunk id (``lot``). Only their
    partial-count row is aggregated with other chunks' rows, and it then carries the total back to
    its chunk. An anchor's global aggregation therefore sees at most one row per chunk.
    """
    anchor_chunk_window = Window.partitionBy("anchor", "lot")
    return (
        runs.withColumn("suffixes", F.sum("count").over(anchor_chunk_window))
        .where("lot IS NOT NULL OR start < 0 OR suffixes > count")
        .withColumn("lot", F.expr("IF(start < 0, doc_id, lot)"))
        .withColumn("suffixes", F.max("suffixes").over(anchor_chunk_window))
        .where("start >= 0")
    )


def _extract_runs_with_counts(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's runs and partial anchor counts in chunks of bounded size."""
    chunk_ids = itertools.count(TaskContext.get().partitionId() << 24)
    chunk = []
    for batch in split_text_batches(batches):
        chunk.append(_extract_runs(batch, length))
        if sum(len(runs[0]) for runs in chunk) >= _RUNS_PER_CHUNK:
            yield _add_anchor_counts(next(chunk_ids), *map(np.concatenate, zip(*chunk)))
            chunk = []
    if chunk:
        yield _add_anchor_counts(next(chunk_ids), *map(np.concatenate, zip(*chunk)))


def _add_anchor_counts(
    chunk_id: int,
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    is_periodic: np.ndarray,
) -> pa.RecordBatch:
    """Salt the runs of anchors that recur in a chunk, and add a partial count per such anchor.

    A partial count is encoded as a run with ``start`` set to -1 and the chunk id in ``doc_id``.
    """
    unique_anchors, anchor_indices = np.unique(anchors, return_inverse=True)
    is_recurring = np.bincount(anchor_indices, 1 + is_periodic) > 1
    partial_counts = np.bincount(anchor_indices, counts)[is_recurring].astype(np.int64)
    is_salted = np.pad(is_recurring[anchor_indices], (0, len(partial_counts)))
    return pa.record_batch(
        {
            "anchor": np.concatenate([anchors, unique_anchors[is_recurring]]),
            "lot": pa.array(np.full(len(is_salted), chunk_id), mask=~is_salted),
            "doc_id": np.concatenate([doc_ids, np.full(len(partial_counts), chunk_id)]),
            "start": np.concatenate([starts, np.full(len(partial_counts), -1)]),
            "count": np.concatenate([counts, partial_counts]),
        }
    )


def _extract_runs(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return each run's anchor, document id, start offset, substring count and periodic flag.

    Two substrings in a run can only be equal if it is periodic, i.e. its anchor recurs within it.
    """
    data, offsets = get_bytes_and_offsets(batch["text"])
    start_limits = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    block_runs = [(np.zeros(0, np.int64),) * 3]
    for block_start in range(0, len(data) - length + 1, _STARTS_PER_PASS):
        anchors, ends_with_anchor = _compute_anchors(
            data[block_start : block_start + _STARTS_PER_PASS + length - 1], length
        )
        is_run_start = is_boundary[
            block_start : block_start + len(anchors)
        ] | np.append(True, np.diff(anchors) != 0)
        positions = np.flatnonzero(is_run_start)
        is_periodic = np.logical_or.reduceat(
            ends_with_anchor & ~is_run_start, positions
        )
        block_runs.append((block_start + positions, anchors[positions], is_periodic))
    positions, anchors, is_periodic = map(np.concatenate, zip(*block_runs))
    counts = np.diff(positions, append=len(data) - length + 1)
    rows = np.searchsorted(offsets, positions, "right") - 1
    runs = (
        anchors,
        batch["doc_id"].to_numpy()[rows],
        positions - offsets[rows],
        counts,
        is_periodic,
    )
    return tuple(column[positions < start_limits[rows]] for column in runs)


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``length``-byte substring's anchor, and whether its last k-gram has that hash.

    ``k`` is the largest power of two that is at most a third of ``length``, and at least 1.
    """
    hashes = data * HASH_BASE
    k = 1
    multiplier = int(HASH_BASE)
    while 6 * k <= length:
        hashes = hashes[:-k] * multiplier + hashes[k:]
        k, multiplier = 2 * k, multiplier**2 % 2**64
    hashes = (hashes >> (64 - _ANCHOR_BITS)).view(np.int64)
    anchors, window_size = hashes, 1
    while step := min(window_size, length - k + 1 - window_size):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        window_size = window_size + step
    return anchors, anchors == hashes[window_size - 1 :]


def _extract_snippets(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run's snippets in order, omitting bytes that this task has already emitted."""
    seen = set()
    for batch in split_text_batches(batches):
        rows = []
        for doc_id, text, runs in zip(*batch.to_pydict().values()):
            for bucket, start, count, snippet in _route_runs_to_buckets(
                text, runs, length
            ):
                if snippet not in seen:
                    seen.add(snippet)
                    rows.append(_Snippet(bucket, doc_id, start, count, snippet))
                elif rows and rows[-1].repeats_up_to(doc_id, start):
                    rows[-1] = rows[-1]._replace(count=rows[-1].count + count)
                else:
                    rows.append(_Snippet(doc_id, doc_id, start, count, None))
                if len(seen) > _MAX_CACHED_SNIPPETS:
                    seen.clear()
                if len(rows) == _SNIPPETS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), _SNIPPETS_SCHEMA)
                    rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), _SNIPPETS_SCHEMA)


def _route_runs_to_buckets(
    text: bytes, runs: list[dict], length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    for run in runs:
        start, count = run["start"], run["count"]
        if run["bucket"] is not None:
            yield run["bucket"], start, count, text[start : start + count + length - 1]
        else:
            for position in range(start, start + count):
                substring = text[position : position + length]
                yield xxhash.xxh3_64_intdigest(substring) >> 1, position, 1, substring


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in batches of snippets, which must be sorted by bucket."""
    pending = pa.RecordBatch.from_pylist([], _SNIPPETS_SCHEMA)
    for batch in batches:
        known_duplicates = batch.filter(batch["bytes"].is_null())
        ends = (
            known_duplicates["start"].to_numpy()
            + known_duplicates["count"].to_numpy()
            + length
            - 1
        )
        yield pa.record_batch(
            [known_duplicates["doc_id"], known_duplicates["start"], ends], _SPANS_SCHEMA
        )
        pending = pa.concat_batches([pending, batch.drop_null().cast(_SNIPPETS_SCHEMA)])
        if len(buckets := pending["bucket"].to_numpy()):
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            yield _find_bucket_repeats(pending[:last_bucket_start], length)
            pending = pending[last_bucket_start:]
    yield _find_bucket_repeats(pending, length)


def _find_bucket_repeats(snippets: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the repeated spans in complete buckets, building one suffix array per group of them."""
    data, offsets = get_bytes_and_offsets(snippets["bytes"])
    buckets, doc_ids, starts, counts = (
        column.to_numpy() for column in snippets.columns[:4]
    )
    boundaries = np.append(np.unique(buckets, return_index=True)[1], len(buckets))
    spans = [np.zeros((3, 0), np.int64)]
    for group in split_ranges_by_size(
        np.diff(sizes_to_offsets(counts)[boundaries]), _SUFFIXES_PER_SORT
    ):
        rows = np.arange(boundaries[group.start], boundaries[group.stop])
        rows = rows[np.lexsort((starts[rows], doc_ids[rows]))]
        order, lcp = suffix_array(
            data, expand_ranges(offsets[rows], counts[rows]), length
        )
        is_duplicate = longest_previous_factors(order, lcp, floor=length) > 0
        duplicate_doc_ids = np.repeat(doc_ids[rows], counts[rows])[is_duplicate]
        positions = expand_ranges(starts[rows], counts[rows])[is_duplicate]
        is_span_start = np.ones(len(positions), bool)
        is_span_start[1:] = (duplicate_doc_ids[1:] != duplicate_doc_ids[:-1]) | (
            np.diff(positions) > length
        )
        spans.append(
            [
                duplicate_doc_ids[is_span_start],
                positions[is_span_start],
                positions[np.roll(is_span_start, -1)] + length,
            ]
        )
    return pa.record_batch(list(np.concatenate(spans, axis=1)), _SPANS_SCHEMA)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        rows = batch.to_pylist()
        for row in rows:
            boundaries = []
            for start, end in sorted(
                (span["start"], span["end"]) for span in row["spans"] or []
            ):
                if boundaries and start <= boundaries[-1]:
                    boundaries[-1] = max(boundaries[-1], end)
                else:
                    boundaries += start, end
            text, starts, ends = row["text"], boundaries[::2], boundaries[1::2]
            retained_segments = (
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
            row.update(
                n_bytes=len(text),
                spans=list(zip(starts, ends)),
                kept=b"".join(retained_segments),
            )
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
