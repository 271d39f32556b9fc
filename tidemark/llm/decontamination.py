"""Detect benchmark contamination in documents using greedy string tiling.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
A tile is a contiguous word sequence shared by a benchmark item and a document. Tiles never
overlap and may appear in any order, so an item is found even if its sentences were reordered.

1. Hash-join documents with benchmark items on seeds, the n-grams of ``min_match`` words.
2. Prune pairs whose shared seeds cover too little of the item, since no tiling can cover more.
3. Tile the remaining pairs, longest match first, and keep those that meet the coverage threshold.

The benchmark is broadcast in blocks of bounded size, and the corpus is never shuffled. Words are
alphanumeric sequences, compared case-insensitively by their 64-bit hashes.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    ROW_BYTES,
    broadcast_by_value,
    cast_id_to_long,
    expand_ranges,
    text_or_empty,
    split_text_batches,
)
from tidemark.llm.groups import unique_column_name, with_prefix_sums
from tidemark.llm.words import (
    HASH_BASE,
    rolling_hashes,
    replace_punctuation,
    hash_words,
)
from tidemark.scratch import materialize_as_table

_MATCHES_SCHEMA = (
    "array<struct<coverage: double, item_id: long, "
    "tiles: array<struct<item_start: long, doc_start: long, length: long>>>>"
)
_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_start", "doc_start", "length")])
)
_MATCH_TYPE = pa.struct(
    [("coverage", pa.float64()), ("item_id", pa.int64()), ("tiles", _TILES_TYPE)]
)

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))
_FILTER_BITS = 24


@dataclass(frozen=True)
class TilingConfig:
    """Settings for matching documents against benchmark items.

    Tiles have at least ``min_match`` words, and must cover ``min_coverage`` of the item's words.
    ``block_bytes`` is the benchmark size matched per corpus scan and does not affect results.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if self.min_match < 1 or self.block_bytes < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "sizes must be positive, and min_coverage above 0 and at most 1"
            )


class Tile(NamedTuple):
    """A matching word sequence, with its starting word index in the item and in the document."""

    item_start: int
    doc_start: int
    length: int


def with_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    column: str,
    config: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Add ``column`` with the ``coverage``, ``item_id`` and ``tiles`` of each matching item.

    Null and empty texts, and items shorter than ``min_match`` words, never match. Items are
    deduplicated. Each row is evaluated independently, regardless of its ID, and keeps its columns.
    """
    matches_df = documents_df.withColumn(column, F.array().cast(_MATCHES_SCHEMA))
    for block_index, items in enumerate(_blocks(benchmark_df, config.block_bytes)):
        if block_index:
            matches_df = materialize_as_table(matches_df)
        seed_index = broadcast_by_value(
            documents_df.sparkSession, _SeedIndex(items, config)
        )
        matches_df = matches_df.withColumn(
            column, F.concat(column, _find_matches(seed_index, text_or_empty()))
        )
    return matches_df


def detect_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matching item count and highest-coverage item.

    Ties are broken by the smallest item ID. See :func:`with_matches` for edge cases.
    """
    matches_df = with_matches(
        documents_df.select(cast_id_to_long(), "text"), benchmark_df, "matches", config
    )
    best_match_expr = "array_min(filter(matches, found -> found.coverage = array_max(matches.coverage)))"
    return matches_df.withColumn("best", F.expr(best_match_expr)).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "bigint(coalesce(array_size(best.tiles), 0)) AS n_tiles",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns. See :func:`with_matches`."""
    column = unique_column_name(documents_df, "matches")
    matches_df = with_matches(documents_df, benchmark_df, column, config)
    return matches_df.filter(F.size(column) == 0).drop(column)


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest unmarked common n-gram of at least ``min_match`` words.

    Ties are broken by position in the item, then in the document. The longest length is found by
    binary search with one Karp-Rabin scan per step, so repetitive texts cost no more than others.
    """
    item_marks, doc_marks = _Marks(item), _Marks(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while max_length >= min_match and item_marks.shares_run(doc_marks, min_match):
        length = min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if item_marks.shares_run(doc_marks, mid):
                length = mid
            else:
                max_length = mid - 1
        doc_starts_by_hash = defaultdict(list)
        for doc_start, ngram_hash in reversed(list(zip(*doc_marks.free_runs(length)))):
            doc_starts_by_hash[ngram_hash].append(int(doc_start))
        for item_start, ngram_hash in zip(*item_marks.free_runs(length)):
            while doc_starts_by_hash[ngram_hash] and item_marks.is_free(
                item_start, length
            ):
                doc_start = doc_starts_by_hash[ngram_hash].pop()
                item_span, doc_span = (
                    slice(start, start + length) for start in (item_start, doc_start)
                )
                if doc_marks.is_free(doc_start, length) and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_marks.marked[item_span] = doc_marks.marked[doc_span] = True
                    tiles.append(Tile(int(item_start), doc_start, length))
        max_length = length - 1
    return tiles


class _Marks:
    """Tracks the tiled words of an item or document, with prefix hashes for hashing any n-gram."""

    def __init__(self, words: np.ndarray) -> None:
        self.marked = np.zeros(len(words), bool)
        weighted = words * np.cumprod(np.full(len(words), HASH_BASE))
        self._running = np.cumulative_sum(weighted, include_initial=True)
        self._unweight = np.cumprod(np.full(len(words), _INVERSE_BASE))

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = np.cumulative_sum(self.marked, include_initial=True)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        sums = self._running[starts + length] - self._running[starts]
        return starts, sums * self._unweight[starts]

    def shares_run(self, other: "_Marks", length: int) -> bool:
        hashes, other_hashes = (
            marks.free_runs(length)[1].tolist() for marks in (self, other)
        )
        return not set(hashes).isdisjoint(other_hashes)

    def is_free(self, start: int, length: int) -> bool:
        """Check whether a span is unmarked.

        Checking the endpoints is enough: earlier tiles are at least as long as the span, so any
        overlapping tile covers one of its ends.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


class _SeedIndex:
    """The build side of the join: one block of items, with their seeds sorted by hash."""

    def __init__(self, items: pa.Table, config: TilingConfig) -> None:
        self.tiling = config
        self.item_ids = items["item_id"].to_pylist()
        self.words, self.offsets = hash_words(
            replace_punctuation(items["text"].combine_chunks())
        )
        hashes = rolling_hashes(self.words, config.min_match)
        starts = self._inside_texts(np.arange(len(hashes)), self.offsets)
        self.starts = starts[np.argsort(hashes[starts])]
        self.hashes = hashes[self.starts]
        self.might_hold = np.zeros(2**_FILTER_BITS, bool)
        self.might_hold[self.hashes >> (64 - _FILTER_BITS)] = True

    def match(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text."""
        words, offsets = hash_words(replace_punctuation(texts))
        hashes = rolling_hashes(words, self.tiling.min_match)
        starts = np.flatnonzero(self.might_hold[hashes >> (64 - _FILTER_BITS)])
        starts = self._inside_texts(
            starts[self._entries(hashes[starts])[1] > 0], offsets
        )
        seed_offsets = np.searchsorted(starts, offsets)
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(seed_offsets)):
            seed_starts = starts[seed_offsets[row] : seed_offsets[row + 1]]
            doc = words[offsets[row] : offsets[row + 1]]
            matches[row] = list(
                self._tile(doc, seed_starts - offsets[row], hashes[seed_starts])
            )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _tile(
        self, doc: np.ndarray, starts: np.ndarray, hashes: np.ndarray
    ) -> Iterator[dict]:
        min_match = self.tiling.min_match
        min_coverage = self.tiling.min_coverage
        shared_starts = self.starts[expand_ranges(*self._entries(np.unique(hashes)))]
        covered_positions = np.unique(shared_starts[:, None] + np.arange(min_match))
        item_indices = np.searchsorted(self.offsets, covered_positions, "right") - 1
        candidates, covered_counts = np.unique(item_indices, return_counts=True)
        for item_index in candidates[
            covered_counts / (self.offsets[candidates + 1] - self.offsets[candidates])
            >= min_coverage
        ]:
            item = self.words[self.offsets[item_index] : self.offsets[item_index + 1]]
            # Only words covered by this item's seeds can be tiled. A zero separates disjoint spans.
            seed_starts = starts[np.isin(hashes, rolling_hashes(item, min_match))]
            positions = np.unique(seed_starts[:, None] + np.arange(min_match))
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            tiles = greedy_tiles(item, np.insert(doc[positions], gaps, 0), min_match)
            coverage = sum(tile.length for tile in tiles) / len(item)
            if coverage >= min_coverage:
                positions = np.insert(positions, gaps, 0)
                tiles = [
                    tile._replace(doc_start=int(positions[tile.doc_start]))
                    for tile in tiles
                ]
                yield {
                    "coverage": coverage,
                    "item_id": self.item_ids[item_index],
                    "tiles": tiles,
                }

    def _entries(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's start position and seed count in the sorted index."""
        first = np.searchsorted(self.hashes, hashes)
        return first, np.searchsorted(self.hashes, hashes, "right") - first

    def _inside_texts(self, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        ends = offsets[np.searchsorted(offsets, starts, "right")]
        return starts[starts + self.tiling.min_match <= ends]


def _find_matches(seed_index: Broadcast, text: Column) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def match(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_text_batches(
            pa.record_batch({"text": texts}) for texts in arrays
        ):
            yield seed_index.value.match(batch["text"])

    return match(text)


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks that may exceed ``block_bytes`` by less than one item."""
    items_df = (
        benchmark_df.select(cast_id_to_long("item_id"), text_or_empty())
        .distinct()
        .selectExpr(
            "*",
            f"bigint(octet_length(text)) + {ROW_BYTES} AS size",
            "pmod(xxhash64(item_id, text), 1024) AS part",
        )
    )
    item_blocks_df = materialize_as_table(
        with_prefix_sums(
            items_df, "part", F.struct("item_id", "text"), {"before": "size"}
        )
    ).withColumn("block", F.expr(f"before DIV {block_bytes}"))
    for (block,) in item_blocks_df.select("block").distinct().collect():
        yield item_blocks_df.filter(F.col("block") == block).select(
            "item_id", "text"
        ).toArrow()
