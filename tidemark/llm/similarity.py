"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. Two sets are a candidate pair if their MinHash signatures match in at least one LSH band.
3. Candidate signatures are compared incrementally. A pair is pruned as soon as the posterior
   probability that it meets the threshold falls below the tolerance.
4. The remaining pairs are verified by exact Jaccard similarity. Matching pairs are linked, and
   the connected components of those links are the clusters.

Pairs are never materialized as rows. Each set that has a candidate is assigned, along with its
neighbours, to one block of bounded size. A task compares two blocks that share a band (a tile)
and returns only a link count and one edge per set. This avoids counting any pair twice and
spreads a very large group of near-duplicates across many tasks.

Such groups also avoid a full pairwise comparison. Members that provably form a clique (see
:mod:`~tidemark.llm.cliques`) are counted like exact duplicates and compared only with candidates
outside the clique. Clustering without link counts is cheaper still:
:func:`find_connected_components` links neighbours first, then compares only what is still
disconnected.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import cliques, minhash
from tidemark.llm.batches import (
    binary_array,
    byte_lengths,
    get_bytes_and_offsets,
    cast_id_to_long,
    sizes_to_offsets,
    text_or_empty,
    split_text_batches,
)
from tidemark.llm.groups import deduplicate_by_id, unique_column_name, with_group_totals
from tidemark.llm.words import rolling_hashes
from tidemark.operators.components import connected_components
from tidemark.scratch import materialize_as_table

_SKETCHES = "doc_id long, version long, size long, fingerprint binary, signature binary"
_SET_COLUMNS = "doc_id", "size", "copies", "signature"
_TILE_COLUMNS = "doc_id", "copies", "signature", "block"

# Approximate maximum number of documents per block, no matter how short they are.
_BLOCK_DOCUMENTS = 512

_ANCHOR_SALTS = 64

# The "crowd" column identifies a large group whose members need not be compared with each other.
# Sets outside any such group get this sentinel value.
_NO_CROWD = ""


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity threshold, candidate generation and pruning.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-6 and is
    even less likely to be pruned; at a similarity of 0.85 both probabilities are below 1e-8. Pairs
    below the threshold are never linked. ``block_bytes`` only affects task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 6
    values_per_step: int = 40
    tolerance: float = 1e-6
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_values, self.values_per_step
        if min(*sizes, self.block_bytes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def signature_length(self) -> int:
        """The number of MinHash values per document."""
        return self.bands * self.band_values

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return each step's signature slice and the cumulative match count needed to pass it."""
        steps = []
        for start in range(0, self.signature_length, self.values_per_step):
            stop = min(start + self.values_per_step, self.signature_length)
            min_matches = minhash.min_required_matches(
                stop, self.threshold, self.tolerance
            )
            steps.append((slice(start, stop), min_matches))
        return steps


def cluster_by_similarity(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``class_id`` (the smallest id in its cluster) and ``n_links``.

    Text is split into case-insensitive words on whitespace, and shingles are compared as 64-bit
    hashes. A text shorter than a shingle counts as one shingle. Null, empty and blank texts have
    no links. Rows with a null id are dropped, and duplicate ids are resolved by keeping the text
    with the smallest ``xxhash64``. Other columns are ignored.

    Runtime is linear in the number of lightly edited copies of a text. Copies edited so heavily
    that some of their pairs may fall below the threshold are compared with every candidate.
    """
    return _cluster_documents(documents, similarity, _find_all_links)


def find_connected_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` as in :func:`cluster_by_similarity`, edge cases included.

    Links are not counted, so runtime is linear in the size of a near-duplicate group. Only
    candidates that remain outside the group are compared with all of its members.
    """
    return _cluster_documents(documents, similarity, _find_spanning_links).drop(
        "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each :func:`find_connected_components` cluster."""
    join_key = unique_column_name(documents, "first")
    clusters = find_connected_components(documents, similarity)
    canonical_ids = clusters.filter("doc_id = class_id").select(
        F.col("doc_id").alias(join_key)
    )
    canonical_docs = documents.join(
        canonical_ids, F.col("doc_id") == F.col(join_key), "left_semi"
    )
    return deduplicate_by_id(canonical_docs, "doc_id", F.xxhash64(text_or_empty()))


def prune_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    candidates: np.ndarray,
    steps: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right signature row indices of pairs that pass every pruning step."""
    left_idx, right_idx = np.nonzero(candidates)
    matches = np.zeros(len(left_idx), np.int64)
    for step_slice, min_matches in steps:
        matches += (left[left_idx, step_slice] == right[right_idx, step_slice]).sum(
            axis=1
        )
        left_idx, right_idx, matches = (
            column[matches >= min_matches] for column in (left_idx, right_idx, matches)
        )
    return left_idx, right_idx


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle-set digest and signature; both are null if it has no words."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = similarity.signature_length
        for batch in split_text_batches(batches):
            hashes, offsets = minhash.hash_shingles(
                batch["text"], similarity.shingle_words
            )
            digests = [
                (
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    if len(shingles)
                    else None
                )
                for shingles in minhash.shingle_sets(hashes, offsets)
            ]
            has_words = np.diff(offsets) > 0
            signatures = minhash.signatures(hashes, np.unique(offsets), length)
            rows = binary_array(
                signatures.ravel(), length * np.arange(len(signatures) + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "size": byte_lengths(batch["text"]),
                    "fingerprint": pa.array(digests, pa.binary()),
                    "signature": rows.take(
                        pa.array(np.cumsum(has_words) - 1, mask=~has_words)
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCHES)


def _cluster_documents(
    documents: DataFrame,
    similarity: SimilarityConfig,
    find_links: Callable[[DataFrame, DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    """Deduplicate shingle sets, link them, and propagate each set's result to its duplicates."""
    texts = documents.select(cast_id_to_long(), text_or_empty()).withColumn(
        "version", F.xxhash64("text")
    )
    sketches = materialize_as_table(
        deduplicate_by_id(_compute_sketches(texts, similarity), "doc_id", "version")
    )
    duplicate_aggs = ["min(doc_id) AS first", "count(*) AS copies"]
    non_blank = sketches.filter("fingerprint IS NOT NULL")
    members = materialize_as_table(
        with_group_totals(non_blank, "fingerprint", "doc_id", duplicate_aggs)
    )
    sets = materialize_as_table(
        _with_candidates(members.filter("doc_id = first"), similarity)
    )
    blocked_sets = materialize_as_table(_with_blocks(sets, similarity.block_bytes))
    deduplicated_texts = deduplicate_by_id(texts, "doc_id", "version").drop("version")
    links = materialize_as_table(
        find_links(blocked_sets, deduplicated_texts, similarity)
    )
    link_stats = (
        links.groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(_find_component_roots(links), "doc_id", "full")
    )
    member_stats = members.select("doc_id", "first", "copies").join(
        link_stats, "doc_id", "left"
    )
    result_aggs = ["max(root) AS class_id", "max(n_links) AS other_links"]
    clustered = with_group_totals(
        member_stats, "first", "doc_id", result_aggs
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, first) AS class_id",
        "copies - 1 + coalesce(other_links, 0) AS n_links",
    )
    blank = sketches.filter("fingerprint IS NULL")
    return clustered.unionByName(
        blank.selectExpr("doc_id", "doc_id AS class_id", "0L AS n_links")
    )


def _find_all_links(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count links within each clique from its size, and compare all other candidate pairs."""
    texts = materialize_as_table(texts.join(sets, "doc_id", "left_semi"))
    large_region_sets = sets.select("doc_id", "block").join(
        cliques.find_large_region_blocks(sets), "block"
    )
    clique_members = cliques.find_clique_members(
        materialize_as_table(large_region_sets),
        texts,
        similarity.threshold,
        similarity.shingle_words,
    )
    labeled_sets = materialize_as_table(sets.join(clique_members, "doc_id", "left"))
    aggs = ["min(doc_id) AS root", "sum(copies) AS members"]
    clique_stats = with_group_totals(
        labeled_sets.filter("clique IS NOT NULL"), "clique", "doc_id", aggs
    )
    group_expr = f"coalesce(string(clique), '{_NO_CROWD}') AS crowd"
    grouped_sets = labeled_sets.selectExpr(
        *_SET_COLUMNS, "anchor", "buckets", group_expr
    )
    return _find_cross_group_links(grouped_sets, texts, similarity).unionByName(
        clique_stats.selectExpr("doc_id", "root", "members - copies AS n_links")
    )


def _find_spanning_links(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough links to connect each cluster. The returned ``n_links`` is not meaningful.

    The first pass compares within blocks, which overlap by half so that large groups connect
    transitively. The second compares all other candidate pairs, except those in the same ``crowd``.
    """
    texts = materialize_as_table(texts.join(sets, "doc_id", "left_semi"))
    overlapping = sets.withColumn(
        "block", F.explode(F.array_distinct(F.array("block", "behind")))
    )
    tiles = overlapping.selectExpr(*_TILE_COLUMNS, "block AS low", "block AS high")
    roots = _find_component_roots(
        materialize_as_table(_compare_tiles(tiles, texts, similarity))
    )
    unresolved_sets = materialize_as_table(
        _find_unresolved_sets(sets, roots, similarity.block_bytes)
    )
    cross_group_links = _find_cross_group_links(unresolved_sets, texts, similarity)
    return cross_group_links.unionByName(roots, allowMissingColumns=True)


def _find_cross_group_links(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each candidate pair exactly once, skipping pairs within the same ``crowd``."""
    blocked_sets = materialize_as_table(_with_blocks(sets, similarity.block_bytes))
    bucket_blocks = blocked_sets.selectExpr(
        "explode(buckets) AS bucket", "block", "crowd"
    ).distinct()
    partner_blocks = bucket_blocks.toDF("bucket", "partner", "other_crowd")
    block_pairs = (
        bucket_blocks.join(partner_blocks.drop("partner").distinct(), "bucket")
        .filter(
            (F.col("crowd") == _NO_CROWD) | (F.col("crowd") != F.col("other_crowd"))
        )
        .join(partner_blocks, ["bucket", "other_crowd"])
    )
    return _compare_tiles(
        _replicate_to_block_pairs(blocked_sets, block_pairs), texts, similarity
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root set to its ``root``, the smallest id in its connected component."""
    edges = links.filter("doc_id > root").selectExpr("doc_id AS high", "root AS low")
    return connected_components(edges).selectExpr("high AS doc_id", "low AS root")


def _with_candidates(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that share an LSH band, with their shared ``buckets`` and ``anchor``."""
    width = similarity.band_values
    band_starts = range(1, similarity.signature_length + 1, width)
    band_exprs = [
        f"xxhash64({start}, substr(signature, {start}, {width}))"
        for start in band_starts
    ]
    bucket_members = sets.selectExpr(
        "doc_id", f"explode(array({', '.join(band_exprs)})) AS bucket"
    )
    ungrouped_sets = sets.select(*_SET_COLUMNS, F.lit(_NO_CROWD).alias("crowd"))
    return _filter_buckets(bucket_members, "count(*) > 1").join(
        ungrouped_sets, "doc_id"
    )


def _find_unresolved_sets(
    sets: DataFrame, roots: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the sets in buckets that span multiple blocks and clusters, with their ``crowd``."""
    labeled_sets = sets.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    is_large = f"sum({_block_weight_expr(block_bytes)}) > {block_bytes}"
    group_expr = f"IF({is_large}, string(root), '{_NO_CROWD}') AS crowd"
    labeled_sets = materialize_as_table(
        with_group_totals(labeled_sets.drop("crowd"), "root", "doc_id", [group_expr])
    )
    bucket_members = labeled_sets.selectExpr(
        "doc_id", "root", "block", "explode(buckets) AS bucket"
    )
    unresolved_sets = _filter_buckets(
        bucket_members, "min(root) < max(root) AND min(block) < max(block)"
    )
    return unresolved_sets.join(labeled_sets.select(*_SET_COLUMNS, "crowd"), "doc_id")


def _filter_buckets(bucket_members: DataFrame, condition: str) -> DataFrame:
    """Collect each set's ``buckets`` that satisfy ``condition``.

    The set's ``anchor`` is the smallest ``doc_id`` in any of those buckets.
    """
    aggs = ["min(doc_id) AS earliest", f"{condition} AS wanted"]
    return (
        with_group_totals(bucket_members, "bucket", "doc_id", aggs, having="wanted")
        .groupBy("doc_id")
        .agg(
            F.min("earliest").alias("anchor"), F.collect_list("bucket").alias("buckets")
        )
    )


def _block_weight_expr(block_bytes: int) -> str:
    """Return a SQL expression for the bytes that a set counts towards its block's size."""
    return f"greatest(size, {block_bytes // _BLOCK_DOCUMENTS})"


def _with_blocks(sets: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each set a ``block``, packing each bucket's sets into a few full blocks.

    An anchor's ``region`` is the smallest anchor it shares a bucket with. Within each region and
    ``crowd``, sets are ordered by anchor and split into blocks by cumulative size. ``behind`` is
    the block at an offset half a block earlier, clamped to the region's first block.
    """
    regions = (
        sets.selectExpr("explode(buckets) AS bucket", "anchor")
        .distinct()
        .selectExpr("anchor", "min(anchor) OVER (PARTITION BY bucket) AS region")
        .groupBy("anchor")
        .agg(F.min("region").alias("region"))
    )
    salted = sets.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_ANCHOR_SALTS)))
    running_total_expr = (
        "sum(bytes) OVER (PARTITION BY region, crowd ORDER BY anchor, salt) AS reach"
    )
    byte_ranges = (
        salted.groupBy("anchor", "salt", "crowd")
        .agg(F.expr(f"sum({_block_weight_expr(block_bytes)}) AS bytes"))
        .join(regions, "anchor")
        .selectExpr("*", running_total_expr)
    )

    def block_expr(lookback_bytes: int) -> str:
        offset_expr = (
            f"reach - bytes + pmod(xxhash64(doc_id, anchor), bytes) - {lookback_bytes}"
        )
        return f"xxhash64(region, crowd, greatest({offset_expr}, 0) DIV {block_bytes})"

    return salted.join(byte_ranges, ["anchor", "salt", "crowd"]).selectExpr(
        *sets.columns,
        "region",
        f"{block_expr(0)} AS block",
        f"{block_expr(block_bytes // 2)} AS behind",
    )


def _replicate_to_block_pairs(sets: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Replicate each set once per ``partner`` of its block, keyed by the pair ``(low, high)``."""
    pair_exprs = "least(block, partner) AS low", "greatest(block, partner) AS high"
    replicated = sets.join(block_pairs.select("block", "partner").distinct(), "block")
    return replicated.selectExpr(*_TILE_COLUMNS, *pair_exprs)


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked set's count of linked documents and its component root, per tile."""
    steps = similarity.pruning_steps()

    def compare_tile(tile: pa.Table) -> pa.Table:
        left_idx, right_idx = _find_block_pair_links(tile, similarity, steps)
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        src = np.concatenate([left_idx, right_idx])
        dst = np.concatenate([right_idx, left_idx])
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, src, copies[dst])
        roots = ids.copy()
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
        linked = n_links > 0
        return pa.table(
            {"doc_id": ids[linked], "root": roots[linked], "n_links": n_links[linked]}
        )

    return (
        tiles.join(texts, "doc_id")
        .groupBy("low", "high")
        .applyInArrow(compare_tile, "doc_id long, root long, n_links long")
    )


def _find_block_pair_links(
    tile: pa.Table, similarity: SimilarityConfig, steps: list[tuple[slice, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of linked pairs across a tile's two blocks, or within its single block."""
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    signatures = get_bytes_and_offsets(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    bands = rolling_hashes(signatures.ravel().astype(np.uint64), similarity.band_values)
    bands = bands[:: similarity.band_values].reshape(len(tile), -1)
    candidates = (bands[left, None] == bands[None, right]).any(axis=2)
    if len(left) == len(tile):
        candidates = np.triu(candidates, 1)
    left_idx, right_idx = prune_candidate_pairs(
        signatures[left], signatures[right], candidates, steps
    )
    left_idx = left[left_idx]
    right_idx = right[right_idx]
    is_similar = (
        _jaccard(tile["text"], left_idx, right_idx, similarity.shingle_words)
        >= similarity.threshold
    )
    return left_idx[is_similar], right_idx[is_similar]


def _jaccard(
    texts: pa.ChunkedArray, left_idx: np.ndarray, right_idx: np.ndarray, size: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs, which must be sorted by ``left_idx``."""
    if not len(left_idx):
        return np.zeros(0)
    rows, (left_idx, right_idx) = np.unique([left_idx, right_idx], return_inverse=True)
    hashes, offsets = minhash.hash_shingles(texts.take(rows).combine_chunks(), size)
    sets = minhash.shingle_sets(
        pa.array(hashes).dictionary_encode().indices.to_numpy(), offsets
    )
    sizes = np.array([len(shingles) for shingles in sets])
    in_left_set = np.zeros(len(hashes), bool)
    intersection_sizes = []
    left_rows, group_starts = np.unique(left_idx, return_index=True)
    for left_row, right_rows in zip(left_rows, np.split(right_idx, group_starts[1:])):
        in_left_set[sets[left_row]] = True
        hits = in_left_set[
            np.concatenate([sets[right_row] for right_row in right_rows.tolist()])
        ]
        intersection_sizes.append(
            np.add.reduceat(
                hits, sizes_to_offsets(sizes[right_rows])[:-1], dtype=np.int64
            )
        )
        in_left_set[sets[left_row]] = False
    intersection_sizes = np.concatenate(intersection_sizes)
    return intersection_sizes / (
        sizes[left_idx] + sizes[right_idx] - intersection_sizes
    )
