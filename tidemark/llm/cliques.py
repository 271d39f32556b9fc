"""Find large cliques of mutually similar shingle sets without pairwise comparisons.

Take any set ``C`` as a centre, and let a set have ``m`` missing and ``e`` extra shingles relative
to it. Two sets then have an intersection of at least ``|C| - m1 - m2`` shingles and a union of at
most ``|C| + e1 + e2``. Their Jaccard similarity therefore exceeds ``t`` if each satisfies
``m + t e < (1 - t) |C| / 2``, which can be checked per set. The sets that pass form a clique.

The bound holds for any centre. A poor choice only leaves more sets for pairwise comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import minhash
from tidemark.llm.groups import with_group_totals
from tidemark.scratch import materialize_as_table

# Up to this many blocks, pairwise comparison costs no more than clique detection.
_LARGE_REGION_BLOCK_THRESHOLD = 3

# Prevents floating-point error from accepting a set that lies exactly on the bound.
_EPSILON = 1e-9


def find_large_region_blocks(sets_df: DataFrame) -> DataFrame:
    """Return each ``block`` of a large ``region`` with the region's largest block, ``fullest``."""
    block_sizes_df = sets_df.groupBy("region", "block").agg(
        F.count("*").alias("n_sets")
    )
    agg_exprs = ["max(struct(n_sets, block)).block AS fullest", "count(*) AS n_blocks"]
    large_regions_df = with_group_totals(
        block_sizes_df,
        "region",
        "block",
        agg_exprs,
        f"n_blocks > {_LARGE_REGION_BLOCK_THRESHOLD}",
    )
    return large_regions_df.select("block", "fullest")


def find_clique_members(
    doc_blocks_df: DataFrame, texts_df: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the ``doc_id`` and ``clique`` of each document close to its region's centre.

    ``doc_blocks_df`` maps each ``doc_id`` to its row from :func:`find_large_region_blocks`. The
    centre is the set of shingles found in a majority of the ``fullest`` block's documents, and
    is sent once to each block.
    """

    def compute_shingle_sets(block: pa.Table) -> list[np.ndarray]:
        texts = block["text"].combine_chunks()
        return minhash.shingle_sets(*minhash.hash_shingles(texts, shingle_words))

    def find_centre(block: pa.Table) -> pa.Table:
        centre = majority_shingles(compute_shingle_sets(block)).tobytes()
        return pa.table({"fullest": block["fullest"][:1], "centre": [centre]})

    def find_members(block: pa.Table, region: pa.Table) -> pa.Table:
        centre = np.frombuffer(region["centre"][0].as_py(), np.uint64)
        members = block.filter(
            [
                is_close(shingles, centre, threshold)
                for shingles in compute_shingle_sets(block)
            ]
        )
        return pa.table({"doc_id": members["doc_id"], "clique": members["fullest"]})

    centres_df = (
        doc_blocks_df.filter("block = fullest")
        .join(texts_df, "doc_id")
        .groupBy("block")
        .applyInArrow(find_centre, "fullest long, centre binary")
    )
    block_centres_df = materialize_as_table(
        doc_blocks_df.drop("doc_id").distinct().join(centres_df, "fullest")
    )
    return (
        doc_blocks_df.join(texts_df, "doc_id")
        .groupBy("block")
        .cogroup(block_centres_df.groupBy("block"))
        .applyInArrow(find_members, "doc_id long, clique long")
    )


def majority_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def is_close(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Check the clique bound. Any two sets that pass meet the Jaccard similarity ``threshold``."""
    n_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_extra = len(shingles) - n_shared
    return (
        n_missing + threshold * n_extra < (1 - threshold - _EPSILON) * len(centre) / 2
    )
