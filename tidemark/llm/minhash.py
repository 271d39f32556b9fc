"""Word shingling, MinHash signatures and match thresholds for pruning candidate pairs."""

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import split_ranges_by_size, sizes_to_offsets, expand_ranges
from tidemark.llm.words import HASH_BASE, rolling_hashes, hash_words

# MinHash values are reduced to one byte, so unrelated sets collide with this probability.
_COLLISION_PROBABILITY = 1 / 256

_SHINGLES_PER_PASS = 2**15
_GRID_SIZE = 2000


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``shingle_size`` words, and per-text offsets.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    n_shingles = np.maximum(n_words + padding - shingle_size + 1, 0)
    starts = expand_ranges(sizes_to_offsets(n_words + padding)[:-1], n_shingles)
    return rolling_hashes(padded, shingle_size)[starts], sizes_to_offsets(n_shingles)


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sorted_hashes = map(np.sort, np.split(hashes, offsets[1:-1]))
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_hashes
    ]


def signatures(hashes: np.ndarray, offsets: np.ndarray, num_perm: int) -> np.ndarray:
    """Return one row of ``num_perm`` one-byte MinHash values per text.

    Every text must have at least one shingle.
    """
    keys = ((hashes * HASH_BASE) >> 32).astype(np.uint32)
    multipliers, increments = (
        np.random.RandomState(0).randint(2**32, size=(2, num_perm), dtype=np.uint32) | 1
    )
    min_hashes = np.empty((num_perm, len(offsets) - 1), np.uint32)
    for rows in split_ranges_by_size(np.diff(offsets), _SHINGLES_PER_PASS):
        chunk = keys[offsets[rows.start] : offsets[rows.stop]]
        starts = offsets[rows] - offsets[rows.start]
        permuted = np.empty_like(chunk)
        for multiplier, increment, values in zip(multipliers, increments, min_hashes):
            np.add(
                np.multiply(chunk, multiplier, out=permuted), increment, out=permuted
            )
            np.minimum.reduceat(permuted, starts, out=values[rows])
    return np.ascontiguousarray((min_hashes.T * HASH_BASE) >> 56, np.uint8)


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return how many of ``n_compared`` values must match for a pair to remain a candidate.

    With fewer matches, the posterior probability that the similarity is at least ``threshold``
    is below ``tolerance``, assuming a uniform prior. See Satuluri and Parthasarathy, "Bayesian
    Locality Sensitive Hashing for Fast Similarity Search" (2012).
    """
    similarity = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
    match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    n_matches = np.arange(n_compared + 1)[:, None]
    log_likelihood = n_matches * np.log(match_prob) + (
        n_compared - n_matches
    ) * np.log1p(-match_prob)
    weights = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    meets_threshold = similarity >= min(threshold, similarity[-1])
    posterior = weights[:, meets_threshold].sum(axis=1) / weights.sum(axis=1)
    return int(np.count_nonzero(posterior < tolerance))
