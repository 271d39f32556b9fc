"""Vectorized 64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.batches import binary_array, get_bytes_and_offsets

# An odd multiplier for polynomial hashes modulo 2**64: the fractional part of the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_ASCII_PUNCTUATION_AS_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)],
    np.uint8,
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive word hashes and each text's offsets into them.

    Words are split on ASCII whitespace. ``texts`` must not contain nulls.
    """
    parts = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = parts.values.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    non_empty = np.flatnonzero(pc.binary_length(parts.values).to_numpy() > 0)
    return hashes[words.indices.to_numpy()[non_empty]], np.searchsorted(
        non_empty, parts.offsets
    )


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace every character that is not a Unicode letter, mark or number with a space."""
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    return binary_array(_ASCII_PUNCTUATION_AS_SPACE[data], offsets).view(pa.string())


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each short sliding window, indexed by start position."""
    num_windows = max(0, len(values) - window_size + 1)
    hashes = values[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= HASH_BASE
        hashes += values[offset : offset + num_windows]
    return hashes
