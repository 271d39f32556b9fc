"""Batch encoding of texts to token IDs using a Hugging Face ``tokenizers`` file."""

import itertools
import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemark.llm.batches import binary_array, broadcast_by_value, get_bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token IDs in binary columns are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_MAX_CACHE_BYTES = 8 * 2**20
_WORDS_PER_BATCH = 2**12

# Punctuation that cannot be part of a special token.
_IS_PUNCTUATION = np.isin(range(256), list(b"!\"#$%&'()*+,-.:;=?@[]"))

# Latin and Cyrillic letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# Byte-to-Unicode mapping used by byte-level vocabularies: visible Latin-1 characters map to
# themselves, and the remaining bytes map to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = np.array(
    [not chr(byte).isprintable() or byte == 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _NON_PRINTABLE_BYTES, 255 + np.cumsum(_NON_PRINTABLE_BYTES), range(256)
).astype("<u2")


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Broadcast:
    """Broadcast an :class:`Encoder` so that executors do not need the tokenizer file.

    The path defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Only the tokenizer definition
    is broadcast, so the broadcast size does not depend on the corpus size.
    """
    if tokenizer_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast_by_value(spark, Encoder(Path(tokenizer_path).read_text("utf-8")))


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level tokenizers never merge across word boundaries, so texts are split into words and
    each distinct word is encoded once and cached, up to a fixed cache size. Other tokenizers
    fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Texts must not be null."""
        if not self._by_word:
            encode = self._tokenizer.encode
            ids = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            id_lists = pa.array(ids, _ID_LIST_TYPE)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        id_lists = self._look_up(words.dictionary).take(words.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def encode_ended(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as in :meth:`encode`, appending ``eos_id`` to each one."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, tokenizing only the cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))
        new_words = words.take(misses)
        starts = range(0, len(new_words), _WORDS_PER_BATCH)
        new_ids = [
            self._tokenize(new_words.slice(start, _WORDS_PER_BATCH)) for start in starts
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        if self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices[:-1])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words. Plain words skip the pre-tokenizer, which would not split them."""
        data, offsets = get_bytes_and_offsets(words)
        byte_chars = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        texts = words.view(pa.string())
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            (
                [token.id for token in tokenize(byte_chars[start:end])]
                if is_plain[row]
                else encode(texts[row].as_py(), add_special_tokens=False).ids
            )
            for row, (start, end) in enumerate(itertools.pairwise(offsets.tolist()))
        ]
        return pa.array(ids, _ID_LIST_TYPE)


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of word boundaries that no token can span.

    Texts are split before whitespace that follows a visible character, and before punctuation
    that follows a letter. Only ASCII and the letters of Latin-1 and Cyrillic are recognised.
    """
    is_letter_end = (data | 0x20) - ord("a") < 26
    prev_bytes, curr_bytes = data[:-1], data[1:]
    is_letter_end[1:] |= (prev_bytes == 0xC3) & (curr_bytes | 0x20 != 0xB7) | (
        prev_bytes | 1 == 0xD1
    )
    is_visible_end = is_letter_end | (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & (
        (curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter_end[:-1] & _IS_PUNCTUATION.take(curr_bytes)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
