"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter is
assigned a random bipolar vector. A trigram binds its letters by multiplying their vectors, each
rotated by its position. A profile bundles trigrams by summing their vectors, and a document is
assigned the language whose prototype has the highest cosine similarity to its profile.

Text is lowercased and non-letters are treated as spaces. Each trigram is weighted by the square
root of its count so that frequently repeated words do not dominate. Weights are rounded to
integers, which keeps all sums exact and independent of summation order.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    broadcast_by_value,
    cast_id_to_long,
    sizes_to_offsets,
    text_or_empty,
    split_text_batches,
)

UNDETERMINED = "und"

# Prototypes are broadcast, so cap the label count at roughly the number of written languages.
MAX_LANGUAGES = 4096

_LETTER_BITS = 21
_TRIGRAMS_PER_PRODUCT = 512

# Profiles are computed for at most 128 documents at a time.
_SLICE_OPTIONS = {"limit": 2**19, "row_bytes": 2**12}


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes, with one row of ``vectors`` per entry in the sorted ``languages``."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(labelled_df: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Fit one prototype per ``lang`` by summing the weighted trigram vectors of its texts.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Trigrams are counted before the shuffle, so a dominant language does not cause skew.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            text_indices, trigrams = _extract_trigrams(batch["text"])
            labels = batch["lang"].dictionary_encode()
            occurrences = pa.table(
                {"label": labels.indices.take(text_indices), "trigram": trigrams}
            )
            grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
            for counts in grouped.aggregate([([], "count_all")]).to_batches():
                languages = labels.dictionary.take(counts["label"])
                columns = [languages, counts["trigram"], counts["count_all"]]
                yield pa.record_batch(columns, ["lang", "trigram", "n"])

    def compute_partial_prototypes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            trigrams = batch["trigram"].to_numpy()
            counts = batch["n"].to_numpy()
            for label_index, language in enumerate(labels.dictionary.to_pylist()):
                mask = labels.indices.to_numpy() == label_index
                weights = np.rint(np.sqrt(counts[mask]))[None, :]
                vector = _sum_trigram_vectors(weights, trigrams[mask], dimensions)[0]
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    prototypes_df = (
        labelled_df.filter("lang IS NOT NULL")
        .select(F.col("lang").cast("string"), text_or_empty())
        .mapInArrow(count_trigrams, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(compute_partial_prototypes, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("dimension", "part"))
        .groupBy("lang", "dimension")
        .agg(F.sum("part").alias("total"))
        .groupBy("lang")
        .agg(
            F.expr("array_sort(collect_list(struct(dimension, total))).total AS vector")
        )
    )
    rows = prototypes_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    vectors = np.array([row.vector for row in rows]).reshape(len(rows), dimensions)
    return Prototypes([row.lang for row in rows], vectors)


def identify_language(documents_df: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and cosine ``score``.

    Predictions use the full text and no other column. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if there are no prototypes. Ties are broken
    alphabetically, and negative similarities are clipped to 0. Null and duplicate IDs pass through.
    """
    prototypes_bc = broadcast_by_value(documents_df.sparkSession, prototypes)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*prototypes_bc.value.languages, UNDETERMINED])
        for batch in split_text_batches(batches, **_SLICE_OPTIONS):
            nearest, scores = _find_nearest_prototypes(
                batch["text"], prototypes_bc.value.vectors
            )
            columns = [batch["doc_id"], labels.take(nearest), scores]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    texts_df = documents_df.select(cast_id_to_long(), text_or_empty())
    return texts_df.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _find_nearest_prototypes(
    texts: pa.Array, prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cosine similarity of each text's nearest prototype.

    The index is ``len(prototypes)`` if the language is undetermined.
    """
    n_languages, dimensions = prototypes.shape
    text_indices, trigrams = _extract_trigrams(texts)
    if not n_languages or not len(trigrams):
        return np.full(len(texts), n_languages), np.zeros(len(texts))
    encoded = pa.array(trigrams).dictionary_encode()
    vocab_size = len(encoded.dictionary)
    flat_indices = text_indices * vocab_size + encoded.indices.to_numpy()
    counts = np.bincount(flat_indices, minlength=len(texts) * vocab_size).reshape(
        len(texts), vocab_size
    )
    weights = np.rint(np.sqrt(counts, dtype=np.float32))
    profiles = _sum_trigram_vectors(weights, encoded.dictionary.to_numpy(), dimensions)
    norm_products = np.outer(
        np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    similarities = profiles @ prototypes.T / np.maximum(norm_products, 1)
    nearest = np.where(counts.any(axis=1), similarities.argmax(axis=1), n_languages)
    return nearest, similarities.max(axis=1).clip(0, 1)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's text index and the trigram centred on it, packed into one integer."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
    letter_lookup = np.bincount(code_points)
    for code in np.flatnonzero(letter_lookup):
        letter_lookup[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
    letters = letter_lookup[code_points]
    centres = np.flatnonzero(letters[1:-1] != 0)
    trigrams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    offsets = np.searchsorted(
        centres, sizes_to_offsets([len(text) + 1 for text in strings])
    )
    return np.repeat(np.arange(len(strings)), np.diff(offsets)), trigrams[centres]


def _sum_trigram_vectors(
    weights: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``weights``.

    A set bit represents -1, so binding is an XOR. Vectors are rotated by whole bytes.
    """
    code_points = trigrams >> (_LETTER_BITS * np.arange(3)[:, None]) & (
        2**_LETTER_BITS - 1
    )
    letters, letter_indices = np.unique(code_points, return_inverse=True)
    random_bytes = b"".join(
        hashlib.shake_128(b"%d" % code).digest(dimensions // 8) for code in letters
    )
    vectors = np.frombuffer(random_bytes, np.uint8).reshape(len(letters), -1)
    rotated = [np.roll(vectors, pos, axis=1) for pos in range(3)]
    negative_sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
        chunk = slice(start, start + _TRIGRAMS_PER_PRODUCT)
        last, middle, first = (
            rotated[pos][letter_indices[pos, chunk]] for pos in range(3)
        )
        trigram_bits = np.unpackbits(first ^ middle ^ last, axis=1)
        negative_sums += weights[:, chunk] @ trigram_bits.astype(weights.dtype)
    return weights.sum(axis=1, dtype=float)[:, None] - 2 * negative_sums
