"""Test hyperdimensional language profiles against a reference and on held-out documents."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents
from tidemark.llm.language import fit_prototypes, identify_language
from tidemark.llm.queries import document_languages

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is fine and the children are playing with their friends in the garden.",
    ),
    (
        "de",
        "Das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen im Garten.",
    ),
    ("el", "Ο καιρός είναι καλός και τα παιδιά παίζουν με τους φίλους τους στον κήπο."),
]


def profile(text, dimensions=2048):
    def encode_letter(letter, position):
        digest = hashlib.shake_128(b"%d" % ord(letter)).digest(dimensions // 8)
        return np.roll(
            1 - 2.0 * np.unpackbits(np.frombuffer(digest, np.uint8)), 8 * position
        )

    letters = "".join(char.lower() if char.isalpha() else "\0" for char in f" {text} ")
    trigrams = Counter(zip(letters, letters[1:], letters[2:]))
    return sum(
        round(n**0.5)
        * encode_letter(first, 2)
        * encode_letter(middle, 1)
        * encode_letter(last, 0)
        for (first, middle, last), n in trigrams.items()
        if middle != "\0"
    )


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [*TRAINING_SAMPLES, (None, "no label"), ("xx", None), ("yy", "123")]
    return fit_prototypes(spark.createDataFrame(rows, "lang string, text string"))


def test_prototypes_and_scores_match_reference_implementation(spark, prototypes):
    assert prototypes.languages == ["de", "el", "en"]
    assert np.array_equal(
        prototypes.vectors, [profile(text) for _, text in sorted(TRAINING_SAMPLES)]
    )
    text = "Die Freunde, die Kinder und die 3 Gärten"
    doc_vector = profile(text)
    german_vector = prototypes.vectors[0]
    cosine = (
        doc_vector
        @ german_vector
        / np.linalg.norm(doc_vector)
        / np.linalg.norm(german_vector)
    )
    actual = identify_language(
        documents(spark, [(1, text), (2, "other")]), prototypes
    ).first()
    assert actual == (1, "de", pytest.approx(cosine))


def test_identify_language_handles_edge_cases(spark, prototypes):
    digit_prefixed_text = "1234 " * 300_000 + TRAINING_SAMPLES[2][1]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ 😀"),
        (None, "THE GARDEN"),
        *[(4, digit_prefixed_text)] * 2,
    ]
    actual = identify_language(documents(spark, rows), prototypes).collect()
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "en", "el", "el"]
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert identify_language(documents(spark, []), prototypes).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    empty_prototypes = fit_prototypes(documents(spark, []))
    assert identify_language(
        documents(spark, [(1, "text")]), empty_prototypes
    ).collect() == [(1, "und", 0)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .toPandas()
        .set_index("doc_id")
    )
    held_out = [doc_id for doc_id in docs.index if zlib.crc32(b"%d" % doc_id) % 4 == 2]
    masked_docs = docs.copy()
    masked_docs.loc[held_out, "lang"] = "hidden"
    masked_docs.reset_index().to_parquet(tmp_path / "documents.parquet")
    actual = document_languages(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert set(actual.index[actual.held_out]) == set(held_out) and len(actual) == len(
        docs
    )
    assert "hidden" not in set(actual.lang_pred) and actual.score.between(0, 1).all()
    assert (actual.lang_pred[held_out] == docs.lang[held_out]).mean() >= 0.98
