"""Test the quality rules against a pure Python reference and labelled documents."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, physical_plan, generate_text
from tidemark.llm.quality import (
    fit_language_profiles,
    evaluate_quality,
    filter_by_quality,
)
from tidemark.llm.queries import document_quality

CLEAN_TEXTS = [generate_text(seed, 200) for seed in range(20)]


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(
        documents(spark, enumerate([*CLEAN_TEXTS, None, ""])), common_words=4
    )


def expected_counts(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def distance(left, right):
    pairs = [*zip(left, right), *zip(right, left)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def test_counts_match_brute_force(spark, references):
    rng = random.Random(0)
    parts = ["a ", "b ", "a b c\n", "é😀\t", "#|", "\n", " \n", "\r\n", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    boundary_texts = [f"a b c d e {generate_text(1, n)} a b c d e" for n in (39, 40)]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        f"{generate_text(2, 150_000)} {generate_text(2, 9)}",
        "go " * 50_000,
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = (
        evaluate_quality(documents(spark, enumerate(texts)), references)
        .select(columns)
        .collect()
    )
    assert actual == list(map(expected_counts, texts))


def test_profiles_and_distances_match_reference_implementation(spark, references):
    (profile,) = references
    counts = Counter(" ".join(CLEAN_TEXTS).split())
    assert profile.word_shares == {word: n / 4000 for word, n in counts.most_common(4)}
    (row,) = evaluate_quality(
        documents(spark, [(1, "The cat, the 12 of $")]), references
    ).collect()
    class_shares = [n / 20 for n in (10, 5, 1, 2, 1, 1)]
    assert row.class_distance == pytest.approx(
        distance(class_shares, profile.class_shares)
    )
    baseline = [profile.word_shares[word] for word in ("the", "of", "and", "to")]
    word_shares = [n / 6 for n in (1, 1, 0, 0, 4)]
    assert row.word_distance == pytest.approx(
        distance(word_shares, [*baseline, 1 - sum(baseline)])
    )


def test_drops_divergent_texts_unless_too_short_to_classify(spark, references):
    def remove_stop_words(text):
        return " ".join(word for i, word in enumerate(text.split()) if i % 4)

    accepted = [
        generate_text(99, 400),
        generate_text(99, 15).upper(),
        remove_stop_words(generate_text(99, 60)),
    ]
    rejected = [
        accepted[0].upper(),
        accepted[0].replace(" ", "$$$ "),
        remove_stop_words(accepted[0]),
        None,
    ]
    docs = documents(spark, enumerate(accepted + rejected))
    assert filter_by_quality(docs, references).collect() == docs.collect()[:3]


def test_profiles_are_robust_to_duplicate_spam_and_long_texts(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    clean = [generate_text(seed, 400) for seed in range(40)]
    docs = documents(
        spark,
        enumerate([*clean, *["buy now " * 300] * 20, "spam " * 100_000, long_text]),
    )
    assert [
        row.text
        for row in filter_by_quality(docs, fit_language_profiles(docs)).collect()
    ] == clean


def test_quality_predictions_agree_with_labels(spark, sample_dir):
    predictions = document_quality(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(predictions))
    labelled = predictions.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labelled.collect() if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]


def test_only_base_rules_apply_without_profiles(spark):
    assert fit_language_profiles(documents(spark, [])) == []
    docs = documents(spark, [(None, CLEAN_TEXTS[0].upper()), (1, None), (1, None)])
    assert fit_language_profiles(docs) == []
    assert evaluate_quality(docs, []).select("doc_id", "kept").collect() == [
        (None, True),
        *[(1, False)] * 2,
    ]
    assert evaluate_quality(documents(spark, []), []).collect() == []


def test_null_language_gets_its_own_profile(spark):
    unlabelled = documents(spark, enumerate(CLEAN_TEXTS)).selectExpr(
        "text", "NULL AS lang"
    )
    assert [profile.language for profile in fit_language_profiles(unlabelled)] == [""]
