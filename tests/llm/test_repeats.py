"""Test substring deduplication against a brute-force reference that tracks all substrings."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    physical_plan,
    generate_text,
)
from tidemark.llm.queries import repeated_passages
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.suffixes import longest_previous_factors, suffix_array


def brute_force_remove_repeats(rows, length=100):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduped))
    return results


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=80), st.integers(1, 12)
)
def test_longest_previous_factors_match_brute_force(values, depth):
    starts = np.arange(len(values) - depth + 1)
    prefixes = [bytes(values[start : start + depth]) for start in starts]
    expected = [
        max(
            (len(os.path.commonprefix([prefix, other])) for other in prefixes[:start]),
            default=0,
        )
        for start, prefix in enumerate(prefixes)
    ]
    actual = longest_previous_factors(
        *suffix_array(np.array(values, np.uint8), starts, depth)
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize("bucket_suffixes", [200_000, 150, 1])
def test_remove_repeats_matches_brute_force_for_any_bucket_size(spark, bucket_suffixes):
    passage = generate_text(1, 60)
    letters = "".join(random.Random(0).choices("abcdefgh", k=300))
    texts = [
        f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 40 - n)}"
        for n in range(40)
    ]
    texts += [
        replace_random_words(generate_text(2, 200), seed, 6) for seed in range(10)
    ] + [generate_text(3, 80)] * 12
    texts += [
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "de " * 500,
        "\x00" * 130,
        "é" * 51,
        letters[:70] * 3,
    ]
    texts += [
        letters,
        f"<{letters[:99]}>",
        f"<{letters[100:200]}>",
        letters[200:250],
        letters[250:],
    ]
    texts += EDGE_CASE_TEXTS
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    actual = remove_repeats(documents(spark, rows), bucket_suffixes=bucket_suffixes)
    assert sorted(actual.collect()) == brute_force_remove_repeats(rows)


@pytest.mark.parametrize("length", [1, 7, 16])
def test_remove_repeats_with_custom_min_length_on_repetitive_texts(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(100)]
    actual = remove_repeats(documents(spark, rows), length, bucket_suffixes=400)
    assert sorted(actual.collect()) == brute_force_remove_repeats(rows, length)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, f"{generate_text(1, 250_000)} {generate_text(1, 40)}"),
        (2, "ab" * 100_000),
        (3, generate_text(2, 50)),
    ]
    actual = remove_repeats(
        documents(spark, [*rows, rows[2], (None, generate_text(2, 50))])
    )
    assert sorted(actual.collect()) == brute_force_remove_repeats(rows)
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_and_is_scanned_once(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = repeated_passages(spark, sample_dir)
    assert sorted(actual.collect()) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_remove_repeats(rows)
    ]
    final_plan = physical_plan(actual).split("== Initial Plan ==")[0]
    assert len(re.findall("FileScan .*text:string", final_plan)) == 1
