"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, physical_plan, generate_text
from tidemark.llm.secret_scan import (
    EntropyRules,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def made_up(alphabet, length, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX_KEY = made_up("0123456789abcdef", 40)
ACCESS_KEY = "AKIA" + made_up(string.ascii_uppercase + "234567", 16)
BARE_KEY = made_up(string.ascii_letters + string.digits, 40)


def naive_peak_entropy(text, window):
    return max(
        -sum(
            n / window * math.log2(n / window)
            for n in Counter(text[i : i + window]).values()
        )
        for i in range(len(text) - window + 1)
    )


def expected_spans(text, rules=EntropyRules()):
    text = text or ""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    for char_class in rules.classes:
        matches_by_kind[f"entropy_{char_class.name}"] = [
            m
            for m in re.finditer(
                f"[{char_class.characters}]{{{char_class.window},}}", text
            )
            if not any(re.search(pattern, m[0]) for pattern in rules.allow_list)
            and naive_peak_entropy(m[0], char_class.window) >= char_class.min_bits
        ]
    spans = [
        (*m.span(), kind) for kind, matches in matches_by_kind.items() for m in matches
    ]
    return sorted(spans, key=lambda span: span[0])


def generate_fuzz_texts():
    parts = [
        HEX_KEY,
        HEX_KEY[:23],
        HEX_KEY.upper(),
        ACCESS_KEY,
        ACCESS_KEY[:19],
        BARE_KEY,
    ]
    parts += [
        "token",
        "PassWord",
        "api_key",
        "token:",
        "secret = '",
        "=",
        ":",
        '"',
        "abcde",
    ]
    parts += [" ", " ", "\n", "😀", "é", "﻿"]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefg",
        f"😀{HEX_KEY} " * 700,
        *random_texts,
    ]


def test_spans_match_brute_force(spark):
    texts = generate_fuzz_texts()
    scanned = scan_secrets(documents(spark, enumerate(texts)))
    assert [row.spans for row in scanned.collect()] == list(map(expected_spans, texts))


def test_incremental_entropy_matches_brute_force(spark):
    texts = [made_up(string.printable[:size], 200, size) for size in range(1, 90, 4)]
    actual = (
        documents(spark, enumerate(texts))
        .select(peak_entropy(F.col("text"), 24))
        .collect()
    )
    expected = [naive_peak_entropy(text, 24) for text in texts]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_padded_key_with_no_known_pattern(spark):
    padded = "0" * 300 + BARE_KEY + "0" * 300
    (row,) = scan_secrets(documents(spark, [(1, f"see {padded}.")])).collect()
    assert (4, 644, "entropy_base64") in row.spans


def test_allow_list_suppresses_false_positives(spark):
    benign_texts = [
        "QuickBrownFoxJumpsOverTheLazyDog",
        "docs/v2/quickly-jumping-wizard-boxes/2024",
        "abcdefghijklmnopqrstuvwxyz",
        f"{BARE_KEY}EXAMPLE",
        "31415926535897932384626433",
    ]
    docs = documents(spark, enumerate(benign_texts))

    def get_entropy_flags(rules):
        rows = scan_secrets(docs, rules).collect()
        return [
            any(span.kind.startswith("entropy") for span in row.spans) for row in rows
        ]

    assert not any(get_entropy_flags(EntropyRules()))
    assert all(get_entropy_flags(EntropyRules(allow_list=())))


def test_redaction_masks_exactly_the_detected_spans(spark):
    def naive_redact(text):
        masked_positions = {
            i for start, end, _ in expected_spans(text) for i in range(start, end)
        }
        return text and "".join(
            (
                char
                if i not in masked_positions
                else "" if i - 1 in masked_positions else "[SECRET]"
            )
            for i, char in enumerate(text)
        )

    texts = [*generate_fuzz_texts(), f"{generate_text(1, 100_000)} {ACCESS_KEY}"]
    docs = documents(spark, enumerate(texts))
    result = redact_secrets(docs)
    assert result.columns == docs.columns
    assert [row.text for row in result.collect()] == list(map(naive_redact, texts))


def test_scan_handles_edge_cases_without_python_udfs_or_shuffles(spark):
    scanned = scan_secrets(documents(spark, [(None, "x"), (1, None), (1, None)]))
    assert scanned.collect() == [(None, []), (1, []), (1, [])]
    assert scan_secrets(documents(spark, [])).collect() == []
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(scanned))
