"""Test greedy string tiling against a brute-force reference that tries all position pairs."""

import itertools
import random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    physical_plan,
    generate_text,
)
from tidemark.llm.decontamination import (
    TilingConfig,
    detect_contamination,
    drop_contaminated,
    greedy_tiles,
    with_matches,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(item_id, 24 + item_id)) for item_id in range(6)
]


def naive_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for item_pos, doc_pos in itertools.product(range(len(item)), range(len(doc))):
            pairs = (
                zip(item[item_pos:], doc[doc_pos:])
                if item[item_pos] == doc[doc_pos]
                else []
            )
            length = sum(
                1 for _ in itertools.takewhile(lambda pair: pair[0] == pair[1], pairs)
            )
            if length > best[2]:
                best = (item_pos, doc_pos, length)
        item_pos, doc_pos, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[item_pos : item_pos + length], doc[doc_pos : doc_pos + length] = [
            -1
        ] * length, [-2] * length


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shuffle_text(text, seed):
    chunks = [" ".join(chunk) for chunk in itertools.batched(text.split(), 6)]
    random.Random(seed).shuffle(chunks)
    return " filler ".join(chunks)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    hashes = np.random.default_rng(0).integers(2**63, size=4, dtype=np.uint64)
    assert greedy_tiles(hashes[item], hashes[doc], min_match) == naive_tiles(
        item, doc, min_match
    )


@pytest.mark.parametrize("block_bytes", [2**20, 1500])
def test_matches_equal_brute_force_for_any_block_size(spark, block_bytes):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (7, None),
        (8, "too short"),
        (None, generate_text(9, 12)),
        (10, "la " * 9),
    ]
    texts = [*EDGE_CASE_TEXTS, "la " * 4, "la " * 5, "too short", generate_text(9, 12)]
    for seed, (_, item) in enumerate(BENCHMARK_ITEMS):
        texts += [
            f"{generate_text(100 + seed, 30)} “{item.upper().replace(' ', ', ')}” {BENCHMARK_ITEMS[0][1]}",
            shuffle_text(item, seed),
            replace_random_words(item, seed, seed + 1),
            " ".join(item.split()[: 10 + seed] * 3),
        ]
    expected = {}
    for (doc_id, text), (item_id, item) in itertools.product(enumerate(texts), items):
        tiles = naive_tiles(words(item), words(text), 4)
        if (
            tiles
            and (coverage := sum(tile[2] for tile in tiles) / len(words(item))) >= 0.5
        ):
            expected[doc_id, item_id] = (coverage, tiles)
    docs = documents(spark, enumerate(texts))
    config = TilingConfig(block_bytes=block_bytes)
    matched = with_matches(docs, benchmark(spark, items), "found", config)
    actual = matched.selectExpr("doc_id", "inline(found)").collect()
    assert {
        (row.doc_id, row.item_id): (row.coverage, row.tiles) for row in actual
    } == expected
    assert len(actual) == len(expected) > 20


def test_report_includes_every_row_and_scans_long_texts_fully(spark):
    long_text = f"{generate_text(50, 300_000)} {shuffle_text(BENCHMARK_ITEMS[0][1], 1)}"
    rows = [
        (1, long_text),
        (2, None),
        (None, BENCHMARK_ITEMS[2][1]),
        (3, "clean"),
        (3, "clean"),
    ]
    report = detect_contamination(documents(spark, rows), benchmark(spark))
    assert [tuple(row) for row in report.collect()] == [
        (1, True, 1, 0, 1.0, 4),
        (2, False, 0, None, 0.0, 0),
        (None, True, 1, 2, 1.0, 1),
        *[(3, False, 0, None, 0.0, 0)] * 2,
    ]
    assert "Exchange" not in physical_plan(report)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark, [(1, BENCHMARK_ITEMS[1][1]), (2, generate_text(77, 50)), (None, None)]
    )
    assert drop_contaminated(docs, benchmark(spark)).collect() == docs.collect()[1:]
    assert drop_contaminated(docs, benchmark(spark, [])).collect() == docs.collect()
    assert detect_contamination(documents(spark, []), benchmark(spark)).collect() == []
