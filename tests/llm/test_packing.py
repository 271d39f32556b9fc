"""Test that packing keeps all tokens, respects limits and pads little. Chat turns are synthetic."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, token_ids
from tidemark.llm.packing import SequenceLimits, Piece, pack, place, unpack
from tidemark.llm.queries import packed_documents


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30)), max_size=25),
    st.builds(
        SequenceLimits, st.integers(1, 24), st.integers(1, 5), st.integers(1, 24)
    ),
    st.none() | st.integers(1, 6),
)
def test_place_assigns_each_token_once_within_limits(sizes, limits, fill_gaps_from):
    examples = [
        Piece(n, 0, prompt + answer, answer) for n, (prompt, answer) in enumerate(sizes)
    ]
    sequences = place(examples, limits, fill_gaps_from)
    for sequence in sequences:
        assert 0 < sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments

    def expand_tokens(pieces):
        return sorted(
            (
                piece.example,
                piece.start + offset,
                offset >= piece.length - piece.loss_tokens,
            )
            for piece in pieces
            for offset in range(piece.length)
        )

    assert expand_tokens(
        piece for sequence in sequences for piece in sequence
    ) == expand_tokens(examples)


def test_place_pairs_examples_with_complementary_loss_token_counts():
    examples = [Piece(n, 0, 50, 5 if n < 10 else 45) for n in range(20)]
    sequences = place(examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50))
    assert [[piece.loss_tokens for piece in sequence] for sequence in sequences] == [
        [45, 5]
    ] * 10


def test_instruction_examples_are_not_split_and_prompts_are_excluded_from_loss(spark):
    rows = [
        (n, generate_text(n, n % 17) or None, generate_text(-n, n % 11) or None)
        for n in range(150)
    ]
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string")
    limits = SequenceLimits(tokens=256, segments=6, loss_tokens=100)
    sequences = pack(examples, 0, limits, prompt="question", pool_bytes=20_000)
    assert sorted(
        unpack(sequences).select("doc_id", "loss_tokens", "ids").collect()
    ) == [
        (
            n,
            len(token_ids(a)) + 1,
            np.array([*token_ids(q), *token_ids(a), 0], "<u4").tobytes(),
        )
        for n, q, a in rows
    ]
    packed = sorted(sequences.collect())
    for row in packed:
        assert len(row.ids) == 4 * 256 and len(row.segments) <= 6
        assert sum(segment.loss_tokens for segment in row.segments) <= 100
    repacked = pack(
        examples.repartition(5), 0, limits, prompt="question", pool_bytes=20_000
    )
    assert sorted(repacked.collect()) == packed


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
            *[(None, "no id"), (50, "again")] * 400,
        ],
    ],
)
def test_packs_all_edge_case_rows(spark, rows):
    sequences = pack(documents(spark, rows), 0, pool_bytes=20_000).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    n_packed_tokens = sum(
        segment.length for row in sequences for segment in row.segments
    )
    assert n_packed_tokens == sum(len(token_ids(text)) + 1 for _, text in rows)


def test_parallelism_scales_with_pool_count(spark):
    cores = spark.sparkContext.defaultParallelism
    examples = spark.range(32 * cores).selectExpr(
        "id AS doc_id", "repeat('word ', 400) AS text"
    )
    partition_ids = (
        pack(examples, 0, pool_bytes=2000).selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids.count() > 3 * cores


def test_packs_sample_corpus_losslessly_with_little_padding(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*token_ids(row.text), 0], "<u4") for row in docs
    }
    segments = packed_documents(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments):
        tokens = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(tokens),
        )
        assert segment.ids_crc32 == zlib.crc32(
            tokens[segment.start : segment.start + segment.length]
        )
        doc_offsets[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 1024
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)
