"""Tests for the encoder, length histogram and token shards against the reference tokenizer."""

import math
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    load_tokenizer,
    tokenizer_path,
)
from tidemark.llm import lengths
from tidemark.llm.encoding import Encoder
from tidemark.llm.queries import token_shard_round_trip
from tidemark.llm.token_shards import Shard, write_shards
from tidemark.llm.wavelet import WaveletMatrix

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n % 25, n % 25 * 9) for n in range(40)),
    generate_text(1, 30_000),
]
TEXT_FRAGMENTS = [
    *" \n\t\x85\xa0 　\x1caZé×÷я'1.,😀漢",
    "  ",
    "'s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(Path(tokenizer_path(request.param)).read_text()), load_tokenizer(
        request.param
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_suffix_sums_yield_correct_totals_quantiles_and_truncation(spark):
    doc_lengths = sorted(len(token_ids(text)) for text in TEXTS)
    docs_df = documents(spark, [(None, text) for text in TEXTS])
    suffix_sums_df = lengths.with_suffix_sums(lengths.length_histogram(docs_df))
    rows = suffix_sums_df.collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(doc_lengths)
    for row in rows:
        longer = [length for length in doc_lengths if length > row.n_tokens]
        assert (row.docs_longer, row.tokens_longer) == (len(longer), sum(longer))
        assert (row.total_docs, row.total_tokens) == (
            len(doc_lengths),
            sum(doc_lengths),
        )
        assert row.tokens_kept == sum(
            min(length, row.n_tokens) for length in doc_lengths
        )
        assert row.share_fitting == pytest.approx(1 - len(longer) / len(doc_lengths))

    probabilities = [0, 0.14, 0.5, 0.99, 1]
    ranks = [
        max(1, math.ceil(Fraction(str(p)) * len(doc_lengths))) for p in probabilities
    ]
    quantiles = lengths.length_quantiles(suffix_sums_df, probabilities).collect()
    assert sorted(quantiles) == [
        (p, doc_lengths[rank - 1]) for p, rank in zip(probabilities, ranks)
    ]

    limits = [0, 1, 100, doc_lengths[30], 1024, 10**9]
    tokens_kept = {
        limit: sum(min(length, limit) for length in doc_lengths) for limit in limits
    }
    assert set(lengths.truncation_totals(suffix_sums_df, limits).collect()) == {
        (
            limit,
            sum(length > limit for length in doc_lengths),
            sum(doc_lengths) - tokens_kept[limit],
            tokens_kept[limit],
        )
        for limit in limits
    }


def test_empty_input_produces_empty_histogram(spark):
    assert (
        lengths.with_suffix_sums(
            lengths.length_histogram(documents(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("size", [1, 511, 512, 513, 5000, 200_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, 100_000])
def test_wavelet_matrix_queries_match_numpy(size, vocabulary):
    ids = np.random.default_rng(size).integers(vocabulary, size=size, dtype=np.uint32)
    matrix = WaveletMatrix.build(ids)
    positions = np.arange(size)[-3000:]
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    assert matrix.count(vocabulary) == 0
    for token_id in {int(ids[0]), int(ids[-1])}:
        assert np.array_equal(
            matrix.rank(token_id, positions + 1), np.cumsum(ids == token_id)[positions]
        )
        ranks = np.arange(matrix.count(token_id))[-3000:]
        occurrences = np.flatnonzero(ids == token_id)
        assert np.array_equal(matrix.select(token_id, ranks), occurrences[-3000:])


def test_shards_round_trip_and_support_token_lookups(spark, tmp_path):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(TEXTS)]
    shard_dir = str(tmp_path / "token [shards]")
    shards = write_shards(
        documents(spark, rows[::-1]), shard_dir, end_id=2, shard_tokens=900
    )
    corpus, expected = [], []
    for doc_id, text in rows:
        ids = [*token_ids(text), 2]
        expected.append((doc_id, len(corpus), np.array(ids, "<u4").tobytes()))
        corpus += [(token_id, doc_id, offset) for offset, token_id in enumerate(ids)]
    assert shards.documents().orderBy("start").collect() == expected
    assert shards.manifest.count() > 10

    (search_id,) = token_ids(" the")
    counts = Counter(entry[0] for entry in corpus)
    assert dict(shards.count([2, search_id, 10**6]).collect()) == {
        i: counts[i] for i in (2, search_id, 10**6)
    }
    expected_occurrences = [
        (position, *entry[1:])
        for position, entry in enumerate(corpus)
        if entry[0] == search_id
    ]
    assert sorted(shards.occurrences(search_id).collect()) == expected_occurrences
    positions_df = spark.range(-7, len(corpus) + 50, 7).toDF("position")
    actual = dict(shards.tokens_at(positions_df).collect())
    assert actual == {
        position: corpus[position][0] for position in range(0, len(corpus), 7)
    }
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, rows), shard_dir, end_id=2)


def test_loading_corrupt_shard_raises(spark, tmp_path):
    write_shards(
        documents(spark, [(1, generate_text(1, 500))]), str(tmp_path), end_id=2
    )
    (shard_path,) = tmp_path.glob("*.wm")
    # Flip one bit to simulate corruption.
    content = bytearray(shard_path.read_bytes())
    content[-20] ^= 1
    shard_path.write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        Shard.load(str(shard_path))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path), end_id=2)
        .documents()
        .collect()
        == []
    )


def test_sample_corpus_round_trip(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    expected, start = [], 0
    for doc_id, text in sorted(docs_df.collect()):
        ids = np.array([*token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_shard_round_trip(spark, sample_dir).collect()) == expected
