"""Exact corpus token statistics, computed from a histogram of document lengths.

The corpus is tokenized once. A corpus of ``T`` tokens has at most ``sqrt(2 T) + 1`` distinct
lengths. Totals, quantiles and truncation statistics are all derived from suffix sums over them.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import SLICE_BYTES, text_or_empty, split_text_batches
from tidemark.llm.encoding import broadcast_encoder
from tidemark.llm.groups import with_prefix_sums
from tidemark.scratch import materialize_as_table

_LENGTHS_PER_BLOCK = 256


def length_histogram(
    documents_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the document count ``n_docs`` for each distinct token count ``n_tokens``.

    All rows are counted, including duplicates. Null and empty texts have length 0. Only ``text``
    is read, and empty input produces an empty histogram.
    """
    encoder_bc = broadcast_encoder(documents_df.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 * SLICE_BYTES):
            _, offsets = encoder_bc.value.encode(batch["text"])
            yield pa.record_batch({"n_tokens": np.diff(offsets)})

    lengths_df = documents_df.select(text_or_empty()).mapInArrow(
        count_tokens, "n_tokens long"
    )
    return lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def with_suffix_sums(histogram_df: DataFrame) -> DataFrame:
    """Add truncation statistics to the histogram, treating each length as a context limit.

    ``docs_longer`` and ``tokens_longer`` are the suffix sums. ``tokens_kept`` is the token count
    after truncating to this length, ``share_fitting`` is the fraction of documents that need no
    truncation, and ``total_docs`` and ``total_tokens`` are corpus-wide totals.
    """
    counts_df = materialize_as_table(histogram_df).selectExpr(
        "n_tokens",
        "n_docs",
        "n_tokens * n_docs AS tokens",
        f"-(n_tokens DIV {_LENGTHS_PER_BLOCK}) AS block",
    )
    total_docs, total_tokens = counts_df.agg(F.sum("n_docs"), F.sum("tokens")).first()
    sum_columns = {"docs_longer": "n_docs", "tokens_longer": "tokens"}
    return with_prefix_sums(
        counts_df, "block", F.desc("n_tokens"), sum_columns
    ).selectExpr(
        "n_tokens",
        "n_docs",
        *sum_columns,
        f"{total_docs or 0}L AS total_docs",
        f"{total_tokens or 0}L AS total_tokens",
        "total_tokens - tokens_longer + n_tokens * docs_longer AS tokens_kept",
        "try_divide(total_docs - docs_longer, total_docs) AS share_fitting",
    )


def length_quantiles(
    suffix_sums_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability, return the smallest length covering at least that share of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    exact_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    return (
        suffix_sums_df.withColumn("share", F.explode(exact_probabilities))
        .filter("total_docs - docs_longer >= share * total_docs")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_totals(
    suffix_sums_df: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Count truncated documents, dropped tokens and retained tokens for each context limit.

    The counts are derived from the row with the smallest length above the limit.
    """
    max_above_limit = "coalesce(max(IF(n_tokens > context_limit, {}, NULL)), 0)"
    return (
        suffix_sums_df.withColumn(
            "context_limit", F.explode(F.lit(list(context_limits)).cast("array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.expr(max_above_limit.format("docs_longer + n_docs")).alias("docs_cut"),
            F.expr(max_above_limit.format("tokens_longer + n_tokens * n_docs")).alias(
                "their_tokens"
            ),
        )
        .selectExpr(
            "context_limit",
            "docs_cut",
            "their_tokens - context_limit * docs_cut AS tokens_lost",
            "total_tokens - tokens_lost AS tokens_kept",
        )
    )
