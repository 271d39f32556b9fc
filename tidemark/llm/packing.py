"""Pack examples into training sequences subject to token, segment and loss-token limits.

Each piece of an example consumes tokens, one segment, and loss tokens (those included in the
training loss). The dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011), fills one sequence at a time. Among the pieces that fit, it picks the one whose demand
vector has the largest weighted dot product with the remaining capacity.

Examples are hash-partitioned into pools of roughly equal size. Pools are packed independently, a
few per task regardless of corpus size. The result depends only on the data, not on file layout,
cluster configuration or task retries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    ROW_BYTES,
    binary_array,
    split_ranges_by_size,
    byte_lengths,
    cast_id_to_long,
    sizes_to_offsets,
    text_or_empty,
)
from tidemark.llm.encoding import ID_TYPE, Encoder, broadcast_encoder

_SEQUENCES_SCHEMA = (
    "sequence_id long, ids binary, segments array<struct<doc_id: long, start: long, "
    "length: long, loss_tokens: long, doc_tokens: long, offset: long>>"
)

_POOLS_PER_TASK = 8


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A contiguous span of an example. Its last ``loss_tokens`` tokens contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    @property
    def needs(self) -> tuple[int, int, int]:
        """The demand vector ``(tokens, segments, loss_tokens)`` of this piece."""
        return self.length, 1, self.loss_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the limits and the remainder. Either may be empty."""
        prompt_length = self.length - self.loss_tokens
        length = min(self.length, max_tokens, prompt_length + max_loss_tokens)
        loss_tokens = max(0, length - prompt_length)
        return (
            Piece(self.example, self.start, length, loss_tokens),
            Piece(
                self.example,
                self.start + length,
                self.length - length,
                self.loss_tokens - loss_tokens,
            ),
        )


def pack(
    examples_df: DataFrame,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    fill_gaps_from: int | None = None,
    tokenizer_path: str | None = None,
    pool_bytes: int = 2**21,
) -> DataFrame:
    """Pack examples into one row per sequence, with ``sequence_id``, ``ids`` and ``segments``.

    An example consists of the tokens of the optional ``prompt`` column, followed by those of
    ``text`` and ``eos_id``. Only prompt tokens are excluded from the loss. An example is split if
    it exceeds a limit on its own. If ``fill_gaps_from`` is set, examples are also split to fill
    gaps of at least that many tokens where no whole piece fits. ``ids`` holds little-endian
    32-bit integers, padded with ``eos_id``.

    Null texts and prompts are treated as empty. All rows are packed, including duplicates and
    rows with a null ID. Other columns are ignored, and empty input produces no sequences.
    """
    encoder_bc = broadcast_encoder(examples_df.sparkSession, tokenizer_path)
    prompt_expr = text_or_empty(prompt) if prompt else F.lit("")
    input_df = examples_df.select(
        cast_id_to_long(), prompt_expr.alias("prompt"), text_or_empty()
    )
    total_bytes = input_df.select(
        F.expr(f"sum(bigint(octet_length(text)) + octet_length(prompt) + {ROW_BYTES})")
    ).first()[0]
    n_pools = math.ceil((total_bytes or 1) / pool_bytes)
    n_partitions = max(
        examples_df.sparkSession.sparkContext.defaultParallelism,
        n_pools // _POOLS_PER_TASK,
    )

    def pack_pool(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << 32
        for batch in batches:
            sizes = (
                byte_lengths(batch["prompt"]) + byte_lengths(batch["text"]) + ROW_BYTES
            )
            for chunk in split_ranges_by_size(sizes, 2 * pool_bytes):
                columns = _pack_pool(
                    batch[chunk], encoder_bc.value, eos_id, limits, fill_gaps_from
                )
                n_sequences = len(columns["ids"])
                yield pa.record_batch(
                    {"sequence_id": next_id + np.arange(n_sequences), **columns}
                )
                next_id += n_sequences

    return (
        input_df.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "prompt", "text"), F.lit(n_pools))
        )
        .repartition(n_partitions, "pool")
        .sortWithinPartitions("pool", "doc_id", "prompt", "text")
        .groupBy("pool")
        .applyInArrow(pack_pool, _SEQUENCES_SCHEMA)
    )


def unpack(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, each with its own slice of ``ids``."""
    id_bytes = ID_TYPE.itemsize
    return sequences_df.select("sequence_id", "ids", F.inline("segments")).withColumn(
        "ids",
        F.expr(
            f"substring(ids, int(offset) * {id_bytes} + 1, int(length) * {id_bytes})"
        ),
    )


def place(
    examples: list[Piece], limits: SequenceLimits, fill_gaps_from: int | None = None
) -> list[list[Piece]]:
    """Bin-pack one pool using the dot-product heuristic and return each sequence's pieces."""
    sequences, pieces = [], []
    for remainder in examples:
        while remainder.length:
            prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if prefix.length == limits.tokens:
                sequences.append([prefix])
            else:
                pieces.append(prefix)
    if not pieces:
        return sequences

    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.needs for piece in pieces], float).T.copy()
    # Normalize demands and remaining space by capacity, and weight scarcer resources more heavily.
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while (feasible := pending & (demands <= remaining[:, None]).all(axis=0)).any():
            best = np.where(feasible, (weights * remaining) @ demands, -1).argmax()
            sequence.append(pieces[best])
            remaining -= demands[:, best]
            pending[best] = False
        free_tokens, free_segments, free_loss_tokens = map(int, remaining)
        if (
            fill_gaps_from
            and free_tokens >= fill_gaps_from
            and free_segments
            and pending.any()
        ):
            longest = (demands[0] * pending).argmax()
            prefix, pieces[longest] = pieces[longest].cut(free_tokens, free_loss_tokens)
            demands[:, longest] = pieces[longest].needs
            if prefix.length:
                sequence.append(prefix)
        sequences.append(sequence)
    return sequences


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: Encoder,
    eos_id: int,
    limits: SequenceLimits,
    fill_gaps_from: int | None,
) -> dict[str, pa.Array]:
    """Tokenize and pack one pool of examples, returning the ``ids`` and ``segments`` columns."""
    prompt_ids, prompt_offsets = encoder.encode(pool["prompt"])
    text_ids, text_offsets = encoder.encode_ended(pool["text"], eos_id)
    text_tokens = np.split(text_ids, text_offsets[1:-1])
    tokens = list(
        map(
            np.concatenate, zip(np.split(prompt_ids, prompt_offsets[1:-1]), text_tokens)
        )
    )
    examples = [
        Piece(row, 0, len(tokens[row]), len(text_tokens[row]))
        for row in range(len(pool))
    ]
    sequences = place(examples, limits, fill_gaps_from)

    ids = np.full((len(sequences), limits.tokens), eos_id, ID_TYPE)
    segments = []
    for row, sequence in zip(ids, sequences):
        offset = 0
        for example, start, length, loss_tokens in sequence:
            row[offset : offset + length] = tokens[example][start : start + length]
            segments.append(
                (example, start, length, loss_tokens, len(tokens[example]), offset)
            )
            offset += length
    example_indices, *segment_columns = np.array(segments, np.int64).T
    segment_structs = pa.StructArray.from_arrays(
        [pool["doc_id"].take(example_indices), *segment_columns],
        ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "offset"],
    )
    list_offsets = sizes_to_offsets([len(sequence) for sequence in sequences]).astype(
        np.int32
    )
    return {
        "ids": binary_array(ids.ravel(), limits.tokens * np.arange(len(sequences) + 1)),
        "segments": pa.ListArray.from_arrays(list_offsets, segment_structs),
    }
