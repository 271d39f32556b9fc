"""Store a tokenized corpus as compressed, searchable shard files.

A folder contains ``shard-<task>-<number>.wm`` files and a Parquet ``manifest`` that records each
file's ``start`` offset in the corpus. Each file is self-contained: the magic bytes ``TWM1`` are
followed by one checksummed Zstandard frame with these little-endian sections:

- the counts of tokens, documents, distinct token ids and bit planes, 64 bits each;
- the distinct token ids (32 bits each), the document ids (64), one byte per document that is 1 if
  its id is null, and the documents' token offsets (64, one more than there are documents);
- the bit planes of the wavelet matrix, each padded to a byte boundary.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import files
from tidemark.llm.batches import (
    SLICE_BYTES,
    binary_array,
    cast_id_to_long,
    sizes_to_offsets,
    text_or_empty,
    split_text_batches,
)
from tidemark.llm.encoding import ID_TYPE, Encoder, broadcast_encoder
from tidemark.llm.groups import with_prefix_sums
from tidemark.llm.wavelet import WaveletMatrix
from tidemark.scratch import materialize_as_table
from tidemark.sinks.folder import escape_glob

_MAGIC = b"TWM1"
_WRITE_RESULT_SCHEMA = "task int, file string, n_docs long, n_tokens long"
_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long"
_SHARDS_PER_TASK = 4
_LOOKUPS_PER_CALL = 2**15

# Positions are matched to shards by a salted equi-join on fixed-size token ranges.
_TOKENS_PER_RANGE = 2**22
_NUM_SALTS = 8


@dataclass(frozen=True)
class Shard:
    """The in-memory contents of one shard file."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        tokens = self.tokens
        sizes = tokens.size, len(self.doc_ids), len(tokens.alphabet), len(tokens.planes)
        sections = [
            np.array(sizes, "<i8"),
            tokens.alphabet.astype(ID_TYPE),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.offsets.astype("<i8"),
            *(plane.packed for plane in tokens.planes),
        ]
        body = b"".join(section.tobytes() for section in sections)
        return _MAGIC + zstandard.ZstdCompressor(write_checksum=True).compress(body)

    @classmethod
    def load(cls, path: str) -> "Shard":
        """Load a shard file, raising an error if it is corrupt or in another format."""
        with files.open_stream(path) as stream:
            if stream.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{path} is not a token shard")
            body = pa.BufferReader(zstandard.decompress(stream.read()))

        def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
            return np.frombuffer(body.read(count * np.dtype(dtype).itemsize), dtype)

        n_tokens, n_docs, n_ids, n_planes = read_section("<i8", 4).tolist()
        alphabet = read_section(ID_TYPE, n_ids)
        doc_ids = pa.array(read_section("<i8", n_docs), mask=read_section("?", n_docs))
        offsets = read_section("<i8", n_docs + 1)
        planes = [read_section("u1", (n_tokens + 7) // 8) for _ in range(n_planes)]
        return cls(doc_ids, offsets, WaveletMatrix(alphabet, planes, n_tokens))


def write_shards(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 2**21,
) -> "TokenShards":
    """Tokenize the documents, append ``end_id`` to each, and write them by ascending ``doc_id``.

    Documents are never split, so a shard has at most ``shard_tokens`` tokens unless a single
    document is longer. Null or empty text is encoded as just ``end_id``. Every row is written:
    null ids sort first, and duplicate ids are ordered by text. Other columns are ignored, empty
    input produces an empty manifest, and ``folder`` must be empty.
    """
    spark = documents.sparkSession
    files.require_empty(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, shard in enumerate(
            _build_shards(batches, encoder.value, end_id, shard_tokens)
        ):
            filename = f"shard-{partition_id:07d}-{index:06d}.wm"
            with files.atomic_write(folder, filename) as stream:
                stream.write(shard.to_bytes())
            counts = {"n_docs": [len(shard.doc_ids)], "n_tokens": [shard.tokens.size]}
            yield pa.record_batch(
                {
                    "task": pa.array([partition_id], pa.int32()),
                    "file": [filename],
                    **counts,
                }
            )

    write_results = materialize_as_table(
        documents.select(cast_id_to_long(), text_or_empty())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
    )
    manifest = with_prefix_sums(
        write_results, "task", F.col("file"), {"start": "n_tokens"}
    )
    manifest.drop("task").write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    doc_ids, tokens, n_tokens = [], [], 0

    def build_shard() -> Shard:
        offsets = sizes_to_offsets([len(ids) for ids in tokens])
        matrix = WaveletMatrix.build(np.concatenate(tokens))
        return Shard(pa.array(doc_ids, pa.int64()), offsets, matrix)

    for batch in split_text_batches(batches, 2 * SLICE_BYTES):
        flat_ids, offsets = encoder.encode_ended(batch["text"], end_id)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), np.split(flat_ids, offsets[1:-1])
        ):
            if tokens and n_tokens + len(ids) > shard_tokens:
                yield build_shard()
                doc_ids, tokens, n_tokens = [], [], 0
            doc_ids.append(doc_id)
            tokens.append(ids)
            n_tokens += len(ids)
    if tokens:
        yield build_shard()


class TokenShards:
    """Reads and searches a folder of shards. A ``position`` is a token offset into the corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.manifest = (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(escape_glob(f"{folder}/manifest"))
            .withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))
        )

    def documents(self) -> DataFrame:
        """Return each document's ``start`` and its ``ids`` as little-endian 32-bit integers."""

        def read_documents(shard: Shard, start: int) -> Iterator[dict]:
            ids = binary_array(shard.tokens.decode(), shard.offsets)
            yield {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "ids": ids,
            }

        return self._scan(read_documents, "doc_id long, start long, ids binary")

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count occurrences of each token id, using one rank query per id and shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, _start: int) -> Iterator[dict]:
            yield {
                "token_id": unique_ids,
                "n": np.fromiter(map(shard.tokens.count, unique_ids), np.int64),
            }

        counts = self._scan(count_tokens, "token_id long, n long")
        return counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Find every occurrence of a token id using wavelet matrix select queries.

        Returns the corpus ``position``, the ``doc_id`` and the ``offset`` within that document.
        """

        def find_occurrences(shard: Shard, start: int) -> Iterator[dict]:
            total = shard.tokens.count(token_id)
            for first_rank in range(0, total, _LOOKUPS_PER_CALL):
                ranks = np.arange(
                    first_rank, min(total, first_rank + _LOOKUPS_PER_CALL)
                )
                shard_positions = shard.tokens.select(token_id, ranks)
                doc_indices = (
                    np.searchsorted(shard.offsets, shard_positions, "right") - 1
                )
                yield {
                    "position": start + shard_positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": shard_positions - shard.offsets[doc_indices],
                }

        return self._scan(find_occurrences, "position long, doc_id long, offset long")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each ``position``, dropping out-of-range positions."""

        def lookup_tokens(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            tokens = Shard.load(key[0].as_py()).tokens
            start = key[1].as_py()
            for batch in batches:
                ids = tokens.access(batch["position"].to_numpy() - start).astype(
                    np.int64
                )
                yield pa.record_batch({"position": batch["position"], "token_id": ids})

        first_range = f"start DIV {_TOKENS_PER_RANGE}"
        last_range = f"(start + n_tokens) DIV {_TOKENS_PER_RANGE}"
        shard_ranges = self.manifest.selectExpr(
            "*",
            f"explode(sequence({first_range}, {last_range})) AS stretch",
            f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt",
        )
        return (
            positions.select(cast_id_to_long("position"))
            .selectExpr(
                "position",
                f"position DIV {_TOKENS_PER_RANGE} AS stretch",
                f"pmod(hash(position), {_NUM_SALTS}) AS salt",
            )
            .join(shard_ranges, ["stretch", "salt"])
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("file", "start", "salt")
            .applyInArrow(lookup_tokens, "position long, token_id long")
        )

    def _scan(
        self, process_shard: Callable[[Shard, int], Iterator[dict]], schema: str
    ) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from map(
                        pa.record_batch,
                        process_shard(Shard.load(row["file"]), row["start"]),
                    )

        n_shards = self.manifest.count()
        parallelism = self.manifest.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(1, min(n_shards, parallelism), n_shards // _SHARDS_PER_TASK)
        return self.manifest.repartition(n_partitions).mapInArrow(
            scan_partition, schema
        )
