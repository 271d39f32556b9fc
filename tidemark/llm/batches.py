"""Transfer text between Spark, Arrow and NumPy in size-limited batches.

Variable-length values are stored as one flat array plus ``offsets``: value ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20

# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
ROW_BYTES = 256


def text_or_empty(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def cast_id_to_long(column: str = "doc_id") -> Column:
    """Cast an ID column of any integer type to a 64-bit integer."""
    return F.col(column).cast("long").alias(column)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code, so executors do not need the package installed.

    Each Python worker deserializes it once and caches it across tasks.
    """
    pickled = cloudpickle.dumps(value)

    class PickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (pickled,)

    return spark.sparkContext.broadcast(PickleWrapper())


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. An oversized value gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
    limit: int = SLICE_BYTES,
    row_bytes: int = ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``limit`` bytes of ``text``, or a single row."""
    for batch in batches:
        for row_slice in split_ranges_by_size(
            byte_lengths(batch["text"]) + row_bytes, limit
        ):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each value, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per offset range of a flat numeric array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
