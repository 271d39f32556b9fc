"""Shared test data and helpers for building small inputs."""

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark import limits, schemas
from tidemark.functions.time import HOUR_MS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("ms", "UTC"),
}

NEW_YEAR_MS = 1704067200000


def at(hours: float) -> int:
    """Return the timestamp ``hours`` after 2024-01-01 00:00 UTC, in epoch milliseconds."""
    return NEW_YEAR_MS + round(hours * HOUR_MS)


def make_readings(
    *points: tuple[int, int], sensor_id: int = 1, first_seq: int = 1
) -> list[tuple]:
    """Build ``readings`` rows from ``(ts_ms, value)`` pairs given in arrival order."""
    return [
        (seq, sensor_id, *point, None) for seq, point in enumerate(points, first_seq)
    ]


# Covers every windowing and late-data rule.
GOLDEN_READINGS = make_readings(
    (at(0), 10),  # window start is inclusive
    (at(6) - 1, 30),  # a reading in the last millisecond does not close the window
    (at(3), 20),  # out of order, but its window is still open
    (at(6), 40),  # closes the 00:00 window
    (at(5), 99),  # late
    (at(7), 5),
    (at(7), 5),  # duplicates are counted
    (at(5), 77),  # late, with the same timestamp as the previous late reading
    (at(18), -7),  # closes the 06:00 window and the empty 12:00 window
    (at(13), 50),  # late for an empty window
    (at(24), 8),  # closes the 18:00 window; its own window stays open
)
GOLDEN_STATISTICS = [
    (1, at(0), 60, 10, 30, 20.0),
    (1, at(6), 50, 5, 40, 50 / 3),
    (1, at(18), -7, -7, -7, -7.0),
]
GOLDEN_LATE_TABLE = [(1, at(5), 77), (1, at(13), 50)]


def to_messages(readings: Iterable[tuple]) -> list[tuple]:
    """Encode readings as ``messages`` rows."""
    return [
        (seq, sensor_id, f"{value} {ts}".encode(), arrival_ms)
        for seq, sensor_id, ts, value, arrival_ms in readings
    ]


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Pass timestamps as epoch milliseconds."""
    fields = [column.split() for column in schema.split(",")]
    columns = {}
    for index, (name, sql_type) in enumerate(fields):
        column = pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
        columns[name] = (
            column.cast(pa.timestamp("us", "UTC"))
            if sql_type == "TIMESTAMP"
            else column
        )
    return pa.table(columns)


def frame(
    spark: SparkSession, rows: Sequence[tuple], schema: str = schemas.READINGS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(arrow_table(rows, schema))


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input table's rows without Spark. The table must have no TIMESTAMP columns."""
    columns = [
        column.split()[0] for column in schemas.INPUT_SCHEMAS[table_name].split(",")
    ]
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_stream_files(directory: Path, *tables: pa.Table) -> None:
    """Add one Parquet file per table, with the increasing mtimes a file stream source expects."""
    directory.mkdir(exist_ok=True)
    for table in tables:
        file_index = len(os.listdir(directory))
        staging_path = directory / "_landing"
        pq.write_table(table, staging_path)
        os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
        staging_path.rename(directory / f"{file_index}.parquet")


@contextmanager
def lowered_limits(spark: SparkSession, slice_rows: int = 150) -> Iterator[None]:
    """Temporarily lower limits to force group splits, multiple micro-batches and shuffle joins."""
    overrides = {
        limits.BROADCAST_ROWS: 1,
        limits.MIN_SLICE_ROWS: 1,
        limits.MAX_SLICE_ROWS: slice_rows,
        limits.BATCH_BYTES_PER_CORE: 32_000 // spark.sparkContext.defaultParallelism,
        limits.HISTOGRAM_VALUES: 20,
        limits.BLOCK_SENSORS: 2,
    }
    for limit, value in overrides.items():
        spark.conf.set(limit.key, str(value))
    try:
        yield
    finally:
        for limit in overrides:
            spark.conf.unset(limit.key)
