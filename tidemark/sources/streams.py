"""Streaming file sources, always with an explicit schema and a bounded micro-batch size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tidemark import limits
from tidemark.operators.slices import RangeSlices
from tidemark.schemas import INPUT_SCHEMAS
from tidemark.scratch import scratch_folder
from tidemark.sinks.folder import Folder, escape_glob
from tidemark.sinks.queue import QueueFolder
from tidemark.sources.tables import read_path

# By default, Spark ignores a new file modified over a week before the newest one it has seen.
_MAX_FILE_AGE = "3650000d"


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: float = math.inf,
) -> DataFrame:
    """Stream Parquet files from a directory recursively, oldest first and regardless of age.

    ``bytes_per_batch`` can lower the configured batch size. A table that has been overwritten is
    rejected, since its directory still contains the superseded rows.
    """
    last_overwrite = Folder(spark, path).last_name("commit=*-all-*")
    if last_overwrite and not last_overwrite.startswith(f"commit={0:010d}"):
        raise ValueError(
            f"{path} also holds superseded rows; replay it, or stream an export of it"
        )
    reader = _create_stream_reader(spark, schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = math.ceil(min(bytes_per_batch, _get_max_batch_bytes(spark)))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table ``<data_dir>/<name>.parquet`` with no ordering guarantee."""
    return _read_table_stream(
        spark, data_dir, name, maxBytesPerTrigger=_get_max_batch_bytes(spark)
    )


def replay_path(
    spark: SparkSession,
    path: str,
    schema: str,
    queue_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replay the rows at ``path`` in arrival order, regardless of file order or modification time.

    Rows are staged in a queue at ``queue_path``, in files of about the per-core batch size.
    Replaying into the same queue again appends only new arrivals, so a job can resume.
    """
    source_df = read_path(spark, path, schema)
    queue = QueueFolder(spark, queue_path, schema)
    queued_count, last_seq = (
        queue.read().selectExpr("count(*)", "max(arrival_seq)").first()
    )
    if queued_count:
        overlap_df = source_df.filter(f"arrival_seq <= {last_seq}")
        if not overlap_df.join(queue.read(), "arrival_seq", "left_anti").isEmpty():
            raise ValueError(
                f"{path} has gained arrivals before {last_seq}, which were replayed"
            )
        source_df = source_df.filter(f"arrival_seq > {last_seq}")
    num_files = math.ceil(
        Folder(spark, path).size() / limits.BATCH_BYTES_PER_CORE.of(spark)
    )
    queue.append(
        RangeSlices(source_df, [], ["arrival_seq"], min_slices=num_files).partition(
            source_df
        )
    )
    return stream_folder(spark, queue.folder.path, schema, files_per_batch)


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay the table ``<data_dir>/<name>.parquet`` in arrival order, for a single run.

    A table that fits in one micro-batch is read in place, since order within a batch does not
    matter. A larger table is first staged as a queue in the shared scratch directory.
    """
    if Folder(spark, data_dir).size(f"{name}.parquet") <= _get_max_batch_bytes(spark):
        return _read_table_stream(spark, data_dir, name)
    path = f"{data_dir}/{name}.parquet"
    return replay_path(spark, path, INPUT_SCHEMAS[name], scratch_folder(spark, name))


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    # A file stream rejects a single file as its path, but accepts a glob pattern that matches it.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return (
        _create_stream_reader(spark, INPUT_SCHEMAS[name])
        .options(**options)
        .parquet(pattern)
    )


def _create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    return spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return limits.BATCH_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
