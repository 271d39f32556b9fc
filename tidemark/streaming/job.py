"""Common setup for streaming jobs: output directory, checkpoint location and trigger."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.sinks.tables import Table

# Caches a DataFrame shared by several outputs, so that it is computed only once.
CacheFn = Callable[[DataFrame], DataFrame]


@contextmanager
def micro_batch_cache(batch_session: SparkSession) -> Iterator[CacheFn]:
    """Cache DataFrames for the duration of one micro-batch, in the stream's isolated session.

    The cache is too short-lived to benefit from compression. Cached partitions become output
    files, so adaptive query execution is allowed to coalesce them.
    """
    batch_session.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
    batch_session.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    )
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield cache


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one output directory.

    Restarting a job on the same directory resumes it from its checkpoint. The job becomes the
    primary writer of its ``Table`` attributes, so they are compacted automatically while it runs.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = str(output).rstrip("/")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the stream to this job's sinks."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        for table in vars(self).values():
            if isinstance(table, Table):
                table.claim()
        return (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        self.start(stream_df).awaitTermination()
        return self
