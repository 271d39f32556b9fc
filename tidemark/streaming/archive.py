"""Streaming jobs that archive every row. Spark's file sink commits each batch exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidemark import schemas
from tidemark.functions import lines
from tidemark.functions.time import arrival_day
from tidemark.streaming.job import StreamJob


class MessageArchiveJob(StreamJob):
    """Archives raw queue messages to the ``messages`` directory, partitioned by arrival day."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.withColumn("arrival_day", arrival_day())
            .writeStream.format("parquet")
            .partitionBy("arrival_day")
            .option("path", f"{self.output}/messages")
        )

    def read(self) -> DataFrame:
        """Read the archived messages. Filter on ``arrival_day`` for partition pruning."""
        schema = f"{schemas.MESSAGES_SCHEMA}, arrival_day STRING"
        return self.spark.read.schema(schema).parquet(f"{self.output}/messages")


class ReadingLogJob(StreamJob):
    """Logs every reading as a line of text in the ``log`` directory."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = stream_df.select(lines.format_reading_line())
        return lines_df.writeStream.format("text").option("path", f"{self.output}/log")

    def read(self) -> DataFrame:
        """Read the lines logged so far."""
        return self.spark.read.schema(schemas.LINES_SCHEMA).text(f"{self.output}/log")
