"""A file-based queue that a file stream consumes in arrival order."""

import time

from pyspark.sql import DataFrame

from tidemark.sinks.folder import Folder
from tidemark.sinks.tables import Table


class QueueFolder(Table):
    """An append-only table for rows partitioned into consecutive ranges of ``arrival_seq``.

    A file stream reads the oldest file first, so each partition's file is given a later
    modification time than the previous one.
    """

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Unsupported: a consumer would ingest the rewritten files as new rows."""
        raise ValueError("a queue can only be appended to")

    def compact(self) -> None:
        """Unsupported: a consumer relies on the original files and their modification times."""
        raise ValueError("a queue can only be appended to")

    def _write(self, df: DataFrame, name: str) -> None:
        staging_dir = Folder(self.spark, self.folder / name)
        df.write.option("maxRecordsPerFile", 0).parquet(staging_dir.path)
        for file in sorted(
            staging_dir.names("part-*"), key=lambda file: int(file.split("-")[1])
        ):
            time.sleep(0.001)
            staging_dir.set_modified(file, time.time_ns() // 1_000_000)
