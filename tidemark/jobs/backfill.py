"""Backfill the main job's tables from stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.time import SIX_HOURS, Windows
from tidemark.operators import messages
from tidemark.operators.lateness import mark_late
from tidemark.operators.latest import late_rows
from tidemark.operators.statistics import (
    DEFAULT_SENSOR_ID,
    tag_sensor,
    window_statistics,
)
from tidemark.scratch import materialize_as_table
from tidemark.sinks.tables import KeyedTable, Table, late_table, write_concurrently


class Backfill:
    """Batch job that rebuilds the ``statistics``, ``late`` and ``rejects`` tables.

    Closed windows match the streaming job's output for the same messages. Statistics also
    include the count ``n`` and a ``closed`` flag. Each run overwrites all three tables.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        keys = ["sensor_id", "window_start"]
        schema = f"sensor_id BIGINT, window_start TIMESTAMP, n BIGINT, {schemas.AGGREGATE_FIELDS}"
        self.statistics = KeyedTable(
            spark, f"{output}/statistics", f"{schema}, closed BOOLEAN", keys
        )
        self.late = late_table(spark, f"{output}/late")
        self.rejects = Table(spark, f"{output}/rejects", schemas.REJECTS_SCHEMA)

    def run(
        self,
        messages_df: DataFrame,
        windows: Windows = SIX_HOURS,
        include_open: bool = False,
        sensor_id: int = DEFAULT_SENSOR_ID,
    ) -> None:
        """Rebuild the tables from the stored messages in ``messages_df``.

        Messages are parsed once and materialized as a narrow table in the shared scratch
        directory. Only late readings and partial aggregates are shuffled.
        """
        parsed_df = materialize_as_table(
            messages.parse_messages(messages_df.drop("arrival_ms"), quarantine=True)
        )
        flagged_df = mark_late(
            tag_sensor(messages.decoded(parsed_df), sensor_id), windows
        )
        statistics_df = window_statistics(
            flagged_df, ["sensor_id"], include_open, closed=F.every("is_closed")
        )
        write_concurrently(
            messages_df.sparkSession,
            [
                lambda: self.statistics.replace(statistics_df),
                lambda: self.late.replace(late_rows(flagged_df.filter("is_late"))),
                lambda: self.rejects.replace(messages.select_rejected(parsed_df)),
            ],
        )
