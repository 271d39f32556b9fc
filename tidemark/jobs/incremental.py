"""Scheduled runs that merge new readings into existing statistics and late tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.figures import STATS_COLUMNS
from tidemark.functions.time import SIX_HOURS, Windows
from tidemark.operators.latest import late_rows
from tidemark.sinks.tables import (
    IMPORTED,
    VERSION,
    late_table,
    statistics_table,
    write_concurrently,
)
from tidemark.streaming.open_windows import (
    OPEN_WINDOWS_SCHEMA,
    aggregate_with_sensor_watermarks,
)
from tidemark.streaming.ordered import OrderedBatch, OrderedJob


class IncrementalMerge(OrderedJob):
    """Incrementally updates the ``statistics`` and ``late`` tables using per-sensor watermarks.

    Each run processes the readings that arrived since the last successful run and saves open
    windows as state for the next. A failed run leaves only upserts that the next run replays.
    """

    def __init__(
        self, spark: SparkSession, output: str, windows: Windows = SIX_HOURS
    ) -> None:
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, windows)
        self.windows = windows
        self.statistics = statistics_table(spark, f"{self.output}/statistics")
        self.late = late_table(spark, f"{self.output}/late")

    def start_from(self, statistics_df: DataFrame, late_df: DataFrame) -> None:
        """Import existing rows once. They never close a window or override a run's output."""
        version = F.lit(IMPORTED)
        write_concurrently(
            self.spark,
            [
                lambda: self.statistics.append(
                    statistics_df.withColumn(VERSION, version), "import"
                ),
                lambda: self.late.append(
                    late_df.withColumn(VERSION, version), "import"
                ),
            ],
        )

    def run(self, readings_df: DataFrame, up_to_seq: int | None = None) -> None:
        """Process new readings, optionally limited to ``arrival_seq <= up_to_seq``."""
        last_batch_id = self.state.last_batch()
        last_processed_seq = self.state.progress(last_batch_id).arrival_seq
        if last_processed_seq is not None:
            readings_df = readings_df.filter(f"arrival_seq > {last_processed_seq}")
        if up_to_seq is not None:
            readings_df = readings_df.filter(f"arrival_seq <= {up_to_seq}")
        if not readings_df.isEmpty():
            self.process(readings_df, last_batch_id + 1)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        result = aggregate_with_sensor_watermarks(batch, batch.rows, self.windows)
        batch.emit(self.statistics, result.closed)
        batch.emit(self.late, late_rows(result.late))
        return result.open

    def report(self) -> DataFrame:
        """Return the current statistics with each row's merge ``action``.

        The action is ``kept`` for an imported or upserted row, ``replaced`` if a run overwrote
        such a row, and ``inserted`` otherwise.
        """
        action_expr = f"""CASE
            WHEN {VERSION} IS NOT NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted'
        END AS action"""
        keys = self.statistics.keys
        existing_df = self.statistics.history().filter(f"{VERSION} IS NOT NULL")
        return (
            self.statistics.read_versioned()
            .join(
                existing_df.selectExpr(*keys, "true AS was_stored").distinct(),
                keys,
                "left",
            )
            .selectExpr(*keys, *STATS_COLUMNS, action_expr)
        )
