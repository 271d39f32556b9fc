"""Streaming jobs that evaluate each reading: late-data routing, running stats and range alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import figures
from tidemark.functions.time import SIX_HOURS, WINDOW_MS, Windows
from tidemark.functions.values import is_normal
from tidemark.operators.lateness import mark_late
from tidemark.operators.slices import WindowAggregate, Frame, running
from tidemark.operators.statistics import running_statistics
from tidemark.sinks.tables import KeyedTable, Table
from tidemark.streaming.backlog import BacklogTable
from tidemark.streaming.open_windows import (
    OPEN_WINDOWS_SCHEMA,
    build_partials,
    merge_window_partials,
    to_state_rows,
)
from tidemark.streaming.ordered import OrderedBatch, OrderedJob


class LateSplitJob(OrderedJob):
    """Routes each reading to the ``on_time`` or ``late`` table."""

    def __init__(
        self, spark: SparkSession, output: str, windows: Windows = SIX_HOURS
    ) -> None:
        super().__init__(spark, output, None, windows)
        self.windows = windows
        self.on_time = Table(spark, f"{self.output}/on_time", schemas.READING_FIELDS)
        self.late = Table(spark, f"{self.output}/late", schemas.READING_FIELDS)

    def advance(self, batch: OrderedBatch) -> None:
        flagged_df = mark_late(batch.rows, self.windows)
        is_late = F.col("is_late") | self.windows.closed_at(F.lit(batch.before.ts_ms))
        batch.emit(self.on_time, flagged_df.filter(~is_late))
        batch.emit(self.late, flagged_df.filter(is_late))


class RunningStatisticsJob(OrderedJob):
    """Emits a window's running statistics, one row per on-time reading, when the window closes.

    Each row is computed once, when its reading arrives. Rows for the open window are buffered
    in a separate table, so the cost of a batch does not grow with the size of that window.
    """

    def __init__(
        self, spark: SparkSession, output: str, length_ms: int = WINDOW_MS
    ) -> None:
        self.windows = Windows(length_ms)
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, self.windows)
        schema = (
            f"arrival_seq BIGINT, window_start TIMESTAMP, {schemas.AGGREGATE_FIELDS}"
        )
        self.figures = Table(spark, f"{self.output}/figures", schema)
        self._waiting = BacklogTable(spark, f"{self.output}/_waiting", schema)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        on_time_df = mark_late(build_partials(batch, batch.rows), self.windows).filter(
            "NOT is_late"
        )
        stats_df = running_statistics(on_time_df)
        if batch.before.arrival_seq is not None:
            stats_df = stats_df.filter(f"arrival_seq > {batch.before.arrival_seq}")

        open_window_ms = self._window_of(batch.after.ts_ms)
        if open_window_ms == self._window_of(batch.before.ts_ms):
            batch.emit(self._waiting, stats_df)
        else:
            batch.writes.append(lambda: self._release(stats_df, open_window_ms, batch))
        return to_state_rows(
            merge_window_partials(on_time_df.filter("NOT is_closed"), by_sensor=False)
        )

    def _release(
        self, stats_df: DataFrame, open_window_ms: int, batch: OrderedBatch
    ) -> None:
        """Flush the backlog, and only then overwrite it with the new open window's rows."""
        is_open = F.expr(f"unix_millis(window_start) = {open_window_ms}")
        closed_df = (
            stats_df.filter(~is_open).drop("n").unionByName(self._waiting.before(batch))
        )
        self.figures.append(closed_df, batch.token)
        self._waiting.replace(stats_df.filter(is_open), batch.token)
        self._waiting.withdraw_superseded()

    def _window_of(self, ts_ms: int | None) -> int | None:
        return None if ts_ms is None else ts_ms - ts_ms % self.windows.length_ms


class RangeAlertJob(OrderedJob):
    """Maintains one alert row per run of consecutive out-of-range readings from a sensor.

    An alert is inserted in the batch in which it opens, and updated until it clears.
    """

    _FIGURES = "n BIGINT, min_value INT, max_value INT"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            spark, output, f"sensor_id BIGINT, arrival_seq BIGINT, {self._FIGURES}"
        )
        schema = (
            f"sensor_id BIGINT, first_seq BIGINT, cleared_seq BIGINT, {self._FIGURES}"
        )
        self.alerts = KeyedTable(
            spark, f"{self.output}/alerts", schema, ["sensor_id", "first_seq"]
        )

    def advance(self, batch: OrderedBatch) -> DataFrame:
        normal_seq = F.when(is_normal(), F.col("arrival_seq")).alias("normal_seq")
        new_df = batch.rows.select(
            "sensor_id", "arrival_seq", normal_seq, *figures.init_accumulator()
        )
        combined_df = batch.with_carried(new_df)
        # Group out-of-range readings into alerts by their sensor's next normal reading.
        next_normal_seq = WindowAggregate("min", "normal_seq", Frame.AFTER)
        alerts_df = batch.keep(
            running(
                combined_df, ["sensor_id"], ["arrival_seq"], cleared_seq=next_normal_seq
            )
            .filter("normal_seq IS NULL")
            .groupBy("sensor_id", "cleared_seq")
            .agg(F.expr("min(arrival_seq) AS first_seq"), *figures.merge())
        )
        batch.emit(self.alerts, alerts_df)
        return alerts_df.filter("cleared_seq IS NULL").selectExpr(
            "sensor_id", "first_seq AS arrival_seq", "n", "min_value", "max_value"
        )
