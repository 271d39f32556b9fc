"""Streaming jobs that aggregate readings by window and emit each window once, when it closes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import figures
from tidemark.functions.time import SIX_HOURS, WINDOW_MS, Windows
from tidemark.operators.delivery import CLOCK_TOLERANCE_MS, is_future_timestamp
from tidemark.operators.lateness import flag_overdue, mark_late_per_sensor
from tidemark.operators.lookup import join_lookup
from tidemark.operators.slices import WindowAggregate, Frame, running
from tidemark.operators.statistics import window_start
from tidemark.sinks.tables import Table
from tidemark.streaming.backlog import BacklogTable
from tidemark.streaming.open_windows import (
    OPEN_WINDOWS_SCHEMA,
    build_partials,
    merge_window_partials,
    aggregate_marked_partials,
    aggregate_with_queue_watermark,
    aggregate_with_history,
    to_state_rows,
)
from tidemark.streaming.ordered import OrderedBatch, OrderedJob

_STATISTICS_WITH_COUNT_SCHEMA = f"n BIGINT, {schemas.AGGREGATE_FIELDS}"
_SENSOR_WINDOWS_SCHEMA = (
    f"sensor_id BIGINT, window_start TIMESTAMP, {_STATISTICS_WITH_COUNT_SCHEMA}"
)


class QueueWindowJob(OrderedJob):
    """Computes queue-wide statistics per window, with the ``arrival_seq`` that closed it."""

    def __init__(
        self, spark: SparkSession, output: str, length_ms: int = WINDOW_MS
    ) -> None:
        self.windows = Windows(length_ms)
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, self.windows)
        schema = (
            f"window_start TIMESTAMP, closing_seq BIGINT, {schemas.AGGREGATE_FIELDS}"
        )
        self.statistics = Table(spark, f"{self.output}/statistics", schema)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        result = aggregate_with_queue_watermark(batch, batch.rows, self.windows)
        next_arrival_seq = WindowAggregate("min", "arrival_seq", Frame.AFTER)
        windows_df = running(
            result.windows, [], ["window_ms"], closing_seq=next_arrival_seq
        )
        batch.emit(
            self.statistics,
            windows_df.filter("is_closed").select(
                window_start(), "closing_seq", *figures.finalize()
            ),
        )
        return result.open


class GracePeriodWindowJob(OrderedJob):
    """Computes per-sensor statistics using the queue watermark and a grace period for late data."""

    def __init__(self, spark: SparkSession, output: str, windows: Windows) -> None:
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, windows)
        self.windows = windows
        self.statistics = Table(
            spark, f"{self.output}/statistics", _SENSOR_WINDOWS_SCHEMA
        )
        self.late = Table(spark, f"{self.output}/late", schemas.READING_FIELDS)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        result = aggregate_with_queue_watermark(
            batch, batch.rows, self.windows, by_sensor=True
        )
        batch.emit(self.statistics, result.closed)
        batch.emit(self.late, result.late)
        return result.open


class FutureTimestampGuardJob(OrderedJob):
    """Computes queue-wide statistics, quarantining future timestamps before they close windows."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        windows: Windows = SIX_HOURS,
        tolerance_ms: int = CLOCK_TOLERANCE_MS,
    ) -> None:
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, windows, tolerance_ms)
        self.windows = windows
        self.tolerance_ms = tolerance_ms
        schema = f"window_start TIMESTAMP, {_STATISTICS_WITH_COUNT_SCHEMA}"
        self.statistics = Table(spark, f"{self.output}/statistics", schema)
        self.late = Table(spark, f"{self.output}/late", schemas.READING_FIELDS)
        self.quarantine = Table(
            spark, f"{self.output}/quarantine", schemas.READINGS_SCHEMA
        )

    def advance(self, batch: OrderedBatch) -> DataFrame:
        is_future = is_future_timestamp(self.tolerance_ms)
        result = aggregate_with_queue_watermark(
            batch, batch.rows.filter(~is_future), self.windows
        )
        batch.emit(self.quarantine, batch.rows.filter(is_future))
        batch.emit(self.statistics, result.closed)
        batch.emit(self.late, result.late)
        return result.open


class TimeoutWindowJob(OrderedJob):
    """Computes per-sensor statistics, closing idle sensors' windows on an arrival-time timeout.

    A window closes when its sensor advances to a later window, or when any reading arrives
    ``timeout_ms`` after its end. Timeouts use the recorded ``arrival_ms``, so replays are
    deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length_ms: int = WINDOW_MS,
        timeout_ms: int = WINDOW_MS,
    ) -> None:
        self.timeout = Windows(length_ms, timeout_ms)
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, self.timeout)
        self.statistics = Table(
            spark, f"{self.output}/statistics", _SENSOR_WINDOWS_SCHEMA
        )
        self.late = Table(spark, f"{self.output}/late", schemas.READING_FIELDS)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        partials_df = build_partials(batch, batch.rows)
        with_timeout_df = flag_overdue(
            partials_df, {"timed_out": self.timeout}, clock="arrival_ms"
        )
        expired_before_batch = self.timeout.closed_at(F.lit(batch.before.arrival_ms))
        expired_after_batch = self.timeout.closed_at(F.lit(batch.after.arrival_ms))
        flagged_df = mark_late_per_sensor(
            with_timeout_df, Windows(self.timeout.length_ms)
        ).withColumns(
            {
                "is_late": F.expr("is_late OR timed_out") | expired_before_batch,
                "is_closed": F.expr("is_closed") | expired_after_batch,
            }
        )
        result = aggregate_marked_partials(batch, flagged_df)
        batch.emit(self.statistics, result.closed)
        batch.emit(self.late, result.late)
        return result.open


class DeduplicatedWindowJob(OrderedJob):
    """Computes per-sensor statistics using only the latest on-time version of each reading.

    A duplicate can change a value, and min/max aggregates cannot be retracted. Readings in an
    open window are therefore buffered in a backlog and deduplicated once, when it closes.
    """

    def __init__(
        self, spark: SparkSession, output: str, length_ms: int = WINDOW_MS
    ) -> None:
        self.windows = Windows(length_ms)
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, self.windows, "backlog")
        schema = "sensor_id BIGINT, window_start TIMESTAMP, n BIGINT, dropped_n BIGINT"
        self.statistics = Table(
            spark, f"{self.output}/statistics", f"{schema}, {schemas.AGGREGATE_FIELDS}"
        )
        backlog_schema = f"{schemas.READING_FIELDS}, window_ms BIGINT"
        self.waiting = BacklogTable(spark, f"{self.output}/_waiting", backlog_schema)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        flagged_df = mark_late_per_sensor(
            build_partials(batch, batch.rows), self.windows
        )
        on_time_df = flagged_df.filter("NOT is_late")
        windows_df = batch.keep(merge_window_partials(on_time_df, by_sensor=True))
        is_from_prior_batch = F.coalesce(
            F.col("arrival_seq") <= F.lit(batch.before.arrival_seq), F.lit(False)
        )
        new_df = on_time_df.filter(~is_from_prior_batch).withColumnRenamed(
            "max_value", "value"
        )
        windows_to_flush_df = windows_df.filter(
            F.col("is_closed") & is_from_prior_batch
        )
        open_windows_df = windows_df.filter("NOT is_closed")

        def write_statistics_and_backlog() -> None:
            flushed_df = _filter_readings_by_windows(
                windows_to_flush_df, self.waiting.before(batch)
            )
            closed_df = new_df.filter("is_closed").unionByName(
                flushed_df, allowMissingColumns=True
            )
            self.statistics.append(_deduplicate_and_aggregate(closed_df), batch.token)
            (open_row_count,) = open_windows_df.selectExpr(
                "coalesce(sum(n), 0)"
            ).first()
            filter_open = partial(_filter_readings_by_windows, open_windows_df)
            self.waiting.advance(
                batch, new_df.filter("NOT is_closed"), filter_open, open_row_count
            )

        batch.writes.append(write_statistics_and_backlog)
        return to_state_rows(open_windows_df)


def _filter_readings_by_windows(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings in the given sensor windows, skipping files that predate them all."""
    (first_seq,) = windows.selectExpr("min(arrival_seq)").first()
    pruned_df = readings.filter(F.col("arrival_seq") >= F.lit(first_seq))
    keys_df = windows.selectExpr("sensor_id", "window_ms", "true AS wanted")
    return (
        join_lookup(pruned_df, keys_df, ["sensor_id", "window_ms"])
        .filter("wanted")
        .drop("wanted")
    )


def _deduplicate_and_aggregate(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy("sensor_id", "window_ms", "ts_ms")
        .agg(
            F.expr("max_by(value, arrival_seq) AS value"),
            F.expr("count(*) - 1 AS copies"),
        )
        .groupBy("sensor_id", "window_ms")
        .agg(*figures.accumulate(), F.expr("sum(copies) AS dropped_n"))
        .select("sensor_id", window_start(), "n", "dropped_n", *figures.finalize())
    )


class SlidingWindowJob(OrderedJob):
    """Computes per-sensor statistics over spans of ``span_windows`` windows, sliding by one window.

    Readings are aggregated once per tumbling window. Each partial aggregate is then merged into
    every span that contains it, and is kept in state until the last of those has been emitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length_ms: int = WINDOW_MS,
        span_windows: int = 4,
    ) -> None:
        self.windows = Windows(length_ms)
        self.span_ms = span_windows * length_ms
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, self.windows, span_windows)
        schema = (
            f"sensor_id BIGINT, span_start TIMESTAMP, {_STATISTICS_WITH_COUNT_SCHEMA}"
        )
        self.statistics = Table(spark, f"{self.output}/statistics", schema)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        windows_df = aggregate_with_history(batch, self.windows)
        slide_ms = self.windows.length_ms
        span_ms = self.span_ms
        span_ends_expr = (
            f"sequence(window_ms + {slide_ms}, window_ms + {span_ms}, {slide_ms}L)"
        )
        spans_df = (
            windows_df.selectExpr("*", f"explode({span_ends_expr}) AS end_ms")
            .filter(
                "end_ms <= open_ms AND (was_open_ms IS NULL OR end_ms > was_open_ms)"
            )
            .groupBy(
                "sensor_id",
                F.expr(f"timestamp_millis(end_ms - {span_ms}) AS span_start"),
            )
            .agg(*figures.merge())
            .select("sensor_id", "span_start", "n", *figures.finalize())
        )
        batch.emit(self.statistics, spans_df)
        return to_state_rows(windows_df.filter(f"window_ms + {span_ms} > open_ms"))
