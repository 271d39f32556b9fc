"""Incremental aggregation shared by the window jobs: merging a batch into the open windows.

Each open window is stored in state as one partial aggregate, with its first arrival and latest
event time. Unioned with the next batch, these rows restore both the aggregates and the watermark.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import figures
from tidemark.functions.time import Windows
from tidemark.operators.lateness import mark_late, mark_late_per_sensor
from tidemark.operators.statistics import window_start
from tidemark.streaming.ordered import OrderedBatch

OPEN_WINDOWS_SCHEMA = (
    f"arrival_seq BIGINT, sensor_id BIGINT, ts_ms BIGINT, {schemas.PARTIAL_FIELDS}"
)


@dataclass(frozen=True)
class AggregatedBatch:
    """A batch's on-time readings as one partial aggregate per window, plus its late readings."""

    windows: DataFrame
    late: DataFrame

    @property
    def closed(self) -> DataFrame:
        """The final statistics of the windows that closed in this batch."""
        return self.windows.filter("is_closed").select(
            "sensor_id", window_start(), "n", *figures.finalize()
        )

    @property
    def open(self) -> DataFrame:
        """The open windows, as state rows for the next batch."""
        return to_state_rows(self.windows.filter("NOT is_closed"))


def build_partials(batch: OrderedBatch, readings_df: DataFrame) -> DataFrame:
    """Build a partial aggregate for each new reading and union them with the previous state."""
    id_cols = ["arrival_seq", "sensor_id", "ts_ms", "arrival_ms"]
    return batch.with_carried(readings_df.select(*id_cols, *figures.init_accumulator()))


def to_state_rows(partials_df: DataFrame) -> DataFrame:
    """Project partial aggregates to ``OPEN_WINDOWS_SCHEMA``."""
    return partials_df.selectExpr(
        "arrival_seq", "sensor_id", "ts_ms", *figures.PARTIAL_COLUMNS
    )


def merge_window_partials(on_time_df: DataFrame, by_sensor: bool) -> DataFrame:
    """Merge partial aggregates into one per window, either per sensor or for the whole queue."""
    return _merge_partials(
        on_time_df, "sensor_id" if by_sensor else "bigint(NULL) AS sensor_id"
    )


def aggregate_with_queue_watermark(
    batch: OrderedBatch,
    readings_df: DataFrame,
    windows: Windows,
    by_sensor: bool = False,
) -> AggregatedBatch:
    """Aggregate readings by window, and optionally by sensor, using a global watermark."""
    marked_df = mark_late(build_partials(batch, readings_df), windows)
    merged_df = batch.keep(
        merge_window_partials(marked_df.filter("NOT is_late"), by_sensor)
    )
    return AggregatedBatch(merged_df, _select_late_readings(marked_df))


def aggregate_with_sensor_watermarks(
    batch: OrderedBatch, readings_df: DataFrame, windows: Windows
) -> AggregatedBatch:
    """Aggregate readings by sensor and window, using per-sensor watermarks."""
    return aggregate_marked_partials(
        batch, mark_late_per_sensor(build_partials(batch, readings_df), windows)
    )


def aggregate_marked_partials(
    batch: OrderedBatch, marked_df: DataFrame
) -> AggregatedBatch:
    """Merge partial aggregates by sensor and window, when marking lateness required a sort.

    Late readings pass through the aggregation as single-row groups, so that all outputs reuse
    that sort without caching the whole batch again.
    """
    merged_df = batch.keep(
        _merge_partials(
            marked_df, "sensor_id", "is_late", "IF(is_late, arrival_seq, NULL)"
        )
    )
    return AggregatedBatch(
        merged_df.filter("NOT is_late"), _select_late_readings(merged_df)
    )


def aggregate_with_history(batch: OrderedBatch, windows: Windows) -> DataFrame:
    """Return partial aggregates by sensor and window, for jobs whose state includes closed windows.

    ``open_ms`` is the start of the sensor's open window, and ``was_open_ms`` is the start of the
    one open before this batch, if any. Windows in ``[was_open_ms, open_ms)`` closed in this batch.
    """
    marked_df = mark_late_per_sensor(build_partials(batch, batch.rows), windows)
    merged_df = batch.keep(
        merge_window_partials(marked_df.filter("NOT is_late"), by_sensor=True)
    )
    sensor_window = Window.partitionBy("sensor_id")
    prior_window_ms = F.when(
        F.col("arrival_seq") <= F.lit(batch.before.arrival_seq), F.col("window_ms")
    )
    return merged_df.withColumns(
        {
            "open_ms": F.max("window_ms").over(sensor_window),
            "was_open_ms": F.max(prior_window_ms).over(sensor_window),
        }
    )


def _merge_partials(marked_df: DataFrame, *key_exprs: str) -> DataFrame:
    return marked_df.groupBy(*map(F.expr, key_exprs), "window_ms", "is_closed").agg(
        F.expr("min(arrival_seq) AS arrival_seq"),
        F.expr("max(ts_ms) AS ts_ms"),
        *figures.merge(),
    )


def _select_late_readings(partials_df: DataFrame) -> DataFrame:
    late_df = partials_df.filter("is_late")
    return late_df.selectExpr("arrival_seq", "sensor_id", "ts_ms", "max_value AS value")
