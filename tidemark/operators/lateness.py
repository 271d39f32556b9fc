"""Detection of late readings and closed windows.

The watermark advances after every reading. A window closes when a reading arrives with an event
time at or beyond the window's end plus its grace period. Any subsequent readings for that window
are late. Spark's built-in watermark cannot express this: it advances only between micro-batches
and drops late rows instead of returning them.

Only the first arrival in each time bucket can close a window, and an aggregation finds those.
If they fit within the broadcast limit, each reading is joined to the arrival that closed its
window without shuffling the readings. Otherwise, a running maximum of the clock column is
computed in parallel slices.

The ``mark_late`` functions all add the same columns:

* ``window_ms``: the start of the reading's window;
* ``is_late``: the window had closed when the reading arrived;
* ``is_closed``: the window has closed by the end of the input.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import limits
from tidemark.functions.time import SIX_HOURS, Windows, floor_to, time_sort_key
from tidemark.operators.slices import WindowAggregate, Frame, running
from tidemark.scratch import materialize

# Selects the readings included in a window's statistics.
CLOSED_ON_TIME_FILTER = "is_closed AND NOT is_late"


def mark_late(readings: DataFrame, windows: Windows = SIX_HOURS) -> DataFrame:
    """Flag late readings using a global watermark shared by all sensors."""
    return mark_late_and_count(readings, windows)[0]


def mark_late_and_count(
    readings: DataFrame, windows: Windows = SIX_HOURS
) -> tuple[DataFrame, int | None]:
    """Return the :func:`mark_late` result and the row count, if computed as a by-product."""
    flagged_readings, row_count = _flag_and_count(
        readings, {"is_late": windows}, "ts_ms"
    )
    window_cols = {
        "window_ms": windows.start(),
        "is_closed": windows.closed_at(F.col("reached_ms")),
    }
    return flagged_readings.withColumns(window_cols), row_count


def mark_late_per_sensor(
    readings: DataFrame, windows: Windows = SIX_HOURS
) -> DataFrame:
    """Flag late readings using a separate watermark for each sensor.

    The lookup table has one row per sensor and window. Its size is estimated first with a
    sketch, to within a few percent and without shuffling the readings.
    """
    windowed_readings = readings.withColumn("window_ms", windows.start())
    (lookup_size,) = windowed_readings.selectExpr(
        "approx_count_distinct(xxhash64(sensor_id, window_ms))"
    ).first()
    is_grace_aligned = windows.grace_ms % windows.length_ms == 0
    if (
        lookup_size > limits.BROADCAST_ROWS.of(readings.sparkSession)
        or not is_grace_aligned
    ):
        return mark_late_by_trace(readings, windows, keys=("sensor_id",))

    closing_frame = (
        Window.partitionBy("sensor_id")
        .orderBy(F.desc("window_ms"))
        .rangeBetween(Window.unboundedPreceding, -windows.lifetime_ms)
    )
    closing_arrivals = (
        windowed_readings.groupBy("sensor_id", "window_ms")
        .agg(F.expr("min(arrival_seq) AS first_seq"))
        .select(
            "sensor_id",
            "window_ms",
            F.min("first_seq").over(closing_frame).alias("closer"),
        )
    )
    flag_cols = {
        "is_late": F.expr("coalesce(arrival_seq > closer, false)"),
        "is_closed": F.expr("closer IS NOT NULL"),
    }
    joined_df = windowed_readings.join(
        F.broadcast(closing_arrivals), ["sensor_id", "window_ms"], "left"
    )
    return joined_df.withColumns(flag_cols).drop("closer")


def mark_late_by_trace(
    readings: DataFrame, windows: Windows, keys: tuple[str, ...]
) -> DataFrame:
    """Flag late readings by per-group watermark, keeping :func:`with_clock_progress` columns."""
    return with_clock_progress(readings, keys).withColumns(
        {
            "window_ms": windows.start(),
            "is_late": windows.closed_at(F.col("earlier_max_ms")),
            "is_closed": windows.closed_at(F.col("reached_ms")),
        }
    )


def with_clock_progress(
    readings: DataFrame, keys: tuple[str, ...] = (), clock: str = "ts_ms"
) -> DataFrame:
    """Add the maximum ``clock`` over earlier arrivals and over all arrivals in each group.

    The columns are ``earlier_max_ms`` (null for the first arrival) and ``reached_ms``.
    ``arrival_seq`` may also be a struct of a time and a tie-breaker, compared in that order.
    """
    fields = _arrival_fields(readings)
    order_cols = {
        f"arrival_seq_{field}": F.col(f"arrival_seq.{field}") for field in fields
    }
    return running(
        readings.withColumns(order_cols),
        keys,
        list(order_cols) or ["arrival_seq"],
        earlier_max_ms=WindowAggregate("max", clock, Frame.BEFORE),
        reached_ms=WindowAggregate("max", clock, Frame.WHOLE),
    ).drop(*order_cols)


def flag_overdue(
    readings: DataFrame, rules: Mapping[str, Windows], clock: str = "ts_ms"
) -> DataFrame:
    """Add a flag per rule, true if an earlier arrival's ``clock`` closed the reading's window.

    Also adds ``reached_ms``, a time that closes exactly the same windows as the full input.
    The lookup table has one row per time bucket, so it scales with the time range rather than
    the row count. With or without the broadcast, the result is cheap to read more than once.
    """
    return _flag_and_count(readings, rules, clock)[0]


def _flag_and_count(
    readings: DataFrame, rules: Mapping[str, Windows], clock: str
) -> tuple[DataFrame, int | None]:
    spark = readings.sparkSession
    bucket_ms = math.gcd(
        *(ms for rule in rules.values() for ms in (rule.length_ms, rule.grace_ms))
    )
    bucketed_readings = readings.withColumn("tick_ms", floor_to("ts_ms", bucket_ms))
    broadcast_limit = limits.BROADCAST_ROWS.of(spark)
    first_arrivals = (
        bucketed_readings.groupBy(
            "tick_ms", floor_to(clock, bucket_ms).alias("clock_ms")
        )
        .agg(_first_arrival(readings).alias("arrival_seq"), F.expr("count(*) AS n"))
        .limit(broadcast_limit + 1)
        .toArrow()
    )
    if len(first_arrivals) > broadcast_limit:
        flag_cols = {
            name: rule.closed_at(F.col("earlier_max_ms"))
            for name, rule in rules.items()
        }
        return (
            materialize(
                with_clock_progress(readings, clock=clock).withColumns(flag_cols)
            ),
            None,
        )

    closing_arrivals, reached_ms = _closing_arrivals(first_arrivals, rules)
    flag_cols = {
        name: F.expr(f"coalesce(arrival_seq > closer_{name}, false)") for name in rules
    }
    flagged_readings = (
        bucketed_readings.join(
            F.broadcast(spark.createDataFrame(closing_arrivals)), "tick_ms", "left"
        )
        .withColumns({**flag_cols, "reached_ms": F.lit(reached_ms).cast("long")})
        .drop(*closing_arrivals.column_names)
    )
    return flagged_readings, int(first_arrivals["n"].to_numpy().sum())


def _arrival_fields(readings: DataFrame) -> list[str]:
    """Return the field names of ``arrival_seq``, or an empty list if it is not a struct."""
    return getattr(readings.schema["arrival_seq"].dataType, "names", [])


def _first_arrival(readings: DataFrame) -> Column:
    """Return a group's minimum ``arrival_seq``, avoiding a sort even if it is a struct."""
    field_paths = {field: f"arrival_seq.{field}" for field in _arrival_fields(readings)}
    if not field_paths:
        return F.min("arrival_seq")
    sort_key = time_sort_key(*field_paths.values())
    return F.struct(
        *(F.min_by(path, sort_key).alias(field) for field, path in field_paths.items())
    )


def _closing_arrivals(
    first_arrivals: pa.Table, rules: Mapping[str, Windows]
) -> tuple[pa.Table, int | None]:
    """Return the window-closing arrival per time bucket and rule, and the maximum ``clock_ms``."""
    buckets = np.unique(first_arrivals["tick_ms"].to_numpy())
    sorted_arrivals = first_arrivals.drop_null().sort_by("arrival_seq")
    running_max_ms = np.maximum.accumulate(sorted_arrivals["clock_ms"].to_numpy())
    lookup_cols = {"tick_ms": buckets}
    for name, rule in rules.items():
        indices = np.searchsorted(
            running_max_ms, buckets - buckets % rule.length_ms + rule.lifetime_ms
        )
        closing_indices = pa.array(indices, mask=indices == len(running_max_ms))
        lookup_cols[f"closer_{name}"] = sorted_arrivals["arrival_seq"].take(
            closing_indices
        )
    return pa.table(lookup_cols), (
        int(running_max_ms[-1]) if len(running_max_ms) else None
    )
