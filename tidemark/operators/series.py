"""Per-sensor event-time series: resampling, rolling statistics, downsampling and gap filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import figures
from tidemark.functions.time import MINUTE_MS, WINDOW_MS, floor_to, time_sort_key
from tidemark.operators.slices import WindowAggregate, Frame, RangeSlices, running
from tidemark.operators.statistics import window_start

GRID_MS = 15 * MINUTE_MS

# Maximum number of windows that a single row is exploded into when filling gaps.
_FILL_CHUNK = 4096


def resample(
    readings: DataFrame, grid_ms: int = GRID_MS, max_gap_ms: int = WINDOW_MS
) -> DataFrame:
    """Resample readings to multiples of ``grid_ms`` using linear interpolation.

    Duplicate timestamps keep the latest arrival. Gaps longer than ``max_gap_ms`` are not filled.
    """
    points = running(
        readings.selectExpr("sensor_id", "ts_ms", "value", "~arrival_seq AS age"),
        ["sensor_id"],
        ["ts_ms", "age"],
        previous=WindowAggregate(
            "max", "struct(ts_ms, ~age AS arrival_seq, value)", Frame.BEFORE
        ),
    ).filter("previous.ts_ms IS DISTINCT FROM ts_ms")
    lower_bound_sql = (
        f"IF(ts_ms - previous.ts_ms <= {max_gap_ms}, previous.ts_ms, ts_ms - 1)"
    )
    interpolation_sql = """previous.value + (double(value) - previous.value)
        * (grid_ms - previous.ts_ms) / (ts_ms - previous.ts_ms)"""
    return (
        points.withColumn(
            "first_ms", floor_to(f"{lower_bound_sql} + {grid_ms}", grid_ms)
        )
        .filter("first_ms <= ts_ms")
        .selectExpr("*", f"explode(sequence(first_ms, ts_ms, {grid_ms}L)) AS grid_ms")
        .selectExpr(
            "sensor_id",
            "grid_ms",
            f"IF(grid_ms = ts_ms, double(value), {interpolation_sql}) AS value",
            "grid_ms != ts_ms AS interpolated",
        )
    )


def trailing_statistics(readings: DataFrame, span_ms: int = WINDOW_MS) -> DataFrame:
    """Compute per-sensor rolling statistics over the ``span_ms`` ending at each reading.

    A sliding frame would rescan the span for each row, which is quadratic for a high-rate sensor.
    Instead, time is split into blocks of ``span_ms``, so every span is the tail of one block plus
    the head of the next. Each reading is duplicated into the next block, and one running
    aggregate in each direction computes the two parts.
    """
    exploded_df = readings.selectExpr(
        "sensor_id", "arrival_seq", "value", "ts_ms", "explode(array(0, 1)) AS own"
    ).select(
        "sensor_id",
        floor_to(f"ts_ms + (1 - own) * {span_ms}L", span_ms).alias("block_ms"),
        F.expr(f"pmod(ts_ms, {span_ms}L) AS offset_ms"),
        "own",
        "arrival_seq",
        "value",
    )
    head_aggs, tail_aggs, combined_cols = {}, {}, {}
    for name, function in figures.MERGE_FUNCTIONS.items():
        input_sql = "1L" if name == "n" else "value"
        head_agg = WindowAggregate(
            function, f"IF(own = 1, {input_sql}, NULL)", Frame.THROUGH_TIES
        )
        tail_agg = WindowAggregate(
            function, f"IF(own = 0, {input_sql}, NULL)", Frame.AFTER
        )
        head_aggs[f"head_{name}"], tail_aggs[f"tail_{name}"] = head_agg, tail_agg
        combined_cols[name] = head_agg.combine(f"head_{name}", f"tail_{name}")

    slices = RangeSlices(
        exploded_df, ["sensor_id", "block_ms"], ["offset_ms", "own", "arrival_seq"]
    )
    with_tails_df = slices.running(exploded_df, **tail_aggs).filter("own = 1")
    return (
        slices.extend(with_tails_df, exploded_df.filter("own = 1"), **head_aggs)
        .withColumns({"ts_ms": F.expr("block_ms + offset_ms"), **combined_cols})
        .select("arrival_seq", "sensor_id", "ts_ms", "n", *figures.finalize())
    )


def downsample_m4(readings: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Return the first, last, minimum and maximum point for each sensor and window.

    These four render the same line as all points when a window is one pixel wide (Jugel et al.,
    "M4: A Visualization-Oriented Time Series Data Aggregation", 2014). A value and its offset in
    the window are packed into one 64-bit sort key, which limits windows to about 49 days.
    """
    if not 1 <= length_ms <= 2**32:
        raise ValueError("length_ms must lie between 1 and 2**32")
    offset_sql = f"pmod(ts_ms, {length_ms}L)"
    selectors = {
        "first": (F.min_by, "in_time"),
        "last": (F.max_by, "in_time"),
        "low": (F.min_by, "rising"),
        "high": (F.min_by, "falling"),
    }
    sort_keys = {
        "in_time": time_sort_key(offset_sql, "arrival_seq"),
        "rising": F.expr(f"value * {length_ms}L + {offset_sql}"),
        "falling": F.expr(f"~value * {length_ms}L + {offset_sql}"),
    }
    aggs = {
        f"{name}_{suffix}": function(column, sort_key)
        for name, (function, sort_key) in selectors.items()
        for column, suffix in (("ts_ms", "ms"), ("value", "value"))
    }
    return (
        readings.withColumns(sort_keys)
        .groupBy("sensor_id", floor_to("ts_ms", length_ms).alias("window_ms"))
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select("sensor_id", window_start(), *aggs)
    )


def fill_gaps(stats_df: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Add the missing windows between each sensor's first and last, forward-filling the average.

    A faulty clock can create a gap of centuries, so gaps are split into chunks and
    repartitioned across the cluster before they are filled.
    """
    over_clause = "OVER (PARTITION BY sensor_id ORDER BY window_start)"
    parallelism = stats_df.sparkSession.sparkContext.defaultParallelism
    chunk_ms = _FILL_CHUNK * length_ms
    windows_sql = (
        f"sequence(chunk_ms, least(until_ms, chunk_ms + {chunk_ms - 1}), {length_ms}L)"
    )
    return (
        stats_df.selectExpr(
            "sensor_id",
            "avg_value",
            "unix_millis(window_start) AS stored_ms",
            f"unix_millis(lead(window_start) {over_clause}) AS next_ms",
            f"last(avg_value) IGNORE NULLS {over_clause} AS shown_avg",
        )
        .withColumn("until_ms", F.expr("coalesce(next_ms - 1, stored_ms)"))
        .selectExpr(
            "*", f"explode(sequence(stored_ms, until_ms, {chunk_ms}L)) AS chunk_ms"
        )
        .repartition(parallelism, "sensor_id", "chunk_ms")
        .selectExpr("*", f"explode({windows_sql}) AS window_ms")
        .select(
            "sensor_id",
            window_start(),
            F.expr("window_ms = stored_ms AS stored"),
            F.expr("IF(window_ms = stored_ms, avg_value, NULL) AS avg_value"),
            "shown_avg",
        )
    )
