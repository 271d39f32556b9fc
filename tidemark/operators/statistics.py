"""Event-time window statistics over readings flagged by the ``lateness`` operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import figures
from tidemark.functions.time import DAY_MS, WINDOW_MS, format_utc_date, floor_to
from tidemark.functions.values import INT_MAX, INT_MIN, is_normal, wrap_to_int
from tidemark.operators.lateness import CLOSED_ON_TIME_FILTER
from tidemark.operators.slices import WindowAggregate, Frame, RangeSlices

# Sensor ID used to store a queue's results when they are not grouped by sensor.
DEFAULT_SENSOR_ID = 1


def window_start() -> Column:
    """Convert ``window_ms`` to a timestamp column named ``window_start``."""
    return F.expr("timestamp_millis(window_ms) AS window_start")


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add an ``event_time`` timestamp column derived from ``ts_ms``."""
    return readings.withColumn("event_time", F.timestamp_millis("ts_ms"))


def tag_sensor(df: DataFrame, sensor_id: int = DEFAULT_SENSOR_ID) -> DataFrame:
    """Set ``sensor_id`` to the same value on every row."""
    return df.drop("sensor_id").selectExpr(f"{sensor_id}L AS sensor_id", "*")


def window_statistics(
    marked_df: DataFrame,
    keys: Sequence[str] = (),
    include_open: bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the count and statistics of on-time readings per ``keys`` and closed window.

    The open window is excluded, matching streaming output, unless ``include_open`` is set.
    ``extra_aggs`` adds named aggregates over the same readings.
    """
    return (
        marked_df.filter("NOT is_late" if include_open else CLOSED_ON_TIME_FILTER)
        .groupBy(*keys, "window_ms")
        .agg(
            *figures.accumulate(),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        .select(*keys, window_start(), *extra_aggs, "n", *figures.finalize())
    )


def daily_statistics(marked_df: DataFrame) -> DataFrame:
    """Compute statistics per UTC day over the on-time readings in closed windows."""
    return (
        marked_df.filter(CLOSED_ON_TIME_FILTER)
        .groupBy(floor_to("window_ms", DAY_MS).alias("day_ms"))
        .agg(*figures.accumulate())
        .select(format_utc_date("day_ms").alias("day"), *figures.finalize())
    )


def daily_records(stats_df: DataFrame) -> DataFrame:
    """Label window statistics by UTC date instead of window start, without re-aggregating."""
    day = format_utc_date("unix_millis(window_start)").alias("day")
    return stats_df.select("sensor_id", day, *figures.STATS_COLUMNS)


def running_statistics(
    partials_df: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Compute cumulative window statistics through each partial aggregate, in arrival order.

    Pass a known upper bound on the row count as ``max_rows`` to avoid an extra scan.
    """
    aggs = {
        f"running_{name}": WindowAggregate(function, name, Frame.THROUGH)
        for name, function in figures.MERGE_FUNCTIONS.items()
    }
    return (
        RangeSlices(partials_df, ["window_ms"], ["arrival_seq"], max_rows)
        .running(partials_df, **aggs)
        .withColumns(
            {name: F.expr(f"running_{name}") for name in figures.PARTIAL_COLUMNS}
        )
        .select("arrival_seq", window_start(), "n", *figures.finalize())
    )


def rank_top_sensors(sensor_stats_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sensors by average in each window, breaking ties by lowest ID.

    Spark applies the rank limit before the shuffle, so no task processes a whole window.
    """
    rank_sql = "row_number() OVER (PARTITION BY window_start ORDER BY avg_value DESC, sensor_id)"
    return sensor_stats_df.selectExpr(
        "window_start", f"{rank_sql} AS place", "sensor_id", "n", "avg_value"
    ).filter(f"place <= {top_n}")


def find_sum_overflows(stats_df: DataFrame) -> DataFrame:
    """Return windows whose sum overflows a 32-bit integer, with the wrapped sum and average."""
    return (
        stats_df.filter(f"sum_value < {INT_MIN} OR sum_value > {INT_MAX}")
        .withColumn("wrapped_sum", wrap_to_int("sum_value"))
        .withColumn("wrapped_avg", F.expr("wrapped_sum / n"))
        .drop("min_value", "max_value")
    )


def in_range_means(readings: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Compute the ``mean`` of normal-range values per sensor and window, including late ones.

    Output size grows with the time span covered, regardless of a sensor's reporting rate.
    """
    return (
        readings.filter(is_normal())
        .groupBy("sensor_id", floor_to("ts_ms", length_ms).alias("window_ms"))
        .agg(F.expr("avg(value) AS mean"))
    )
