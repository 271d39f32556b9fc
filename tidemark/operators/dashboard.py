"""Dashboard time series built from the statistics and late tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS, WINDOW_MS, floor_to


def panels(
    statistics_df: DataFrame, late_df: DataFrame, length_ms: int = WINDOW_MS
) -> DataFrame:
    """Return one row per data point, with ``panel``, ``sensor_id``, ``ts`` and ``value``.

    * ``window_sum``, ``window_min``, ``window_max``, ``window_avg``: each stored window;
    * ``daily_sum``, ``daily_min``, ``daily_max``: stored windows aggregated by UTC day. There is
      no daily average, because the table lacks the counts needed for a weighted average;
    * ``latest_avg``: the sensor's latest stored average;
    * ``late_value``: each late reading; ``late_count``: the number of late readings per window.

    Null statistics are omitted. To plot a single sensor, filter the result: the predicate is
    pushed down to the scans.
    """
    window_stats = statistics_df.withColumnRenamed("window_start", "ts")
    daily_stats = window_stats.groupBy("sensor_id", _period_start("ts", DAY_MS)).agg(
        F.expr("sum(sum_value) AS sum_value"),
        F.expr("min(min_value) AS min_value"),
        F.expr("max(max_value) AS max_value"),
    )
    latest_averages = (
        window_stats.filter("avg_value IS NOT NULL")
        .groupBy("sensor_id")
        .agg(F.expr("max(ts) AS ts"), F.expr("max_by(avg_value, ts) AS avg_value"))
    )
    late_counts = late_df.groupBy(
        "sensor_id", _period_start("event_time", length_ms)
    ).count()
    return (
        _unpivot_panels(
            window_stats,
            **{
                f"window_{stat}": f"{stat}_value"
                for stat in ("sum", "min", "max", "avg")
            },
        )
        .union(
            _unpivot_panels(
                daily_stats,
                daily_sum="sum_value",
                daily_min="min_value",
                daily_max="max_value",
            )
        )
        .union(_unpivot_panels(latest_averages, latest_avg="avg_value"))
        .union(
            _unpivot_panels(
                late_df.withColumnRenamed("event_time", "ts"), late_value="value"
            )
        )
        .union(_unpivot_panels(late_counts, late_count="count"))
    )


def _period_start(timestamp_col: str, length_ms: int) -> Column:
    return F.timestamp_millis(
        floor_to(f"unix_millis({timestamp_col})", length_ms)
    ).alias("ts")


def _unpivot_panels(df: DataFrame, **columns: str) -> DataFrame:
    """Unpivot to one row per non-null point. ``columns`` maps panel names to source columns."""
    stack_args = ", ".join(
        f"'{panel}', double({column})" for panel, column in columns.items()
    )
    return (
        df.selectExpr(
            "sensor_id", "ts", f"stack({len(columns)}, {stack_args}) AS (panel, point)"
        )
        .filter("point IS NOT NULL")
        .selectExpr("panel", "sensor_id", "ts", "point AS value")
    )
