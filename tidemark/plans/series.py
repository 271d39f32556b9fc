"""Time series and distribution queries for charts and storage. Includes late and duplicate readings."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.time import WINDOW_MS
from tidemark.jobs import condense
from tidemark.operators import distributions, fleet, series
from tidemark.plans import sql
from tidemark.scratch import scratch_folder
from tidemark.sources.tables import read_table


def downsample_for_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to four points per sensor and window (M4), preserving the line chart's shape."""
    return series.downsample_m4(read_table(spark, data_dir, "readings"))


DOWNSAMPLE_FOR_CHARTS_SQL = f"""
    SELECT sensor_id, {sql.to_timestamp(sql.floor("ts_ms"))} AS window_start,
        min(ts_ms) AS first_ms, first(value ORDER BY ts_ms, arrival_seq) AS first_value,
        max(ts_ms) AS last_ms, last(value ORDER BY ts_ms, arrival_seq) AS last_value,
        first(ts_ms ORDER BY value, ts_ms) AS low_ms, min(value) AS low_value,
        first(ts_ms ORDER BY value DESC, ts_ms) AS high_ms, max(value) AS high_value
    FROM readings GROUP BY ALL
"""


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all sensors to a common 15-minute grid so their series can be compared."""
    return series.resample(read_table(spark, data_dir, "readings"))


RESAMPLE_READINGS_SQL = f"""
    WITH points AS (
        SELECT sensor_id, ts_ms, arg_max(value, arrival_seq)::DOUBLE AS level
        FROM readings GROUP BY ALL
    ), stretches AS (
        SELECT *, lead(ts_ms) OVER in_time AS next_ms, lead(level) OVER in_time AS next_level
        FROM points WINDOW in_time AS (PARTITION BY sensor_id ORDER BY ts_ms)
        QUALIFY next_ms - ts_ms <= {WINDOW_MS}
    )
    SELECT sensor_id, ts_ms AS grid_ms, level AS value, false AS interpolated
    FROM points WHERE ts_ms % 900000 = 0
    UNION ALL
    SELECT sensor_id, grid_ms,
        level + (next_level - level) * (grid_ms - ts_ms) / (next_ms - ts_ms), true
    FROM (
        SELECT *, unnest(range({sql.floor("ts_ms", 900000)} + 900000, next_ms, 900000)) AS grid_ms
        FROM stretches
    )
"""


def moving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing six-hour statistics per sensor at each reading, for chart lines and bands."""
    return series.trailing_statistics(read_table(spark, data_dir, "readings"))


MOVING_STATS_SQL = f"""
    SELECT arrival_seq, sensor_id, ts_ms, count(*) OVER span AS n,
        (sum(value) OVER span)::BIGINT AS sum_value, min(value) OVER span AS min_value,
        max(value) OVER span AS max_value, avg(value) OVER span AS avg_value
    FROM readings
    WINDOW span AS (PARTITION BY sensor_id ORDER BY ts_ms RANGE {WINDOW_MS - 1} PRECEDING)
"""


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points, flagging those needed in long-term storage for an error tolerance of 5."""
    readings = read_table(spark, data_dir, "readings")
    return condense.write_downsampled(readings, scratch_folder(spark, "thinned"))


def local_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics by each sensor's local calendar day."""
    readings = read_table(spark, data_dir, "readings")
    return fleet.local_day_statistics(readings, read_table(spark, data_dir, "sensors"))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fleet-wide histogram of values per window, for a heat map."""
    return distributions.histogram(read_table(spark, data_dir, "readings"))


VALUE_HISTOGRAM_SQL = f"""
    SELECT *, n / sum(n) OVER (PARTITION BY window_start) AS share
    FROM (
        SELECT {sql.to_timestamp(sql.floor("ts_ms"))} AS window_start,
            CASE WHEN value < 0 THEN -1 WHEN value > 99 THEN 10 ELSE value // 10 END AS band,
            count(*) AS n
        FROM readings GROUP BY ALL
    )
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide value quantiles per window and day from stored sketches."""
    readings = read_table(spark, data_dir, "readings")
    sketches = condense.write_quantile_sketches(
        readings, scratch_folder(spark, "summaries")
    )
    return distributions.value_quantiles(sketches.read())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting sensors and distinct readings."""
    return distributions.estimate_distinct_counts(
        read_table(spark, data_dir, "readings")
    )
