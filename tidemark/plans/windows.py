"""Batch queries for window assignment, window statistics and late readings of a stored queue.

Unless a query states otherwise, all readings belong to a single queue with a global watermark,
windows are six hours long, and the latest window is still open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import figures, values
from tidemark.functions.time import WINDOW_MS
from tidemark.jobs import exports
from tidemark.operators import statistics
from tidemark.operators.lateness import (
    CLOSED_ON_TIME_FILTER,
    mark_late,
    mark_late_and_count,
    mark_late_per_sensor,
)
from tidemark.operators.statistics import (
    window_start,
    window_statistics,
    with_event_time,
)
from tidemark.plans import sql
from tidemark.scratch import scratch_folder
from tidemark.sources.tables import read_table


def _load_marked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_late(read_table(spark, data_dir, "readings"))


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, min, max and average of each closed window, excluding late readings."""
    return statistics.tag_sensor(
        window_statistics(_load_marked_readings(spark, data_dir))
    ).drop("n")


WINDOW_STATS_SQL = f"""
    SELECT 1::BIGINT AS sensor_id, {sql.WINDOW_START}, {sql.AGGREGATES}
    FROM {sql.CLOSED_ON_TIME} GROUP BY window_ms
"""


def sensor_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window statistics per sensor using a global watermark."""
    return window_statistics(_load_marked_readings(spark, data_dir), ["sensor_id"])


SENSOR_WINDOW_STATS_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, count(*) AS n, {sql.AGGREGATES}
    FROM {sql.CLOSED_ON_TIME} GROUP BY ALL
"""


def bucket_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window statistics per value bucket. Buckets do not affect when windows close."""
    bucketed = _load_marked_readings(spark, data_dir).withColumn(
        "bucket", values.bucket()
    )
    return window_statistics(bucketed, ["bucket"]).drop("n")


BUCKET_WINDOW_STATS_SQL = f"""
    SELECT value % 4 AS bucket, {sql.WINDOW_START}, {sql.AGGREGATES} FROM {sql.CLOSED_ON_TIME} GROUP BY ALL
"""


def window_stats_last_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window statistics labelled with the event time of the last on-time arrival."""
    label = F.expr("timestamp_millis(max_by(ts_ms, arrival_seq))")
    return window_statistics(
        _load_marked_readings(spark, data_dir), label_time=label
    ).drop("n")


WINDOW_STATS_LAST_LABEL_SQL = f"""
    SELECT {sql.WINDOW_START}, {sql.to_timestamp("arg_max(ts_ms, arrival_seq)")} AS label_time,
        {sql.AGGREGATES}
    FROM {sql.CLOSED_ON_TIME} GROUP BY window_ms
"""


def window_stats_first_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 64-bit window statistics labelled with the event time of the first on-time arrival."""
    bigint_readings = _load_marked_readings(spark, data_dir).withColumn(
        "value", F.expr("bigint(value)")
    )
    return window_statistics(
        bigint_readings, label_ms=F.expr("min_by(ts_ms, arrival_seq)")
    ).drop("n")


WINDOW_STATS_FIRST_LABEL_SQL = f"""
    SELECT {sql.WINDOW_START}, arg_min(ts_ms, arrival_seq) AS label_ms, {sql.AGGREGATES}
    FROM (SELECT * REPLACE (value::BIGINT AS value) FROM {sql.CLOSED_ON_TIME}) GROUP BY window_ms
"""


def running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics within each closed window, one row per on-time reading."""
    marked, row_count = mark_late_and_count(read_table(spark, data_dir, "readings"))
    return statistics.running_statistics(
        marked.filter(CLOSED_ON_TIME_FILTER).select("*", *figures.init_accumulator()),
        row_count,
    )


RUNNING_STATS_SQL = f"""
    SELECT arrival_seq, {sql.WINDOW_START}, count(*) OVER so_far AS n,
        (sum(value) OVER so_far)::BIGINT AS sum_value, min(value) OVER so_far AS min_value,
        max(value) OVER so_far AS max_value, avg(value) OVER so_far AS avg_value
    FROM {sql.CLOSED_ON_TIME}
    WINDOW so_far AS (PARTITION BY window_ms ORDER BY arrival_seq)
"""


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table by rolling up closed windows to one row per UTC day."""
    readings = read_table(spark, data_dir, "readings")
    return exports.export_daily(readings, scratch_folder(spark, "daily")).read()


DAILY_STATS_SQL = f"""
    SELECT {sql.day("ts_ms")} AS day, {sql.AGGREGATES} FROM {sql.CLOSED_ON_TIME} GROUP BY ALL
"""


def top_sensors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the highest average in each closed window."""
    return statistics.rank_top_sensors(sensor_window_stats(spark, data_dir))


TOP_SENSORS_PER_WINDOW_SQL = f"""
    SELECT window_start,
        row_number() OVER (PARTITION BY window_start ORDER BY avg_value DESC, sensor_id)::INTEGER
            AS place,
        sensor_id, n, avg_value
    FROM ({SENSOR_WINDOW_STATS_SQL}) QUALIFY place <= 10
"""


def sum_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed windows whose sum would overflow a 32-bit integer, using per-sensor watermarks."""
    marked = mark_late_per_sensor(read_table(spark, data_dir, "readings"))
    return statistics.find_sum_overflows(window_statistics(marked, ["sensor_id"]))


SUM_OVERFLOW_AUDIT_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, count(*) AS n, sum(value)::BIGINT AS sum_value,
        avg(value) AS avg_value,
        (sum(value) - {sql.floor("sum(value) + 2147483648", 2**32)})::INTEGER AS wrapped_sum,
        wrapped_sum / n AS wrapped_avg
    FROM {sql.CLOSED_ON_TIME_PER_SENSOR} GROUP BY sensor_id, window_ms
    HAVING sum(value) NOT BETWEEN -2147483648 AND 2147483647
"""


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's event time, window, value bucket and status (counted, late or open)."""
    return with_event_time(_load_marked_readings(spark, data_dir)).select(
        "arrival_seq",
        "event_time",
        window_start(),
        F.expr(f"timestamp_millis(window_ms + {WINDOW_MS}) AS window_end"),
        values.bucket().alias("bucket"),
        F.expr("IF(is_late, 'late', IF(is_closed, 'counted', 'open')) AS status"),
    )


ASSIGN_WINDOWS_SQL = f"""
    SELECT arrival_seq, {sql.to_timestamp("ts_ms")} AS event_time, {sql.WINDOW_START},
        {sql.to_timestamp(f"window_ms + {WINDOW_MS}")} AS window_end, value % 4 AS bucket,
        CASE WHEN late THEN 'late' WHEN closed THEN 'counted' ELSE 'open' END AS status
    FROM {sql.marked()}
"""


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's ``ts_ms`` to an ``event_time`` timestamp."""
    readings = with_event_time(read_table(spark, data_dir, "readings"))
    return readings.select("arrival_seq", "sensor_id", "event_time", "value")


ASSIGN_EVENT_TIME_SQL = f"""
    SELECT arrival_seq, sensor_id, {sql.to_timestamp("ts_ms")} AS event_time, value FROM readings
"""


def value_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a bucket: the signed remainder of its value divided by four."""
    readings = read_table(spark, data_dir, "readings")
    return readings.select(
        "arrival_seq", "ts_ms", "value", values.bucket().alias("bucket")
    )


VALUE_BUCKET_SQL = "SELECT arrival_seq, ts_ms, value, value % 4 AS bucket FROM readings"


def seed_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each on-time reading in a closed window to a partial aggregate mergeable with uploads."""
    closed_on_time = _load_marked_readings(spark, data_dir).filter(
        CLOSED_ON_TIME_FILTER
    )
    return closed_on_time.select(
        "arrival_seq", "sensor_id", window_start(), *figures.init_accumulator()
    )


SEED_PARTIALS_SQL = f"""
    SELECT arrival_seq, sensor_id, {sql.WINDOW_START}, 1::BIGINT AS n, value::BIGINT AS sum_value,
        value AS min_value, value AS max_value
    FROM {sql.CLOSED_ON_TIME}
"""


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings that arrived after their window closed, including duplicates."""
    late = with_event_time(_load_marked_readings(spark, data_dir).filter("is_late"))
    return late.select("arrival_seq", "sensor_id", "event_time", "value")


LATE_EVENTS_SQL = f"""
    SELECT arrival_seq, sensor_id, {sql.to_timestamp("ts_ms")} AS event_time, value FROM {sql.LATE}
"""


def tag_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the late table inserts for a queue stored under a single sensor ID."""
    return statistics.tag_sensor(late_events(spark, data_dir))


TAG_SENSOR_SQL = f"""
    SELECT 1::BIGINT AS sensor_id, arrival_seq, event_time, value FROM ({LATE_EVENTS_SQL})
"""


def late_record_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export late readings in the legacy schema, which stores times as epoch milliseconds."""
    readings = read_table(spark, data_dir, "readings")
    return exports.export_late_epoch(
        readings, scratch_folder(spark, "late-epoch")
    ).read()


LATE_RECORD_EPOCH_SQL = f"SELECT ts_ms, value FROM {sql.LATE}"


def print_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write late readings to a human-readable text log and return its lines."""
    readings = read_table(spark, data_dir, "readings")
    return exports.export_late_log(readings, scratch_folder(spark, "late-log")).read()


PRINT_LATE_SQL = f"""
    SELECT '(' || strftime({sql.to_timestamp("ts_ms")}, '%a %b %d %H:%M:%S UTC %Y') || ',' || value
        || ')' AS line
    FROM {sql.LATE}
"""
