"""Queries that run each streaming job over a stored table until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.figures import STATS_COLUMNS
from tidemark.functions.time import DAY_MS, WINDOW_MS, Windows
from tidemark.plans import sql
from tidemark.plans.windows import RUNNING_STATS_SQL
from tidemark.scratch import scratch_folder
from tidemark.sources.streams import replay_table, stream_table
from tidemark.streaming import windows
from tidemark.streaming.archive import MessageArchiveJob, ReadingLogJob
from tidemark.streaming.messages import DailyStatisticsJob, FleetJob, QueueJob
from tidemark.streaming.readings import (
    LateSplitJob,
    RangeAlertJob,
    RunningStatisticsJob,
)
from tidemark.streaming.upserts import (
    DailyTotalsJob,
    create_late_upsert_job,
    create_statistics_upsert_job,
)


def _union_outputs(job: QueueJob | FleetJob) -> DataFrame:
    statistics = job.statistics.read().selectExpr(
        "'statistics' AS kind", "sensor_id", "window_start AS ts", *STATS_COLUMNS
    )
    late = job.late.read().selectExpr(
        "'late' AS kind", "sensor_id", "event_time AS ts", "value"
    )
    return statistics.unionByName(late, allowMissingColumns=True)


def _union_outputs_sql(marked_sql: str, sensor_id_expr: str) -> str:
    return f"""
        WITH marked AS {marked_sql}
        SELECT 'statistics' AS kind, {sensor_id_expr} AS sensor_id, {sql.to_timestamp("window_ms")} AS ts,
            {sql.AGGREGATES}
        FROM marked WHERE closed AND NOT late GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'late' AS kind, {sensor_id_expr} AS sensor_id, {sql.to_timestamp("ts_ms")} AS ts,
            arg_max(value, arrival_seq) AS value
        FROM marked WHERE late GROUP BY ALL
    """


def stream_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on a single raw message queue and union its statistics and late tables."""
    job = QueueJob(spark, scratch_folder(spark, "queue-job"), quarantine=True)
    return _union_outputs(job.catch_up(replay_table(spark, data_dir, "messages")))


STREAM_QUEUE_JOB_SQL = _union_outputs_sql(sql.marked(sql.DECODED), "1::BIGINT")


def stream_fleet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fleet job with per-sensor watermarks and union its statistics and late tables."""
    job = FleetJob(spark, scratch_folder(spark, "fleet-job"), quarantine=True)
    return _union_outputs(job.catch_up(replay_table(spark, data_dir, "messages")))


STREAM_FLEET_JOB_SQL = _union_outputs_sql(
    sql.marked(sql.DECODED, per_sensor=True), "sensor_id"
)


def stream_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the daily table from the raw queue, using one window per UTC day."""
    job = DailyStatisticsJob(spark, scratch_folder(spark, "daily-job"), quarantine=True)
    return job.catch_up(replay_table(spark, data_dir, "messages")).daily.read()


STREAM_DAILY_JOB_SQL = f"""
    SELECT {sql.day("ts_ms")} AS day, {sql.AGGREGATES}
    FROM {sql.marked(sql.DECODED, length_ms=DAY_MS)} WHERE closed AND NOT late GROUP BY ALL
"""


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw queue messages by arrival day so that any job can be replayed."""
    job = MessageArchiveJob(spark, scratch_folder(spark, "archive"))
    return job.catch_up(stream_table(spark, data_dir, "messages")).read()


INGEST_MESSAGES_SQL = f"""
    SELECT arrival_seq, sensor_id, payload, arrival_ms,
        coalesce({sql.day("arrival_ms")}, 'unknown') AS arrival_day
    FROM messages
"""


def print_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings, including late ones, to a text log and return its lines."""
    job = ReadingLogJob(spark, scratch_folder(spark, "reading-log"))
    return job.catch_up(stream_table(spark, data_dir, "readings")).read()


PRINT_READINGS_SQL = "SELECT '(' || ts_ms || ',' || value || ')' AS line FROM readings"


def upsert_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of writes into the statistics table and return its contents."""
    job = create_statistics_upsert_job(spark, scratch_folder(spark, "statistics"))
    return job.catch_up(stream_table(spark, data_dir, "statistics_writes")).table.read()


UPSERT_STATISTICS_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, sum_value, min_value, max_value, avg_value
    FROM {sql.STORED_STATISTICS}
"""


def upsert_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of writes into the late table and return its contents."""
    job = create_late_upsert_job(spark, scratch_folder(spark, "late"))
    return job.catch_up(stream_table(spark, data_dir, "late_writes")).table.read()


UPSERT_LATE_SQL = f"""
    SELECT sensor_id, {sql.to_timestamp("ts_ms")} AS event_time, value FROM {sql.STORED_LATE}
"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily statistics per sensor as partial aggregates arrive, deduplicating retries."""
    job = DailyTotalsJob(spark, scratch_folder(spark, "daily-totals"))
    return job.catch_up(stream_table(spark, data_dir, "partials")).daily.read()


STREAM_DAILY_TOTALS_SQL = f"""
    SELECT sensor_id, {sql.day("window_ms")} AS day, {sql.MERGED_AGGREGATES}
    FROM {sql.DISTINCT_UPLOADS} GROUP BY ALL
"""


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window's statistics once, with the sequence number of the reading that closed it."""
    job = windows.QueueWindowJob(spark, scratch_folder(spark, "windows"))
    return job.catch_up(replay_table(spark, data_dir, "readings")).statistics.read()


STREAM_WINDOW_STATS_SQL = f"""
    WITH firsts AS (
        SELECT {sql.floor("ts_ms")} AS start_ms, min(arrival_seq) AS first_seq
        FROM readings GROUP BY ALL
    )
    SELECT {sql.WINDOW_START},
        (SELECT min(first_seq) FROM firsts WHERE start_ms > window_ms) AS closing_seq, {sql.AGGREGATES}
    FROM {sql.CLOSED_ON_TIME} GROUP BY window_ms
"""


def stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each reading to the on-time or late output and return it with its route."""
    job = LateSplitJob(spark, scratch_folder(spark, "late-split"))
    job.catch_up(replay_table(spark, data_dir, "readings"))
    on_time = job.on_time.read().selectExpr("*", "'on_time' AS route")
    return on_time.union(job.late.read().selectExpr("*", "'late' AS route"))


STREAM_LATE_SPLIT_SQL = f"""
    SELECT arrival_seq, sensor_id, ts_ms, value, if(late, 'late', 'on_time') AS route
    FROM {sql.marked()}
"""


def stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window's running statistics, one row per reading, when the window closes."""
    job = RunningStatisticsJob(spark, scratch_folder(spark, "running"))
    return job.catch_up(replay_table(spark, data_dir, "readings")).figures.read()


STREAM_RUNNING_STATS_SQL = f"SELECT * EXCLUDE (n) FROM ({RUNNING_STATS_SQL})"


def stream_grace_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor window statistics with a six-hour grace period for delayed readings."""
    job = windows.GracePeriodWindowJob(
        spark, scratch_folder(spark, "grace"), Windows(grace_ms=WINDOW_MS)
    )
    return job.catch_up(replay_table(spark, data_dir, "readings")).statistics.read()


STREAM_GRACE_WINDOW_STATS_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, count(*) AS n, {sql.AGGREGATES}
    FROM {sql.marked(grace_ms=WINDOW_MS)} WHERE closed AND NOT late GROUP BY ALL
"""


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window statistics after quarantining future timestamps to guard against clock skew."""
    job = windows.FutureTimestampGuardJob(spark, scratch_folder(spark, "clock-guard"))
    return job.catch_up(replay_table(spark, data_dir, "readings")).statistics.read()


STREAM_CLOCK_GUARD_SQL = f"""
    WITH trusted AS (
        SELECT * FROM readings WHERE arrival_ms IS NULL OR ts_ms <= arrival_ms + 900000
    )
    SELECT {sql.WINDOW_START}, count(*) AS n, {sql.AGGREGATES}
    FROM {sql.marked("trusted")} WHERE closed AND NOT late GROUP BY ALL
"""


def stream_idle_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor statistics, timing out an idle sensor's window six hours after it ends."""
    job = windows.TimeoutWindowJob(spark, scratch_folder(spark, "idle-timeout"))
    return job.catch_up(replay_table(spark, data_dir, "readings")).statistics.read()


STREAM_IDLE_TIMEOUT_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, count(*) AS n, {sql.AGGREGATES}
    FROM (
        SELECT *, window_ms + 2 * {WINDOW_MS} AS timeout_ms,
            max(arrival_ms) OVER (ORDER BY arrival_seq {sql.PRECEDING_ROWS}) AS earlier_clock,
            max(arrival_ms) OVER () AS final_clock
        FROM {sql.marked(per_sensor=True)}
    )
    WHERE NOT late AND NOT coalesce(earlier_clock >= timeout_ms, false)
        AND (closed OR final_clock >= timeout_ms)
    GROUP BY ALL
"""


def stream_dedup_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor statistics, deduplicating re-sent readings by keeping the latest value."""
    job = windows.DeduplicatedWindowJob(spark, scratch_folder(spark, "deduplicated"))
    return job.catch_up(replay_table(spark, data_dir, "readings")).statistics.read()


STREAM_DEDUP_WINDOW_STATS_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, count(*) AS n, sum(copies - 1)::BIGINT AS dropped_n,
        {sql.AGGREGATES}
    FROM (
        SELECT sensor_id, window_ms, arg_max(value, arrival_seq) AS value, count(*) AS copies
        FROM {sql.CLOSED_ON_TIME_PER_SENSOR} GROUP BY sensor_id, window_ms, ts_ms
    ) GROUP BY ALL
"""


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor statistics over 24-hour windows that slide every six hours."""
    job = windows.SlidingWindowJob(spark, scratch_folder(spark, "sliding"))
    return job.catch_up(replay_table(spark, data_dir, "readings")).statistics.read()


STREAM_SLIDING_STATS_SQL = f"""
    SELECT sensor_id, {sql.to_timestamp("span_ms")} AS span_start, count(*) AS n, {sql.AGGREGATES}
    FROM (
        SELECT *, window_ms - unnest([0, 1, 2, 3]) * {WINDOW_MS} AS span_ms
        FROM {sql.CLOSED_ON_TIME_PER_SENSOR}
    ) WHERE span_ms + {DAY_MS} <= final_max GROUP BY ALL
"""


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a sensor leaves the range 0 to 99, recording when it clears."""
    job = RangeAlertJob(spark, scratch_folder(spark, "alerts"))
    return job.catch_up(replay_table(spark, data_dir, "readings")).alerts.read()


STREAM_RANGE_ALERTS_SQL = """
    SELECT sensor_id, min(arrival_seq) AS first_seq,
        if(count(next_seq) = count(*), max(next_seq), NULL) AS cleared_seq,
        count(*) AS n, min(value) AS min_value, max(value) AS max_value
    FROM (
        SELECT *, lead(arrival_seq) OVER arrivals AS next_seq,
            count(*) FILTER (value BETWEEN 0 AND 99) OVER arrivals AS normal_so_far
        FROM readings WINDOW arrivals AS (PARTITION BY sensor_id ORDER BY arrival_seq)
    ) WHERE value NOT BETWEEN 0 AND 99 GROUP BY sensor_id, normal_so_far
"""
