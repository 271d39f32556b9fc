"""Queries that merge, migrate, export, audit and serve the stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import figures
from tidemark.functions.time import DAY_MS, WINDOW_MS
from tidemark.jobs import exports, migrate, snapshots
from tidemark.jobs.incremental import IncrementalMerge
from tidemark.jobs.retention import Retention
from tidemark.operators import dashboard, partials, quality, series
from tidemark.operators.latest import stored_late, stored_statistics
from tidemark.operators.statistics import daily_records, tag_sensor
from tidemark.plans import sql
from tidemark.scratch import scratch_folder
from tidemark.sinks.tables import Table, late_table, write_concurrently
from tidemark.sources.tables import read_table
from tidemark.streaming.upserts import (
    DailyTotalsJob,
    UpsertJob,
    create_late_upsert_job,
    create_statistics_upsert_job,
)

_WRITES_PER_TABLE = 3


def _load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_statistics(read_table(spark, data_dir, "statistics_writes"))


def _load_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_late(read_table(spark, data_dir, "late_writes"))


def incremental_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings into the stored statistics in two incremental runs and report the result."""
    readings = read_table(spark, data_dir, "readings")
    midpoint_seq = readings.selectExpr(
        "min(arrival_seq) div 2 + max(arrival_seq) div 2"
    ).first()[0]
    job = IncrementalMerge(spark, scratch_folder(spark, "incremental"))
    job.start_from(
        _load_statistics(spark, data_dir), _load_late_readings(spark, data_dir)
    )
    job.run(readings, up_to_seq=midpoint_seq)
    job.run(readings)
    return job.report()


INCREMENTAL_MERGE_JOB_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, sum_value, min_value, max_value, avg_value,
        CASE WHEN count(*) OVER same_key = 2 THEN 'replaced' WHEN fresh THEN 'inserted'
            ELSE 'kept' END AS action
    FROM (
        SELECT *, false AS fresh FROM {sql.STORED_STATISTICS}
        UNION ALL
        SELECT sensor_id, window_ms, {sql.AGGREGATES}, true
        FROM {sql.CLOSED_ON_TIME_PER_SENSOR} GROUP BY sensor_id, window_ms
    )
    WINDOW same_key AS (PARTITION BY sensor_id, window_ms)
    QUALIFY fresh = bool_or(fresh) OVER same_key
"""


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploaded partial aggregates into final statistics per sensor and window."""
    return partials.merge_windows(read_table(spark, data_dir, "partials"))


MERGE_PARTIALS_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, {sql.MERGED_AGGREGATES},
        arg_min(label_ms, partial_seq) AS label_ms
    FROM {sql.DISTINCT_UPLOADS} GROUP BY sensor_id, window_ms
"""


def finalize_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each uploaded partial aggregate separately, replacing its count with its average."""
    uploads = partials.deduplicate_uploads(read_table(spark, data_dir, "partials"))
    return uploads.select(
        "partial_seq", "sensor_id", "window_start", *figures.finalize()
    )


FINALIZE_AVERAGE_SQL = f"""
    SELECT partial_seq, sensor_id, {sql.WINDOW_START}, sum_value, min_value, max_value,
        sum_value / n AS avg_value
    FROM {sql.DISTINCT_UPLOADS}
"""


def site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up uploaded partial aggregates by day, site and sensor kind, with subtotals."""
    uploads = read_table(spark, data_dir, "partials")
    return partials.roll_up_sites(uploads, read_table(spark, data_dir, "sensors"))


SITE_ROLLUP_SQL = f"""
    SELECT CASE WHEN day IS NULL THEN 'all' WHEN site IS NULL THEN 'day'
            WHEN kind IS NULL THEN 'site' ELSE 'kind' END AS level,
        day, site, kind, count(DISTINCT sensor_id) AS sensors_n, {sql.MERGED_AGGREGATES}
    FROM (
        SELECT uploads.*, {sql.day("window_ms")} AS day,
            coalesce(nullif(trim(site, ' '), ''), 'unknown') AS site,
            coalesce(nullif(lower(trim(kind, ' ')), ''), 'unknown') AS kind
        FROM {sql.DISTINCT_UPLOADS} AS uploads LEFT JOIN sensors USING (sensor_id)
    ) GROUP BY ROLLUP (day, site, kind) HAVING count(*) > 0
"""


def daily_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored window statistics to the daily table schema without re-aggregating."""
    return daily_records(_load_statistics(spark, data_dir))


DAILY_RECORD_SQL = f"""
    SELECT sensor_id, {sql.day("window_ms")} AS day, sum_value, min_value, max_value, avg_value
    FROM {sql.STORED_STATISTICS}
"""


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export day-labelled statistics and legacy late records as lines of text."""
    late_epoch = tag_sensor(read_table(spark, data_dir, "late_epoch"))
    output_dir = scratch_folder(spark, "records")
    return exports.export_record_lines(
        _load_statistics(spark, data_dir), late_epoch, output_dir
    )


RENDER_RECORDS_SQL = f"""
    SELECT 'daily' AS kind, sensor_id, concat_ws(' ', day, ':',
        coalesce(sum_value::VARCHAR, 'null'), coalesce(min_value::VARCHAR, 'null'),
        coalesce(max_value::VARCHAR, 'null'),
        CASE WHEN avg_value IS NULL THEN 'null'
            WHEN digits = 'nan' THEN 'NaN'
            WHEN isinf(avg_value) THEN minus || 'Infinity'
            WHEN avg_value = 0 OR (abs(avg_value) >= 1e-3 AND abs(avg_value) < 1e7)
                THEN avg_value::VARCHAR
            ELSE minus || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E' || power
        END) AS line
    FROM (
        SELECT *, if(avg_value < 0, '-', '') AS minus,
            string_split(abs(avg_value)::VARCHAR, 'e') AS parts,
            replace(parts[1], '.', '') AS padded, trim(padded, '0') AS digits,
            coalesce(parts[2]::INTEGER, 0) + len(split_part(parts[1], '.', 1)) - 1
                - (len(padded) - len(ltrim(padded, '0'))) AS power
        FROM ({DAILY_RECORD_SQL})
    )
    UNION ALL
    SELECT 'late', 1, ts_ms || ' : ' || value FROM late_epoch
"""


def migrate_late_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge legacy-schema rows into the late table and return all rows with their origin."""
    table = late_table(spark, scratch_folder(spark, "late"))
    table.replace(_load_late_readings(spark, data_dir))
    migrate.migrate_late(read_table(spark, data_dir, "late_epoch"), table)
    return migrate.with_origin(table)


MIGRATE_LATE_TABLE_SQL = f"""
    SELECT sensor_id, {sql.to_timestamp("ts_ms")} AS event_time, value, 'current' AS origin
    FROM {sql.STORED_LATE}
    UNION ALL
    SELECT 1, {sql.to_timestamp("ts_ms")}, max(value), 'migrated' FROM late_epoch
    WHERE ts_ms NOT IN (SELECT epoch_ms(event_time) FROM late_writes WHERE sensor_id = 1)
    GROUP BY ts_ms
"""


def retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings older than seven days into the partial aggregates that replace them."""
    job = Retention(spark, scratch_folder(spark, "retention"))
    job.run(read_table(spark, data_dir, "readings"))
    return job.accumulators.read()


RETENTION_ROLLUP_SQL = f"""
    SELECT sensor_id, {sql.to_timestamp(sql.floor("ts_ms"))} AS window_start, count(*) AS n,
        sum(value)::BIGINT AS sum_value, min(value) AS min_value, max(value) AS max_value,
        arg_max(ts_ms, arrival_seq) AS label_ms
    FROM readings
    WHERE ts_ms < (SELECT {sql.floor("max(arrival_ms)", DAY_MS)} - 7 * {DAY_MS} FROM readings)
    GROUP BY ALL
"""


def export_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the statistics, late and daily tables and read them back as plain Parquet.

    Each table is first written in several batches with overlapping keys, then compacted.
    """
    output_dir = scratch_folder(spark, "export")

    def load_and_export(
        job: UpsertJob | DailyTotalsJob, table: Table, source: str
    ) -> DataFrame:
        source_df = read_table(spark, data_dir, source)
        for batch_index in range(_WRITES_PER_TABLE):
            job.process(
                source_df.filter(
                    f"pmod({source_df.columns[0]}, {_WRITES_PER_TABLE}) = {batch_index}"
                )
            )
        table.compact()
        return spark.read.parquet(
            snapshots.export_snapshot(table, f"{table.folder.path}-plain")
        )

    statistics_job = create_statistics_upsert_job(spark, f"{output_dir}/statistics")
    late_job = create_late_upsert_job(spark, f"{output_dir}/late")
    daily_job = DailyTotalsJob(spark, output_dir)
    statistics, late, daily = write_concurrently(
        spark,
        [
            lambda: load_and_export(
                statistics_job, statistics_job.table, "statistics_writes"
            ),
            lambda: load_and_export(late_job, late_job.table, "late_writes"),
            lambda: load_and_export(daily_job, daily_job.daily, "partials"),
        ],
    )
    day_start_expr = f"timestamp_millis(unix_date(date(day)) * {DAY_MS}L) AS ts"
    stats_columns = figures.STATS_COLUMNS
    output_dfs = [
        statistics.selectExpr(
            "'statistics' AS kind", "sensor_id", "window_start AS ts", *stats_columns
        ),
        late.selectExpr("'late' AS kind", "sensor_id", "event_time AS ts", "value"),
        daily.selectExpr(
            "'daily' AS kind", "sensor_id", day_start_expr, *stats_columns
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs)


EXPORT_TABLES_JOB_SQL = f"""
    SELECT 'statistics' AS kind, sensor_id, {sql.to_timestamp("window_ms")} AS ts,
        sum_value, min_value, max_value, avg_value
    FROM {sql.STORED_STATISTICS}
    UNION ALL BY NAME
    SELECT 'late' AS kind, sensor_id, {sql.to_timestamp("ts_ms")} AS ts, value FROM {sql.STORED_LATE}
    UNION ALL BY NAME
    SELECT * EXCLUDE (n) FROM (
        SELECT 'daily' AS kind, sensor_id, {sql.to_timestamp(sql.floor("window_ms", DAY_MS))} AS ts,
            {sql.MERGED_AGGREGATES}
        FROM {sql.DISTINCT_UPLOADS} GROUP BY ALL
    )
"""


def audit_statistics_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored windows whose write history suggests they need to be rebuilt."""
    return quality.audit_writes(read_table(spark, data_dir, "statistics_writes"))


AUDIT_STATISTICS_WRITES_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, count(*) AS writes_n,
        count(*) FILTER (incomplete) AS null_n,
        count(*) FILTER (NOT incomplete AND avg_value NOT BETWEEN min_value AND max_value)
            AS impossible_n,
        count(*) FILTER (setback) AS setback_n
    FROM (
        SELECT *, epoch_ms(window_start) AS window_ms,
            sum_value IS NULL OR min_value IS NULL OR max_value IS NULL OR avg_value IS NULL
                AS incomplete,
            min_value > lag(min_value) OVER history OR max_value < lag(max_value) OVER history
                AS setback
        FROM (SELECT DISTINCT * FROM statistics_writes)
        WINDOW history AS (PARTITION BY sensor_id, window_start ORDER BY write_seq)
    ) GROUP BY sensor_id, window_ms HAVING null_n + impossible_n + setback_n > 0
"""


def gap_filled_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each sensor's series of averages, since empty windows are never stored."""
    return series.fill_gaps(_load_statistics(spark, data_dir))


GAP_FILLED_STATISTICS_SQL = f"""
    WITH present AS (SELECT *, true AS found FROM {sql.STORED_STATISTICS}),
    steps AS (
        SELECT sensor_id,
            unnest(generate_series(min(window_ms), max(window_ms), {WINDOW_MS})) AS window_ms
        FROM present GROUP BY sensor_id
    )
    SELECT sensor_id, {sql.WINDOW_START}, found IS NOT NULL AS stored, avg_value,
        last_value(avg_value IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY window_ms)
            AS shown_avg
    FROM steps LEFT JOIN present USING (sensor_id, window_ms)
"""


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data points for each dashboard panel from the stored statistics and late tables."""
    return dashboard.panels(
        _load_statistics(spark, data_dir), _load_late_readings(spark, data_dir)
    )


DASHBOARD_PANELS_SQL = f"""
    WITH windows AS {sql.STORED_STATISTICS}, stragglers AS {sql.STORED_LATE},
    days AS (SELECT *, {sql.floor("window_ms", DAY_MS)} AS day_ms FROM windows),
    points (panel, sensor_id, ms, value) AS (
        SELECT 'window_avg', sensor_id, window_ms, avg_value FROM windows
        UNION ALL SELECT 'window_sum', sensor_id, window_ms, sum_value FROM windows
        UNION ALL SELECT 'window_min', sensor_id, window_ms, min_value FROM windows
        UNION ALL SELECT 'window_max', sensor_id, window_ms, max_value FROM windows
        UNION ALL SELECT 'daily_sum', sensor_id, day_ms, sum(sum_value) FROM days GROUP BY ALL
        UNION ALL SELECT 'daily_min', sensor_id, day_ms, min(min_value) FROM days GROUP BY ALL
        UNION ALL SELECT 'daily_max', sensor_id, day_ms, max(max_value) FROM days GROUP BY ALL
        UNION ALL SELECT 'latest_avg', sensor_id, max(window_ms), arg_max(avg_value, window_ms)
            FROM windows WHERE avg_value IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'late_value', sensor_id, ts_ms, value FROM stragglers
        UNION ALL SELECT 'late_count', sensor_id, {sql.floor("ts_ms")}, count(*)
            FROM stragglers GROUP BY ALL
    )
    SELECT panel, sensor_id, {sql.to_timestamp("ms")} AS ts, value FROM points WHERE value IS NOT NULL
"""
