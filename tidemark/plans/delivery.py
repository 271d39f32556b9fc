"""Queries for analysing delivery and tuning window length, grace period and watermark scope."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.time import DAY_MS, MINUTE_MS, WINDOW_MS
from tidemark.operators import delivery, distributions
from tidemark.operators.clock_drift import fit_clock_drift
from tidemark.operators.lateness import mark_late_per_sensor
from tidemark.plans import sql
from tidemark.sources.tables import read_table

GRACE_MINUTES = (0, 15, 60, 360, 720, 1440)
LENGTH_MINUTES = (15, 60, 360, 1440)


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue's watermark and the reading's event-time lag at each arrival."""
    return delivery.trace_watermark(read_table(spark, data_dir, "readings"))


WATERMARK_TRACE_SQL = f"""
    SELECT arrival_seq, ts_ms, earlier_max - 1 AS watermark_ms,
        if(earlier_max > ts_ms, earlier_max - ts_ms, 0) AS behind_ms
    FROM {sql.marked()}
"""


def corrected_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and corrected statistics for each sensor's windows with late readings."""
    return delivery.corrected_windows(
        mark_late_per_sensor(read_table(spark, data_dir, "readings"))
    )


CORRECTED_WINDOW_STATS_SQL = f"""
    SELECT sensor_id, {sql.WINDOW_START}, count(*) FILTER (NOT late) AS on_time_n,
        count(*) FILTER (late) AS late_n, avg(value) FILTER (NOT late) AS reported_avg,
        {sql.AGGREGATES}
    FROM {sql.marked(per_sensor=True)} GROUP BY ALL HAVING bool_or(late)
"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aggregated, late, pending and out-of-order readings per sensor and day."""
    return delivery.daily_delivery_counts(read_table(spark, data_dir, "readings"))


DELIVERY_REPORT_SQL = f"""
    SELECT sensor_id, {sql.day("ts_ms")} AS day, count(*) AS n,
        count(*) FILTER (closed AND NOT late) AS counted_n, count(*) FILTER (late) AS late_n,
        count(*) FILTER (NOT closed) AS open_n,
        count(*) FILTER (NOT late AND earlier_max > ts_ms) AS reordered_n,
        avg(late::INTEGER) AS late_share
    FROM {sql.marked(per_sensor=True)} GROUP BY ALL
"""


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would still be late under each candidate grace period."""
    return delivery.sweep_grace_periods(
        read_table(spark, data_dir, "readings"), GRACE_MINUTES
    )


GRACE_PERIOD_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {minutes} AS grace_minutes, count(*) FILTER (late) AS late_n,
        avg(late::INTEGER) AS late_share,
        count(DISTINCT (sensor_id, window_ms)) FILTER (late) AS windows_hit
    FROM {sql.marked(grace_ms=minutes * MINUTE_MS)}
    """ for minutes in GRACE_MINUTES)


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window statistics and late-reading counts for each candidate window length."""
    return delivery.sweep_window_lengths(
        read_table(spark, data_dir, "readings"), LENGTH_MINUTES
    )


WINDOW_LENGTH_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {minutes} AS length_minutes, {sql.WINDOW_START}, count(value) AS n,
        count(*) FILTER (late) AS late_n, {sql.AGGREGATES}
    FROM (
        SELECT * REPLACE (if(late, NULL, value) AS value)
        FROM {sql.marked(length_ms=minutes * MINUTE_MS)}
    ) WHERE closed GROUP BY window_ms
    """ for minutes in LENGTH_MINUTES)


def watermark_scope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's late-reading counts under per-sensor and shared watermarks."""
    return delivery.compare_watermark_scopes(read_table(spark, data_dir, "readings"))


WATERMARK_SCOPE_COMPARISON_SQL = f"""
    SELECT own.sensor_id, count(*) AS n, count(*) FILTER (own.late) AS own_late_n,
        count(*) FILTER (shared.late) AS shared_late_n,
        avg(shared.late::INTEGER - own.late::INTEGER) AS extra_share
    FROM {sql.marked(per_sensor=True)} AS own JOIN {sql.marked()} AS shared USING (arrival_seq)
    GROUP BY ALL
"""


def clock_jump_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated readings and count the late arrivals under the watermark each one set."""
    return delivery.attribute_late_to_clock_jumps(
        read_table(spark, data_dir, "readings")
    )


CLOCK_JUMP_DAMAGE_SQL = f"""
    WITH setters AS (SELECT ts_ms AS stamp, min(arrival_seq) AS culprit FROM readings GROUP BY ALL),
    blames AS (SELECT culprit FROM {sql.LATE} JOIN setters ON stamp = earlier_max)
    SELECT arrival_seq, sensor_id, ts_ms, ts_ms - arrival_ms AS ahead_ms, count(culprit) AS blamed_n
    FROM readings LEFT JOIN blames ON culprit = arrival_seq
    WHERE ts_ms - arrival_ms > 900000 GROUP BY ALL
"""


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from each sensor window's end to the arrival that closed it, if any."""
    return delivery.close_latency(read_table(spark, data_dir, "readings"))


WINDOW_CLOSE_LATENCY_SQL = f"""
    WITH windows AS (
        SELECT sensor_id, window_ms, bool_or(NOT late) AS has_on_time,
            min(min(arrival_seq)) OVER (
                PARTITION BY sensor_id ORDER BY window_ms DESC {sql.PRECEDING_ROWS}
            ) AS closing_seq
        FROM {sql.marked(per_sensor=True)} GROUP BY sensor_id, window_ms
    )
    SELECT windows.sensor_id, {sql.WINDOW_START}, closing_seq,
        arrival_ms - window_ms - {WINDOW_MS} AS wait_ms
    FROM windows LEFT JOIN readings ON arrival_seq = closing_seq WHERE has_on_time
"""


def gateway_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery delay percentiles per gateway to identify slow links."""
    readings = read_table(spark, data_dir, "readings")
    return delivery.gateway_delay_stats(
        readings, read_table(spark, data_dir, "sensors")
    )


GATEWAY_DELAY_PERCENTILES_SQL = """
    SELECT gateway_id, n, delays[(n * 50 + 99) // 100] AS p50_ms,
        delays[(n * 95 + 99) // 100] AS p95_ms, delays[(n * 99 + 99) // 100] AS p99_ms,
        delays[n] AS max_ms
    FROM (
        SELECT gateway_id, count(*) AS n, list_sort(list(arrival_ms - ts_ms)) AS delays
        FROM readings LEFT JOIN sensors USING (sensor_id)
        WHERE arrival_ms IS NOT NULL GROUP BY gateway_id
    )
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily delivery delay quantiles across the fleet."""
    return distributions.delay_quantiles(read_table(spark, data_dir, "readings"))


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's clock offset and drift relative to the queue's clock."""
    return fit_clock_drift(read_table(spark, data_dir, "readings"))


CLOCK_DRIFT_FIT_SQL = f"""
    WITH daily AS (
        SELECT sensor_id, {sql.floor("arrival_ms", DAY_MS)} // {DAY_MS} AS number,
            quantile_disc(ts_ms - arrival_ms, 0.5) AS lead_ms
        FROM readings WHERE arrival_ms IS NOT NULL GROUP BY ALL
    ), offsets AS (
        SELECT sensor_id, count(*) AS days_n, quantile_disc(lead_ms, 0.5) AS offset_ms
        FROM daily GROUP BY ALL
    ), drifts AS (
        SELECT a.sensor_id,
            quantile_disc((b.lead_ms - a.lead_ms) / (b.number - a.number), 0.5) AS drift_ms_per_day
        FROM daily AS a JOIN daily AS b ON a.sensor_id = b.sensor_id AND a.number < b.number
        GROUP BY ALL
    )
    SELECT * FROM offsets JOIN drifts USING (sensor_id) WHERE days_n >= 3
"""
