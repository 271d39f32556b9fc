"""Fleet health and data quality queries. Late and duplicate readings are included."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.time import DAY_MS, WINDOW_MS
from tidemark.operators import correlation, fleet, quality
from tidemark.operators.clipping import clipped_baselines
from tidemark.operators.level_shifts import segment_by_level_shifts
from tidemark.plans import sql
from tidemark.sources.tables import read_table


def _load_readings_and_sensors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "readings"), read_table(
        spark, data_dir, "sensors"
    )


def sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading, registration flag and status (active, silent, never)."""
    return fleet.status(*_load_readings_and_sensors(spark, data_dir))


SENSOR_STATUS_SQL = f"""
    SELECT sensor_id, sensor_id IN (SELECT sensor_id FROM sensors) AS registered,
        count(arrival_seq) AS n, arg_max(ts_ms, arrival_seq) AS last_ts_ms,
        arg_max(value, arrival_seq) AS last_value, max(arrival_ms) AS last_seen_ms,
        CASE WHEN n = 0 THEN 'never'
            WHEN last_seen_ms IS NULL
                OR (SELECT max(arrival_ms) FROM readings) - last_seen_ms > {WINDOW_MS} THEN 'silent'
            ELSE 'active' END AS status
    FROM (SELECT * FROM sensors FULL JOIN readings USING (sensor_id)) GROUP BY sensor_id
"""


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, which inflate sums, and report whether their values conflict."""
    return quality.find_duplicates(read_table(spark, data_dir, "readings"))


DUPLICATE_READINGS_SQL = """
    SELECT sensor_id, ts_ms, count(*) AS n, count(DISTINCT value) AS distinct_values,
        min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq,
        arg_min(value, arrival_seq) AS first_value, arg_max(value, arrival_seq) AS last_value
    FROM readings GROUP BY ALL HAVING count(*) > 1
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's reporting gaps and estimate the number of missing readings."""
    return quality.find_gaps(*_load_readings_and_sensors(spark, data_dir))


REPORTING_GAPS_SQL = """
    SELECT sensor_id, from_ms, to_ms,
        (floor((to_ms - from_ms) / planned_ms + 0.5) - 1)::BIGINT AS missed_n
    FROM (
        SELECT sensor_id, lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS from_ms,
            ts_ms AS to_ms, if(interval_ms > 0, interval_ms, 900000) AS planned_ms
        FROM (SELECT DISTINCT sensor_id, ts_ms FROM readings) LEFT JOIN sensors USING (sensor_id)
    ) WHERE 2 * (to_ms - from_ms) > 3 * planned_ms::HUGEINT
"""


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six hours or more in which a sensor reported a constant value."""
    return quality.find_stuck_runs(read_table(spark, data_dir, "readings"))


STUCK_VALUE_RUNS_SQL = f"""
    SELECT sensor_id, min(ts_ms) AS from_ms, max(ts_ms) AS to_ms, value, count(*) AS n
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, arrival_seq)
            - row_number() OVER (PARTITION BY sensor_id, value ORDER BY ts_ms, arrival_seq) AS run
        FROM readings
    ) GROUP BY sensor_id, value, run HAVING n >= 4 AND to_ms - from_ms >= {WINDOW_MS}
"""


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers that distort window statistics.

    The threshold is based on the median absolute deviation per sensor and day.
    """
    return quality.find_outliers(read_table(spark, data_dir, "readings"))


VALUE_OUTLIERS_SQL = f"""
    SELECT arrival_seq, sensor_id, ts_ms, value, median_value,
        quantile_disc(distance, 0.5) OVER (PARTITION BY sensor_id, day_ms) AS spread
    FROM (
        SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY sensor_id, day_ms) AS median_value,
            abs(value::BIGINT - median_value) AS distance
        FROM (SELECT *, {sql.floor("ts_ms", DAY_MS)} AS day_ms FROM readings)
    ) QUALIFY distance > 6 * greatest(spread, 1)
"""


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread after removing outliers."""
    return clipped_baselines(read_table(spark, data_dir, "readings"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's history at persistent shifts in its daily level."""
    return segment_by_level_shifts(read_table(spark, data_dir, "readings"))


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between sensors on the same gateway."""
    return correlation.correlate_sensors(*_load_readings_and_sensors(spark, data_dir))


_GATEWAY_MEANS_SQL = (
    f"(SELECT * FROM {sql.window_means()} JOIN sensors USING (sensor_id))"
)

SENSOR_CORRELATION_SQL = f"""
    SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, a.gateway_id, count(*) AS windows_n,
        if(min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean), corr(a.mean, b.mean), NULL)
            AS correlation
    FROM {_GATEWAY_MEANS_SQL} AS a JOIN {_GATEWAY_MEANS_SQL} AS b USING (gateway_id, window_ms)
    WHERE a.sensor_id < b.sensor_id GROUP BY ALL HAVING count(*) >= 8
"""


def gateway_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each sensor with the mean of the other sensors on its gateway."""
    return correlation.compute_peer_agreement(
        *_load_readings_and_sensors(spark, data_dir)
    )


GATEWAY_AGREEMENT_SQL = f"""
    SELECT sensor_id, gateway_id, count(*) AS windows_n,
        if(min(mean) < max(mean) AND min(rest) < max(rest), corr(mean, rest), NULL) AS correlation,
        avg(mean - rest) AS avg_offset
    FROM (
        SELECT a.sensor_id, gateway_id, window_ms, a.mean, round(avg(b.mean), 9) AS rest
        FROM {_GATEWAY_MEANS_SQL} AS a JOIN {_GATEWAY_MEANS_SQL} AS b USING (gateway_id, window_ms)
        WHERE a.sensor_id != b.sensor_id GROUP BY ALL
    ) GROUP BY ALL HAVING count(*) >= 8
"""


def redundant_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group redundant sensors as connected components of highly correlated pairs."""
    return correlation.find_redundant_groups(
        *_load_readings_and_sensors(spark, data_dir)
    )


REDUNDANT_SENSOR_GROUPS_SQL = f"""
    WITH RECURSIVE pairs AS (SELECT * FROM ({SENSOR_CORRELATION_SQL}) WHERE correlation >= 0.9),
    links (here, there) AS (
        SELECT sensor_a, sensor_b FROM pairs UNION ALL SELECT sensor_b, sensor_a FROM pairs
    ),
    reached (sensor_id, member) AS (
        SELECT sensor_id, sensor_id FROM sensors
        UNION
        SELECT sensor_id, there FROM reached JOIN links ON here = member
    )
    SELECT sensor_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
