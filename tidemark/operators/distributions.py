"""Fleet-wide distributions computed from counts and fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import (
    DAY_MS,
    WINDOW_MS,
    arrival_day,
    format_utc_date,
    floor_to,
)
from tidemark.functions.values import band
from tidemark.operators.delivery import with_delay
from tidemark.operators.statistics import window_start

SKETCH_SCHEMA = "window_start TIMESTAMP, summary BINARY"

# These sketch sizes keep rank errors near 0.05% (delays) and 0.3% (values), and the standard
# error of a distinct count near 0.8%.
_DELAY_ACCURACY = 2000
_QUANTILE_SKETCH_SIZE = 1000
_DISTINCT_LOG_SIZE = 14


def histogram(readings: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Return the count and fraction of each window's readings in each value band."""
    return (
        readings.groupBy(
            floor_to("ts_ms", length_ms).alias("window_ms"), band().alias("band")
        )
        .agg(F.expr("count(*) AS n"))
        .select(
            window_start(),
            "band",
            "n",
            F.expr("n / sum(n) OVER (PARTITION BY window_ms) AS share"),
        )
    )


def delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 delivery delay per arrival day."""
    percentiles_sql = (
        f"approx_percentile(delay_ms, array(0.5, 0.95, 0.99), {_DELAY_ACCURACY})"
    )
    return (
        with_delay(readings)
        .groupBy(floor_to("arrival_ms", DAY_MS).alias("day_ms"))
        .agg(F.expr("count(*) AS n"), F.expr(f"{percentiles_sql} AS delays"))
        .withColumn("day", format_utc_date("day_ms"))
        .selectExpr(
            "day",
            "n",
            "delays[0] AS p50_ms",
            "delays[1] AS p95_ms",
            "delays[2] AS p99_ms",
        )
    )


def build_value_sketches(readings: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Build a mergeable KLL quantile sketch of the values in each window."""
    return (
        readings.groupBy(floor_to("ts_ms", length_ms).alias("window_ms"))
        .agg(
            F.expr(f"kll_sketch_agg_bigint(value, {_QUANTILE_SKETCH_SIZE}) AS summary")
        )
        .select(window_start(), "summary")
    )


def value_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 values per window and per day, using only the sketches."""
    window_sketches = sketches.selectExpr(
        "'window' AS level", "window_start AS period_start", "summary"
    )
    day_start = F.timestamp_millis(floor_to("unix_millis(window_start)", DAY_MS))
    daily_sketches = sketches.groupBy(
        F.expr("'day' AS level"), day_start.alias("period_start")
    ).agg(F.expr(f"kll_merge_agg_bigint(summary, {_QUANTILE_SKETCH_SIZE}) AS summary"))
    quantile_exprs = [
        f"int(kll_sketch_get_quantile_bigint(summary, {percentile / 100})) AS p{percentile:02d}"
        for percentile in (5, 50, 95)
    ]
    return window_sketches.unionByName(daily_sketches).selectExpr(
        "level",
        "period_start",
        "kll_sketch_get_n_bigint(summary) AS n",
        *quantile_exprs,
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct sensors and readings with HyperLogLog, per arrival day and overall."""
    sketches = readings.groupBy(floor_to("arrival_ms", DAY_MS).alias("day_ms")).agg(
        F.expr("count(*) AS n"),
        F.expr(f"hll_sketch_agg(sensor_id, {_DISTINCT_LOG_SIZE}) AS sensors"),
        F.expr(
            f"hll_sketch_agg(xxhash64(sensor_id, ts_ms), {_DISTINCT_LOG_SIZE}) AS readings"
        ),
    )
    daily_sketches = sketches.select(
        arrival_day("day_ms").alias("day"), "n", "sensors", "readings"
    )
    overall_sketches = sketches.selectExpr(
        "'all' AS day",
        "coalesce(sum(n), 0) AS n",
        "hll_union_agg(sensors, true) AS sensors",
        "hll_union_agg(readings, true) AS readings",
    )
    return daily_sketches.unionByName(overall_sketches).selectExpr(
        "day",
        "n",
        "hll_sketch_estimate(sensors) AS sensors_est",
        "least(hll_sketch_estimate(readings), n) AS readings_est",
    )
