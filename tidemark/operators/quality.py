"""Data quality checks for duplicates, gaps, stuck values, outliers and invalid writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.figures import STATS_COLUMNS
from tidemark.functions.time import DAY_MS, MINUTE_MS, WINDOW_MS, floor_to
from tidemark.operators.quantiles import exact_percentiles
from tidemark.operators.slices import SLICE, WindowAggregate, Frame, RangeSlices
from tidemark.operators.statistics import window_start
from tidemark.scratch import materialize

# Reporting interval for sensors that have none in the registry.
DEFAULT_INTERVAL_MS = 15 * MINUTE_MS

_SENSOR_DAY_KEYS = ["sensor_id", "day_ms"]


def find_duplicates(readings: DataFrame) -> DataFrame:
    """Find duplicate timestamps per sensor, with the first and last value received.

    Most readings are unique, so hash aggregating them all twice would be wasteful. A single sort
    makes duplicates adjacent, and only rows that may match a neighbour are aggregated.
    """
    slices = RangeSlices(readings, ["sensor_id"], ["ts_ms", "arrival_seq"])
    over_slice = f"OVER ({slices.window})"
    is_unique = f"lag(ts_ms) {over_slice} < ts_ms AND ts_ms < lead(ts_ms) {over_slice}"
    return (
        slices.partition(readings)
        .withColumn("alone", F.expr(is_unique))
        .filter("alone IS NOT TRUE")
        .groupBy("sensor_id", "ts_ms", "value")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(arrival_seq) AS from_seq"),
            F.expr("max(arrival_seq) AS to_seq"),
        )
        .groupBy("sensor_id", "ts_ms")
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr("count(*) AS distinct_values"),
            F.expr("min(from_seq) AS first_seq"),
            F.expr("max(to_seq) AS last_seq"),
            F.expr("min_by(value, from_seq) AS first_value"),
            F.expr("max_by(value, to_seq) AS last_value"),
        )
        .filter("n > 1")
    )


def find_gaps(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find gaps longer than 1.5 reporting intervals and count the readings missing from each.

    A sensor's registry row has a null timestamp, so it sorts before the sensor's readings and
    its interval is forward-filled to them. This avoids a join.
    """
    timestamps = readings.select("sensor_id", "ts_ms", "arrival_seq")
    intervals = sensors.filter("interval_ms > 0").select("sensor_id", "interval_ms")
    return (
        RangeSlices(timestamps, ["sensor_id"], ["ts_ms", "arrival_seq"])
        .running(
            timestamps.unionByName(intervals, allowMissingColumns=True),
            from_ms=WindowAggregate("max", "ts_ms", Frame.BEFORE),
            planned_ms=WindowAggregate("max", "interval_ms", Frame.BEFORE),
        )
        .fillna(DEFAULT_INTERVAL_MS, "planned_ms")
        .filter("ts_ms - from_ms - planned_ms > planned_ms div 2")
        .selectExpr(
            "sensor_id",
            "from_ms",
            "ts_ms AS to_ms",
            "(2 * (ts_ms - from_ms) + planned_ms) div (2 * planned_ms) - 1 AS missed_n",
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_span_ms: int = WINDOW_MS, min_count: int = 4
) -> DataFrame:
    """Find constant-value runs of at least ``min_count`` readings lasting ``min_span_ms`` or more.

    Runs are detected within each slice. Only long runs and the two at each slice's boundaries
    are then merged per sensor.
    """
    slices = RangeSlices(readings, ["sensor_id"], ["ts_ms", "arrival_seq"])
    over_cumulative = f"OVER ({slices.window} ROWS UNBOUNDED PRECEDING)"
    partial_runs = (
        slices.partition(readings)
        .selectExpr(
            "*",
            f"row_number() OVER ({slices.window}) AS place",
            f"value IS DISTINCT FROM lag(value) OVER ({slices.window}) AS starts",
            f"lead(value) OVER ({slices.window}) AS next_value",
        )
        .selectExpr(
            "*",
            f"max(IF(starts, place, NULL)) {over_cumulative} AS from_place",
            f"max(IF(starts, ts_ms, NULL)) {over_cumulative} AS from_ms",
        )
        .filter("value IS DISTINCT FROM next_value")
        .filter(
            f"ts_ms - from_ms >= {min_span_ms} OR from_place = 1 OR next_value IS NULL"
        )
    )
    over_sensor = f"OVER (PARTITION BY sensor_id ORDER BY {SLICE}, place)"
    return (
        partial_runs.selectExpr(
            "*", f"from_place = 1 AND value <=> lag(value) {over_sensor} AS continues"
        )
        .selectExpr("*", f"count_if(NOT continues) {over_sensor} AS run")
        .groupBy("sensor_id", "run", "value")
        .agg(
            F.expr("min(from_ms) AS from_ms"),
            F.expr("max(ts_ms) AS to_ms"),
            F.expr("sum(place - from_place + 1) AS n"),
        )
        .filter(f"n >= {min_count} AND to_ms - from_ms >= {min_span_ms}")
        .select("sensor_id", "from_ms", "to_ms", "value", "n")
    )


def find_outliers(readings: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Find readings over ``mad_threshold`` median absolute deviations (MAD) from the median.

    Both statistics are computed per sensor and day, normally in one shuffle. A group too large
    for one task is reduced to a histogram, and its median and MAD are broadcast to its readings;
    there is at most one such group per slice.
    """
    dated_readings = readings.withColumn("day_ms", floor_to("ts_ms", DAY_MS))
    slices = RangeSlices(dated_readings, _SENSOR_DAY_KEYS, ["arrival_seq"])
    deviation_sql = "abs(bigint(value) - median_value)"

    def lower_median_sql(expr: str) -> str:
        partition_clause = f"PARTITION BY sensor_id, day_ms, {SLICE}"
        return f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {expr}) OVER ({partition_clause})"

    readings_with_mad = (
        slices.partition(dated_readings.filter(~slices.in_split_group()))
        .selectExpr("*", f"int({lower_median_sql('value')}) AS median_value")
        .selectExpr("*", f"bigint({lower_median_sql(deviation_sql)}) AS spread")
        .drop(SLICE)
    )
    if slices.splits_a_group:
        hot_key_readings = dated_readings.filter(slices.in_split_group())
        histogram = materialize(
            hot_key_readings.groupBy(*_SENSOR_DAY_KEYS, "value").agg(
                F.expr("count(*) AS copies")
            )
        )
        medians = F.broadcast(
            materialize(_daily_median(histogram, "value", "median_value"))
        )
        deviations = histogram.join(medians, _SENSOR_DAY_KEYS).selectExpr(
            "*", f"{deviation_sql} AS distance"
        )
        daily_mad = F.broadcast(_daily_median(deviations, "distance", "spread"))
        readings_with_mad = readings_with_mad.unionByName(
            hot_key_readings.join(medians, _SENSOR_DAY_KEYS).join(
                daily_mad, _SENSOR_DAY_KEYS
            )
        )
    return readings_with_mad.filter(
        f"{deviation_sql} > {mad_threshold} * greatest(spread, 1)"
    ).select("arrival_seq", "sensor_id", "ts_ms", "value", "median_value", "spread")


def _daily_median(histogram: DataFrame, value_col: str, output_col: str) -> DataFrame:
    return exact_percentiles(
        histogram, _SENSOR_DAY_KEYS, value_col, {output_col: 50}, weight="copies"
    ).drop("n")


def audit_writes(writes: DataFrame) -> DataFrame:
    """Find windows written with nulls, an out-of-range average, or a rising min or falling max."""
    window_writes = writes.withColumn("window_ms", F.unix_millis("window_start")).drop(
        "window_start"
    )
    has_nulls = " OR ".join(f"{name} IS NULL" for name in STATS_COLUMNS)
    avg_out_of_range = (
        f"NOT ({has_nulls}) AND (avg_value < min_value OR avg_value > max_value)"
    )
    min_max_regressed = (
        "min_value > previous.min_value OR max_value < previous.max_value"
    )
    return (
        RangeSlices(window_writes, ["sensor_id", "window_ms"], ["write_seq"])
        .running(
            window_writes.distinct(),
            previous=WindowAggregate(
                "max", "struct(write_seq, min_value, max_value)", Frame.BEFORE
            ),
        )
        .groupBy("sensor_id", window_start())
        .agg(
            F.expr("count(*) AS writes_n"),
            F.expr(f"count_if({has_nulls}) AS null_n"),
            F.expr(f"count_if({avg_out_of_range}) AS impossible_n"),
            F.expr(f"count_if({min_max_regressed}) AS setback_n"),
        )
        .filter("null_n + impossible_n + setback_n > 0")
    )
