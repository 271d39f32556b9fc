"""Fault classification of sensor-days, trained on technicians' inspection results."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import HOUR_MS, floor_to, utc_date
from tidemark.functions.values import NORMAL_MAX, NORMAL_MIN, clamp_to_normal
from tidemark.scratch import materialize

# Daily features, as SQL aggregates over hourly rows.
_FEATURE_EXPRESSIONS = {
    "silence": "1 - count(*) / 24",
    "pauses": f"((max(hour_ms) - min(hour_ms)) / {HOUR_MS} + 1 - count(*)) / 24",
    "stuck": "count_if(swing = 0 AND step = 0) / count(*)",
    "noise": "log1p(coalesce(avg(abs(bend)), 0) + avg(swing))",
    "jumps": "log1p(coalesce(max(abs(step)), 0))",
    "spikes": "sqrt(avg(log1p(excess)))",
}


def score_days(
    readings: DataFrame, inspections: DataFrame, held_out: Column
) -> DataFrame:
    """Return the ``label`` and fault probability (``score``) of every sensor-day with readings.

    A logistic regression is trained on the labelled days that are not ``held_out``. If the
    training set does not contain both classes, no model is fitted and every score is 0.5.
    """
    daily_features = materialize(
        _build_daily_features(readings)
        .join(_latest_verdicts(inspections), ["sensor_id", "date"], "left")
        .withColumn("held_out", held_out)
    )
    training = daily_features.filter("label IS NOT NULL AND NOT held_out")
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        scored = model.transform(daily_features).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = daily_features.withColumn("score", F.lit(0.5))
    return scored.selectExpr(
        "sensor_id", "string(date) AS day", "label", "held_out", "score"
    )


def _latest_verdicts(inspections: DataFrame) -> DataFrame:
    """Return the latest conclusive inspection result for each sensor-day as ``label``."""
    return (
        inspections.filter("faulty IN (0, 1)")
        .groupBy("sensor_id", F.expr("checked_on AS date"))
        .agg(F.expr("max_by(faulty, inspection_id) AS label"))
    )


def _build_daily_features(readings: DataFrame) -> DataFrame:
    """Build each sensor-day's features, both raw and centred on the sensor's median.

    Readings are first aggregated by hour, which makes sensors with different sampling rates
    comparable and caps each sensor at 24 rows per day.
    """
    excess_sql = f"greatest({NORMAL_MIN}L - min(value), max(value) - {NORMAL_MAX}L, 0)"
    hourly_stats = (
        readings.withColumn("tamed", clamp_to_normal(F.col("value")))
        .groupBy("sensor_id", floor_to("ts_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            F.expr("avg(tamed) AS level"),
            F.expr("max(tamed) - min(tamed) AS swing"),
            F.expr(f"{excess_sql} AS excess"),
        )
    )
    over_clause = "OVER (PARTITION BY sensor_id ORDER BY hour_ms)"
    centred_features = [
        f"{name} - median({name}) OVER (PARTITION BY sensor_id)"
        for name in _FEATURE_EXPRESSIONS
    ]
    features = F.expr(f"array({', '.join([*_FEATURE_EXPRESSIONS, *centred_features])})")
    return (
        hourly_stats.selectExpr(
            "*",
            f"level - lag(level) {over_clause} AS step",
            f"level - (lag(level) {over_clause} + lead(level) {over_clause}) / 2 AS bend",
        )
        .groupBy("sensor_id", utc_date("hour_ms").alias("date"))
        .agg(
            *(
                F.expr(f"{agg_sql} AS {name}")
                for name, agg_sql in _FEATURE_EXPRESSIONS.items()
            )
        )
        .select("sensor_id", "date", array_to_vector(features).alias("features"))
    )
