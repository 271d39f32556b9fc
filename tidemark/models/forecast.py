"""Day-ahead forecasting of each sensor's window averages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS, floor_to
from tidemark.functions.values import clamp_to_normal
from tidemark.models.regression import fit_residual_correction
from tidemark.operators.fleet import latest_arrival_day
from tidemark.operators.statistics import in_range_means, window_start
from tidemark.scratch import materialize


def backtest_last_day(readings: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Return forecasts for the last full day, with actuals and each sensor's historical average.

    A forecast starts from a seasonal baseline: the sensor's median at that time of day over the
    last ``lookback_days``, which is robust to faulty days. A regression fitted on the whole fleet's
    earlier days then estimates how much of the recent residuals persists. To avoid leakage,
    features use only earlier days.
    """
    today_ms = latest_arrival_day(readings)
    means = in_range_means(readings.filter(F.col("ts_ms") < F.lit(today_ms)))
    features = materialize(_add_features(means, lookback_days))
    is_test_day = F.col("day_ms") + DAY_MS == F.lit(today_ms)
    correction = fit_residual_correction(
        features.filter(~is_test_day),
        ["off_last_time", "off_yesterday", "off_lately"],
        "off",
    )
    return features.filter(is_test_day).select(
        "sensor_id",
        window_start(),
        F.expr("mean AS actual_avg"),
        "baseline_avg",
        clamp_to_normal(F.col("usual") + correction).alias("forecast"),
    )


def _add_features(means: DataFrame, lookback_days: int) -> DataFrame:
    """Add the seasonal baseline (``usual``), residual (``off``) and lagged residual features."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("day_ms")
    seasonal_window = Window.partitionBy(
        "sensor_id", F.expr("window_ms - day_ms")
    ).orderBy("day_ms")
    historical_avg = F.avg("mean").over(
        sensor_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    seasonal_baseline = F.percentile("mean", 0.5).over(
        seasonal_window.rowsBetween(-lookback_days, -1)
    )

    def trailing_median_residual(num_days: int) -> Column:
        return F.zeroifnull(
            F.percentile("off", 0.5).over(
                sensor_window.rangeBetween(-num_days * DAY_MS, -1)
            )
        )

    return (
        means.withColumn("day_ms", floor_to("window_ms", DAY_MS))
        .withColumn("baseline_avg", historical_avg)
        .withColumns(
            {
                "usual": F.coalesce(seasonal_baseline, "baseline_avg"),
                "last": F.lag("mean").over(seasonal_window),
            }
        )
        .withColumn("off", F.expr("mean - usual"))
        .withColumns(
            {
                "off_last_time": F.expr("zeroifnull(last - usual)"),
                "off_yesterday": trailing_median_residual(1),
                "off_lately": trailing_median_residual(3),
            }
        )
        .filter("baseline_avg IS NOT NULL")
    )
