"""Unsupervised anomaly scoring of each window against its sensor's history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.time import DAY_MS

SCORES = (
    "sensor_id BIGINT, window_start TIMESTAMP, n BIGINT, avg_value DOUBLE, usual_avg DOUBLE, "
    "history_n INT, score DOUBLE, cause STRING"
)

# SQL expressions for the signals monitored in each window.
_SIGNALS = {
    "level": "avg_value",
    "range": "log1p(bigint(max_value) - min_value)",
    "count": "ln(n)",
}

# Lower bound on each signal's scale (the deviation that scores 1), even for low-variance sensors.
_MIN_SCALE = {"level": 1.0, "range": 0.2, "count": 0.1}

# Warm-up: with fewer prior deviations, the minimum scale is inflated by up to the factor below.
_SETTLED_HISTORY = 8
_UNSETTLED_FACTOR = 5

# The median absolute deviation of a normal distribution, in standard deviations.
_MEDIAN_DEVIATION = 0.6745


@dataclass(frozen=True)
class LookbackConfig:
    """Lookback lengths for estimating the baseline (in days) and the scale (in windows)."""

    usual_days: int = 7
    recent_windows: int = 28

    @property
    def depth(self) -> int:
        """Maximum number of windows per sensor and time of day that a score can depend on."""
        return self.usual_days + self.recent_windows

    def needed_later(self, closed: DataFrame) -> DataFrame:
        """Return the closed windows that must be retained to score future windows."""
        age = F.row_number().over(_time_of_day_window().orderBy(F.desc("window_start")))
        return closed.withColumn("age", age).filter(f"age <= {self.depth}").drop("age")


def score_windows(
    statistics: DataFrame, look_back: LookbackConfig = LookbackConfig()
) -> DataFrame:
    """Score each sensor's windows and return them with the ``SCORES`` schema."""
    return with_scores(statistics, look_back).select(StructType.fromDDL(SCORES).names)


def with_scores(
    statistics: DataFrame, look_back: LookbackConfig = LookbackConfig()
) -> DataFrame:
    """Add a robust z-score (``score``) and the signal that produced it (``cause``) to each window.

    A window's average, range and count are each compared with a baseline: the sensor's median at
    that time of day, falling back to the median of its latest windows. Each deviation is scaled
    by the median absolute deviation of recent windows, and the largest of the three is the score.
    While that history (``history_n``) is short, only large deviations score high. Only earlier
    windows are used, so a score is final once its window closes. A sensor's first score is null.
    """
    seasonal_window = (
        _time_of_day_window()
        .orderBy("window_start")
        .rowsBetween(-look_back.usual_days, -1)
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("window_start")
    fallback_window = sensor_window.rowsBetween(-look_back.usual_days, -1)
    scale_window = sensor_window.rowsBetween(-look_back.recent_windows, -1)
    seasonal_cols = {}
    fallback_cols = {}
    baseline_cols = {}
    deviation_cols = {}
    for name, signal in _SIGNALS.items():
        seasonal_cols[f"earlier_{name}"] = F.collect_list(F.expr(signal)).over(
            seasonal_window
        )
        fallback_cols[f"latest_{name}"] = F.collect_list(F.expr(signal)).over(
            fallback_window
        )
        baseline_cols[f"usual_{name}"] = F.coalesce(
            _array_median(f"earlier_{name}"), _array_median(f"latest_{name}")
        )
        deviation_cols[f"misses_{name}"] = F.collect_list(
            _absolute_deviation(name)
        ).over(scale_window)

    has_baseline = F.col("usual_avg").isNotNull()
    return (
        statistics.withColumns(seasonal_cols)
        .withColumns(fallback_cols)
        .withColumns(baseline_cols)
        .withColumns(deviation_cols)
        .withColumns(
            {"usual_avg": F.col("usual_level"), "history_n": F.size("misses_level")}
        )
        .withColumn(
            "worst", F.when(has_baseline, F.greatest(*map(_signal_score, _SIGNALS)))
        )
        .withColumns({"score": F.col("worst.score"), "cause": F.col("worst.cause")})
        .drop("worst", *seasonal_cols, *fallback_cols, *baseline_cols, *deviation_cols)
    )


def _time_of_day_window() -> WindowSpec:
    return Window.partitionBy(
        "sensor_id", F.pmod(F.unix_millis("window_start"), DAY_MS)
    )


def _array_median(array_col: str) -> Column:
    """Return the lower median of a small array column, or null if the array is empty."""
    return F.expr(f"get(sort_array({array_col}), int((size({array_col}) - 1) div 2))")


def _absolute_deviation(name: str) -> Column:
    return F.expr(f"abs({_SIGNALS[name]} - usual_{name})")


def _signal_score(name: str) -> Column:
    warmup_weight = F.greatest(1 - F.col("history_n") / _SETTLED_HISTORY, F.lit(0))
    min_scale = _MIN_SCALE[name] * (1 + (_UNSETTLED_FACTOR - 1) * warmup_weight)
    scale = F.greatest(_array_median(f"misses_{name}") / _MEDIAN_DEVIATION, min_scale)
    return F.struct(
        (_absolute_deviation(name) / scale).alias("score"), F.lit(name).alias("cause")
    )
