"""Per-sensor baselines, computed by iterative sigma clipping of outliers."""

import math
from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate, count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import limits
from tidemark.operators.lookup import join_lookup
from tidemark.scratch import materialize, materialize_as_table

# Values strictly more than this many standard deviations from the mean are discarded.
CLIP_SIGMAS = 3

_BASELINE_SCHEMA = "rounds INT, kept_n BIGINT, min_value INT, max_value INT, avg_value DOUBLE, std_value DOUBLE"

# A sensor's reading count before clipping. ``all_n`` preserves it once outliers are removed.
_TOTAL_COUNT_SQL = "coalesce(max(all_n), sum(copies)) AS n"


def clipped_baselines(readings: DataFrame) -> DataFrame:
    """Return sigma-clipped statistics per sensor; ``rounds`` counts passes that removed values.

    Clipping needs only the histogram of a sensor's values, which nearly always fits in a single
    task. Larger histograms are clipped in distributed passes until they fit or converge. All
    comparisons use integer arithmetic, so a value exactly on the threshold is retained.
    """
    max_bins = limits.HISTOGRAM_VALUES.of(readings.sparkSession)
    value_counts = readings.groupBy("sensor_id", "value").agg(
        F.expr("count(*) AS copies")
    )
    histogram = materialize(value_counts.withColumn("all_n", F.expr("bigint(NULL)")))
    results = []
    for passes in count():
        if (
            histogram.groupBy("sensor_id")
            .count()
            .where(f"count > {max_bins}")
            .isEmpty()
        ):
            return reduce(
                DataFrame.unionByName, results, _clip_per_sensor(histogram, passes)
            )
        high_cardinality_stats = materialize(
            _summarize_high_cardinality(histogram, max_bins, passes)
        )
        results.append(
            high_cardinality_stats.where("stable").drop("low", "high", "stable")
        )
        bounds = high_cardinality_stats.select(
            "sensor_id", "n", "low", "high", "stable"
        )
        with_bounds = join_lookup(histogram, bounds, spread_by="value")
        results.append(_clip_per_sensor(with_bounds.where("stable IS NULL"), passes))
        remaining = with_bounds.where("NOT stable AND value >= low AND value <= high")
        histogram = materialize_as_table(
            remaining.selectExpr("sensor_id", "value", "copies", "n AS all_n")
        )


def _clip_per_sensor(histogram: DataFrame, completed_passes: int) -> DataFrame:
    clip_udf = F.pandas_udf(_sigma_clip_udf, _BASELINE_SCHEMA)
    return (
        histogram.groupBy("sensor_id")
        .agg(
            F.expr(_TOTAL_COUNT_SQL),
            F.expr("collect_list(struct(value, copies)) AS bars"),
        )
        .select(
            "sensor_id", "n", clip_udf("bars.value", "bars.copies").alias("baseline")
        )
        .select("sensor_id", "n", "baseline.*")
        .withColumn("rounds", F.expr(f"rounds + {completed_passes}"))
    )


def _summarize_high_cardinality(
    histogram: DataFrame, max_bins: int, passes: int
) -> DataFrame:
    """Return statistics and next-pass bounds for sensors with over ``max_bins`` distinct values."""
    stats_udf = F.pandas_udf(
        _clip_stats_udf, "low BIGINT, high BIGINT, avg_value DOUBLE, std_value DOUBLE"
    )
    return (
        histogram.groupBy("sensor_id")
        .agg(
            F.expr(_TOTAL_COUNT_SQL),
            F.expr(f"{passes} AS rounds"),
            F.expr("sum(copies) AS kept_n"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(decimal(value) * copies) AS total"),
            F.expr("sum(decimal(value) * value * copies) AS squares"),
            F.expr("count(*) AS bars"),
        )
        .where(f"bars > {max_bins}")
        .select("*", F.inline(F.array(stats_udf("kept_n", "total", "squares"))))
        .withColumn("stable", F.expr("min_value >= low AND max_value <= high"))
        .drop("total", "squares", "bars")
    )


def _clip_stats(n: int, total: int, squares: int) -> tuple[int, int, float, float]:
    """Return the inclusive lower and upper clipping bounds, mean and standard deviation."""
    scaled_var = n * squares - total * total
    margin = math.isqrt(CLIP_SIGMAS**2 * scaled_var)
    return (
        -((margin - total) // n),
        (total + margin) // n,
        total / n,
        math.sqrt(scaled_var) / n,
    )


def _clip_stats_udf(n: pd.Series, total: pd.Series, squares: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_clip_stats(*map(int, moments)) for moments in zip(n, total, squares)]
    )


def _sigma_clip(bins: list[tuple[int, int]]) -> tuple:
    """Sigma-clip a histogram of ``(value, count)`` bins until it converges.

    Each pass retains a contiguous range of the sorted values, so prefix sums give its moments.
    """
    bins = sorted(bins)
    values = [value for value, _ in bins]
    prefix_sums = [
        list(accumulate((v**power * n for v, n in bins), initial=0))
        for power in range(3)
    ]
    start, stop = 0, len(bins)
    for passes in count():
        n, total, squares = (prefix[stop] - prefix[start] for prefix in prefix_sums)
        low, high, mean, stddev = _clip_stats(n, total, squares)
        inlier_range = bisect_left(values, low, start, stop), bisect_right(
            values, high, start, stop
        )
        if inlier_range == (start, stop):
            return passes, n, values[start], values[stop - 1], mean, stddev
        start, stop = inlier_range


def _sigma_clip_udf(values: pd.Series, copies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_sigma_clip(list(zip(v.tolist(), c.tolist()))) for v, c in zip(values, copies)]
    )
