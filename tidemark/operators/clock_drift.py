"""Clock offset and drift of each sensor relative to the queue's clock."""

from bisect import bisect_left
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS, floor_to
from tidemark.operators.quantiles import exact_percentiles

# Up to this many days, all pairwise slopes fit in a few megabytes of memory.
_LISTED_DAYS = 1000


def fit_clock_drift(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Estimate each sensor's clock offset (positive if ahead of the queue) and drift per day.

    Medians make the fit robust to late arrivals: each day is aggregated to its median offset,
    and the drift is the Theil-Sen slope through those. A task holds only these medians, one per
    sensor-day.
    """
    offsets = readings.where("arrival_ms IS NOT NULL").withColumns(
        {
            "day_ms": floor_to("arrival_ms", DAY_MS),
            "lead_ms": F.expr("ts_ms - arrival_ms"),
        }
    )
    daily_medians = exact_percentiles(
        offsets, ["sensor_id", "day_ms"], "lead_ms", {"lead_ms": 50}, ["arrival_seq"]
    )
    sorted_offsets_sql = (
        f"sort_array(collect_list(struct(lead_ms, day_ms div {DAY_MS} AS day))) AS days"
    )
    slope_udf = F.pandas_udf(_median_slope_udf, "DOUBLE")
    return (
        daily_medians.groupBy("sensor_id")
        .agg(F.expr("count(*) AS days_n"), F.expr(sorted_offsets_sql))
        .where(f"days_n >= {max(min_days, 2)}")
        .select(
            "sensor_id",
            "days_n",
            F.expr("days[int((days_n - 1) div 2)].lead_ms AS offset_ms"),
            slope_udf("days.day", "days.lead_ms").alias("drift_ms_per_day"),
        )
    )


def median_slope(x: np.ndarray, y: np.ndarray) -> float:
    """Return the lower median of all pairwise slopes. ``x`` must contain distinct integers."""
    rank = (len(x) * (len(x) - 1) // 2 - 1) // 2
    if len(x) > _LISTED_DAYS:
        return _search_slope(sorted(zip(x.tolist(), y.tolist())), rank)
    left, right = np.triu_indices(len(x), 1)
    return np.partition((y[right] - y[left]) / (x[right] - x[left]), rank)[rank] + 0.0


def _median_slope_udf(days: pd.Series, leads: pd.Series) -> pd.Series:
    return pd.Series(map(median_slope, days, leads), dtype=float)


def _search_slope(points: list[tuple[int, int]], rank: int) -> float:
    """Binary search for the slope at ``rank``, on a grid finer than any gap between slopes."""
    x_range = points[-1][0] - points[0][0]
    run = 2 * x_range * x_range
    max_rise = run * (max(y for _, y in points) - min(y for _, y in points))
    low, high = -max_rise, max_rise
    while low < high:
        middle = (low + high) // 2
        if _count_slopes_at_most(points, middle, run) > rank:
            high = middle
        else:
            low = middle + 1
    return float(Fraction(low, run).limit_denominator(x_range))


def _count_slopes_at_most(points: list[tuple[int, int]], rise: int, run: int) -> int:
    """Count slopes at most ``rise / run`` as the inversions and ties in the detrended series."""
    sorted_residuals, inversions = [], 0
    for x, y in points:
        residual = y * run - x * rise
        index = bisect_left(sorted_residuals, residual)
        inversions += len(sorted_residuals) - index
        sorted_residuals.insert(index, residual)
    return inversions
