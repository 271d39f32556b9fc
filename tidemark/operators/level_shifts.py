"""Change point detection on each sensor's daily means, using binary segmentation."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS, format_utc_date
from tidemark.operators.statistics import in_range_means

# Relative tolerance for floating-point rounding error.
_TIE = 1e-11


def segment_by_level_shifts(
    readings: DataFrame, min_shift: float = 10, min_days: int = 2
) -> DataFrame:
    """Split each sensor's daily series where the mean shifts by at least ``min_shift``.

    Readings are first aggregated to daily means, so a task holds one value per sensor and day.
    """

    def segment_batch(batch: pd.Series) -> pd.Series:
        return batch.map(lambda means: _split_segments(means, min_shift, min_days))

    segment_udf = F.pandas_udf(
        segment_batch, "ARRAY<STRUCT<start: INT, stop: INT, level: DOUBLE>>"
    )
    return (
        in_range_means(readings, DAY_MS)
        .groupBy("sensor_id")
        .agg(F.expr("sort_array(collect_list(struct(window_ms, mean))) AS days"))
        .select("*", F.inline(segment_udf("days.mean")))
        .select(
            "sensor_id",
            format_utc_date("days[start].window_ms").alias("first_day"),
            format_utc_date("days[stop - 1].window_ms").alias("last_day"),
            F.expr("bigint(stop - start) AS days_n"),
            "level",
        )
    )


def _split_segments(means: np.ndarray, min_shift: float, min_days: int) -> list[dict]:
    pending, segments = [(0, len(means))], []
    while pending:
        start, stop = pending.pop()
        split_index = _find_best_split(means[start:stop], min_shift, min_days)
        if split_index is None:
            segments.append(
                {"start": start, "stop": stop, "level": means[start:stop].mean()}
            )
        else:
            pending += [(start, start + split_index), (start + split_index, stop)]
    return segments


def _find_best_split(means: np.ndarray, min_shift: float, min_days: int) -> int | None:
    """Return the earliest split explaining the most variance, if it meets ``min_shift``."""
    left_sizes = np.arange(min_days, len(means) - min_days + 1)
    if not len(left_sizes):
        return None
    right_sizes = len(means) - left_sizes
    prefix_sums = np.cumsum(means)
    shifts = np.abs(
        prefix_sums[left_sizes - 1] / left_sizes
        - (prefix_sums[-1] - prefix_sums[left_sizes - 1]) / right_sizes
    )
    gains = left_sizes * right_sizes * shifts**2
    best_index = np.argmax(gains >= gains.max() * (1 - _TIE))
    return (
        int(left_sizes[best_index])
        if shifts[best_index] >= min_shift * (1 - _TIE)
        else None
    )
