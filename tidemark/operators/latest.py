"""Last-write-wins deduplication, used by all upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, preserving nulls.

    Rows with the same key and version must be exact duplicates. This is a hash aggregation, so
    a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    return df.groupBy(*keys).agg(
        *(F.expr(f"max_by({name}, {version_col}) AS {name}") for name in value_cols),
        F.expr(f"max({version_col}) AS {version_col}"),
    )


def stored_statistics(writes: DataFrame) -> DataFrame:
    """Reconstruct the statistics table from its write log."""
    return latest_per_key(writes, ["sensor_id", "window_start"], "write_seq").drop(
        "write_seq"
    )


def stored_late(writes: DataFrame) -> DataFrame:
    """Reconstruct the late table from its write log."""
    return latest_per_key(writes, ["sensor_id", "event_time"], "write_seq").drop(
        "write_seq"
    )


def late_rows(late_readings: DataFrame) -> DataFrame:
    """Build rows for the late table, keeping the latest arrival per sensor and event time."""
    late_df = late_readings.selectExpr(
        "sensor_id", "timestamp_millis(ts_ms) AS event_time", "value", "arrival_seq"
    )
    return latest_per_key(late_df, ["sensor_id", "event_time"], "arrival_seq").drop(
        "arrival_seq"
    )
