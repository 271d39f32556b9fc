"""Readings derived from a generic event table."""

from pyspark.sql import DataFrame


def events_as_readings(events_df: DataFrame, scale: int = 100) -> DataFrame:
    """Convert ``(event_id, ts, value)`` rows to readings, using the event ID as arrival order.

    Values become integers in units of ``1 / scale``, rounded half away from zero. Events are
    dropped if the timestamp is null or the scaled value cannot be cast to a 32-bit integer.
    """
    return events_df.selectExpr(
        "event_id AS arrival_seq",
        "unix_millis(ts) AS ts_ms",
        f"try_cast(round(value * {scale}) AS INT) AS value",
    ).filter("ts_ms IS NOT NULL AND value IS NOT NULL")
