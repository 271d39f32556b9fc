"""Export results in downstream consumers' formats. Each run overwrites the previous output."""

from pyspark.sql import DataFrame

from tidemark import schemas
from tidemark.functions import lines
from tidemark.functions.time import SIX_HOURS, Windows
from tidemark.operators.lateness import mark_late
from tidemark.operators.statistics import daily_records, daily_statistics
from tidemark.sinks.tables import Table, text_log, write_concurrently


def export_daily(readings_df: DataFrame, output: str) -> Table:
    """Roll up the queue's closed windows by UTC day and write the daily table."""
    table = Table(readings_df.sparkSession, output, schemas.DAILY_SCHEMA)
    table.replace(daily_statistics(mark_late(readings_df)))
    return table


def export_late_epoch(
    readings_df: DataFrame, output: str, windows: Windows = SIX_HOURS
) -> Table:
    """Write every late reading using the legacy schema, which stores raw epoch milliseconds."""
    table = Table(readings_df.sparkSession, output, schemas.LATE_EPOCH_SCHEMA)
    table.replace(mark_late(readings_df, windows).filter("is_late"))
    return table


def export_late_log(
    readings_df: DataFrame, output: str, windows: Windows = SIX_HOURS
) -> Table:
    """Write every late reading as a human-readable log line."""
    log = text_log(readings_df.sparkSession, output)
    log.replace(
        mark_late(readings_df, windows)
        .filter("is_late")
        .select(lines.format_late_line())
    )
    return log


def export_record_lines(
    statistics_df: DataFrame, late_epoch_df: DataFrame, output: str
) -> DataFrame:
    """Write daily and legacy late records as text to the ``daily`` and ``late`` directories.

    The lines do not identify their sensor, so they are also returned with ``kind`` and
    ``sensor_id`` columns.
    """
    spark = statistics_df.sparkSession
    daily_df = daily_records(statistics_df).select(
        "sensor_id", lines.format_daily_line()
    )
    late_df = late_epoch_df.select("sensor_id", lines.format_late_epoch_line())
    write_concurrently(
        spark,
        [
            lambda: text_log(spark, f"{output}/daily").replace(daily_df),
            lambda: text_log(spark, f"{output}/late").replace(late_df),
        ],
    )
    return daily_df.selectExpr("'daily' AS kind", "*").union(
        late_df.selectExpr("'late' AS kind", "*")
    )
