"""Compact the archive by aggregating old readings into accumulators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import figures
from tidemark.functions.time import DAY_MS, SIX_HOURS
from tidemark.operators.fleet import latest_arrival_day
from tidemark.operators.statistics import window_start
from tidemark.sinks.tables import Table, write_concurrently

RETENTION_DAYS = 7


class Retention:
    """Splits an archive into the ``accumulators`` and ``retained`` tables.

    Together they account for every reading in the archive, which is not modified. Each run
    overwrites both tables, so use a separate output directory for each archive generation.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = f"sensor_id BIGINT, window_start TIMESTAMP, {schemas.PARTIAL_FIELDS}, label_ms BIGINT"
        self.accumulators = Table(spark, f"{output}/accumulators", schema)
        self.retained = Table(spark, f"{output}/retained", schemas.READINGS_SCHEMA)

    def run(self, readings_df: DataFrame, retention_days: int = RETENTION_DAYS) -> None:
        """Aggregate expired readings and retain the rest.

        A reading is expired if its event time is more than ``retention_days`` before the latest
        arrival day. The cutoff comes from the data, not the wall clock, so reruns are identical.
        """
        latest_day_ms = latest_arrival_day(readings_df)
        is_expired = F.expr(
            "false"
            if latest_day_ms is None
            else f"ts_ms < {latest_day_ms - retention_days * DAY_MS}"
        )
        accumulators_df = (
            readings_df.filter(is_expired)
            .groupBy("sensor_id", SIX_HOURS.start().alias("window_ms"))
            .agg(
                *figures.accumulate(), F.expr("max_by(ts_ms, arrival_seq) AS label_ms")
            )
            .select("*", window_start())
        )
        write_concurrently(
            readings_df.sparkSession,
            [
                lambda: self.accumulators.replace(accumulators_df),
                lambda: self.retained.replace(readings_df.filter(~is_expired)),
            ],
        )
