"""A streaming job that scores each sensor's window for anomalies as soon as it closes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.time import DAY_MS, WINDOW_MS, Windows
from tidemark.models import anomalies
from tidemark.sinks.tables import Table
from tidemark.streaming.backlog import BacklogTable
from tidemark.streaming.open_windows import (
    OPEN_WINDOWS_SCHEMA,
    aggregate_with_sensor_watermarks,
)
from tidemark.streaming.ordered import OrderedBatch, OrderedJob


class AnomalyScoringJob(OrderedJob):
    """Scores each closed window as the batch model would, and appends to the table ``scores``.

    A backlog table retains the closed windows that later scores depend on, a fixed number per
    sensor. A batch uses only the history of sensors that have a window closing in that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length_ms: int = WINDOW_MS,
        look_back: anomalies.LookbackConfig = anomalies.LookbackConfig(),
    ) -> None:
        self.windows = Windows(length_ms)
        self.look_back = look_back
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, self.windows, look_back)
        self.scores = Table(spark, f"{self.output}/scores", anomalies.SCORES)
        schema = f"{schemas.STATISTICS}, n BIGINT, arrival_seq BIGINT"
        self.history = BacklogTable(spark, f"{self.output}/_history", schema)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        aggregated = aggregate_with_sensor_watermarks(batch, batch.rows, self.windows)
        batch_end_seq = F.lit(batch.after.arrival_seq).cast("long")
        closed_df = aggregated.closed.withColumn("arrival_seq", batch_end_seq)

        def write_scores_and_history() -> None:
            history_df = self.history.before(batch).join(
                closed_df, "sensor_id", "left_semi"
            )
            scored_df = anomalies.with_scores(
                closed_df.unionByName(history_df), self.look_back
            )
            self.scores.append(
                scored_df.filter(F.col("arrival_seq") == batch_end_seq), batch.token
            )
            slots_per_day = DAY_MS // math.gcd(DAY_MS, self.windows.length_ms)
            max_retained = (
                aggregated.open.count() * slots_per_day * self.look_back.depth
            )
            self.history.advance(
                batch, closed_df, self.look_back.needed_later, max_retained
            )

        if not closed_df.isEmpty():
            batch.writes.append(write_scores_and_history)
        return aggregated.open
