"""End-to-end streaming jobs, from raw queue messages to statistics and late readings tables."""

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.functions import lines
from tidemark.functions.time import DAY_MS, SIX_HOURS, Windows, format_utc_date
from tidemark.operators import messages
from tidemark.operators.latest import late_rows
from tidemark.operators.statistics import DEFAULT_SENSOR_ID, tag_sensor
from tidemark.sinks.tables import (
    KeyedTable,
    Table,
    late_table,
    statistics_table,
    text_log,
)
from tidemark.streaming.open_windows import (
    OPEN_WINDOWS_SCHEMA,
    aggregate_with_queue_watermark,
    aggregate_with_sensor_watermarks,
)
from tidemark.streaming.ordered import OrderedBatch, OrderedJob


class MessageJob(OrderedJob):
    """Base class for jobs that consume raw messages.

    A malformed message fails the job before its batch writes anything. With ``quarantine``, which
    can be enabled to resume after such a failure, these messages go to the table ``rejects``.
    """

    def __init__(
        self, spark: SparkSession, output: str, quarantine: bool, *settings: object
    ) -> None:
        super().__init__(spark, output, OPEN_WINDOWS_SCHEMA, *settings)
        self.quarantine = quarantine
        self.rejects = Table(spark, f"{self.output}/rejects", schemas.REJECTS_SCHEMA)

    def prepare(self, df: DataFrame) -> DataFrame:
        return messages.parse_messages(df, self.quarantine)

    def admit(self, batch: OrderedBatch) -> DataFrame:
        """Set the batch's malformed messages aside, and return its readings."""
        if self.quarantine:
            batch.emit(self.rejects, messages.select_rejected(batch.rows))
        return messages.decoded(batch.rows)


class QueueJob(MessageJob):
    """The main job: aggregates one queue with a global watermark, under a single sensor ID.

    It maintains the tables ``statistics`` and ``late``, and the text logs ``readings_log`` and
    ``late_log``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        windows: Windows = SIX_HOURS,
        sensor_id: int = DEFAULT_SENSOR_ID,
        quarantine: bool = False,
    ) -> None:
        super().__init__(spark, output, quarantine, windows, sensor_id)
        self.windows = windows
        self.sensor_id = sensor_id
        self.statistics = statistics_table(spark, f"{self.output}/statistics")
        self.late = late_table(spark, f"{self.output}/late")
        self.readings_log = text_log(spark, f"{self.output}/readings_log")
        self.late_log = text_log(spark, f"{self.output}/late_log")

    def advance(self, batch: OrderedBatch) -> DataFrame:
        readings_df = tag_sensor(self.admit(batch), self.sensor_id)
        batch.emit(self.readings_log, readings_df.select(lines.format_reading_line()))
        aggregated = aggregate_with_queue_watermark(
            batch, readings_df, self.windows, by_sensor=True
        )
        batch.emit(self.statistics, aggregated.closed)
        batch.emit(self.late, late_rows(aggregated.late))
        batch.emit(self.late_log, aggregated.late.select(lines.format_late_line()))
        return aggregated.open


class FleetJob(MessageJob):
    """The multi-sensor variant of the main job, with a separate watermark per sensor.

    Clock skew on one sensor therefore cannot make another sensor's readings late.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        windows: Windows = SIX_HOURS,
        quarantine: bool = False,
    ) -> None:
        super().__init__(spark, output, quarantine, windows)
        self.windows = windows
        self.statistics = statistics_table(spark, f"{self.output}/statistics")
        self.late = late_table(spark, f"{self.output}/late")

    def advance(self, batch: OrderedBatch) -> DataFrame:
        aggregated = aggregate_with_sensor_watermarks(
            batch, self.admit(batch), self.windows
        )
        batch.emit(self.statistics, aggregated.closed)
        batch.emit(self.late, late_rows(aggregated.late))
        return aggregated.open


class DailyStatisticsJob(MessageJob):
    """Writes statistics to ``daily`` as each UTC day closes, and late readings to ``late``."""

    def __init__(
        self, spark: SparkSession, output: str, quarantine: bool = False
    ) -> None:
        super().__init__(spark, output, quarantine)
        self.daily = KeyedTable(
            spark, f"{self.output}/daily", schemas.DAILY_SCHEMA, ["day"]
        )
        self.late = Table(spark, f"{self.output}/late", schemas.READING_FIELDS)

    def advance(self, batch: OrderedBatch) -> DataFrame:
        aggregated = aggregate_with_queue_watermark(
            batch, self.admit(batch), Windows(DAY_MS)
        )
        day_col = format_utc_date("unix_millis(window_start)")
        batch.emit(self.daily, aggregated.closed.withColumn("day", day_col))
        batch.emit(self.late, aggregated.late)
        return aggregated.open
