"""Streaming jobs that upsert into keyed tables, tolerating out-of-order and duplicate rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidemark import schemas
from tidemark.functions.time import DAY_MS, floor_to
from tidemark.operators.latest import latest_per_key
from tidemark.operators.lookup import join_lookup
from tidemark.operators.partials import merge_days
from tidemark.scratch import materialize
from tidemark.sinks.folder import Folder
from tidemark.sinks.tables import (
    VERSION,
    KeyedTable,
    Table,
    late_table,
    statistics_table,
    write_concurrently,
)
from tidemark.streaming.job import CacheFn, StreamJob, micro_batch_cache


class UpsertJob(StreamJob):
    """Upserts a stream into a table, keeping the row with the highest ``write_seq`` per key.

    The table stores ``write_seq`` as the row version, so a stale or replayed write has no
    effect, regardless of which batch it arrives in.
    """

    def __init__(self, table: KeyedTable) -> None:
        super().__init__(table.spark, table.folder.path)
        self.table = table

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.process(batch_df)
        )

    def process(self, batch_df: DataFrame) -> None:
        """Upsert one batch of rows."""
        versioned_df = batch_df.withColumnRenamed("write_seq", VERSION)
        self.table.append(latest_per_key(versioned_df, self.table.keys, VERSION))


def create_statistics_upsert_job(spark: SparkSession, path: str) -> UpsertJob:
    """Create a job that upserts the latest row per key into a statistics table."""
    return UpsertJob(statistics_table(spark, path))


def create_late_upsert_job(spark: SparkSession, path: str) -> UpsertJob:
    """Create a job that upserts the latest row per key into a late-readings table."""
    return UpsertJob(late_table(spark, path))


class UploadLedger(Table):
    """Stores uploads with their ``day_ms``, partitioned by day within each commit."""

    def read_days(self, days_ms: Collection[int]) -> DataFrame:
        """Read the partitions for the given days, plus any unpartitioned uploads."""
        partition_names = {f"day={day_ms}" for day_ms in days_ms}
        paths = [
            f"{path}/{name}"
            for path in self.live_folders()
            for name in Folder(self.spark, path).names("*")
            if name in partition_names or name.startswith("part-")
        ]
        return self._scan(paths)

    def _write(self, df: DataFrame, name: str) -> None:
        df.selectExpr("*", "day_ms AS day").write.partitionBy("day").parquet(
            self.folder / name
        )


class DailyTotalsJob(StreamJob):
    """Maintains the ``daily`` table from uploaded partial aggregates, with no lateness limit.

    A retry can arrive arbitrarily long after the original, so every upload is kept in a ledger.
    Each sensor-day affected by a batch is recomputed from the ledger rather than incremented,
    which also makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"sensor_id BIGINT, day STRING, n BIGINT, {schemas.AGGREGATE_FIELDS}"
        self.daily = KeyedTable(
            spark, f"{self.output}/daily", schema, ["sensor_id", "day"]
        )
        ledger_schema = f"{schemas.INPUT_SCHEMAS['partials']}, day_ms BIGINT"
        self.ledger = UploadLedger(spark, f"{self.output}/ledger", ledger_schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._process_micro_batch)

    def process(self, partials_df: DataFrame, cache_fn: CacheFn = materialize) -> None:
        """Recompute the daily totals affected by one batch of uploads."""
        day_ms = floor_to("unix_millis(window_start)", DAY_MS)
        uploads_df = cache_fn(partials_df.filter("n >= 1").withColumn("day_ms", day_ms))
        daily_df = merge_days(self._with_earlier(uploads_df))
        writes = [
            lambda: self.daily.append(daily_df),
            lambda: self.ledger.append(uploads_df),
        ]
        write_concurrently(self.spark, writes)

    def _process_micro_batch(self, partials_df: DataFrame, batch_id: int) -> None:
        with micro_batch_cache(partials_df.sparkSession) as cache_fn:
            self.process(partials_df, cache_fn)

    def _with_earlier(self, uploads_df: DataFrame) -> DataFrame:
        """Union the uploads with ledger rows for the same sensors and days.

        The list collected to the driver is bounded by the number of calendar days.
        """
        if not self.ledger.exists():
            return uploads_df
        days_ms = [
            day_ms for (day_ms,) in uploads_df.select("day_ms").distinct().collect()
        ]
        ledger_df = self.ledger.read_days(days_ms)
        keys_df = uploads_df.selectExpr(
            "sensor_id", "day_ms", "true AS touched"
        ).distinct()
        prior_df = join_lookup(
            ledger_df, keys_df, ["sensor_id", "day_ms"], spread_by="partial_seq"
        )
        return uploads_df.unionByName(prior_df.filter("touched").drop("touched"))
