"""Publish recorded readings as queue messages."""

from pyspark.sql import DataFrame

from tidemark import schemas
from tidemark.operators import messages, replay
from tidemark.scratch import materialize
from tidemark.sinks.queue import QueueFolder

# The message schema plus each reading's sequence number in the source recording.
PUBLISHED_SCHEMA = f"source_seq BIGINT, {schemas.MESSAGES_SCHEMA}"


def publish(
    readings_df: DataFrame,
    output: str,
    delayed_one_in: int = replay.DELAYED_ONE_IN,
    delay_ms: int = replay.DELAY_MS,
    min_files: int = 1,
) -> QueueFolder:
    """Append a message to the queue directory for each unpublished reading.

    Messages are ordered by delivery time, after those from earlier runs. Published readings are
    matched on ``source_seq``, so reruns are idempotent. Consumers read whole files, so
    ``min_files`` controls how finely even a small queue can be split into batches.
    """
    queue = QueueFolder(readings_df.sparkSession, output, PUBLISHED_SCHEMA)
    scheduled_df = replay.delay_delivery(readings_df, delayed_one_in, delay_ms)
    last_seq = 0
    if queue.exists():
        published_df = queue.read()
        scheduled_df = materialize(
            scheduled_df.join(published_df, "source_seq", "left_anti")
        )
        if scheduled_df.isEmpty():
            return queue
        last_seq = published_df.selectExpr("coalesce(max(arrival_seq), 0)").first()[0]
    queue.append(
        messages.encode(replay.number_deliveries(scheduled_df, last_seq, min_files))
    )
    return queue
