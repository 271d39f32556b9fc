"""Queries that decode and validate raw messages and publish recorded data to a new queue."""

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.functions.time import WINDOW_MS
from tidemark.jobs import decode
from tidemark.jobs.backfill import Backfill
from tidemark.jobs.publish import publish
from tidemark.jobs.repair import repair_rejects
from tidemark.operators import messages, replay
from tidemark.operators.lateness import mark_late
from tidemark.operators.statistics import tag_sensor, window_statistics
from tidemark.plans import sql
from tidemark.scratch import scratch_folder
from tidemark.sinks.tables import Table
from tidemark.sources.events import events_as_readings
from tidemark.sources.streams import stream_folder
from tidemark.sources.tables import read_table
from tidemark.streaming.messages import QueueJob


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into a table of typed readings, quarantining malformed messages."""
    output_dir = scratch_folder(spark, "decoded")
    raw_df = read_table(spark, data_dir, "messages")
    table = decode.decode(
        raw_df, f"{output_dir}/readings", rejects_output=f"{output_dir}/rejects"
    )
    return table.read().drop("arrival_ms")


DECODE_READINGS_SQL = (
    f"SELECT *, {sql.to_timestamp('ts_ms')} AS event_time FROM {sql.DECODED}"
)


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return undecodable messages with a reject reason, for repair and replay."""
    raw_df = read_table(spark, data_dir, "messages")
    return decode.write_rejects(raw_df, scratch_folder(spark, "rejects")).read()


REJECT_MESSAGES_SQL = f"""
    SELECT arrival_seq, sensor_id, payload, reason FROM {sql.PARSED} WHERE reason IS NOT NULL
"""


def repair_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined message with any reading recovered by normalizing its payload."""
    output_dir = scratch_folder(spark, "repair")
    rejects, unrepaired = (
        Table(spark, f"{output_dir}/{name}", schemas.REJECTS_SCHEMA)
        for name in ("rejects", "left")
    )
    raw_df = read_table(spark, data_dir, "messages")
    readings = decode.decode(raw_df, f"{output_dir}/readings", rejects.folder.path)
    return repair_rejects(readings, rejects, unrepaired).drop("reason")


# In the Basic Multilingual Plane, the code point of each script's digit zero is 0 or 6 modulo 16.
REPAIR_REJECTS_JOB_SQL = rf"""
    WITH retried AS (
        SELECT arrival_seq, sensor_id, payload AS original, encode(trim(regexp_replace(
            array_to_string([
                CASE WHEN NOT regexp_matches(c, '\p{{Nd}}') THEN c
                    WHEN unicode(c) BETWEEN 2406 AND 3567 OR unicode(c) BETWEEN 6470 AND 6479
                    THEN (unicode(c) % 16 - 6)::VARCHAR ELSE (unicode(c) % 16)::VARCHAR END
                FOR c IN string_split(try(decode(payload)), '')
            ], ''), '[ \t\r\n\x00\xA0\x{{FEFF}}]+', ' ', 'g'), ' ')) AS payload
        FROM ({REJECT_MESSAGES_SQL})
    )
    SELECT arrival_seq, sensor_id, original AS payload, reason IS NULL AS repaired,
        if(reason IS NULL, ts_ms, NULL) AS ts_ms, if(reason IS NULL, value, NULL) AS value
    FROM {sql.parse_messages("retried")}
"""


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed messages per sensor and report where strict decoding would fail."""
    return messages.summarize_validation(read_table(spark, data_dir, "messages"))


VALIDATE_MESSAGES_SQL = f"""
    SELECT sensor_id, count(*) AS n, count(reason) AS malformed_n,
        min(arrival_seq) FILTER (reason IS NOT NULL) AS first_bad_seq,
        count(*) FILTER (malformed_so_far = 0) AS readable_n
    FROM (
        SELECT *, count(reason) OVER (PARTITION BY sensor_id ORDER BY arrival_seq)
            AS malformed_so_far
        FROM {sql.PARSED}
    ) GROUP BY sensor_id
"""


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the main job's statistics in one batch run, including the open window."""
    job = Backfill(spark, scratch_folder(spark, "backfill"))
    job.run(read_table(spark, data_dir, "messages"), include_open=True)
    return job.statistics.read()


BACKFILL_JOB_SQL = f"""
    SELECT 1::BIGINT AS sensor_id, {sql.WINDOW_START}, count(*) AS n, {sql.AGGREGATES}, closed
    FROM {sql.marked(sql.DECODED)} WHERE NOT late GROUP BY window_ms, closed
"""


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode recorded readings as raw messages, preserving their arrival sequence."""
    encoded_df = messages.encode(read_table(spark, data_dir, "readings"))
    return encoded_df.select("arrival_seq", "sensor_id", "payload", "arrival_ms")


ENCODE_READINGS_SQL = """
    SELECT arrival_seq, sensor_id, encode(value || ' ' || ts_ms) AS payload, arrival_ms
    FROM readings
"""


def delay_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replay schedule that delays one in thirty readings by six hours."""
    scheduled_df = replay.delay_delivery(read_table(spark, data_dir, "readings"))
    return replay.number_deliveries(scheduled_df).select(
        "source_seq", "arrival_seq", "sensor_id", "ts_ms", "value", "arrival_ms"
    )


DELAY_DELIVERY_SQL = f"""
    SELECT source_seq, row_number() OVER (ORDER BY delivery_ms, source_seq) AS arrival_seq,
        sensor_id, ts_ms, value, delivery_ms AS arrival_ms
    FROM (
        SELECT arrival_seq AS source_seq, sensor_id, ts_ms, value,
            ts_ms + if(arrival_seq % 30 = 0, {WINDOW_MS}, 0) AS delivery_ms
        FROM readings
    )
"""


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recorded readings to a queue directory, delaying one in thirty."""
    return publish(
        read_table(spark, data_dir, "readings"), scratch_folder(spark, "queue")
    ).read()


PUBLISH_JOB_SQL = f"""
    SELECT source_seq, arrival_seq, sensor_id, encode(value || ' ' || ts_ms) AS payload, arrival_ms
    FROM ({DELAY_DELIVERY_SQL})
"""


def replay_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recorded readings, stream them through the main job and return its statistics.

    The queue is published as at least eight files. Micro-batches use the usual byte limit, capped
    at under half the queue size, so state carries over between batches even for small inputs.
    """
    output_dir = scratch_folder(spark, "replay")
    queue = publish(
        read_table(spark, data_dir, "readings"), f"{output_dir}/queue", min_files=8
    ).folder
    stream = stream_folder(
        spark, queue.path, schemas.MESSAGES_SCHEMA, bytes_per_batch=0.45 * queue.size()
    )
    return QueueJob(spark, f"{output_dir}/job").catch_up(stream).statistics.read()


REPLAY_HISTORY_JOB_SQL = f"""
    SELECT 1::BIGINT AS sensor_id, {sql.WINDOW_START}, {sql.AGGREGATES}
    FROM {sql.marked(f"({DELAY_DELIVERY_SQL})")} WHERE closed AND NOT late GROUP BY window_ms
"""


def events_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a generic event table as one sensor with delays and return its window statistics."""
    scheduled_df = replay.delay_delivery(
        events_as_readings(read_table(spark, data_dir, "events"))
    )
    return tag_sensor(
        window_statistics(mark_late(replay.order_deliveries(scheduled_df)))
    ).drop("n")


_REPLAYED_EVENTS = f"""(
    SELECT ts_ms, value,
        row_number() OVER (ORDER BY ts_ms + if(event_id % 30 = 0, {WINDOW_MS}, 0), event_id)
            AS arrival_seq
    FROM (
        SELECT event_id, {sql.floor("epoch_us(ts)", 1000)} // 1000 AS ts_ms,
            try_cast(round(value * 100) AS INTEGER) AS value
        FROM events
    ) WHERE ts_ms IS NOT NULL AND value IS NOT NULL
)"""

EVENTS_REPLAY_JOB_SQL = f"""
    SELECT 1::BIGINT AS sensor_id, {sql.WINDOW_START}, {sql.AGGREGATES}
    FROM {sql.marked(_REPLAYED_EVENTS)} WHERE closed AND NOT late GROUP BY window_ms
"""
