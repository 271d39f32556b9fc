"""Message source for one partition of a Kafka topic. Requires Spark's Kafka connector."""

import json

from pyspark.sql import DataFrame, SparkSession

from tidemark import limits
from tidemark.operators.statistics import DEFAULT_SENSOR_ID


def stream_kafka(
    spark: SparkSession, servers: str, topic: str, partition: int = 0
) -> DataFrame:
    """Stream one partition from its earliest offset. Kafka guarantees order only per partition."""
    options = reader_options(spark, servers, topic, partition)
    return records_as_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def reader_options(
    spark: SparkSession, servers: str, topic: str, partition: int
) -> dict:
    """Build the Kafka source options, rate-limited so a backlog is read in bounded batches."""
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "kafka.bootstrap.servers": servers,
        "assign": json.dumps({topic: [partition]}),
        "startingOffsets": "earliest",
        "minPartitions": num_cores,
        "maxOffsetsPerTrigger": limits.BATCH_MESSAGES_PER_CORE.of(spark) * num_cores,
    }


def records_as_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the record key as the sensor ID if it is numeric."""
    return records_df.selectExpr(
        "offset AS arrival_seq",
        f"coalesce(try_cast(string(key) AS BIGINT), {DEFAULT_SENSOR_ID}) AS sensor_id",
        "value AS payload",
        "unix_millis(timestamp) AS arrival_ms",
    )
