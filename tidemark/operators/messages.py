"""Conversion between raw queue messages and readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import payload
from tidemark.operators.lookup import join_lookup
from tidemark.scratch import materialize


def parse_messages(messages: DataFrame, quarantine: bool = False) -> DataFrame:
    """Parse each valid payload into ``value`` and ``ts_ms``, and set the payload to null.

    A malformed message fails the job. With ``quarantine`` it instead keeps its payload and gets
    a ``reason``; use :func:`decoded` and :func:`select_rejected` to split valid and invalid rows.
    """
    token_cols = {"value_token": payload.token(1), "time_token": payload.token(2)}
    parsed_fields = F.struct(
        payload.parse_integer("value_token").alias("value"),
        payload.parse_integer("time_token").alias("ts_ms"),
    )
    parsed_df = (
        messages.withColumns(token_cols)
        # The single-row generator stops downstream filters from re-evaluating the parsing.
        .select(*messages.columns, F.inline(F.array(parsed_fields))).withColumn(
            "reason", payload.rejection_reason()
        )
    )
    if not quarantine:
        raise_error_sql = (
            "raise_error(concat('malformed message ', arrival_seq, ': ', reason))"
        )
        parsed_df = parsed_df.filter(
            f"IF(reason IS NULL, true, boolean({raise_error_sql}))"
        )
    return parsed_df.withColumns(
        {
            "payload": F.expr("IF(reason IS NULL, NULL, payload)"),
            "value": F.expr("int(IF(reason IS NULL, value, NULL))"),
            "ts_ms": F.expr("IF(reason IS NULL, ts_ms, NULL)"),
        }
    )


def decoded(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed messages as readings."""
    return parsed_df.filter("reason IS NULL").drop("payload", "reason")


def select_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed messages with their unmodified payload and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").drop("value", "ts_ms")


def repair(rejected_df: DataFrame) -> DataFrame:
    """Reparse rejected messages after normalizing whitespace and digits; no other fix is tried.

    Adds a ``repaired`` flag, plus ``ts_ms`` and ``value`` for repaired rows. The original
    ``payload`` and ``reason`` are preserved.
    """
    normalized_df = rejected_df.select(
        F.struct("*").alias("reject"), payload.normalize_payload().alias("payload")
    )
    parsed_df = parse_messages(normalized_df, quarantine=True)
    return parsed_df.selectExpr(
        "reject.*", "reason IS NULL AS repaired", "ts_ms", "value"
    )


def add_current_timestamp(measurements: DataFrame) -> DataFrame:
    """Convert new measurements to readings by setting ``ts_ms`` to the current time."""
    return measurements.withColumn("ts_ms", F.unix_millis(F.current_timestamp()))


def encode(readings: DataFrame) -> DataFrame:
    """Serialize ``value`` and ``ts_ms`` into ``payload``, dropping the source columns."""
    return readings.withColumn("payload", payload.encode()).drop("value", "ts_ms")


def summarize_validation(messages: DataFrame) -> DataFrame:
    """Count each sensor's malformed messages and those a strict run would parse before failing."""
    rejection_stats = materialize(
        select_rejected(parse_messages(messages, quarantine=True))
        .groupBy("sensor_id")
        .agg(
            F.expr("count(*) AS malformed_n"),
            F.expr("min(arrival_seq) AS first_bad_seq"),
        )
    )
    return (
        join_lookup(messages.select("sensor_id", "arrival_seq"), rejection_stats)
        .groupBy("sensor_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("coalesce(max(malformed_n), 0) AS malformed_n"),
            F.expr("max(first_bad_seq) AS first_bad_seq"),
            F.expr(
                "count_if(coalesce(arrival_seq < first_bad_seq, true)) AS readable_n"
            ),
        )
    )
