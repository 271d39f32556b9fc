"""Decode stored messages into a table of readings."""

from pyspark.sql import DataFrame

from tidemark import schemas
from tidemark.operators import messages
from tidemark.operators.statistics import with_event_time
from tidemark.scratch import materialize_as_table
from tidemark.sinks.tables import Table, write_concurrently


def decode(
    messages_df: DataFrame, output: str, rejects_output: str | None = None
) -> Table:
    """Overwrite the table at ``output`` with the readings decoded from ``messages_df``.

    A malformed message fails the job and leaves the table unchanged, unless ``rejects_output``
    specifies a quarantine table.
    """
    spark = messages_df.sparkSession
    table = Table(spark, output, schemas.DECODED_SCHEMA)
    parsed_df, writes = (
        messages.parse_messages(messages_df, quarantine=rejects_output is not None),
        [],
    )
    if rejects_output is not None:
        parsed_df, rejects_table = materialize_as_table(parsed_df), Table(
            spark, rejects_output, schemas.REJECTS_SCHEMA
        )
        writes.append(
            lambda: rejects_table.replace(messages.select_rejected(parsed_df))
        )
    writes.append(lambda: table.replace(with_event_time(messages.decoded(parsed_df))))
    write_concurrently(spark, writes)
    return table


def write_rejects(messages_df: DataFrame, output: str) -> Table:
    """Replace the table at ``output`` by the malformed messages, each with its reason."""
    table = Table(messages_df.sparkSession, output, schemas.REJECTS_SCHEMA)
    table.replace(
        messages.select_rejected(messages.parse_messages(messages_df, quarantine=True))
    )
    return table
