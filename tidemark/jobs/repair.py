"""Reprocess quarantined messages."""

from pyspark.sql import DataFrame

from tidemark.operators import messages
from tidemark.operators.statistics import with_event_time
from tidemark.scratch import materialize_as_table
from tidemark.sinks.tables import Table


def repair_rejects(
    readings_table: Table, rejects_table: Table, unrepaired_table: Table
) -> DataFrame:
    """Repair rejects with nonstandard whitespace or digits and append them to ``readings_table``.

    Repaired rows keep their ``arrival_seq`` and are skipped if already present. The remaining
    rejects then overwrite ``unrepaired_table``, preserved byte for byte; it may be
    ``rejects_table`` itself. This write order ensures that a partial failure loses no data and
    the next run finishes the repair.

    Returns every reject with the result of :func:`tidemark.operators.messages.repair`.
    """
    results_df = materialize_as_table(messages.repair(rejects_table.read()))
    new_readings_df = results_df.filter("repaired").join(
        readings_table.read(), "arrival_seq", "left_anti"
    )
    readings_table.append(
        with_event_time(new_readings_df).selectExpr("*", "bigint(NULL) AS arrival_ms")
    )
    unrepaired_table.replace(results_df.filter("NOT repaired"))
    return results_df
