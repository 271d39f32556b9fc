"""Replay recorded readings with simulated delivery delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import HOUR_MS
from tidemark.operators.slices import SLICE, WindowAggregate, Frame, RangeSlices

# By default, one in thirty readings is delivered six hours after its event time.
DELAYED_ONE_IN = 30
DELAY_MS = 6 * HOUR_MS


def delay_delivery(
    readings: DataFrame, one_in: int = DELAYED_ONE_IN, delay_ms: int = DELAY_MS
) -> DataFrame:
    """Set each reading's ``arrival_ms`` to its event time, plus ``delay_ms`` if it is delayed.

    ``arrival_seq`` is renamed to ``source_seq``. A reading is delayed when its ``source_seq`` is
    divisible by ``one_in``, which keeps the replay deterministic.
    """
    if one_in < 1 or delay_ms < 0:
        raise ValueError("one_in must be positive and the delay must not be negative")
    return readings.withColumnRenamed("arrival_seq", "source_seq").withColumn(
        "arrival_ms", F.expr(f"ts_ms + IF(source_seq % {one_in} = 0, {delay_ms}L, 0)")
    )


def order_deliveries(scheduled_df: DataFrame) -> DataFrame:
    """Add ``arrival_seq`` as a struct that sorts in delivery order, without a shuffle."""
    return scheduled_df.withColumn("arrival_seq", F.struct("arrival_ms", "source_seq"))


def number_deliveries(
    df: DataFrame, after_seq: int = 0, min_partitions: int = 1
) -> DataFrame:
    """Assign consecutive ``arrival_seq`` numbers in delivery order, starting at ``after_seq + 1``.

    The result is range-partitioned by these numbers into at least ``min_partitions`` partitions.
    """
    slices = RangeSlices(
        df, [], ["arrival_ms", "source_seq"], min_slices=min_partitions
    )
    numbered_df = slices.running(
        df, arrival_seq=WindowAggregate("sum", "1L", Frame.THROUGH)
    )
    return numbered_df.withColumn(
        "arrival_seq", F.expr(f"arrival_seq + {after_seq}")
    ).drop(SLICE)
