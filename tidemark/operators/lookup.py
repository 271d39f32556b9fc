"""A skew-aware left join for lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import limits
from tidemark.operators.slices import RangeSlices
from tidemark.scratch import materialize


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    spread_by: str = "arrival_seq",
    reused: bool = False,
) -> DataFrame:
    """Left join ``lookup_df``, which must be narrow and have one row per integer join key.

    Unmatched rows get nulls. A lookup table within the broadcast limit is broadcast in full.
    Otherwise, only the rows for the few hot keys are broadcast, and the rest use a shuffle join.

    ``spread_by`` names a column that distinguishes rows with the same key. Set ``reused`` if the
    result is read more than once, to avoid repeating the shuffle.
    """
    keys = list(keys)
    if lookup_df.count() <= limits.BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), keys, "left")
    is_hot_key = RangeSlices(df, keys, [spread_by]).in_split_group()
    joined_df = (
        df.filter(is_hot_key)
        .join(F.broadcast(lookup_df.filter(is_hot_key)), keys, "left")
        .unionByName(df.filter(~is_hot_key).join(lookup_df, keys, "left"))
    )
    return materialize(joined_df) if reused else joined_df
