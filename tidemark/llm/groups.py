"""Grouping operations that tolerate skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALTS = 64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, agg_exprs: list[str], having: str = "true"
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window over ``key``, this does not force a whole group into one partition. Groups
    are partially aggregated before the shuffle and joined back using a salt derived from
    ``salt_by``. A bitmask tracks the salts each group uses, so only large groups have their
    aggregates replicated many times. ``df`` is scanned twice.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )
    used_salts_expr = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    aggregates_df = (
        salted_df.groupBy(key)
        .agg(F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"), *map(F.expr, agg_exprs))
        .filter(having)
        .withColumn("_salt", F.explode(F.expr(used_salts_expr)))
        .drop("_salts")
    )
    return salted_df.join(aggregates_df, [key, "_salt"]).drop("_salt")


def deduplicate_by_id(
    df: DataFrame, id_column: str, *order_by: Column | str
) -> DataFrame:
    """Keep the first row per ID according to ``order_by``. Rows with a null ID are dropped."""
    rank_column = unique_column_name(df, "place")
    return (
        df.filter(F.col(id_column).isNotNull())
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(id_column).orderBy(*order_by)),
        )
        .filter(F.col(rank_column) == 1)
        .drop(rank_column)
    )


def with_prefix_sums(
    df: DataFrame, block_column: str, order_by: Column, sum_columns: dict[str, str]
) -> DataFrame:
    """Add an exclusive prefix sum for each ``name: column`` entry in ``sum_columns``.

    Rows are ordered by ``block_column``, then by ``order_by``. Blocks are summed independently,
    so only one row of totals per block goes through a single partition. ``df`` is scanned twice.
    """

    def sum_preceding(column: str, window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    totals_df = df.groupBy(block_column).agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    offsets_df = totals_df.withColumns(
        {
            name: sum_preceding(name, Window.orderBy(block_column))
            for name in sum_columns
        }
    )
    block_window = Window.partitionBy(block_column).orderBy(order_by)
    return df.join(offsets_df, block_column).withColumns(
        {
            name: F.col(name) + sum_preceding(column, block_window)
            for name, column in sum_columns.items()
        }
    )
