"""Skew-tolerant window functions for arbitrarily large groups.

A plain window function processes each group in one task, which does not scale to a globally
ordered queue or a hot sensor with a third of all rows. This module uses an order-preserving salt
instead: sampled boundaries range-partition the rows into slices of roughly equal size. Window
functions run within each slice, and a group that spans several slices is corrected with the
partial aggregates of its other slices. Sampling only affects load balancing, never the result.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import limits

SLICE = "_slice"
_POSITION = "_position"

# These limit the sample size and the broadcast size (at most two rows per boundary).
_MAX_SLICES = 2**17
_MAX_SAMPLE_ROWS = 2**21
_SAMPLE_ROWS_PER_SLICE = 256


class Frame(Enum):
    """The window frame of an aggregate, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    THROUGH_TIES = (
        auto()
    )  # Also includes later rows that differ only in the last order column.
    AFTER = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class WindowAggregate:
    """``sum``, ``min`` or ``max`` of a SQL expression over a frame; null if it has no values."""

    function: str
    of: str
    frame: Frame

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return this aggregate as a plain window expression."""
        if self.frame is Frame.AFTER:
            # Spark updates a growing frame incrementally but recomputes a shrinking one.
            order_by = [f"{column} DESC" for column in order_by]
        elif self.frame is Frame.THROUGH_TIES:
            order_by = order_by[:-1]
        partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
        window_spec = f"{partition_clause} ORDER BY {', '.join(order_by)} {_FRAME_SQL[self.frame]}"
        return F.expr(f"{self.function}({self.of}) OVER ({window_spec})")

    def combine(self, local_col: str, carry_col: str) -> Column:
        """Merge a slice-local result with the aggregate carried over from other slices."""
        if self.frame is Frame.WHOLE:
            return F.expr(f"coalesce({carry_col}, {local_col})")
        return F.expr(_COMBINE_SQL[self.function].format(local_col, carry_col))


_FRAME_SQL = {
    Frame.BEFORE: "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    Frame.THROUGH: "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    Frame.THROUGH_TIES: "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    Frame.AFTER: "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    Frame.WHOLE: "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}
_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RangeSlices:
    """Range partitioner on ``keys``, then ``order_by`` (integer columns, nulls first).

    Rows with equal sort keys share a slice, so the last column should be a unique tiebreaker.
    The constructor counts and samples ``df``, and applying the slices scans it again, so it
    should be cheap to recompute. Pass a known upper bound as ``max_rows`` to skip the count.
    ``min_slices`` and ``max_slice_rows`` request smaller slices than the configured size.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_rows: int | None = None,
        min_slices: int = 1,
        max_slice_rows: float = math.inf,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order_by)
        num_rows = df.count() if max_rows is None else max_rows
        requested = max(min_slices, math.ceil(num_rows / max_slice_rows))
        num_slices = min(
            max(requested, _slice_count(df.sparkSession, num_rows)),
            num_rows,
            _MAX_SLICES,
        )
        self._cuts = _choose_boundaries(
            df.selectExpr(*keys, *order_by), num_rows, num_slices
        )

    @property
    def splits_a_group(self) -> bool:
        """Whether any group spans multiple slices."""
        return bool(self._split_groups(self.keys))

    def in_split_group(self) -> Column:
        """Return a predicate for rows in groups that span slices (at most one per boundary)."""
        return self._in_split_group(self.keys)

    def partition(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column and repartition using it as the partition ID."""
        return self._label(df).repartitionById(len(self._cuts) + 1, SLICE)

    @property
    def window(self) -> str:
        """The SQL window specification for a group's rows within one slice."""
        return f"PARTITION BY {', '.join([*self.keys, SLICE])} ORDER BY {', '.join(self.order)}"

    def running(self, df: DataFrame, **aggs: WindowAggregate) -> DataFrame:
        """Add one column per aggregate, as if each group were a single window partition."""
        return self.extend(self.partition(df), df, **aggs)

    def extend(
        self, partitioned_df: DataFrame, df: DataFrame, **aggs: WindowAggregate
    ) -> DataFrame:
        """Like :meth:`running`, but reuse ``partitioned_df``, the already partitioned ``df``."""
        result_df = partitioned_df.withColumns(
            {
                name: agg.over([*self.keys, SLICE], self.order)
                for name, agg in aggs.items()
            }
        )
        result_df = self._add_other_slices(result_df, df, self.keys, aggs)
        tie_aggs = {
            name: replace(agg, frame=Frame.AFTER)
            for name, agg in aggs.items()
            if agg.frame is Frame.THROUGH_TIES
        }
        return self._add_other_slices(
            result_df, df, self.keys + self.order[:-1], tie_aggs
        )

    def _label(self, df: DataFrame) -> DataFrame:
        """Assign each row's slice ID by binary search over the boundaries, one step per bit."""
        df = df.withColumns(
            {_POSITION: F.expr(_array_sql(self.keys + self.order)), SLICE: F.expr("0")}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            step = 1 << bit
            candidates_json = json.dumps(self._cuts[step - 1 :: 2 * step])
            boundaries = f"from_json('{candidates_json}', 'ARRAY<ARRAY<BIGINT>>')"
            boundary = f"get({boundaries}, shiftright({SLICE}, {bit + 1}))"
            df = df.withColumn(
                SLICE, F.expr(f"{SLICE} + IF({_POSITION} >= {boundary}, {step}, 0)")
            )
        return df.drop(_POSITION)

    def _split_groups(self, keys: Sequence[str]) -> list[tuple]:
        groups = (
            boundary[: len(keys)]
            for boundary in self._cuts
            if len(boundary) > len(keys)
        )
        return list(dict.fromkeys(groups))

    def _in_split_group(self, keys: Sequence[str]) -> Column:
        groups = self._split_groups(keys)
        if not groups or not keys:
            return F.lit(bool(groups))
        groups_sql = ", ".join(
            _array_sql([json.dumps(key) for key in group]) for group in groups
        )
        return F.expr(f"{_array_sql(keys)} IN ({groups_sql})")

    def _add_other_slices(
        self,
        result_df: DataFrame,
        df: DataFrame,
        keys: list[str],
        aggs: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        if not aggs or not self._split_groups(keys):
            return result_df
        partials_df = (
            self._label(df.filter(self._in_split_group(keys)))
            .groupBy(SLICE, *keys)
            .agg(
                *(
                    F.expr(f"{agg.function}({agg.of}) AS {name}")
                    for name, agg in aggs.items()
                )
            )
        )
        carry_cols = {f"carried_{column}": F.expr(column) for column in (SLICE, *keys)}
        for name, agg in aggs.items():
            frame = (
                agg.frame if agg.frame in (Frame.AFTER, Frame.WHOLE) else Frame.BEFORE
            )
            carry_cols[f"carried_{name}"] = WindowAggregate(
                agg.function, name, frame
            ).over(keys, [SLICE])
        carry_df = partials_df.withColumns(carry_cols).selectExpr(*carry_cols)
        join_condition = " AND ".join(
            f"{column} <=> carried_{column}" for column in (SLICE, *keys)
        )
        combined_cols = {
            name: agg.combine(name, f"carried_{name}") for name, agg in aggs.items()
        }
        return (
            result_df.join(F.broadcast(carry_df), F.expr(join_condition), "left")
            .withColumns(combined_cols)
            .drop(*carry_cols)
        )


def running(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and sorted by ``order_by``."""
    return RangeSlices(df, keys, order_by).running(df, **aggs)


def _array_sql(exprs: Sequence[str]) -> str:
    return f"array({', '.join(f'bigint({expr})' for expr in exprs)})"


def _slice_count(spark: SparkSession, num_rows: int) -> int:
    """Choose one slice per core, fewer for small inputs, or full task waves for large ones."""
    parallelism = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(num_rows / limits.MAX_SLICE_ROWS.of(spark) / parallelism)
    return min(num_waves * parallelism, num_rows // limits.MIN_SLICE_ROWS.of(spark))


def _choose_boundaries(
    keys_df: DataFrame, num_rows: int, num_slices: int
) -> list[tuple]:
    """Return sorted slice lower bounds, each a prefix of a row sampled from ``keys_df``."""
    if num_slices < 2:
        return []

    fraction = (
        min(num_slices * _SAMPLE_ROWS_PER_SLICE, _MAX_SAMPLE_ROWS, num_rows) / num_rows
    )
    ordering = [(column, "ascending") for column in keys_df.columns]
    sample = (
        keys_df.sample(fraction, seed=0)
        .toArrow()
        .sort_by(ordering, null_placement="at_start")
    )
    if not len(sample):
        return []
    offsets = [len(sample) * index // num_slices for index in range(1, num_slices)]
    lookback = max(1, len(sample) // (4 * num_slices))
    boundary_rows = sample.take(offsets).to_pylist()
    earlier_rows = sample.take(
        [max(0, offset - lookback) for offset in offsets]
    ).to_pylist()
    return list(dict.fromkeys(map(_shortest_boundary, earlier_rows, boundary_rows)))


def _shortest_boundary(earlier: dict, row: dict) -> tuple:
    """Return the shortest prefix of ``row`` that sorts after ``earlier``.

    This snaps a boundary back to the start of its group when that is nearby, so only large
    groups are split.
    """
    prefix = []
    for column, value in row.items():
        prefix.append(value)
        if value != earlier[column]:
            break
    return tuple(prefix)
