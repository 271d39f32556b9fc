"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.slices import WindowAggregate, Frame, running


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    tiebreak_cols: Sequence[str] = (),
    weight: str = "1L",
) -> DataFrame:
    """Return the size ``n`` and the nearest-rank percentiles of ``column`` for each group.

    Values are not interpolated: 50 gives the lower median and 100 the maximum. Rows are ranked
    in slices because Spark's exact percentile holds each group in memory. ``tiebreak_cols`` lets
    heavily repeated values span slices too. ``weight`` is a SQL expression for the row weight.
    """
    ranked_df = running(
        df,
        keys,
        [column, *tiebreak_cols],
        rank=WindowAggregate("sum", weight, Frame.THROUGH),
        group_n=WindowAggregate("sum", weight, Frame.WHOLE),
    )
    return ranked_df.groupBy(*keys).agg(
        F.expr("max(group_n) AS n"),
        *(
            F.expr(
                f"min(IF(rank * 100 >= group_n * {percentile}, {column}, NULL)) AS {name}"
            )
            for name, percentile in percentiles.items()
        ),
    )
