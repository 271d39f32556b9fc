"""Aggregate expressions for count, sum, minimum, maximum and average.

The first four form a *partial aggregate*: an accumulator that can be merged in any grouping.
The average is computed last to avoid averaging averages. Sums are 64-bit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTIAL_COLUMNS = ("n", "sum_value", "min_value", "max_value")
STATS_COLUMNS = ("sum_value", "min_value", "max_value", "avg_value")

# The function used to merge each column of a partial aggregate.
MERGE_FUNCTIONS = {
    "n": "sum",
    "sum_value": "sum",
    "min_value": "min",
    "max_value": "max",
}


def init_accumulator(value: str = "value") -> list[Column]:
    """Return the partial aggregate columns for a single value."""
    return [
        F.expr("1L AS n"),
        F.expr(f"bigint({value}) AS sum_value"),
        F.expr(f"{value} AS min_value"),
        F.expr(f"{value} AS max_value"),
    ]


def accumulate(value: str = "value") -> list[Column]:
    """Return expressions that compute a partial aggregate from values, ignoring nulls."""
    return [
        F.expr(f"count({value}) AS n"),
        F.expr(f"sum({value}) AS sum_value"),
        F.expr(f"min({value}) AS min_value"),
        F.expr(f"max({value}) AS max_value"),
    ]


def merge() -> list[Column]:
    """Return expressions that merge partial aggregates into one."""
    return [
        F.expr(f"{agg_fn}({name}) AS {name}")
        for name, agg_fn in MERGE_FUNCTIONS.items()
    ]


def finalize() -> list[Column | str]:
    """Return the sum, minimum, maximum and unrounded average of a partial aggregate."""
    return [
        "sum_value",
        "min_value",
        "max_value",
        F.expr("try_divide(sum_value, n) AS avg_value"),
    ]
