"""Column expression helpers built on Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` exactly once.

    Spark skips subexpression elimination inside lambdas, and may inline a named column into one.
    """
    return F.transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, which is empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def cumulative_sum(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array.

    Appending copies the array, so long arrays are summed in blocks, and each block is then
    offset by the total of the preceding blocks.
    """

    def prefix_sums(block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(F.lit(0).cast("long")),
            lambda acc, value: F.concat(acc, F.array(F.element_at(acc, -1) + value)),
        )

    def split_into_blocks(array: Column) -> Column:
        block_indices = indices(F.ceil(F.size(array) / _BLOCK_SIZE).cast("int"))
        return F.transform(
            block_indices, lambda i: F.slice(array, i * _BLOCK_SIZE + 1, _BLOCK_SIZE)
        )

    def accumulate_block(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(prefix_sums(block), 2, _BLOCK_SIZE), lambda x: offset + x
        )

    return let(
        let(values, split_into_blocks),
        lambda blocks: let(
            prefix_sums(F.transform(blocks, lambda block: total(block))),
            lambda offsets: F.flatten(
                F.transform(
                    blocks, lambda block, i: accumulate_block(block, offsets[i])
                )
            ),
        ),
    )
