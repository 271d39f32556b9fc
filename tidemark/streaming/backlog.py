"""Streaming state that is too large to rewrite in every micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.tables import Table
from tidemark.streaming.ordered import OrderedBatch


class BacklogTable(Table):
    """An internal state table with an ``arrival_seq`` column, appended to incrementally.

    It is rewritten once more than half of its rows are obsolete, so the total cost of rewrites
    stays below that of the appends.
    """

    def before(self, batch: OrderedBatch) -> DataFrame:
        """Return rows from earlier batches, excluding any from a failed attempt at this one."""
        return self.read().filter(
            F.col("arrival_seq") <= F.lit(batch.before.arrival_seq)
        )

    def advance(
        self,
        batch: OrderedBatch,
        new_df: DataFrame,
        retain_fn: Callable[[DataFrame], DataFrame],
        max_retained: int,
    ) -> None:
        """Add a batch's rows. Call this only after writing the outputs that read the backlog.

        ``retain_fn`` selects the earlier rows that later batches need, at most ``max_retained``.
        """
        history_df = self.before(batch)
        if history_df.count() > 2 * max_retained:
            self.replace(
                new_df.unionByName(retain_fn(history_df), allowMissingColumns=True),
                batch.token,
            )
            self.withdraw_superseded()
        else:
            self.append(new_df, batch.token)
