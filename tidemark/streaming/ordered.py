"""Stateful streaming jobs whose results depend on arrival order.

Each micro-batch is a static DataFrame, so the batch operators are reused. State is stored as a few
rows that summarize earlier input and are unioned with the next batch. A batch is thus a pure
function of its rows and the previous state, so a retry after any failure is deterministic. Writes
are idempotent: tables skip those that are already committed.
"""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.scratch import materialize
from tidemark.sinks.tables import Table, write_concurrently
from tidemark.streaming.job import CacheFn, StreamJob, micro_batch_cache
from tidemark.streaming.state import Progress, StateStore


class ArrivalOrderError(ValueError):
    """Raised when a batch does not continue from where the previous one ended."""


@dataclass
class OrderedBatch:
    """A micro-batch of consecutive arrivals, with the state from the previous batch."""

    rows: DataFrame
    carried: DataFrame | None
    before: Progress
    after: Progress
    token: str
    keep: CacheFn
    writes: list[Callable[[], None]] = field(default_factory=list)

    def with_carried(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the state rows from the previous batch, if any."""
        if self.carried is None:
            return df
        return df.unionByName(self.carried, allowMissingColumns=True)

    def emit(self, table: Table, df: DataFrame) -> None:
        """Schedule an exactly-once append to ``table``, to run before the batch is committed."""
        self.writes.append(lambda: table.append(df, self.token))


class OrderedJob(StreamJob):
    """A streaming job whose batches must be consecutive ranges of ``arrival_seq``.

    Rows within a batch may be in any order. ``settings`` are the job parameters that determine
    how the stored state is interpreted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_schema: str | None,
        *settings: object,
    ) -> None:
        super().__init__(spark, output)
        description = f"{type(self).__name__}({', '.join(map(repr, settings))})"
        self.state = StateStore(
            spark, f"{self.output}/_state", state_schema, description
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations once, before the batch is cached."""
        return df

    @abstractmethod
    def advance(self, batch: OrderedBatch) -> DataFrame | None:
        """Emit the batch's outputs and return the state rows for the next batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(
            self._process_micro_batch
        )

    def process(
        self, df: DataFrame, batch_id: int, cache_fn: CacheFn = materialize
    ) -> None:
        """Process one batch of prepared rows, unless it is already committed."""
        spark = df.sparkSession
        last_batch_id = self.state.last_batch()
        prev_progress = self.state.progress(last_batch_id)
        first_seq, new_progress = _compute_batch_progress(df, prev_progress)
        if batch_id <= last_batch_id and new_progress == prev_progress:
            return
        if batch_id != last_batch_id + 1:
            raise ArrivalOrderError(
                f"batch {batch_id} follows {last_batch_id}: was the checkpoint reset?"
            )
        if (
            None not in (first_seq, prev_progress.arrival_seq)
            and first_seq <= prev_progress.arrival_seq
        ):
            raise ArrivalOrderError(
                f"batch goes back in arrival order: it holds arrival {first_seq}, "
                f"but arrival {prev_progress.arrival_seq} has been processed"
            )

        token = f"batch{batch_id}-to{new_progress.arrival_seq}"
        batch = OrderedBatch(
            df,
            self.state.rows(spark, last_batch_id),
            prev_progress,
            new_progress,
            token,
            cache_fn,
        )
        state_df = self.advance(batch)
        writes = [lambda: self.state.stage(state_df, new_progress), *batch.writes]
        staged_state, *_ = write_concurrently(spark, writes)
        self.state.commit(staged_state, batch_id)

    def _process_micro_batch(self, df: DataFrame, batch_id: int) -> None:
        with micro_batch_cache(df.sparkSession) as cache_fn:
            self.process(cache_fn(df), batch_id, cache_fn)


def _compute_batch_progress(
    df: DataFrame, prev_progress: Progress
) -> tuple[int | None, Progress]:
    """Return the batch's minimum ``arrival_seq`` and the progress after processing it."""
    max_exprs = [
        F.greatest(F.max(name), F.lit(prev_max))
        for name, prev_max in asdict(prev_progress).items()
    ]
    first_seq, *max_values = df.agg(F.min("arrival_seq"), *max_exprs).first()
    return first_seq, Progress(*max_values)
