"""Job state persisted between micro-batches."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks.folder import Folder, escape_glob

_PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class Progress:
    """High-water mark of each column across processed rows, or ``None`` before the first row."""

    arrival_seq: int | None = None
    ts_ms: int | None = None
    arrival_ms: int | None = None


class StateStore:
    """Checkpoints a table of state rows together with a :class:`Progress` after every batch.

    Spark's state store would pin each key to one task, and a shared watermark makes the whole
    queue a single key. A table can be aggregated and partitioned like any other input.

    ``settings`` describes the job configuration that produced the state. Resuming with different
    settings raises an error, as it would mix incompatible results.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None, settings: str
    ) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema
        self._settings = settings

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        dir_name = self._folder.last_name("batch=*")
        return int(dir_name.removeprefix("batch=")) if dir_name else -1

    def progress(self, batch_id: int) -> Progress:
        """Load the progress saved after the given batch."""
        if batch_id < 0:
            return Progress()
        metadata = json.loads(
            self._folder.read_text(f"{_name(batch_id)}/{_PROGRESS_FILE}")
        )
        settings = metadata.pop("settings")
        if settings != self._settings:
            raise ValueError(
                f"{self._folder.path} was built by {settings}, not {self._settings}"
            )
        return Progress(**metadata)

    def rows(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Load the state rows saved after the given batch, if any."""
        if batch_id < 0 or self._schema is None:
            return None
        return spark.read.schema(self._schema).parquet(
            escape_glob(self._folder / _name(batch_id))
        )

    def stage(self, state_df: DataFrame | None, progress: Progress) -> str:
        """Write the next state to an uncommitted staging directory and return its name."""
        staging_name = self._folder.staging_name()
        if state_df is not None:
            state_df.write.parquet(self._folder / staging_name)
        metadata = {"settings": self._settings, **asdict(progress)}
        self._folder.write_text(
            f"{staging_name}/{_PROGRESS_FILE}", json.dumps(metadata)
        )
        return staging_name

    def commit(self, staging_name: str, batch_id: int) -> None:
        """Mark a batch as complete, and drop the superseded state if this run wrote it."""
        self._folder.publish(staging_name, _name(batch_id))
        self._folder.withdraw(_name(batch_id - 1))


def _name(batch_id: int) -> str:
    return f"batch={batch_id:010d}"
