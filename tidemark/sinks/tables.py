"""File-based output tables that support append, upsert and overwrite.

Every write that changes a table adds one directory, ``commit=<number>-<kind>-<token>``; existing
files are immutable. An ``add`` commit appends rows, and a ``seq`` commit appends rows with explicit
versions. An ``all`` commit is a full snapshot that supersedes all earlier commits. The token is an
idempotency key for the write, such as one micro-batch of one stream. A write whose token is already
committed is skipped, so retries are safe. A table supports one writer at a time.

Compaction copies consecutive commits into ``_folded/<first>-<last>``, which is then read in their
place. Streams and plain readers ignore that directory, so compaction never gives them duplicates.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.operators.latest import latest_per_key
from tidemark.sinks.folder import Folder, escape_glob

GENERATION = "generation"
VERSION = "version"

# Sentinel version for imported rows. Any regular write takes precedence over it.
IMPORTED = -(2**63) + 1

# Tiered compaction: a stream merges every 16 commits, then every 16 results, etc., up to this size.
FOLD_COMMITS = 16
_FOLD_BYTES = 2**30

# Size limit for a write that may be empty, since files without rows contain only their schema.
_EMPTY_BYTES = 2**12

# Marker file that stores the schema of a table whose first write was empty.
_CREATED = "_created"

# Marker directory that records each commit number at which the writer changed.
_TURNS = "_turns"


class _CommitRange(NamedTuple):
    """A directory that contains commits ``first`` through ``last``."""

    first: int
    last: int
    kind: str
    token: str
    name: str


class Table:
    """A table that supports appends and full overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._format = file_format
        self._claimed: list[_CommitRange] | None = None
        self._last_own = -1

    @staticmethod
    def stored_schema(spark: SparkSession, path: str) -> StructType:
        """Return the schema of the Parquet table at ``path``, empty if there is no table."""
        table = Table(spark, path, "struct<>")
        if paths := table.live_folders():
            return spark.read.parquet(escape_glob(paths[-1])).schema
        if table.exists():
            return StructType.fromDDL(table.folder.read_text(_CREATED))
        return StructType()

    def claim(self) -> None:
        """Make this instance the table's primary writer and enable automatic compaction.

        The commit listing is cached, and refreshed only after another writer has committed.
        """
        self._claimed = self._list()

    def exists(self) -> bool:
        """Return whether the table has been written to, even by an empty write."""
        return self.folder.exists(_CREATED) or self.last_commit() >= 0

    def last_commit(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return _last_commit(self._list())

    def live_folders(self) -> list[str]:
        """Return the paths of the commits and compacted ranges in the current snapshot."""
        return self._paths(_active_ranges(self._list()))

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._shown(self._current(self.live_folders()))

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append rows, unless ``df`` is empty or ``token`` is already committed.

        As with all writes, columns outside the table schema are dropped.
        """
        self._commit("add", df, token)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Atomically overwrite the table. Readers see the old rows until the write completes.

        This is a no-op if the table already contains exactly these rows, as after a rerun.
        """
        self._commit("all", df, token)

    def compact(self) -> None:
        """Compact the active commits into one directory, so that readers open fewer files.

        This is safe to run while the table's writer is active.
        """
        self._fold(_active_ranges(self._list()))

    def withdraw_superseded(self) -> None:
        """Delete the superseded commits that this instance wrote. They must have no readers."""
        ranges = self._known()
        base_commit = _base_commit(ranges)
        for commit_range in ranges:
            if commit_range.first < base_commit:
                self.folder.withdraw(commit_range.name)
        ranges[:] = [r for r in ranges if r.first >= base_commit]

    def _list(self) -> list[_CommitRange]:
        ranges = []
        for name in self.folder.names("commit=*"):
            number, kind, token = name.removeprefix("commit=").split("-", 2)
            ranges.append(_CommitRange(int(number), int(number), kind, token, name))
        for name in self.folder.names("_folded/*"):
            first, last = map(int, name.split("-"))
            ranges.append(_CommitRange(first, last, "fold", "", f"_folded/{name}"))
        return ranges

    def _known(self) -> list[_CommitRange]:
        if self._claimed is None:
            return self._list()
        if not self._claimed or self.folder.exists(
            f"{_TURNS}/{_last_commit(self._claimed) + 1}"
        ):
            self.claim()
        return self._claimed

    def _paths(self, ranges: Iterable[_CommitRange]) -> list[str]:
        return [self.folder / r.name for r in ranges]

    def _commit(self, kind: str, df: DataFrame, token: str | None) -> None:
        ranges = self._known()
        if any(r.token == token for r in ranges):
            return
        number = _last_commit(ranges) + 1
        staging_name = self.folder.staging_name()
        self._write(
            self._complete(df, number, ranges).selectExpr(*self._schema.names),
            staging_name,
        )
        if self._changes_nothing(kind, staging_name, ranges):
            self.folder.withdraw(staging_name)
            if not ranges and not self.folder.exists(_CREATED):
                self.folder.write_text(_CREATED, self._schema.toDDL())
            return
        token = token or uuid.uuid4().hex
        commit = _CommitRange(
            number, number, kind, token, f"commit={number:010d}-{kind}-{token}"
        )
        if number != self._last_own + 1 and not self.folder.exists(
            f"{_TURNS}/{number}"
        ):
            self.folder.write_text(f"{_TURNS}/{number}", "")
        self.folder.publish(staging_name, commit.name)
        self._last_own = number
        ranges.append(commit)
        if self._claimed is not None and (number + 1) % FOLD_COMMITS == 0:
            self._fold_newest(number + 1)

    def _changes_nothing(
        self, kind: str, staging_name: str, ranges: list[_CommitRange]
    ) -> bool:
        new_paths = [self.folder / staging_name]
        if kind != "all":
            return (
                self.folder.size(staging_name) < _EMPTY_BYTES
                and self._scan(new_paths).isEmpty()
            )
        snapshots = new_paths, self._paths(_active_ranges(ranges))
        return bool(ranges) and has_same_rows(
            *(self._shown(self._current(s)) for s in snapshots)
        )

    def _fold_newest(self, num_commits: int) -> None:
        span = FOLD_COMMITS
        while num_commits % (span * FOLD_COMMITS) == 0:
            span *= FOLD_COMMITS
        recent_ranges = [
            r for r in _active_ranges(self._claimed) if r.first >= num_commits - span
        ]
        if sum(self.folder.size(r.name) for r in recent_ranges) <= _FOLD_BYTES:
            self._fold(recent_ranges)

    def _fold(self, ranges: list[_CommitRange]) -> None:
        if len(ranges) < 2:
            return
        first, last = ranges[0].first, ranges[-1].last
        compacted = _CommitRange(
            first, last, "fold", "", f"_folded/{first:010d}-{last:010d}"
        )
        if not self.folder.exists(compacted.name):
            staging_name = self.folder.staging_name()
            self._write(self._arrange(self._current(self._paths(ranges))), staging_name)
            self.folder.publish(staging_name, compacted.name)
        if self._claimed is not None:
            self._claimed.append(compacted)

    def _current(self, paths: list[str]) -> DataFrame:
        return self._scan(paths)

    def _shown(self, df: DataFrame) -> DataFrame:
        return df

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _complete(
        self, df: DataFrame, number: int, prior_ranges: list[_CommitRange]
    ) -> DataFrame:
        """Hook for subclasses to add metadata columns to the rows of commit ``number``."""
        return df

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema).format(self._format)
        return reader.option("recursiveFileLookup", True).load(
            list(map(escape_glob, paths))
        )

    def _write(self, df: DataFrame, name: str) -> None:
        df.write.format(self._format).save(self.folder / name)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, in which every append is an upsert.

    Keys must be unique within a write, and the last write wins. Alternatively, rows may supply an
    explicit ``version``; rows with the same key and version must be exact duplicates. Consecutive
    versioned writes form one ``generation``, within which the highest version wins regardless of
    write order. Each unversioned write is its own generation, so the two kinds can be interleaved.

    The cost of an upsert depends only on the rows it writes. Versions are resolved at read time
    and by :meth:`compact`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, {GENERATION} BIGINT, {VERSION} BIGINT"
        )
        self.keys = list(keys)

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Upsert rows, unless ``df`` is empty or ``token`` is already committed."""
        self._commit("seq" if VERSION in df.columns else "add", df, token)

    def read_versioned(self) -> DataFrame:
        """Return the latest row for each key, with its explicit ``version``, if any."""
        return self._current(self.live_folders()).drop(GENERATION)

    def history(self) -> DataFrame:
        """Like :meth:`read_versioned`, but return all rows written since the last overwrite."""
        ranges = self._list()
        base_commit = _base_commit(ranges)
        commits = [r for r in ranges if r.kind != "fold" and r.first >= base_commit]
        return self._scan(self._paths(commits)).drop(GENERATION)

    def _current(self, paths: list[str]) -> DataFrame:
        df = self._scan(paths)
        if len(paths) < 2:
            return df
        # Rank by a single number, since a struct would turn the hash aggregation into a sort.
        rank_expr = f"coalesce({GENERATION}, -1) * {2**64}BD + coalesce({VERSION}, 0)"
        latest_df = latest_per_key(
            df.withColumn("_rank", F.expr(rank_expr)), self.keys, "_rank"
        )
        return latest_df.select(df.columns)

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.drop(GENERATION, VERSION)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Sort by key, so that a query for one sensor can skip nearly all files."""
        return df.orderBy(*self.keys)

    def _complete(
        self, df: DataFrame, number: int, prior_ranges: list[_CommitRange]
    ) -> DataFrame:
        if VERSION not in df.columns:
            return df.selectExpr(
                "*", f"{number}L AS {GENERATION}", f"bigint(NULL) AS {VERSION}"
            )
        generation = max(
            (r.last + 1 for r in prior_ranges if r.kind in ("add", "all")), default=0
        )
        return df.withColumn(
            GENERATION, F.expr(f"IF({VERSION} <= {IMPORTED}, -1L, {generation}L)")
        )


def _last_commit(ranges: Iterable[_CommitRange]) -> int:
    return max((r.last for r in ranges), default=-1)


def _base_commit(ranges: Iterable[_CommitRange]) -> int:
    """Return the commit number of the latest full overwrite, or 0 if there is none."""
    return max((r.first for r in ranges if r.kind == "all"), default=0)


def _active_ranges(ranges: list[_CommitRange]) -> list[_CommitRange]:
    """Return the fewest ranges that cover each commit from the base commit onward exactly once."""
    active_ranges = []
    min_commit = _base_commit(ranges)
    for commit_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
        if commit_range.first >= min_commit:
            active_ranges.append(commit_range)
            if commit_range.kind == "fold":
                min_commit = commit_range.last + 1
    return active_ranges


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check that two DataFrames have the same multiset of rows, by summing 64-bit row hashes."""

    def checksum(df: DataFrame) -> tuple:
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(28)"))).first()

    return left_df.dtypes == right_df.dtypes and checksum(left_df) == checksum(right_df)


def statistics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the window statistics table, keyed by sensor and window start."""
    return KeyedTable(spark, path, schemas.STATISTICS, ["sensor_id", "window_start"])


def late_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the late readings table, keyed by sensor and event time."""
    return KeyedTable(spark, path, schemas.LATE, ["sensor_id", "event_time"])


def text_log(spark: SparkSession, path: str) -> Table:
    """Return a text-format table with a single column, ``line``."""
    return Table(spark, path, schemas.LINES_SCHEMA, "text")


def write_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], object]]
) -> list:
    """Run independent writes concurrently. If any fails, raise after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]
