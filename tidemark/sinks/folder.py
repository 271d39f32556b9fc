"""A directory on any file system that Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", str(path))


class Folder:
    """Lists, stages and publishes the entries of one directory.

    An entry is written under a hidden name and then renamed, so readers never see a partial
    write. Like a streaming checkpoint, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._jvm = spark._jvm
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists in this directory."""
        return self._fs.exists(self._entry(name))

    def size(self, name: str = "") -> int:
        """Return the recursive size in bytes of an entry, or by default of the whole directory."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, fetched from the JVM in bulk."""
        statuses = self._glob(pattern)
        if not len(statuses):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0")]

    def last_name(self, pattern: str) -> str | None:
        """Return the last result of :meth:`names`, or None, without fetching the others."""
        statuses = self._glob(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def staging_name(self) -> str:
        """Generate a unique staging name that Spark readers ignore."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged entry to its final name, which must not exist yet."""
        if "/" in name:
            self._fs.mkdirs(self._entry(name).getParent())
        if self.exists(name) or not self._fs.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise OSError(
                f"cannot publish {self / name}; is another job writing there?"
            )
        self._made.discard(staging_name)
        self._made.add(name)

    def withdraw(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self._made:
            self._made.remove(name)
            self._fs.delete(self._entry(name), True)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._entry(name), mtime_ms, -1)

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
