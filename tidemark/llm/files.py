"""Streaming file I/O from within tasks, for formats that Spark has no writer for.

The folder must be on a filesystem accessible to both Spark and Arrow: a shared mount, HDFS, S3,
GCS or Azure storage.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tidemark.sinks.folder import Folder


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise if the destination is not empty or is a relative path.

    A relative path could resolve differently on each node.
    """
    if not re.match(r"/|\w+:/", folder):
        raise ValueError(f"{folder} is neither an absolute path nor a URI")
    if Folder(spark, folder).last_name("*") is not None:
        raise FileExistsError(f"{folder} is not empty")


@contextmanager
def atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden staging file and rename it to ``name`` on success.

    A retried task writes the same rows under the same name, so executor loss and speculative
    execution never expose partial or duplicate files.
    """
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    staging_path = posixpath.join(path, f"_staging-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(staging_path, posixpath.join(path, name))


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, inferring the compression codec from its extension."""
    filesystem, path = _resolve_filesystem(path)
    return filesystem.open_input_stream(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
