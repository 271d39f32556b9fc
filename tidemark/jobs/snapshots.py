"""Open any job's table by kind and export its current rows for external tools."""

import posixpath

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemark.sinks.folder import Folder, escape_glob
from tidemark.sinks.tables import GENERATION, VERSION, KeyedTable, Table, has_same_rows

# Candidate key columns per table kind. The first one present identifies a row, together with
# ``sensor_id`` if the table has it.
TABLE_KINDS = {
    "statistics": ("window_start", "span_start"),
    "late": ("event_time", "arrival_seq"),
    "daily": ("day",),
    "alerts": ("first_seq",),
    "scores": ("window_start",),
    "readings": ("arrival_seq",),
    "rejects": ("arrival_seq",),
    "accumulators": ("window_start",),
    "retained": ("arrival_seq",),
}


def open_table(spark: SparkSession, kind: str, path: str) -> Table:
    """Open the table of the given ``kind`` at ``path`` using its stored schema."""
    schema = Table.stored_schema(spark, path)
    keys = [name for name in TABLE_KINDS[kind] if name in schema.names]
    if not keys:
        raise FileNotFoundError(f"there is no {kind} table at {path}")
    data_schema = StructType(
        [field for field in schema if field.name not in (GENERATION, VERSION)]
    )
    if VERSION not in schema.names:
        return Table(spark, path, data_schema.toDDL())
    sensor_key = ["sensor_id"] if "sensor_id" in schema.names else []
    return KeyedTable(spark, path, data_schema.toDDL(), [*sensor_key, keys[0]])


def export(table: Table, path: str) -> str:
    """Atomically export only the table's current rows as plain Parquet.

    Re-exporting the same rows is a no-op. Raises ``FileExistsError`` if the directory contains
    different rows, since existing files are never deleted.
    """
    parent, name = posixpath.split(str(path).rstrip("/"))
    folder = Folder(table.spark, parent or ".")
    df = table.read()
    if not folder.exists(name):
        staging_name = folder.staging_name()
        df.write.parquet(folder / staging_name)
        folder.publish(staging_name, name)
    elif not has_same_rows(
        df, table.spark.read.schema(df.schema).parquet(escape_glob(folder / name))
    ):
        raise FileExistsError(
            f"{path} holds other rows; export to a new folder, or as a snapshot"
        )
    return folder / name


def export_snapshot(table: Table, parent: str) -> str:
    """Export to ``<parent>/snapshot-<number>``. The highest number is always the latest."""
    return export(table, f"{parent}/snapshot-{table.last_commit() + 1:010d}")
