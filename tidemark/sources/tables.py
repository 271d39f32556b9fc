"""Batch readers for input tables, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import INPUT_SCHEMAS
from tidemark.sinks.tables import Table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, either a single file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_path(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current snapshot of an unkeyed table at ``path``, falling back to plain Parquet."""
    table = Table(spark, path, schema)
    return table.read() if table.exists() else spark.read.schema(schema).parquet(path)
