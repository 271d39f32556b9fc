"""SparkSession configuration for the command-line interface."""

from pyspark.sql import SparkSession


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the recommended settings. They do not affect query results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        # Unlike the default encoding, TIMESTAMP_MICROS has column statistics for file skipping.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Streaming queries reuse the same few hundred generated classes in every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
