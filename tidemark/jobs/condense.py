"""Write compact summaries of readings: downsampled series and quantile sketches."""

from pyspark.sql import DataFrame

from tidemark.operators import deadband, distributions
from tidemark.sinks.tables import Table


def write_downsampled(
    readings_df: DataFrame, output: str, tolerance: int = deadband.TOLERANCE
) -> DataFrame:
    """Write the points needed to reconstruct each series within ``tolerance``.

    Returns all points with a ``kept`` flag so the downsampling can be inspected. Downsampling is
    deterministic, so the result is recomputed lazily and costs nothing unless it is evaluated.
    """
    points_df = deadband.apply_deadband(readings_df, tolerance)
    Table(readings_df.sparkSession, output, deadband.POINTS_SCHEMA).replace(
        points_df.filter("kept")
    )
    return points_df


def write_quantile_sketches(readings_df: DataFrame, output: str) -> Table:
    """Write one quantile sketch per window. Sketches can be merged to cover longer periods."""
    table = Table(readings_df.sparkSession, output, distributions.SKETCH_SCHEMA)
    table.replace(distributions.build_value_sketches(readings_df))
    return table
