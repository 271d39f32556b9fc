"""Partial aggregates that sensors upload instead of raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import figures
from tidemark.functions.time import DAY_MS, format_utc_date, floor_to


def deduplicate_uploads(partials: DataFrame) -> DataFrame:
    """Drop empty and duplicate uploads. A retried upload is an exact duplicate row."""
    return partials.filter("n >= 1").distinct()


def merge_windows(partials: DataFrame) -> DataFrame:
    """Merge partials into statistics per sensor and window, keeping the earliest upload's label."""
    return (
        deduplicate_uploads(partials)
        .groupBy("sensor_id", "window_start")
        .agg(*figures.merge(), F.expr("min_by(label_ms, partial_seq) AS label_ms"))
        .select("sensor_id", "window_start", "n", *figures.finalize(), "label_ms")
    )


def merge_days(partials: DataFrame) -> DataFrame:
    """Merge partials into counts and statistics per sensor and UTC day."""
    return (
        deduplicate_uploads(partials.drop("label_ms"))
        .groupBy(
            "sensor_id", floor_to("unix_millis(window_start)", DAY_MS).alias("day_ms")
        )
        .agg(*figures.merge())
        .select(
            "sensor_id",
            format_utc_date("day_ms").alias("day"),
            "n",
            *figures.finalize()
        )
    )


def roll_up_sites(partials: DataFrame, sensors: DataFrame) -> DataFrame:
    """Roll up daily statistics by site and sensor kind, with site, day and grand totals."""
    enriched_df = (
        merge_days(partials)
        .join(sensors.select("sensor_id", "site", "kind"), "sensor_id", "left")
        .withColumns(
            {
                "site": F.expr("coalesce(nullif(trim(site), ''), 'unknown')"),
                "kind": F.expr("coalesce(nullif(lower(trim(kind)), ''), 'unknown')"),
            }
        )
    )
    level_sql = (
        "elt(bit_count(grouping_id()) + 1, 'kind', 'site', 'day', 'all') AS level"
    )
    return (
        enriched_df.rollup("day", "site", "kind")
        .agg(
            F.expr(level_sql),
            F.expr("count(DISTINCT sensor_id) AS sensors_n"),
            *figures.merge()
        )
        .select("level", "day", "site", "kind", "sensors_n", "n", *figures.finalize())
    )
