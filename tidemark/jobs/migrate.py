"""Migrate the legacy late table into the current one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.statistics import DEFAULT_SENSOR_ID, tag_sensor, with_event_time
from tidemark.sinks.tables import IMPORTED, VERSION, KeyedTable

# The lowest version, so any other write to a migrated key takes precedence regardless of order.
_MIGRATED_VERSION = IMPORTED - 1


def migrate_late(
    late_epoch_df: DataFrame, table: KeyedTable, sensor_id: int = DEFAULT_SENSOR_ID
) -> None:
    """Insert legacy rows whose keys are missing from the late table.

    The legacy schema has no sensor ID or write order, so all rows are assigned to ``sensor_id``
    and deduplicated by taking the maximum value per timestamp. The migration is idempotent.
    """
    legacy_df = with_event_time(
        late_epoch_df.groupBy("ts_ms").agg(F.expr("max(value) AS value"))
    )
    existing_df = table.read().filter(f"sensor_id = {sensor_id}")
    missing_df = tag_sensor(
        legacy_df.join(existing_df, "event_time", "left_anti"), sensor_id
    )
    table.append(missing_df.withColumn(VERSION, F.lit(_MIGRATED_VERSION)))


def with_origin(table: KeyedTable) -> DataFrame:
    """Read the late table and add an ``origin`` column set to ``migrated`` or ``current``."""
    origin = F.expr(f"IF({VERSION} = {_MIGRATED_VERSION}, 'migrated', 'current')")
    return table.read_versioned().withColumn("origin", origin).drop(VERSION)
