"""Fleet reports that use the sensor registry."""

import zoneinfo
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import figures
from tidemark.functions.time import DAY_MS, WINDOW_MS, format_utc_date, floor_to
from tidemark.operators.lookup import join_lookup

# Exclude zoneinfo files that are not time zones, and alias the one zone Java names differently.
_EXCLUDED_ZONES = {"Factory", "localtime", "posixrules"}
_ZONE_ALIASES = {"ROC": "Asia/Taipei"}


def latest_arrival_day(readings: DataFrame) -> int | None:
    """Return the start of the latest UTC arrival day (the fleet's current day), if known."""
    return readings.agg(F.max(floor_to("arrival_ms", DAY_MS))).first()[0]


def status(
    readings: DataFrame, sensors: DataFrame, inactivity_ms: int = WINDOW_MS
) -> DataFrame:
    """Return each sensor's last reading and its status: ``active``, ``silent`` or ``never``.

    Inactivity is measured relative to the latest arrival across the whole fleet.
    """
    sensor_activity = readings.groupBy("sensor_id").agg(
        F.expr("count(*) AS n"),
        F.expr("max_by(ts_ms, arrival_seq) AS last_ts_ms"),
        F.expr("max_by(value, arrival_seq) AS last_value"),
        F.expr("max(arrival_ms) AS last_seen_ms"),
    )
    latest_arrival_ms = readings.selectExpr("max(arrival_ms)").scalar()
    status_col = (
        F.when(F.expr("n = 0"), "never")
        .when(F.expr(f"last_seen_ms + {inactivity_ms}") >= latest_arrival_ms, "active")
        .otherwise("silent")
    )
    return (
        sensors.selectExpr("sensor_id", "true AS registered")
        .join(sensor_activity, "sensor_id", "full")
        .fillna({"registered": False, "n": 0})
        .withColumn("status", status_col)
    )


def valid_zones(sensors: DataFrame) -> DataFrame:
    """Return each sensor's ``time_zone`` where it exactly matches an IANA zone name."""
    zone_names_sql = ", ".join(f"'{name}'" for name in _zone_names())
    return (
        sensors.select("sensor_id", "time_zone")
        .filter(f"time_zone IN ({zone_names_sql})")
        .replace(_ZONE_ALIASES, subset="time_zone")
    )


def local_day_statistics(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute counts and statistics per sensor and local date, using UTC for unknown zones."""
    local_time_sql = "from_utc_timestamp(timestamp_millis(ts_ms), time_zone)"
    return (
        join_lookup(readings, valid_zones(sensors))
        .withColumn(
            "local_ms", F.expr(f"coalesce(unix_millis({local_time_sql}), ts_ms)")
        )
        .groupBy("sensor_id", floor_to("local_ms", DAY_MS).alias("day_ms"))
        .agg(*figures.accumulate())
        .select(
            "sensor_id",
            format_utc_date("day_ms").alias("day"),
            "n",
            *figures.finalize(),
        )
    )


@cache
def _zone_names() -> list[str]:
    return sorted(zoneinfo.available_timezones() - _EXCLUDED_ZONES)
