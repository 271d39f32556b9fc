"""Schemas of the tables that the library reads and writes.

Columns ending in ``_ms`` hold milliseconds (epoch milliseconds for timestamps).
``arrival_seq`` is a row's offset in the queue: unique and increasing, but not necessarily contiguous.
"""

AGGREGATE_FIELDS = "sum_value BIGINT, min_value INT, max_value INT, avg_value DOUBLE"
PARTIAL_FIELDS = "n BIGINT, sum_value BIGINT, min_value INT, max_value INT"

MESSAGES_SCHEMA = (
    "arrival_seq BIGINT, sensor_id BIGINT, payload BINARY, arrival_ms BIGINT"
)
READING_FIELDS = "arrival_seq BIGINT, sensor_id BIGINT, ts_ms BIGINT, value INT"
READINGS_SCHEMA = f"{READING_FIELDS}, arrival_ms BIGINT"
DECODED_SCHEMA = f"{READINGS_SCHEMA}, event_time TIMESTAMP"
REJECTS_SCHEMA = "arrival_seq BIGINT, sensor_id BIGINT, payload BINARY, reason STRING"

STATISTICS = f"sensor_id BIGINT, window_start TIMESTAMP, {AGGREGATE_FIELDS}"
LATE = "sensor_id BIGINT, event_time TIMESTAMP, value INT"
LATE_EPOCH_SCHEMA = "ts_ms BIGINT, value INT"
DAILY_SCHEMA = f"day STRING, {AGGREGATE_FIELDS}"
LINES_SCHEMA = "line STRING"

INPUT_SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "readings": READINGS_SCHEMA,
    "partials": (
        f"partial_seq BIGINT, sensor_id BIGINT, window_start TIMESTAMP, {PARTIAL_FIELDS}, label_ms BIGINT"
    ),
    "statistics_writes": f"write_seq BIGINT, {STATISTICS}",
    "late_writes": f"write_seq BIGINT, {LATE}",
    "late_epoch": LATE_EPOCH_SCHEMA,
    "sensors": (
        "sensor_id BIGINT, gateway_id BIGINT, site STRING, kind STRING, time_zone STRING, "
        "interval_ms BIGINT"
    ),
    "inspections": "inspection_id BIGINT, sensor_id BIGINT, checked_on DATE, faulty INT",
    "events": "event_id BIGINT, ts TIMESTAMP, value DOUBLE",
}
