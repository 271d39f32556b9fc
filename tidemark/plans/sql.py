"""SQL fragments shared by the reference queries.

Each rule is implemented directly from its definition (e.g. lateness as a running maximum over all
arrivals), so the SQL validates the Spark code independently instead of duplicating its logic.
"""

from tidemark.functions.time import DAY_MS, EARLIEST_MS, LATEST_MS, WINDOW_MS


def floor(ms: str, step_ms: int | str = WINDOW_MS) -> str:
    """Return SQL for the start of the window containing ``ms``."""
    return f"({ms} - (({ms}) % {step_ms} + {step_ms}) % {step_ms})"


def to_timestamp(ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC timestamp."""
    return f"make_timestamp(({ms}) * 1000)"


def day(ms: str) -> str:
    """Return SQL that formats epoch milliseconds as a UTC date string."""
    return f"strftime({to_timestamp(floor(ms, DAY_MS))}, '%Y-%m-%d')"


def marked(
    source: str = "readings",
    per_sensor: bool = False,
    length_ms: int = WINDOW_MS,
    grace_ms: int = 0,
) -> str:
    """Build a subquery that adds ``window_ms``, ``earlier_max``, ``late`` and ``closed`` to readings."""
    partition_clause = "PARTITION BY sensor_id" if per_sensor else ""
    return f"""(
        SELECT *,
            coalesce(window_ms + {length_ms + grace_ms} <= earlier_max, false) AS late,
            window_ms + {length_ms + grace_ms} <= final_max AS closed
        FROM (
            SELECT *, {floor("ts_ms", length_ms)} AS window_ms,
                max(ts_ms) OVER ({partition_clause} ORDER BY arrival_seq {PRECEDING_ROWS}) AS earlier_max,
                max(ts_ms) OVER ({partition_clause}) AS final_max
            FROM {source}
        )
    )"""


def window_means(length_ms: int = WINDOW_MS) -> str:
    """Build a subquery for the ``mean`` of in-range values per sensor and ``window_ms``."""
    return f"""(
        SELECT sensor_id, {floor("ts_ms", length_ms)} AS window_ms,
            sum(value)::DOUBLE / count(*) AS mean
        FROM readings WHERE value BETWEEN 0 AND 99 GROUP BY ALL
    )"""


def parse_messages(source: str) -> str:
    """Build a subquery that adds ``value``, ``ts_ms`` and a rejection ``reason`` to messages.

    Casting a payload to text escapes all bytes except printable ASCII, so spaces are preserved.
    """
    return f"""(
        SELECT *, CASE
            WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
            WHEN len(tokens) < 2 THEN 'one_token'
            WHEN value IS NULL THEN 'bad_value'
            WHEN ts_ms IS NULL OR ts_ms NOT BETWEEN {EARLIEST_MS} AND {LATEST_MS} THEN 'bad_time'
        END AS reason
        FROM (
            SELECT *,
                try_cast(regexp_extract(tokens[1], '^[+-]?[0-9]+$') AS INTEGER) AS value,
                try_cast(regexp_extract(tokens[2], '^[+-]?[0-9]+$') AS BIGINT) AS ts_ms
            FROM (SELECT *, string_split(payload::VARCHAR, ' ') AS tokens FROM {source})
        )
    )"""


PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

WINDOW_START = f"{to_timestamp('window_ms')} AS window_start"

AGGREGATES = """sum(value)::BIGINT AS sum_value, min(value) AS min_value, max(value) AS max_value,
    sum(value)::DOUBLE / count(value) AS avg_value"""

MERGED_AGGREGATES = """sum(n)::BIGINT AS n, sum(sum_value)::BIGINT AS sum_value,
    min(min_value) AS min_value, max(max_value) AS max_value,
    sum(sum_value)::DOUBLE / sum(n) AS avg_value"""

CLOSED_ON_TIME = f"(SELECT * FROM {marked()} WHERE closed AND NOT late)"

CLOSED_ON_TIME_PER_SENSOR = (
    f"(SELECT * FROM {marked(per_sensor=True)} WHERE closed AND NOT late)"
)

LATE = f"(SELECT * FROM {marked()} WHERE late)"

PARSED = parse_messages("messages")

DECODED = (
    f"(SELECT arrival_seq, sensor_id, ts_ms, value FROM {PARSED} WHERE reason IS NULL)"
)

DISTINCT_UPLOADS = "(SELECT DISTINCT *, epoch_ms(window_start) AS window_ms FROM partials WHERE n >= 1)"

STORED_STATISTICS = """(
    SELECT sensor_id, epoch_ms(window_start) AS window_ms,
        sum_value, min_value, max_value, avg_value
    FROM statistics_writes
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY write_seq DESC) = 1
)"""

STORED_LATE = """(
    SELECT sensor_id, epoch_ms(event_time) AS ts_ms, value
    FROM late_writes
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY write_seq DESC) = 1
)"""
