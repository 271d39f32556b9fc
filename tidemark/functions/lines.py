"""Column expressions that format text lines for logs and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, utc_date


def format_reading_line() -> Column:
    """Format a reading as ``(1704067200000,-7)``."""
    return F.expr("concat('(', ts_ms, ',', value, ')') AS line")


def format_late_line() -> Column:
    """A late reading as ``(Mon Jan 01 05:00:00 UTC 2024,99)``."""

    def format_time_part(unit_ms: int, period_ms: int) -> str:
        return f"lpad(pmod(ts_ms, {period_ms}) div {unit_ms}, 2, '0')"

    day = utc_date("ts_ms")
    time_parts = map(
        format_time_part, (HOUR_MS, MINUTE_MS, SECOND_MS), (DAY_MS, HOUR_MS, MINUTE_MS)
    )
    formatted_ts = F.concat_ws(
        " ",
        F.dayname(day),
        F.monthname(day),
        F.lpad(F.dayofmonth(day), 2, "0"),
        F.expr(f"concat_ws(':', {', '.join(time_parts)})"),
        F.lit("UTC"),
        F.lpad(F.year(day), 4, "0"),
    )
    return F.concat(F.lit("("), formatted_ts, F.expr("concat(',', value, ')')")).alias(
        "line"
    )


def format_late_epoch_line() -> Column:
    """Format a late record in the legacy schema as ``1000 : -7``."""
    return F.expr("concat(ts_ms, ' : ', value) AS line")


def format_daily_line() -> Column:
    """A day's figures as ``2024-01-01 : 60 10 30 20.0``; a missing one prints ``null``."""
    stat_cols = [
        *map(F.col, ("sum_value", "min_value", "max_value")),
        format_double("avg_value"),
    ]
    fields = [F.coalesce(col.cast("string"), F.lit("null")) for col in stat_cols]
    return F.concat_ws(" ", "day", F.lit(":"), *fields).alias("line")


def format_double(value: str) -> Column:
    """Format a double with the fewest digits that round-trip, such as ``20.0`` or ``1.25E7``.

    Before Java 19, casting to string emits extra digits for some very large and very small
    numbers, so values in those ranges use a search for the lowest precision that round-trips.
    """
    candidates = ", ".join(
        f"format_string('%.{precision}E', {value})" for precision in range(17)
    )
    shortest = f"get(filter(array({candidates}), text -> double(text) = {value}), 0)"
    with_decimal = rf"regexp_replace({shortest}, r'^(-?\d)E', '$1.0E')"
    return F.expr(rf"""CASE
            WHEN ({value} != 0 AND abs({value}) < 1E-3)
                OR (abs({value}) >= 1E15 AND abs({value}) < double('Infinity'))
            THEN regexp_replace({with_decimal}, r'E\+?(-?)0*', 'E$1')
            ELSE string({value})
        END""")
