"""Delivery reports and what-if analysis of alternative watermark rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import figures
from tidemark.functions.time import (
    DAY_MS,
    MINUTE_MS,
    SIX_HOURS,
    WINDOW_MS,
    Windows,
    format_utc_date,
    floor_to,
)
from tidemark.operators.lateness import (
    flag_overdue,
    mark_late_by_trace,
    mark_late_per_sensor,
    with_clock_progress,
)
from tidemark.operators.lookup import join_lookup
from tidemark.operators.quantiles import exact_percentiles
from tidemark.operators.slices import WindowAggregate, Frame
from tidemark.operators.statistics import window_start

# Allowed clock skew: sensor timestamps further ahead of the queue's clock are not trusted.
CLOCK_TOLERANCE_MS = 15 * MINUTE_MS


def is_future_timestamp(tolerance_ms: int = CLOCK_TOLERANCE_MS) -> Column:
    """Return whether event time is over ``tolerance_ms`` past arrival time; false if unknown."""
    return F.expr(f"coalesce(ts_ms - arrival_ms > {tolerance_ms}, false)")


def trace_watermark(readings: DataFrame) -> DataFrame:
    """Return the global watermark at each arrival and the reading's lag behind max event time."""
    return with_clock_progress(readings).selectExpr(
        "arrival_seq",
        "ts_ms",
        "earlier_max_ms - 1 AS watermark_ms",
        "greatest(earlier_max_ms - ts_ms, 0) AS behind_ms",
    )


def corrected_windows(marked_readings: DataFrame) -> DataFrame:
    """Return the reported average and corrected statistics of sensor windows with late data."""
    return (
        marked_readings.groupBy("sensor_id", "window_ms")
        .agg(
            *figures.accumulate(),
            F.expr("count_if(is_late) AS late_n"),
            F.expr("sum(IF(is_late, NULL, value)) AS reported_sum"),
        )
        .filter("late_n > 0")
        .select(
            "sensor_id",
            window_start(),
            F.expr("n - late_n AS on_time_n"),
            "late_n",
            F.expr("try_divide(reported_sum, n - late_n) AS reported_avg"),
            *figures.finalize(),
        )
    )


def daily_delivery_counts(
    readings: DataFrame, windows: Windows = SIX_HOURS
) -> DataFrame:
    """Count readings by delivery status per sensor and day, using per-sensor watermarks."""
    return (
        mark_late_by_trace(readings, windows, keys=("sensor_id",))
        .groupBy("sensor_id", floor_to("ts_ms", DAY_MS).alias("day"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(is_closed AND NOT is_late) AS counted_n"),
            F.expr("count_if(is_late) AS late_n"),
            F.expr("count_if(NOT is_closed) AS open_n"),
            F.expr("count_if(NOT is_late AND earlier_max_ms > ts_ms) AS reordered_n"),
        )
        .withColumns(
            {"day": format_utc_date("day"), "late_share": F.expr("late_n / n")}
        )
    )


def close_latency(readings: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Return the arrival that closed each sensor window and its latency from the window end.

    Only the first arrival in each window is needed. A window has on-time readings if its first
    arrival precedes those of all later windows, and the earliest of those closes it.
    """
    first_arrivals = readings.groupBy(
        "sensor_id", floor_to("ts_ms", length_ms).alias("window_ms")
    ).agg(
        F.expr("min(arrival_seq) AS first_seq"),
        F.expr("min_by(arrival_ms, arrival_seq) AS first_ms"),
    )
    closing_arrival = WindowAggregate("min", "struct(first_seq, first_ms)", Frame.AFTER)
    return (
        first_arrivals.withColumn(
            "closer", closing_arrival.over(["sensor_id"], ["window_ms"])
        )
        .filter("closer IS NULL OR first_seq < closer.first_seq")
        .select(
            "sensor_id",
            window_start(),
            F.expr("closer.first_seq AS closing_seq"),
            F.expr(f"closer.first_ms - (window_ms + {length_ms}) AS wait_ms"),
        )
    )


def compare_watermark_scopes(
    readings: DataFrame, windows: Windows = SIX_HOURS
) -> DataFrame:
    """Compare each sensor's late counts under per-sensor and global watermarks."""
    flagged_readings = flag_overdue(readings, {"shared_late": windows})
    global_late_counts = flagged_readings.groupBy("sensor_id").agg(
        F.expr("count_if(shared_late) AS shared_late_n")
    )
    return (
        mark_late_per_sensor(readings, windows)
        .groupBy("sensor_id")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(is_late) AS own_late_n"))
        .join(global_late_counts, "sensor_id")
        .withColumn("extra_share", F.expr("(shared_late_n - own_late_n) / n"))
    )


def sweep_grace_periods(
    readings: DataFrame, grace_minutes: Sequence[int], length_ms: int = WINDOW_MS
) -> DataFrame:
    """Count the late readings and affected sensor windows for each grace period."""
    rules = {
        f"late_{grace}": Windows(length_ms, grace * MINUTE_MS)
        for grace in grace_minutes
    }
    window_counts = (
        flag_overdue(readings, rules)
        .groupBy("sensor_id", floor_to("ts_ms", length_ms))
        .agg(
            F.expr("count(*) AS n"),
            *(F.expr(f"count_if({flag}) AS {flag}") for flag in rules),
        )
    )
    summaries_sql = ", ".join(f"""struct(
            {grace} AS grace_minutes,
            coalesce(sum(late_{grace}), 0) AS late_n,
            sum(late_{grace}) / sum(n) AS late_share,
            count_if(late_{grace} > 0) AS windows_hit
        )""" for grace in grace_minutes)
    return window_counts.selectExpr(f"array({summaries_sql}) AS outcomes").select(
        F.inline("outcomes")
    )


def sweep_window_lengths(
    readings: DataFrame, length_minutes: Sequence[int]
) -> DataFrame:
    """Compute statistics and late counts of closed windows for each window length.

    Readings are pre-aggregated once by their window starts and late flags across all lengths.
    Only this small result is then expanded for each length.
    """
    rules_by_length = {length: Windows(length * MINUTE_MS) for length in length_minutes}
    rules_by_flag = {f"late_{length}": rule for length, rule in rules_by_length.items()}
    start_cols = [
        rule.start().alias(f"start_{length}")
        for length, rule in rules_by_length.items()
    ]
    stack_args = ", ".join(
        f"{length}, start_{length}, late_{length}" for length in rules_by_length
    )
    partials = (
        flag_overdue(readings, rules_by_flag)
        .groupBy("reached_ms", *rules_by_flag, *start_cols)
        .agg(*figures.accumulate())
        .selectExpr(
            "*",
            f"stack({len(rules_by_length)}, {stack_args}) AS (length_minutes, window_ms, is_late)",
        )
        .filter(f"window_ms + length_minutes * {MINUTE_MS}L <= reached_ms")
    )
    on_time_cols = {
        name: F.expr(f"IF(is_late, NULL, {name})") for name in figures.PARTIAL_COLUMNS
    }
    return (
        partials.withColumns({"late_n": F.expr("IF(is_late, n, 0)"), **on_time_cols})
        .groupBy("length_minutes", "window_ms")
        .agg(*figures.merge(), F.expr("sum(late_n) AS late_n"))
        .fillna(0, "n")
        .select("length_minutes", window_start(), "n", "late_n", *figures.finalize())
    )


def attribute_late_to_clock_jumps(
    readings: DataFrame,
    windows: Windows = SIX_HOURS,
    tolerance_ms: int = CLOCK_TOLERANCE_MS,
) -> DataFrame:
    """Return future-dated readings with the number of late readings attributed to each.

    Late readings are grouped by the maximum event time seen when they arrived. Each group also
    contains the reading that set that maximum, which is the group's first arrival.
    """
    attributed_counts = (
        mark_late_by_trace(readings, windows, keys=())
        .filter("is_late OR earlier_max_ms IS NULL OR ts_ms > earlier_max_ms")
        .groupBy(F.greatest("ts_ms", "earlier_max_ms"))
        .agg(
            F.expr("min(arrival_seq) AS arrival_seq"),
            F.expr("count_if(is_late) AS blamed_n"),
        )
        .filter("blamed_n > 0")
    )
    return (
        readings.filter(is_future_timestamp(tolerance_ms))
        .join(attributed_counts, "arrival_seq", "left")
        .selectExpr(
            "arrival_seq",
            "sensor_id",
            "ts_ms",
            "ts_ms - arrival_ms AS ahead_ms",
            "coalesce(blamed_n, 0) AS blamed_n",
        )
    )


def with_delay(readings: DataFrame) -> DataFrame:
    """Add ``delay_ms`` (arrival minus event time), dropping readings with no arrival time."""
    return readings.filter("arrival_ms IS NOT NULL").withColumn(
        "delay_ms", F.expr("arrival_ms - ts_ms")
    )


def gateway_delay_stats(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per gateway, grouping unknown gateways under null."""
    delays = join_lookup(
        with_delay(readings).select("sensor_id", "arrival_seq", "delay_ms"),
        sensors.select("sensor_id", "gateway_id"),
        reused=True,
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return exact_percentiles(
        delays, ["gateway_id"], "delay_ms", percentiles, ["arrival_seq"]
    )
