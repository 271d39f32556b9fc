"""Deadband compression: keep only points outside a tolerance around the last kept value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.slices import SLICE, WindowAggregate, Frame, RangeSlices

TOLERANCE = 5
POINTS_SCHEMA = "sensor_id BIGINT, ts_ms BIGINT, value INT"

# Smaller than the usual slice size, because a sensor's points in a slice are collected in an array.
_SLICE_ROWS = 250_000

# Build the flag string in short blocks, because every append copies the whole string.
_FLAGS_PER_BLOCK = 256


def apply_deadband(readings: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Deduplicate by sensor and timestamp, keeping the latest arrival, and add the ``kept`` flag.

    The algorithm is sequential, but a large series can be sliced without changing the result.
    A slice depends only on the held (last kept) value at its start, which matters only if it is
    within ``tolerance`` of the slice's first value. A first pass evaluates these few candidates
    for each slice, then chains the results to find each slice's actual initial value.
    """
    points = readings.selectExpr("sensor_id", "ts_ms", "value", "~arrival_seq AS age")
    slices = RangeSlices(
        points, ["sensor_id"], ["ts_ms", "age"], max_slice_rows=_SLICE_ROWS
    )
    slice_points = _collect_slice_points(points, slices)
    if slices.splits_a_group:
        initial_values = _initial_held_values(
            _collect_slice_points(points.filter(slices.in_split_group()), slices),
            tolerance,
        )
        # Safe to broadcast: there is at most one initial value per slice.
        slice_points = slice_points.join(
            F.broadcast(initial_values), ["sensor_id", SLICE], "left"
        )
    else:
        slice_points = slice_points.withColumn("held", F.expr("bigint(NULL)"))
    flags_sql = f"""aggregate(
        sequence(0, size(levels) - 1, {_FLAGS_PER_BLOCK}),
        struct(held, '' AS flags),
        (done, start) -> aggregate(
            sequence(start, least(start + {_FLAGS_PER_BLOCK}, size(levels)) - 1),
            struct(done.held AS held, '' AS flags),
            (state, i) -> IF(
                abs(levels[i] - state.held) <= {tolerance},
                struct(state.held AS held, state.flags || '-' AS flags),
                struct(levels[i] AS held, state.flags || 'k' AS flags)
            ),
            state -> struct(state.held AS held, done.flags || state.flags AS flags)
        )
    ).flags"""
    return (
        slice_points.selectExpr(
            "sensor_id", "points", f"split({flags_sql}, '') AS flags"
        )
        .selectExpr("sensor_id", "inline(arrays_zip(points, flags)) AS (point, flag)")
        .selectExpr("sensor_id", "point.*", "flag = 'k' AS kept")
    )


def _collect_slice_points(points: DataFrame, slices: RangeSlices) -> DataFrame:
    """Collect time-ordered ``points`` and their 64-bit values (``levels``) per sensor and slice."""
    return (
        slices.running(
            points, previous_ms=WindowAggregate("max", "ts_ms", Frame.BEFORE)
        )
        .filter("previous_ms IS DISTINCT FROM ts_ms")
        .groupBy("sensor_id", SLICE)
        .agg(F.expr("sort_array(collect_list(struct(ts_ms, value))) AS points"))
        .withColumn("levels", F.expr("CAST(points.value AS ARRAY<BIGINT>)"))
    )


def _initial_held_values(slice_points: DataFrame, tolerance: int) -> DataFrame:
    """Return the ``held`` value at the start of each slice, or null for a sensor's first slice.

    A change of more than twice the tolerance is always kept, regardless of the held value. A
    slice containing one has only one possible final value, so it is evaluated once.
    """
    update_held_sql = (
        f"(held, level) -> IF(abs(level - held) <= {tolerance}, held, level)"
    )
    deltas_sql = "zip_with(levels, slice(levels, 2, size(levels)), (one, next) -> abs(next - one))"
    final_values_sql = f"""IF(
        array_max({deltas_sql}) > {2 * tolerance},
        array_repeat(aggregate(levels, levels[0], {update_held_sql}), {2 * tolerance + 1}),
        transform(
            sequence(levels[0] - {tolerance}, levels[0] + {tolerance}),
            start -> aggregate(levels, start, {update_held_sql})
        )
    )"""
    offset_sql = "element_at(held, -1) - part.first"
    initial_values_sql = f"""aggregate(parts, array(bigint(NULL)), (held, part) -> array_append(
        held, part.outcomes[int({tolerance} + IF(abs({offset_sql}) <= {tolerance}, {offset_sql}, 0))]
    ))"""
    return (
        slice_points.selectExpr(
            "sensor_id", SLICE, "levels[0] AS first", f"{final_values_sql} AS outcomes"
        )
        .groupBy("sensor_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({SLICE}, first, outcomes))) AS parts"
            )
        )
        .selectExpr(
            "sensor_id",
            f"inline(arrays_zip(parts.{SLICE}, {initial_values_sql})) AS ({SLICE}, held)",
        )
    )
