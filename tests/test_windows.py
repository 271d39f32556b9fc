"""Windowing and late-data semantics, tested on a golden dataset and on random sequences."""

from contextlib import nullcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import hostile
from tests.compare import assert_same_rows, to_sorted_rows
from tests.support import (
    GOLDEN_READINGS,
    GOLDEN_LATE_TABLE,
    GOLDEN_STATISTICS,
    at,
    frame,
    lowered_limits,
    make_readings,
)
from tidemark import schemas
from tidemark.functions import figures, values
from tidemark.functions.time import Windows
from tidemark.operators import delivery, partials, statistics
from tidemark.operators.lateness import (
    CLOSED_ON_TIME_FILTER,
    mark_late,
    mark_late_per_sensor,
)
from tidemark.operators.latest import late_rows
from tidemark.plans.windows import window_stats_first_label, window_stats_last_label


@pytest.fixture(params=[mark_late, mark_late_per_sensor])
def marked(request, spark):
    return request.param(frame(spark, GOLDEN_READINGS[::-1]))


def test_closed_windows_exclude_late_readings(marked, any_limits):
    result = statistics.window_statistics(marked, ["sensor_id"]).drop("n")
    assert_same_rows(result, GOLDEN_STATISTICS)


def test_labels_use_event_times_of_first_and_last_on_time_arrivals(spark, tmp_path):
    rows = make_readings(
        (at(2), 1), (at(5), 2), (at(0), 3), (at(3), 4), (at(6), 5), (at(1), 6)
    )
    data_dir = hostile.write_tables(tmp_path, {"readings": rows})
    assert to_sorted_rows(window_stats_first_label(spark, data_dir)) == [
        (at(0), at(2), 10, 1, 4, 2.5)
    ]
    assert to_sorted_rows(window_stats_last_label(spark, data_dir)) == [
        (at(0), at(3), 10, 1, 4, 2.5)
    ]


def test_open_window_is_included_when_requested(marked):
    result = statistics.window_statistics(
        marked, ["sensor_id"], include_open=True
    ).drop("n")
    assert_same_rows(result, [*GOLDEN_STATISTICS, (1, at(24), 8, 8, 8, 8.0)])


def test_late_readings_keep_latest_arrival_per_timestamp(marked):
    late_df = marked.filter("is_late")
    assert to_sorted_rows(late_df.select("arrival_seq")) == [(5,), (8,), (10,)]
    assert_same_rows(late_rows(late_df), GOLDEN_LATE_TABLE)


def test_running_sums_follow_arrival_order(marked):
    result = statistics.running_statistics(
        marked.filter(CLOSED_ON_TIME_FILTER).select("*", *figures.init_accumulator())
    )
    sums = [
        total for _, total in to_sorted_rows(result.select("arrival_seq", "sum_value"))
    ]
    assert sums == [10, 40, 60, 40, 45, 50, -7]


def test_daily_average_is_weighted_by_reading_count(marked):
    assert_same_rows(
        statistics.daily_statistics(marked), [("2024-01-01", 103, -7, 40, 103 / 7)]
    )


def test_future_timestamp_affects_other_sensors_only_with_global_watermark(spark):
    rows = [(1, 1, at(99), 0, at(0)), (2, 2, at(1), 0, at(1)), (3, 1, at(2), 0, at(2))]
    readings = frame(spark, rows)
    assert_same_rows(
        delivery.compare_watermark_scopes(readings),
        [(1, 2, 1, 1, 0.0), (2, 1, 0, 1, 1.0)],
    )
    assert_same_rows(
        delivery.attribute_late_to_clock_jumps(readings),
        [(1, 1, at(99), at(99) - at(0), 2)],
    )


def test_sums_do_not_overflow_and_audit_reports_int32_overflow(spark):
    rows = make_readings((0, values.INT_MAX), (1, 1), (at(0), 0))
    result = statistics.window_statistics(mark_late(frame(spark, rows)))
    assert_same_rows(
        statistics.find_sum_overflows(result),
        [(0, 2, 2**31, 2.0**30, -(2**31), -(2.0**30))],
    )


def test_buckets_preserve_sign_and_bands_cover_all_values(spark):
    rows = make_readings(
        *((0, value) for value in (values.INT_MIN, -7, 0, 9, 10, 99, 100, 2**31 - 1))
    )
    result = frame(spark, rows).select("arrival_seq", values.bucket(), values.band())
    assert [row[1:] for row in to_sorted_rows(result)] == [
        (0, -1),
        (-3, -1),
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 9),
        (0, 10),
        (3, 10),
    ]


def test_merging_partials_in_stages_matches_single_merge(spark, hostile_dir):
    schema = schemas.INPUT_SCHEMAS["partials"]
    partials_df = spark.read.schema(schema).parquet(f"{hostile_dir}/partials.parquet")
    first_df, second_df = (
        partials.merge_windows(partials_df.filter(predicate)).withColumn(
            "partial_seq", F.lit(stage)
        )
        for stage, predicate in enumerate(["partial_seq < 70", "partial_seq >= 70"])
    )
    assert_same_rows(
        partials.merge_windows(first_df.union(second_df)),
        partials.merge_windows(partials_df),
    )


@pytest.mark.parametrize("length_ms, grace_ms", [(0, 0), (-5, 0), (10, -1)])
def test_invalid_window_config_raises(length_ms, grace_ms):
    with pytest.raises(ValueError, match="positive length"):
        Windows(length_ms, grace_ms)


def reference_classify(rows, windows, per_sensor):
    watermarks, classified = {}, []
    for seq, sensor, ts, *_ in rows:
        scope = sensor if per_sensor else None
        start = ts // windows.length_ms * windows.length_ms
        deadline = start + windows.length_ms + windows.grace_ms
        classified.append(
            (
                seq,
                start,
                scope in watermarks and watermarks[scope] >= deadline,
                scope,
                deadline,
            )
        )
        watermarks[scope] = max(ts, watermarks.get(scope, ts))
    return [
        (seq, start, is_late, watermarks[scope] >= end)
        for seq, start, is_late, scope, end in classified
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    arrivals=st.lists(
        st.tuples(st.integers(1, 3), st.integers(-40, 40)), min_size=1, max_size=30
    ),
    windows=st.builds(
        Windows, st.sampled_from([1, 4, 6, 15]), st.sampled_from([0, 5, 12])
    ),
)
def test_all_strategies_match_sequential_reference(spark, arrivals, windows):
    rows = [(seq, sensor, ts, 0, None) for seq, (sensor, ts) in enumerate(arrivals)]
    readings = frame(spark, rows[::-1])

    def assert_matches_reference(mark_fn, per_sensor):
        result = mark_fn(readings, windows).select(
            "arrival_seq", "window_ms", "is_late", "is_closed"
        )
        assert to_sorted_rows(result) == reference_classify(rows, windows, per_sensor)

    for limits in (nullcontext(), lowered_limits(spark)):
        with limits:
            assert_matches_reference(mark_late, per_sensor=False)
            assert_matches_reference(mark_late_per_sensor, per_sensor=True)
