"""Tests for queries that SQL cannot express, against plain Python reference implementations."""

import math
import random
import zoneinfo
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_sorted_rows
from tests.support import at, frame, lowered_limits, make_readings, read_stored_rows
from tidemark.functions.time import DAY_MS, EARLIEST_MS, WINDOW_MS
from tidemark.operators import clock_drift, correlation, deadband, fleet
from tidemark.operators.clipping import clipped_baselines
from tidemark.operators.components import connected_components
from tidemark.operators.level_shifts import segment_by_level_shifts
from tidemark.plans import delivery, health, series

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture(params=["sample", "hostile", "hostile, low limits"])
def data_dir(request):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    if "low" in request.param:
        request.getfixturevalue("low_limits")
    return request.getfixturevalue("hostile_dir")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, item in pairs:
        groups[key].append(item)
    return groups


def format_utc_date(ts_ms):
    return str(np.datetime64(ts_ms // DAY_MS, "D"))


def mean(values):
    return Fraction(sum(values)) / len(values)


def clip(values):
    passes, inliers = 0, values
    while True:
        inlier_mean = mean(inliers)
        variance = mean([value * value for value in inliers]) - inlier_mean**2
        within_bounds = {
            value
            for value in set(inliers)
            if (value - inlier_mean) ** 2 <= 9 * variance
        }
        if within_bounds == set(inliers):
            stats = min(inliers), max(inliers), float(inlier_mean), math.sqrt(variance)
            return len(values), passes, len(inliers), *stats
        passes, inliers = passes + 1, [
            value for value in inliers if value in within_bounds
        ]


def test_clipped_baselines(spark, data_dir):
    values_by_sensor = group_by_key(
        (row[1], row[3]) for row in read_stored_rows(data_dir, "readings")
    )
    expected = [(sensor, *clip(values)) for sensor, values in values_by_sensor.items()]
    assert_same_rows(health.clipped_baseline(spark, data_dir), expected)


def test_value_at_exactly_three_sigma_is_not_clipped(spark):
    at_threshold = make_readings(*[(0, 2**31 - 8)] * 9, (0, 2**31 - 1))
    above_threshold = make_readings(*[(0, 3)] * 10, (0, 10), sensor_id=2, first_seq=20)
    result_df = clipped_baselines(frame(spark, at_threshold + above_threshold))
    assert [row[:4] for row in to_sorted_rows(result_df)] == [
        (1, 10, 0, 10),
        (2, 11, 1, 10),
    ]


def segments(daily_means):
    levels = [level for _, level in daily_means]
    shifts = {
        split: mean(levels[:split]) - mean(levels[split:])
        for split in range(2, len(daily_means) - 1)
    }
    best_split = max(
        shifts,
        key=lambda split: split * (len(daily_means) - split) * shifts[split] ** 2,
        default=None,
    )
    if best_split is None or abs(shifts[best_split]) < 10:
        return [
            (
                daily_means[0][0],
                daily_means[-1][0],
                len(daily_means),
                float(mean(levels)),
            )
        ]
    return segments(daily_means[:best_split]) + segments(daily_means[best_split:])


def expected_segments(readings):
    in_range = [row for row in readings if 0 <= row[3] <= 99]
    daily_values = group_by_key(
        ((sensor, format_utc_date(ts)), value) for _, sensor, ts, value, _ in in_range
    )
    means_by_sensor = group_by_key(
        (sensor, (day, mean(daily_values[sensor, day])))
        for sensor, day in sorted(daily_values)
    )
    return [
        (sensor, *segment)
        for sensor, daily_means in means_by_sensor.items()
        for segment in segments(daily_means)
    ]


def test_level_shifts(spark, data_dir):
    expected = expected_segments(read_stored_rows(data_dir, "readings"))
    assert_same_rows(health.level_shifts(spark, data_dir), expected)


def test_level_shifts_with_ties_and_shifts_at_threshold(spark):
    rng = random.Random(2)
    rows = [
        (0, sensor, day * DAY_MS, level + offset, None)
        for sensor in range(300)
        for day, level in enumerate(rng.choices([10, 20, 30], k=rng.randrange(1, 12)))
        for offset in (0, 0, 1)
    ]
    assert_same_rows(
        segment_by_level_shifts(frame(spark, rows)), expected_segments(rows)
    )


def thinned(readings):
    points = {(sensor, ts): value for _, sensor, ts, value, _ in sorted(readings)}
    last_retained, result = {}, []
    for (sensor, ts), value in sorted(points.items()):
        is_retained = (
            sensor not in last_retained or abs(value - last_retained[sensor]) > 5
        )
        if is_retained:
            last_retained[sensor] = value
        result.append((sensor, ts, value, is_retained))
    return result


def test_deadband_compression_matches_single_pass_reference(spark, data_dir):
    expected = thinned(read_stored_rows(data_dir, "readings"))
    assert_same_rows(series.compress_series(spark, data_dir), expected)


@pytest.mark.parametrize("swing", [(45, 55), (44, 50, 55), (47, 52, 53, 58)])
def test_deadband_compression_preserves_state_across_slices(spark, swing):
    rng = random.Random(4)
    rows = make_readings((0, 50), *((ts, rng.choice(swing)) for ts in range(1, 2000)))
    with lowered_limits(spark, slice_rows=100):
        assert_same_rows(deadband.apply_deadband(frame(spark, rows)), thinned(rows))


def expected_local_daily_stats(readings, zones):
    valid_zones = zoneinfo.available_timezones()

    def to_local_date(sensor, ts):
        zone = (
            zoneinfo.ZoneInfo(zones[sensor])
            if zones.get(sensor) in valid_zones
            else UTC
        )
        event_time = EPOCH + timedelta(milliseconds=max(ts, EARLIEST_MS + DAY_MS))
        return format_utc_date(
            ts + event_time.astimezone(zone).utcoffset() // timedelta(milliseconds=1)
        )

    daily_values = group_by_key(
        ((sensor, to_local_date(sensor, ts)), value)
        for _, sensor, ts, value, _ in readings
    )
    return [
        (*key, len(v), sum(v), min(v), max(v), sum(v) / len(v))
        for key, v in daily_values.items()
    ]


def test_local_day_stats(spark, data_dir):
    zones = {row[0]: row[4] for row in read_stored_rows(data_dir, "sensors")}
    expected = expected_local_daily_stats(read_stored_rows(data_dir, "readings"), zones)
    assert_same_rows(series.local_day_stats(spark, data_dir), expected)


def test_local_day_stats_for_all_time_zones_across_dst_start(spark):
    zones = dict(enumerate(sorted(zoneinfo.available_timezones() - {"localtime"})))
    hours = range(68 * 24, 71 * 24)
    readings = [(0, sensor, at(hour), hour, None) for sensor in zones for hour in hours]
    sensors_df = frame(spark, list(zones.items()), "sensor_id BIGINT, time_zone STRING")
    result_df = fleet.local_day_statistics(frame(spark, readings), sensors_df)
    assert_same_rows(result_df, expected_local_daily_stats(readings, zones))


def assert_quantiles(values, estimates, probabilities, rank_tolerance):
    values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank / len(values) <= probability + rank_tolerance
        assert upper_rank / len(values) >= probability - rank_tolerance


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    rows_with_arrival = [
        row for row in read_stored_rows(data_dir, "readings") if row[4] is not None
    ]
    delays_by_day = group_by_key(
        (format_utc_date(arrival_ms), arrival_ms - ts)
        for _, _, ts, _, arrival_ms in rows_with_arrival
    )
    result = to_sorted_rows(delivery.approx_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (day, len(delays_by_day[day])) for day in delays_by_day
    )
    for day, _, *estimates in result:
        assert_quantiles(delays_by_day[day], estimates, (0.5, 0.95, 0.99), 0.005)


def test_value_quantiles_are_within_rank_tolerance(spark, data_dir):
    values_by_period = group_by_key(
        ((grain, ts // period_ms * period_ms), value)
        for _, _, ts, value, _ in read_stored_rows(data_dir, "readings")
        for grain, period_ms in (("window", WINDOW_MS), ("day", DAY_MS))
    )
    result = to_sorted_rows(series.approx_value_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(values_by_period[key])) for key in values_by_period
    )
    for grain, start, _, *estimates in result:
        assert_quantiles(
            values_by_period[grain, start], estimates, (0.05, 0.5, 0.95), 0.02
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    keys_by_day = group_by_key(
        (day, (sensor, ts))
        for _, sensor, ts, _, arrival_ms in read_stored_rows(data_dir, "readings")
        for day in (
            "all",
            "unknown" if arrival_ms is None else format_utc_date(arrival_ms),
        )
    )
    result = to_sorted_rows(series.approx_distinct_counts(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (day, len(keys_by_day[day])) for day in keys_by_day
    )
    for day, _, sensor_count, reading_count in result:
        assert sensor_count == pytest.approx(
            len(dict(keys_by_day[day])), rel=0.05, abs=2
        )
        assert reading_count == pytest.approx(
            len(set(keys_by_day[day])), rel=0.05, abs=2
        )


@pytest.mark.parametrize("listed_days", [1000, 0], ids=["listed", "searched"])
def test_median_slope(monkeypatch, listed_days):
    monkeypatch.setattr(clock_drift, "_LISTED_DAYS", listed_days)
    rng = random.Random(6)
    for value_range in [1, 3, 10**3, 10**14] * 10:
        days = rng.sample(range(-50, 50), rng.randrange(2, 25))
        points = [(day, rng.randrange(value_range) - value_range // 2) for day in days]
        slopes = sorted(
            Fraction(b[1] - a[1], b[0] - a[0]) for a, b in combinations(points, 2)
        )
        lower_median = slopes[(len(slopes) - 1) // 2]
        assert clock_drift.median_slope(*np.array(points).T) == float(lower_median)


def test_connected_components_of_shuffled_chain_star_and_pair(spark):
    chain = random.Random(7).sample(range(200), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 350)),
        (-1, -2),
        (-1, -2),
    ]
    edges_df = frame(
        spark, [(max(pair), min(pair)) for pair in pairs], "high BIGINT, low BIGINT"
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 350)
    ]
    assert_same_rows(connected_components(edges_df), [*expected, (999, 300), (-1, -2)])


def test_correlation_is_null_when_series_is_constant_over_shared_windows(spark):
    windows_by_sensor = {
        1: [(7, 7, 8)] * 8 + [(90, 91, 91)] * 20,
        2: [(w, w, w) for w in range(8)],
    }
    rows = [
        (0, sensor, window * WINDOW_MS, value, None)
        for sensor, windows in windows_by_sensor.items()
        for window, values in enumerate(windows)
        for value in values
    ]
    sensors_df = frame(spark, [(1, 5), (2, 5)], "sensor_id BIGINT, gateway_id BIGINT")
    assert to_sorted_rows(
        correlation.correlate_sensors(frame(spark, rows), sensors_df)
    ) == [(1, 2, 5, 8, None)]


def test_correlation_is_numerically_stable_for_small_variations_far_from_mean(spark):
    values = np.random.default_rng(0).integers(2, size=(5, 12, 40))
    rows = [
        (0, sensor, window * WINDOW_MS, int(value), None)
        for (sensor, window, _), value in np.ndenumerate(values)
        if window >= sensor
    ]
    rows += [(0, sensor, (20 + sensor) * WINDOW_MS, 99, None) for sensor in range(5)]
    sensors_df = frame(
        spark, [(n, 7) for n in range(5)], "sensor_id BIGINT, gateway_id BIGINT"
    )
    means = values.mean(axis=2)
    assert sorted(
        correlation.correlate_sensors(frame(spark, rows), sensors_df).collect()
    ) == [
        (
            a,
            b,
            7,
            12 - b,
            pytest.approx(np.corrcoef(means[[a, b], b:])[0, 1], abs=1e-12),
        )
        for a, b in combinations(range(5), 2)
    ]
