"""Tests that range-sliced window functions match unsliced results and balance skewed keys."""

import random

import pytest

from tests.compare import assert_same_rows, to_sorted_rows
from tests.support import frame, lowered_limits
from tidemark.operators.lookup import join_lookup
from tidemark.operators.quantiles import exact_percentiles
from tidemark.operators.slices import (
    SLICE,
    WindowAggregate,
    Frame,
    RangeSlices,
    running,
)

SCHEMA = "sensor_id BIGINT, time BIGINT, arrival_seq BIGINT, value INT"
AGG_FUNCTIONS = {"sum": sum, "min": min, "max": max}


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one null) and many tied times and null values."""
    rng = random.Random(5)
    return [
        (
            rng.choice([None, None, 7, 7, 7, -(2**63), 2**63 - 1, rng.randrange(40)]),
            rng.choice([3, 3, rng.randrange(-20, 20)]),
            seq,
            rng.choice([None, rng.randrange(-99, 99)]),
        )
        for seq in rng.sample(range(-(10**6), 10**6), 600)
    ]


def is_in_frame(frame_kind, row, other):
    return {
        Frame.BEFORE: other[1:3] < row[1:3],
        Frame.THROUGH: other[1:3] <= row[1:3],
        Frame.THROUGH_TIES: other[1] <= row[1],
        Frame.AFTER: other[1:3] > row[1:3],
        Frame.WHOLE: True,
    }[frame_kind]


@pytest.mark.parametrize("frame_kind", Frame)
@pytest.mark.parametrize("keys", [[], ["sensor_id"]], ids=["one group", "keyed"])
def test_window_aggregates_match_brute_force(spark, rows, keys, frame_kind):
    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[0] == row[0]]
        values = [
            o[3] for o in group if o[3] is not None and is_in_frame(frame_kind, row, o)
        ]
        expected.append(
            (
                row[2],
                *(
                    agg_fn(values) if values else None
                    for agg_fn in AGG_FUNCTIONS.values()
                ),
            )
        )

    aggregates = {
        f"{name}_value": WindowAggregate(name, "value", frame_kind)
        for name in AGG_FUNCTIONS
    }
    with lowered_limits(spark, slice_rows=27):
        result = running(
            frame(spark, rows, SCHEMA), keys, ["time", "arrival_seq"], **aggregates
        )
    assert_same_rows(result.select("arrival_seq", *aggregates), expected)


def test_hot_key_with_tied_timestamps_is_partitioned_evenly(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 500, id % 1000) AS sensor_id",
        "IF(id % 3 = 0, 0, id) AS time",
        "id",
    )
    with lowered_limits(spark, slice_rows=500):
        slices = RangeSlices(skewed_df, ["sensor_id"], ["time", "id"])
    slice_sizes = to_sorted_rows(slices.partition(skewed_df).groupBy(SLICE).count())
    assert max(size for _, size in slice_sizes) < 1.5 * 500
    assert to_sorted_rows(
        skewed_df.filter(slices.in_split_group()).select("sensor_id").distinct()
    ) == [(500,)]


def test_small_groups_are_not_split(spark):
    uniform_df = spark.range(60_000).selectExpr("id % 1000 AS sensor_id", "id")
    with lowered_limits(spark, slice_rows=5000):
        assert not RangeSlices(uniform_df, ["sensor_id"], ["id"]).splits_a_group


def test_percentiles_are_exact(spark, rows, any_limits):
    percentiles = {"low": 1, "middle": 50, "top": 100}
    result = exact_percentiles(
        frame(spark, rows, SCHEMA), ["sensor_id"], "time", percentiles, ["arrival_seq"]
    )
    expected = []
    for key in {row[0] for row in rows}:
        times = sorted(row[1] for row in rows if row[0] == key)
        percentile_values = (
            times[-(-len(times) * percent // 100) - 1]
            for percent in percentiles.values()
        )
        expected.append((key, len(times), *percentile_values))
    assert_same_rows(result, expected)


def test_lookup_join_preserves_all_rows(spark, rows, any_limits):
    gateway_by_sensor = {7: 70, 3: None, 2**63 - 1: 5, 99: 1}
    lookup_df = frame(
        spark, list(gateway_by_sensor.items()), "sensor_id BIGINT, gateway_id BIGINT"
    )
    joined_df = join_lookup(frame(spark, rows, SCHEMA), lookup_df)
    assert_same_rows(joined_df, [(*row, gateway_by_sensor.get(row[0])) for row in rows])
