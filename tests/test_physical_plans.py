"""Tests for the physical plan properties that scalability depends on."""

import contextlib
import io
import re

import pytest

from tidemark.operators.deadband import apply_deadband
from tidemark.operators.lookup import join_lookup
from tidemark.plans import catalogue
from tidemark.sources.tables import read_table

QUERIES = catalogue()


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def find_shuffles(plan):
    return re.findall(r"[-:] Exchange (\w+)", plan)


@pytest.mark.parametrize("name", ["late_events", "assign_windows", "seed_partials"])
def test_global_watermark_classification_does_not_shuffle(spark, sample_dir, name):
    assert find_shuffles(get_physical_plan(QUERIES[name](spark, sample_dir))) == []


def test_window_stats_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["window_stats"](spark, sample_dir))
    assert "ReadSchema: struct<arrival_seq:bigint,ts_ms:bigint,value:int>" in plan
    assert find_shuffles(plan) == ["hashpartitioning"] and "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "watermark_trace",
        "running_stats",
        "delay_delivery",
        "delivery_report",
        "moving_stats",
        "reporting_gaps",
        "resample_readings",
        "stuck_value_runs",
        "value_outliers",
        "gateway_delay_percentiles",
    ],
)
def test_ordered_queries_shuffle_by_slice_once_and_run_in_jvm(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert find_shuffles(plan).count("shufflepartitionidpassthrough") == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_deadband_runs_in_jvm_when_sensor_spans_partitions(
    spark, hostile_dir, low_limits
):
    plan = get_physical_plan(apply_deadband(read_table(spark, hostile_dir, "readings")))
    assert "outcomes" in plan and not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("name", ["downsample_for_charts", "events_replay_job"])
def test_min_by_queries_avoid_sort_aggregate(spark, sample_dir, monkeypatch, name):
    dataframe_cls, plans = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        plans.append(get_physical_plan(df))
        return original_to_arrow(df)

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    QUERIES[name](spark, sample_dir).toArrow()
    assert "partial_min_by" in plans[0] and "SortAggregate" not in "".join(plans)


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["top_sensors_per_window"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_value_range_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(QUERIES["level_shifts"](spark, sample_dir))
    assert "GreaterThanOrEqual(value,0), LessThanOrEqual(value,99)" in plan


def test_dashboard_sensor_filter_is_pushed_down_to_every_scan(spark, sample_dir):
    plan = get_physical_plan(
        QUERIES["dashboard_panels"](spark, sample_dir).where("sensor_id = 7")
    )
    assert plan.count("EqualTo(sensor_id,7)") == plan.count("FileScan") > 0


def test_lookup_table_over_size_limit_is_not_fully_broadcast(
    spark, hostile_dir, low_limits
):
    readings_df = read_table(spark, hostile_dir, "readings")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = get_physical_plan(
            join_lookup(readings_df, read_table(spark, hostile_dir, "sensors"))
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and re.search(
        r"BroadcastExchange .*\n.*Filter .* IN", plan
    )
