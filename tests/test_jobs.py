"""Tests for batch jobs and the CLI: outputs, idempotency and failure handling."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.support import (
    GOLDEN_READINGS,
    GOLDEN_LATE_TABLE,
    GOLDEN_STATISTICS,
    arrow_table,
    to_messages,
    at,
    frame,
    write_stream_files,
)
from tidemark import schemas
from tidemark.functions.time import HOUR_MS
from tidemark.jobs import condense, exports, migrate
from tidemark.jobs.backfill import Backfill
from tidemark.jobs.decode import decode
from tidemark.jobs.incremental import IncrementalMerge
from tidemark.jobs.publish import PUBLISHED_SCHEMA, publish
from tidemark.jobs.retention import Retention
from tidemark.operators import deadband
from tidemark.operators.latest import stored_late, stored_statistics
from tidemark.plans import catalogue, sql, tables
from tidemark.sinks.tables import late_table, statistics_table, text_log
from tidemark.sources.tables import read_path, read_table
from tidemark.streaming.archive import MessageArchiveJob
from tidemark.streaming.messages import DailyStatisticsJob


@pytest.fixture
def queue(tmp_path):
    """Return a directory containing the golden readings as messages, split into two files."""
    messages = arrow_table(to_messages(GOLDEN_READINGS), schemas.MESSAGES_SCHEMA)
    write_stream_files(tmp_path / "queue", messages[:6], messages[6:])
    return tmp_path / "queue"


@pytest.mark.parametrize("command", ["queue", "fleet", "backfill"])
def test_streaming_and_batch_jobs_write_same_tables_idempotently(
    spark, run, queue, tmp_path, command
):
    for _ in range(2):
        run(command, queue, tmp_path)
        assert_same_rows(
            statistics_table(spark, tmp_path / "statistics").read(), GOLDEN_STATISTICS
        )
        assert_same_rows(late_table(spark, tmp_path / "late").read(), GOLDEN_LATE_TABLE)


@pytest.mark.parametrize("command", ["queue", "backfill"])
def test_window_length_and_sensor_id_are_configurable(
    spark, run, queue, tmp_path, command
):
    run(command, queue, tmp_path, "--window", "1d", "--sensor-id", "9")
    statistics_df = statistics_table(spark, tmp_path / "statistics").read()
    assert to_sorted_rows(statistics_df) == [(9, at(0), 329, -7, 99, 32.9)]


def test_backfill_replays_archive_including_open_window(spark, run, queue, tmp_path):
    run("ingest", queue, tmp_path / "archive")
    assert MessageArchiveJob(spark, tmp_path / "archive").read().count() == len(
        GOLDEN_READINGS
    )
    assert (tmp_path / "archive/messages/arrival_day=unknown").is_dir()
    run("backfill", tmp_path / "archive/messages", tmp_path / "out", "--include-open")
    backfilled_df = Backfill(spark, tmp_path / "out").statistics.read()
    assert to_sorted_rows(backfilled_df.select("n", "closed")) == [
        (1, False),
        (1, True),
        (3, True),
        (3, True),
    ]


def test_daily_command_writes_daily_table(spark, run, queue, tmp_path):
    run("daily", queue, tmp_path / "out", "--files-per-batch", "1")
    daily_df = DailyStatisticsJob(spark, tmp_path / "out").daily.read()
    assert to_sorted_rows(daily_df) == [("2024-01-01", 329, -7, 99, 32.9)]


@pytest.mark.parametrize(
    "command, options, table, rows",
    [
        ("late-split", ["--grace", "1h"], "late", 1),
        ("windows", ["--window", "12h"], "statistics", 2),
        ("running", [], "figures", 7),
        ("grace", [], "statistics", 3),
        ("clock-guard", ["--tolerance", "1m"], "late", 3),
        ("idle-timeout", ["--timeout", "1h"], "statistics", 3),
        ("dedup", [], "statistics", 3),
        ("sliding", ["--span-windows", "2"], "statistics", 4),
        ("alerts", [], "alerts", 1),
        ("anomalies", [], "scores", 3),
    ],
)
def test_streaming_commands_write_expected_row_counts(
    spark, run, tmp_path, command, options, table, rows
):
    write_stream_files(
        tmp_path / "in", arrow_table(GOLDEN_READINGS, schemas.READINGS_SCHEMA)
    )
    run(command, tmp_path / "in", tmp_path / "out", *options)
    assert spark.read.parquet(str(tmp_path / "out" / table)).count() == rows


def test_decode_merge_compact_export_pipeline(spark, run, queue, tmp_path):
    run("decode", queue, tmp_path / "readings")
    run("merge", tmp_path / "readings", tmp_path / "out", "--up-to-seq", "6")
    run("merge", tmp_path / "readings", tmp_path / "out")
    run("compact", "statistics", tmp_path / "out/statistics")
    run("export", "statistics", tmp_path / "out/statistics", tmp_path / "plain")
    assert_same_rows(spark.read.parquet(str(tmp_path / "plain")), GOLDEN_STATISTICS)


def test_dashboard_is_built_from_job_output_tables(spark, run, queue, tmp_path):
    with pytest.raises(FileNotFoundError, match="no statistics table"):
        run("dashboard", tmp_path / "out", tmp_path / "panels")
    run("backfill", queue, tmp_path / "out")
    run("dashboard", tmp_path / "out", tmp_path / "panels")
    points_df = spark.read.parquet(str(tmp_path / "panels"))
    assert to_sorted_rows(
        points_df.filter("panel IN ('daily_sum', 'latest_avg', 'late_count')")
    ) == [
        (1, at(0), 1.0, "late_count"),
        (1, at(0), 103.0, "daily_sum"),
        (1, at(12), 1.0, "late_count"),
        (1, at(18), -7.0, "latest_avg"),
    ]


def test_strict_decode_failure_leaves_table_unchanged(spark, hostile_dir, tmp_path):
    table = decode(
        frame(spark, to_messages(GOLDEN_READINGS), schemas.MESSAGES_SCHEMA), tmp_path
    )
    with pytest.raises(Exception, match="malformed message"):
        decode(read_table(spark, hostile_dir, "messages"), tmp_path)
    assert table.read().count() == len(GOLDEN_READINGS)


def test_incremental_merge_is_unaffected_by_batch_boundaries_and_failures(
    spark, hostile_dir, tmp_path, monkeypatch
):
    readings_df = read_table(spark, hostile_dir, "readings")
    arrival_seqs = [seq for (seq,) in to_sorted_rows(readings_df.select("arrival_seq"))]

    def create_job():
        job = IncrementalMerge(spark, tmp_path)
        job.start_from(
            stored_statistics(read_table(spark, hostile_dir, "statistics_writes")),
            stored_late(read_table(spark, hostile_dir, "late_writes")),
        )
        return job

    create_job().run(readings_df, arrival_seqs[400])
    create_job().run(readings_df, arrival_seqs[400])
    failing_job = create_job()
    monkeypatch.setattr(failing_job.state, "commit", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_job.run(readings_df, arrival_seqs[900])
    create_job().run(readings_df, arrival_seqs[1500])
    job = create_job()
    job.run(readings_df)

    assert job.state.last_batch() == 2
    assert_same_rows(
        job.report(), run_sql(tables.INCREMENTAL_MERGE_JOB_SQL, hostile_dir)
    )
    expected_late_sql = f"""
        SELECT sensor_id, ts_ms, last(value ORDER BY arrival_seq NULLS FIRST)
        FROM ({sql.STORED_LATE} UNION ALL BY NAME FROM {sql.marked(per_sensor=True)} WHERE late)
        GROUP BY ALL"""
    assert_same_rows(job.late.read(), run_sql(expected_late_sql, hostile_dir))


def test_published_file_mtimes_follow_arrival_order(
    spark, hostile_dir, tmp_path, low_limits
):
    readings_df = read_table(spark, hostile_dir, "readings")
    publish(readings_df.filter("ts_ms < 0"), tmp_path)
    queue = publish(readings_df, tmp_path)
    with pytest.raises(ValueError, match="only be appended"):
        queue.compact()
    files = sorted(Path(tmp_path).rglob("*.parquet"), key=os.path.getmtime)
    assert len({round(os.path.getmtime(file), 3) for file in files}) == len(files) > 10
    arrival_seqs = [
        seq for file in files for seq in pq.read_table(file)["arrival_seq"].to_pylist()
    ]
    assert arrival_seqs == list(range(1, readings_df.count() + 1))


def test_publish_rerun_does_not_duplicate_messages(spark, run, tmp_path):
    write_stream_files(
        tmp_path / "readings", arrow_table(GOLDEN_READINGS[:4], schemas.READINGS_SCHEMA)
    )
    for _ in range(2):
        run(
            "publish",
            tmp_path / "readings",
            tmp_path / "q",
            "--delayed-one-in=3",
            "--delay=4h",
        )
    assert to_sorted_rows(read_path(spark, tmp_path / "q", PUBLISHED_SCHEMA)) == [
        (1, 1, 1, b"10 1704067200000", at(0)),
        (2, 2, 1, b"30 1704088799999", at(6) - 1),
        (3, 4, 1, b"20 1704078000000", at(3) + 4 * HOUR_MS),
        (4, 3, 1, b"40 1704088800000", at(6)),
    ]


def test_retention_retains_or_aggregates_every_reading_idempotently(
    spark, run, hostile_dir, tmp_path
):
    readings_df = read_table(spark, hostile_dir, "readings")
    for _ in range(2):
        run(
            "retention", f"{hostile_dir}/readings.parquet", tmp_path, "--keep-days", "2"
        )
    job = Retention(spark, tmp_path)
    assert_same_rows(job.retained.read(), readings_df.filter("ts_ms >= 0"))
    assert_same_rows(
        job.accumulators.read().selectExpr("sum(n)", "sum(sum_value)"),
        readings_df.filter("ts_ms < 0").selectExpr("count(*)", "sum(value)"),
    )


def test_retention_keeps_all_readings_when_arrival_times_are_null(spark, tmp_path):
    job = Retention(spark, tmp_path)
    job.run(frame(spark, GOLDEN_READINGS))
    assert job.accumulators.read().isEmpty() and job.retained.read().count() == len(
        GOLDEN_READINGS
    )


def test_migration_is_idempotent_and_later_writes_take_precedence(spark, run, tmp_path):
    table = late_table(spark, tmp_path / "late")
    table.append(frame(spark, [(1, 5, None), (2, 0, 4)], schemas.LATE))
    write_stream_files(
        tmp_path / "old",
        arrow_table([(5, 1), (0, 0), (7, 2), (7, 3)], schemas.LATE_EPOCH_SCHEMA),
    )
    for _ in range(2):
        run("migrate", tmp_path / "old", tmp_path / "late")
        assert to_sorted_rows(migrate.with_origin(table)) == [
            (1, 0, 0, "migrated"),
            (1, 5, None, "current"),
            (1, 7, 3, "migrated"),
            (2, 0, 4, "current"),
        ]
    table.append(frame(spark, [(1, 7, -1)], schemas.LATE))
    assert (1, 7, -1, "current") in to_sorted_rows(migrate.with_origin(table))


def test_records_are_exported_to_separate_text_folders(spark, tmp_path):
    statistics_df = frame(
        spark, [GOLDEN_STATISTICS[0], (2, -1, *[None] * 4)], schemas.STATISTICS
    )
    late_df = frame(
        spark, [(1, 1000, -7)] * 2, f"sensor_id BIGINT, {schemas.LATE_EPOCH_SCHEMA}"
    )
    exports.export_record_lines(statistics_df, late_df, tmp_path)
    assert to_sorted_rows(text_log(spark, tmp_path / "daily").read()) == [
        ("1969-12-31 : null null null null",),
        ("2024-01-01 : 60 10 30 20.0",),
    ]
    assert (
        to_sorted_rows(text_log(spark, tmp_path / "late").read())
        == [("1000 : -7",)] * 2
    )


def test_write_downsampled_stores_only_retained_points(spark, hostile_dir, tmp_path):
    points_df = condense.write_downsampled(
        read_table(spark, hostile_dir, "readings"), tmp_path
    )
    stored_df = read_path(spark, str(tmp_path), deadband.POINTS_SCHEMA)
    assert_same_rows(stored_df, points_df.filter("kept").drop("kept"))


def test_queries_can_be_listed_and_run_by_name(spark, run, data_root, tmp_path, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(catalogue())
    run("query", "window_stats", data_root / "sf0.001", "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_duration_without_unit_is_rejected(run, capsys):
    with pytest.raises(SystemExit):
        run("backfill", "in", "out", "--window", "6")
    assert "not a duration" in capsys.readouterr().err
