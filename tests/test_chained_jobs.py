"""Tests that resuming, rerunning or chaining jobs neither drops nor duplicates rows."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import hostile
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.support import (
    GOLDEN_READINGS,
    GOLDEN_STATISTICS,
    arrow_table,
    to_messages,
    frame,
    write_stream_files,
)
from tidemark import limits, schemas
from tidemark.jobs.incremental import IncrementalMerge
from tidemark.jobs.snapshots import export, export_snapshot, open_table
from tidemark.plans import messages, sql, streams, tables
from tidemark.sinks.tables import late_table
from tidemark.sources.kafka import reader_options
from tidemark.streaming.archive import MessageArchiveJob, ReadingLogJob
from tidemark.streaming.messages import QueueJob
from tidemark.streaming.upserts import (
    DailyTotalsJob,
    create_late_upsert_job,
    create_statistics_upsert_job,
)
from tidemark.streaming.windows import QueueWindowJob


@pytest.mark.parametrize(
    "command, source, output, statement",
    [
        ("ingest", "messages", MessageArchiveJob, streams.INGEST_MESSAGES_SQL),
        ("log", "readings", ReadingLogJob, streams.PRINT_READINGS_SQL),
        (
            "upsert-late",
            "late_writes",
            lambda *args: create_late_upsert_job(*args).table,
            streams.UPSERT_LATE_SQL,
        ),
        (
            "upsert-statistics",
            "statistics_writes",
            lambda *args: create_statistics_upsert_job(*args).table,
            streams.UPSERT_STATISTICS_SQL,
        ),
        (
            "daily-totals",
            "partials",
            lambda *args: DailyTotalsJob(*args).daily,
            streams.STREAM_DAILY_TOTALS_SQL,
        ),
        (
            "windows",
            "readings",
            lambda *args: QueueWindowJob(*args).statistics,
            streams.STREAM_WINDOW_STATS_SQL,
        ),
    ],
    ids=[
        "ingest",
        "log",
        "upsert-late",
        "upsert-statistics",
        "daily-totals",
        "windows",
    ],
)
def test_new_file_with_old_mtime_is_processed(
    spark, run, hostile_dir, tmp_path, command, source, output, statement
):
    rows = sorted(hostile.generate_tables(seed=1)[source], key=lambda row: row[0])
    table = arrow_table(rows, schemas.INPUT_SCHEMAS[source])
    write_stream_files(tmp_path / "in", table[: len(rows) // 2])
    run(command, tmp_path / "in", tmp_path / "out")
    write_stream_files(tmp_path / "in", table[len(rows) // 2 :])
    old_mtime = os.path.getmtime(tmp_path / "in/0.parquet") - 30 * 86_400
    os.utime(tmp_path / "in/1.parquet", (old_mtime, old_mtime))
    run(command, tmp_path / "in", tmp_path / "out")
    assert_same_rows(
        output(spark, tmp_path / "out").read(), run_sql(statement, hostile_dir)
    )


def test_growing_archive_is_replayed_in_multiple_batches(
    spark, run, tmp_path, low_limits
):
    message_table = arrow_table(
        sorted(hostile.generate_tables(seed=1)["messages"]), schemas.MESSAGES_SCHEMA
    )
    assert message_table["arrival_ms"].null_count > 0
    spark.conf.set(
        limits.BATCH_BYTES_PER_CORE.key, 26_000 // spark.sparkContext.defaultParallelism
    )
    spark.conf.unset(limits.BROADCAST_ROWS.key)
    archive_dir = tmp_path / "archive/messages"
    for chunk in (message_table[:2000], message_table[2000:]):
        write_stream_files(tmp_path / "in", chunk)
        run("ingest", tmp_path / "in", archive_dir.parent)
        run("queue", archive_dir, tmp_path / "streamed", "--quarantine", "--replay")
    assert QueueJob(spark, tmp_path / "streamed").state.last_batch() >= 4

    run("backfill", archive_dir, tmp_path / "rebuilt")
    for kind in ("statistics", "late", "rejects"):
        streamed_df = open_table(spark, kind, tmp_path / "streamed" / kind).read()
        backfilled_df = open_table(spark, kind, tmp_path / "rebuilt" / kind).read()
        assert_same_rows(streamed_df, backfilled_df.select(streamed_df.columns))

    write_stream_files(
        tmp_path / "in",
        arrow_table([(-(10**13), 1, b"1 1", None)], schemas.MESSAGES_SCHEMA),
    )
    run("ingest", tmp_path / "in", archive_dir.parent)
    with pytest.raises(ValueError, match="gained arrivals before"):
        run("queue", archive_dir, tmp_path / "streamed", "--quarantine", "--replay")


def test_small_history_is_replayed_in_multiple_batches(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(messages, "scratch_folder", lambda *args: str(tmp_path))
    messages.replay_history_job(spark, str(data_root / "sf0.001"))
    assert QueueJob(spark, tmp_path / "job").state.last_batch() >= 2


def test_kafka_batches_are_bounded(spark):
    messages_per_core = limits.BATCH_MESSAGES_PER_CORE.default
    options = reader_options(spark, "broker:9092", "readings", 0)
    assert (
        options["maxOffsetsPerTrigger"]
        == messages_per_core * spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "command, source, options",
    [("backfill", "messages", []), ("retention", "readings", ["--keep-days", "2"])],
)
def test_identical_rerun_creates_no_new_files(
    run, hostile_dir, tmp_path, command, source, options
):
    run(command, f"{hostile_dir}/{source}.parquet", tmp_path, *options)
    files_before = set(tmp_path.rglob("*"))
    run(command, f"{hostile_dir}/{source}.parquet", tmp_path, *options)
    assert set(tmp_path.rglob("*")) == files_before


def test_stream_does_not_double_count_after_decode_rerun(spark, run, tmp_path):
    def compute_window_sums(output_name, *options):
        run("windows", tmp_path / "readings", tmp_path / output_name, *options)
        return [
            row[2]
            for row in to_sorted_rows(
                QueueWindowJob(spark, tmp_path / output_name).statistics.read()
            )
        ]

    message_table = arrow_table(to_messages(GOLDEN_READINGS), schemas.MESSAGES_SCHEMA)
    write_stream_files(tmp_path / "in", message_table[:9])
    for _ in range(2):
        run("decode", tmp_path / "in", tmp_path / "readings")
    assert compute_window_sums("rerun") == [60, 50]

    write_stream_files(tmp_path / "in", message_table[9:])
    run("decode", tmp_path / "in", tmp_path / "readings")
    with pytest.raises(ValueError, match="superseded"):
        compute_window_sums("refused")
    assert compute_window_sums("replayed", "--replay") == [
        row[2] for row in GOLDEN_STATISTICS
    ]


def test_incremental_merge_after_streaming_upserts(spark, run, hostile_dir, tmp_path):
    for kind in ("statistics", "late"):
        write_stream_files(
            tmp_path / f"{kind}-in",
            pq.read_table(f"{hostile_dir}/{kind}_writes.parquet"),
        )
        run(f"upsert-{kind}", tmp_path / f"{kind}-in", tmp_path / "out" / kind)
    run("merge", f"{hostile_dir}/readings.parquet", tmp_path / "out")
    expected_late_sql = f"""
        SELECT sensor_id, ts_ms, last(value ORDER BY arrival_seq NULLS FIRST)
        FROM ({sql.STORED_LATE} UNION ALL BY NAME FROM {sql.marked(per_sensor=True)} WHERE late)
        GROUP BY ALL"""
    job = IncrementalMerge(spark, tmp_path / "out")
    for _ in range(2):
        assert_same_rows(
            job.report(), run_sql(tables.INCREMENTAL_MERGE_JOB_SQL, hostile_dir)
        )
        assert_same_rows(job.late.read(), run_sql(expected_late_sql, hostile_dir))
        for kind in ("statistics", "late"):
            run("compact", kind, tmp_path / "out" / kind)


@pytest.mark.parametrize(
    "command, source, options, kind, folder",
    [
        (
            "daily",
            "messages",
            ["--quarantine", "--files-per-batch=1"],
            "daily",
            "daily",
        ),
        ("daily-totals", "partials", ["--files-per-batch=1"], "daily", "daily"),
        ("alerts", "readings", ["--files-per-batch=1"], "alerts", "alerts"),
        ("decode", "messages", ["--rejects={}/rejects"], "readings", ""),
        ("retention", "readings", ["--keep-days=2"], "accumulators", "accumulators"),
        ("retention", "readings", ["--keep-days=2"], "retained", "retained"),
    ],
)
def test_every_table_kind_exports_to_plain_parquet(
    spark, run, tmp_path, command, source, options, kind, folder
):
    table = arrow_table(
        sorted(hostile.generate_tables(seed=1)[source]), schemas.INPUT_SCHEMAS[source]
    )
    write_stream_files(
        tmp_path / "in", table[: len(table) // 2], table[len(table) // 2 :]
    )
    run(
        command,
        tmp_path / "in",
        tmp_path / "out",
        *(option.format(tmp_path) for option in options),
    )
    table_path = tmp_path / "out" / folder
    current_rows = to_sorted_rows(open_table(spark, kind, table_path).read())
    run("compact", kind, table_path)
    assert len(open_table(spark, kind, table_path).live_folders()) == 1
    for _ in range(2):
        run("export", kind, table_path, tmp_path / "plain")
        assert (
            to_sorted_rows(spark.read.parquet(str(tmp_path / "plain")))
            == current_rows
            != []
        )
    expected_sql = {
        "daily": streams.STREAM_DAILY_JOB_SQL,
        "daily-totals": streams.STREAM_DAILY_TOTALS_SQL,
        "alerts": streams.STREAM_RANGE_ALERTS_SQL,
    }
    if command in expected_sql:
        pq.write_table(table, tmp_path / f"{source}.parquet")
        assert_same_rows(current_rows, run_sql(expected_sql[command], str(tmp_path)))


def test_snapshot_contains_only_rows_current_at_export_time(spark, tmp_path):
    table = late_table(spark, tmp_path / "late")
    table.append(frame(spark, [], schemas.LATE))
    export_paths = [
        export_snapshot(
            open_table(spark, "late", tmp_path / "late"), tmp_path / "plain"
        )
    ]
    for value in (5, 6):
        table.append(frame(spark, [(1, 0, value)], schemas.LATE))
        export_paths.append(export_snapshot(table, tmp_path / "plain"))
    assert [to_sorted_rows(pq.read_table(path)) for path in export_paths] == [
        [],
        [(1, 0, 5)],
        [(1, 0, 6)],
    ]
    assert list(map(Path, export_paths)) == sorted((tmp_path / "plain").iterdir())
    with pytest.raises(FileExistsError, match="holds other rows"):
        export(table, export_paths[1])


def test_repair_splits_rejects_into_readings_and_unrepairable_idempotently(
    spark, run, tmp_path
):
    # These payloads are deliberately corrupted for the test.
    repairable = ["1\t10", " 2  20\r\n", "﻿٣\xa0３０\x00", "-४\n৪০ x"]
    unrepairable = [
        None,
        b"",
        b"1.5\t10",
        b"1\t10 \xff",
        "𝟏 10".encode(),
        b"2147483648\t10",
    ]
    payloads = [b"0 0", *(text.encode() for text in repairable), *unrepairable]
    message_rows = [(seq, 7, payload, None) for seq, payload in enumerate(payloads)]
    write_stream_files(
        tmp_path / "in", arrow_table(message_rows, schemas.MESSAGES_SCHEMA)
    )
    run(
        "decode",
        tmp_path / "in",
        tmp_path / "readings",
        "--rejects",
        tmp_path / "rejects",
    )
    for _ in range(2):
        run("repair", tmp_path / "readings", tmp_path / "rejects", tmp_path / "left")
        readings = pq.read_table(
            tmp_path / "readings", columns=["arrival_seq", "value", "ts_ms"]
        )
        assert to_sorted_rows(readings) == [
            (0, 0, 0),
            (1, 1, 10),
            (2, 2, 20),
            (3, 3, 30),
            (4, -4, 40),
        ]
        remaining_rejects = pq.read_table(
            tmp_path / "left", columns=["arrival_seq", "payload"]
        )
        assert to_sorted_rows(remaining_rejects) == list(enumerate(unrepairable, 5))


def test_repair_normalizes_unicode_decimal_digits(spark, tmp_path):
    digits = filter(str.isdecimal, map(chr, range(0x10000)))
    message_rows = [(ord(digit), 1, f"{digit}\t1".encode(), None) for digit in digits]
    data_dir = hostile.write_tables(tmp_path, {"messages": message_rows})
    result_df = messages.repair_rejects_job(spark, data_dir)
    assert [row[-1] for row in to_sorted_rows(result_df)] == [
        int(chr(row[0])) for row in message_rows
    ]
    assert_same_rows(result_df, run_sql(messages.REPAIR_REJECTS_JOB_SQL, data_dir))
