"""Streaming results match batch results regardless of batch boundaries, restarts or failures."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests import hostile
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
    make_readings,
)
from tidemark import schemas
from tidemark.functions.time import DAY_MS, HOUR_MS, WINDOW_MS, Windows
from tidemark.models.anomalies import LookbackConfig, score_windows
from tidemark.operators.lateness import mark_late_per_sensor
from tidemark.operators.statistics import window_statistics
from tidemark.plans import sql, streams
from tidemark.plans.messages import REJECT_MESSAGES_SQL
from tidemark.sinks.folder import Folder
from tidemark.sources.streams import replay_table, stream_folder
from tidemark.streaming import windows
from tidemark.streaming.anomalies import AnomalyScoringJob
from tidemark.streaming.archive import MessageArchiveJob, ReadingLogJob
from tidemark.streaming.messages import DailyStatisticsJob, FleetJob, QueueJob
from tidemark.streaming.ordered import ArrivalOrderError
from tidemark.streaming.readings import (
    LateSplitJob,
    RangeAlertJob,
    RunningStatisticsJob,
)
from tidemark.streaming.upserts import (
    DailyTotalsJob,
    create_late_upsert_job,
    create_statistics_upsert_job,
)


@dataclass(frozen=True)
class StreamingCase:
    """A job, its source table, and the reference SQL for each output, keyed by attribute name."""

    job: Callable
    source: str
    outputs: dict[str, str]


def readings_sql(marked_sql, condition):
    return f"SELECT arrival_seq, sensor_id, ts_ms, value FROM {marked_sql} WHERE {condition}"


def message_job_outputs(combined_sql):
    return {
        "statistics": f"SELECT * EXCLUDE (kind, value) FROM ({combined_sql}) WHERE kind != 'late'",
        "late": f"SELECT sensor_id, ts, value FROM ({combined_sql}) WHERE kind = 'late'",
        "rejects": REJECT_MESSAGES_SQL,
    }


TRUSTED_READINGS_SQL = (
    "(SELECT * FROM readings WHERE NOT coalesce(ts_ms - arrival_ms > 900000, false))"
)
READINGS_WITH_CLOCK_SQL = f"""(
    SELECT *, max(arrival_ms) OVER (ORDER BY arrival_seq {sql.PRECEDING_ROWS}) AS clock
    FROM {sql.marked(per_sensor=True)}
)"""

ORDERED_CASES = {
    "queue": StreamingCase(
        lambda spark, output: QueueJob(spark, output, quarantine=True),
        "messages",
        {
            **message_job_outputs(streams.STREAM_QUEUE_JOB_SQL),
            "readings_log": f"SELECT format('({{}},{{}})', ts_ms, value) FROM {sql.DECODED}",
            "late_log": f"""
                SELECT strftime({sql.to_timestamp("ts_ms")}, '(%a %b %d %H:%M:%S UTC %Y,')
                    || value || ')'
                FROM {sql.marked(sql.DECODED)} WHERE late""",
        },
    ),
    "fleet": StreamingCase(
        lambda spark, output: FleetJob(spark, output, quarantine=True),
        "messages",
        message_job_outputs(streams.STREAM_FLEET_JOB_SQL),
    ),
    "daily": StreamingCase(
        lambda spark, output: DailyStatisticsJob(spark, output, quarantine=True),
        "messages",
        {
            "daily": streams.STREAM_DAILY_JOB_SQL,
            "late": readings_sql(sql.marked(sql.DECODED, length_ms=DAY_MS), "late"),
        },
    ),
    "windows": StreamingCase(
        windows.QueueWindowJob,
        "readings",
        {"statistics": streams.STREAM_WINDOW_STATS_SQL},
    ),
    "grace": StreamingCase(
        lambda spark, output: windows.GracePeriodWindowJob(
            spark, output, Windows(grace_ms=WINDOW_MS)
        ),
        "readings",
        {
            "statistics": streams.STREAM_GRACE_WINDOW_STATS_SQL,
            "late": readings_sql(sql.marked(grace_ms=WINDOW_MS), "late"),
        },
    ),
    "clock guard": StreamingCase(
        windows.FutureTimestampGuardJob,
        "readings",
        {
            "statistics": streams.STREAM_CLOCK_GUARD_SQL,
            "late": readings_sql(sql.marked(TRUSTED_READINGS_SQL), "late"),
            "quarantine": f"SELECT * FROM readings EXCEPT {TRUSTED_READINGS_SQL}",
        },
    ),
    "idle timeout": StreamingCase(
        windows.TimeoutWindowJob,
        "readings",
        {
            "statistics": streams.STREAM_IDLE_TIMEOUT_SQL,
            "late": readings_sql(
                READINGS_WITH_CLOCK_SQL, f"late OR clock >= window_ms + {2 * WINDOW_MS}"
            ),
        },
    ),
    "deduplicated": StreamingCase(
        windows.DeduplicatedWindowJob,
        "readings",
        {"statistics": streams.STREAM_DEDUP_WINDOW_STATS_SQL},
    ),
    "sliding": StreamingCase(
        windows.SlidingWindowJob,
        "readings",
        {"statistics": streams.STREAM_SLIDING_STATS_SQL},
    ),
    "late split": StreamingCase(
        LateSplitJob,
        "readings",
        {
            "on_time": readings_sql(sql.marked(), "NOT late"),
            "late": readings_sql(sql.marked(), "late"),
        },
    ),
    "running": StreamingCase(
        RunningStatisticsJob, "readings", {"figures": streams.STREAM_RUNNING_STATS_SQL}
    ),
    "alerts": StreamingCase(
        RangeAlertJob, "readings", {"alerts": streams.STREAM_RANGE_ALERTS_SQL}
    ),
}

UNORDERED_CASES = {
    "upsert statistics": StreamingCase(
        create_statistics_upsert_job,
        "statistics_writes",
        {"table": streams.UPSERT_STATISTICS_SQL},
    ),
    "upsert late": StreamingCase(
        create_late_upsert_job, "late_writes", {"table": streams.UPSERT_LATE_SQL}
    ),
    "daily totals": StreamingCase(
        DailyTotalsJob, "partials", {"daily": streams.STREAM_DAILY_TOTALS_SQL}
    ),
}


class FileSource:
    """A streaming source directory that tests write files to, one per micro-batch."""

    def __init__(self, spark, folder, table_name):
        self.spark = spark
        self.folder = folder
        self.layout = schemas.INPUT_SCHEMAS[table_name]

    def add(self, *batches):
        write_stream_files(
            self.folder, *(arrow_table(rows, self.layout) for rows in batches)
        )
        return stream_folder(
            self.spark, str(self.folder), self.layout, files_per_batch=1
        )


def cut(rows, *fractions):
    boundaries = [
        0,
        *(round(fraction * len(rows)) for fraction in fractions),
        len(rows),
    ]
    return [rows[start:stop] for start, stop in pairwise(boundaries)]


def inject_publish_failure(patch, folder_name):
    """Make every write to a folder with this name fail at the final publish step."""
    original_publish = Folder.publish

    def failing_publish(folder, staged, name):
        if folder.path.endswith(f"/{folder_name}"):
            raise OSError("made-up crash")
        original_publish(folder, staged, name)

    patch.setattr(Folder, "publish", failing_publish)


def assert_outputs(job, case, data_dir):
    for name, statement in case.outputs.items():
        assert_same_rows(getattr(job, name).read(), run_sql(statement, data_dir))


@pytest.mark.parametrize("name", ORDERED_CASES)
def test_output_is_unaffected_by_batch_boundaries_restarts_and_crashes(
    spark, hostile_dir, tmp_path, monkeypatch, name
):
    case = ORDERED_CASES[name]
    output = tmp_path / "out"
    batches = cut(
        sorted(hostile.generate_tables(seed=1)[case.source]), 0.2, 0.2, 0.21, 0.6, 0.8
    )
    file_source = FileSource(spark, tmp_path / "in", case.source)
    case.job(spark, output).catch_up(
        file_source.add(*(batch[::-1] for batch in batches[:3]))
    )

    stream = file_source.add(*batches[3:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        inject_publish_failure(patch, "_state")
        case.job(spark, output).catch_up(stream)
    assert_outputs(case.job(spark, output).catch_up(stream), case, hostile_dir)


@pytest.mark.parametrize(
    "name, failing",
    [
        ("fleet", "late"),
        ("fleet", "statistics"),
        ("running", "figures"),
        ("running", "_waiting"),
        ("deduplicated", "statistics"),
        ("deduplicated", "_waiting"),
    ],
)
def test_crash_between_writes_does_not_lose_or_duplicate_rows(
    spark, hostile_dir, tmp_path, monkeypatch, name, failing
):
    case = ORDERED_CASES[name]
    output = tmp_path / "out"
    first, second = cut(sorted(hostile.generate_tables(seed=1)[case.source]), 0.2)
    file_source = FileSource(spark, tmp_path / "in", case.source)
    case.job(spark, output).catch_up(file_source.add(first))

    stream = file_source.add(second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        inject_publish_failure(patch, failing)
        case.job(spark, output).catch_up(stream)
    assert_outputs(case.job(spark, output).catch_up(stream), case, hostile_dir)


@pytest.mark.parametrize("name", UNORDERED_CASES)
def test_output_is_unaffected_by_out_of_order_and_duplicate_batches(
    spark, hostile_dir, tmp_path, name
):
    case = UNORDERED_CASES[name]
    output = tmp_path / "out"
    first, second, empty, third = cut(
        hostile.generate_tables(seed=1)[case.source], 0.3, 0.7, 0.7
    )
    file_source = FileSource(spark, tmp_path / "in", case.source)
    case.job(spark, output).catch_up(file_source.add(first, second))
    job = case.job(spark, output).catch_up(file_source.add(empty, third, first))
    assert_outputs(job, case, hostile_dir)


@pytest.mark.parametrize(
    "job, source, statement",
    [
        (MessageArchiveJob, "messages", streams.INGEST_MESSAGES_SQL),
        (ReadingLogJob, "readings", streams.PRINT_READINGS_SQL),
    ],
    ids=["archive", "log"],
)
def test_copy_jobs_write_rows_exactly_once_across_restarts(
    spark, hostile_dir, tmp_path, job, source, statement
):
    first, second, third = cut(hostile.generate_tables(seed=1)[source], 0.3, 0.7)
    file_source = FileSource(spark, tmp_path / "in", source)
    job(spark, tmp_path / "out").catch_up(file_source.add(first, second))
    resumed_job = job(spark, tmp_path / "out").catch_up(file_source.add(third))
    assert_same_rows(resumed_job.read(), run_sql(statement, hostile_dir))


def test_anomaly_scores_match_batch_model_with_bounded_state(spark, tmp_path):
    rng = random.Random(9)
    hours = [
        hour for hour in range(0, 90 * 24, 2) if hour % 24 < 18 or rng.random() < 0.1
    ]
    rows = make_readings(*((at(hour), hour % 24 + rng.randrange(30)) for hour in hours))
    stream = FileSource(spark, tmp_path / "in", "readings").add(
        *cut(rows, 0.05, 0.6, 0.6, 0.9)
    )
    job = AnomalyScoringJob(spark, tmp_path / "out").catch_up(stream)
    closed_windows = window_statistics(
        mark_late_per_sensor(frame(spark, rows)), ["sensor_id"]
    )
    assert_same_rows(job.scores.read(), score_windows(closed_windows))
    assert (
        job.state.rows(spark, job.state.last_batch()).count()
        < closed_windows.count() / 2
    )

    short_lookback = LookbackConfig(usual_days=2, recent_windows=3)
    job = AnomalyScoringJob(
        spark, tmp_path / "short", look_back=short_lookback
    ).catch_up(stream)
    assert_same_rows(job.scores.read(), score_windows(closed_windows, short_lookback))
    assert job.history.read().count() < closed_windows.count() / 2


def test_sliding_windows_match_expected_statistics(spark, tmp_path):
    job = windows.SlidingWindowJob(spark, tmp_path, span_windows=2)
    for batch_id, rows in enumerate([GOLDEN_READINGS[:6], GOLDEN_READINGS[6:]]):
        job.process(frame(spark, rows), batch_id)
    assert to_sorted_rows(job.statistics.read().drop("sensor_id", "avg_value")) == [
        (at(-6), 3, 60, 10, 30),
        (at(0), 6, 110, 5, 40),
        (at(6), 3, 50, 5, 40),
        (at(12), 1, -7, -7, -7),
    ]


def test_idle_timeout_closes_window(spark, tmp_path):
    job = windows.TimeoutWindowJob(spark, tmp_path)
    on_time_rows = [
        (1, 7, at(1), 10, at(1)),
        (2, 8, at(11), 1, at(12) - 1),
        (3, 7, at(2), 20, None),
    ]
    job.process(frame(spark, on_time_rows), 0)
    assert job.statistics.read().isEmpty()
    job.process(frame(spark, [(4, 8, at(11), 2, at(12)), (5, 7, at(3), 99, None)]), 1)
    assert to_sorted_rows(job.statistics.read()) == [(7, at(0), 2, 30, 10, 20, 15.0)]
    assert to_sorted_rows(job.late.read()) == [(5, 7, at(3), 99)]


def test_deduplication_keeps_latest_on_time_reading(spark, tmp_path):
    job = windows.DeduplicatedWindowJob(spark, tmp_path)
    rows = make_readings(
        (at(1), 900), (at(2), 10), (at(1), 30), (at(2), 10), (at(6), 0), (at(1), -5)
    )
    for batch_id, batch in enumerate([rows[:2], rows[2:3], rows[3:]]):
        job.process(frame(spark, batch), batch_id)
    assert to_sorted_rows(job.statistics.read()) == [(1, at(0), 2, 2, 40, 10, 30, 20.0)]


def test_queue_job_with_one_message_per_batch(spark, tmp_path):
    stream = FileSource(spark, tmp_path / "in", "messages").add(
        *([row] for row in to_messages(GOLDEN_READINGS))
    )
    job = QueueJob(spark, tmp_path / "out").catch_up(stream)
    assert_same_rows(job.statistics.history().drop("version"), GOLDEN_STATISTICS)
    assert_same_rows(job.late.read(), GOLDEN_LATE_TABLE)
    assert (job.readings_log.read().count(), job.late_log.read().count()) == (11, 3)
    assert len(list((tmp_path / "out" / "_state").iterdir())) == 1


def test_window_is_emitted_in_the_batch_that_closes_it(spark, tmp_path):
    window_job = windows.QueueWindowJob(spark, tmp_path / "final")
    running_stats_job = RunningStatisticsJob(spark, tmp_path / "stepwise")
    for job in (window_job, running_stats_job):
        job.process(frame(spark, GOLDEN_READINGS[:3]), 0)
    assert (
        window_job.statistics.read().isEmpty()
        and running_stats_job.figures.read().isEmpty()
    )
    for job in (window_job, running_stats_job):
        job.process(frame(spark, GOLDEN_READINGS[3:4]), 1)
        job.process(frame(spark, GOLDEN_READINGS[3:4]), 1)
    assert to_sorted_rows(window_job.statistics.read()) == [
        (at(0), 4, 60, 10, 30, 20.0)
    ]
    assert [row[2] for row in to_sorted_rows(running_stats_job.figures.read())] == [
        10,
        40,
        60,
    ]


def test_alert_is_inserted_when_opened_and_updated_when_cleared(spark, tmp_path):
    job = RangeAlertJob(spark, tmp_path)
    rows = make_readings((0, 50), (0, 100), (0, -1), (0, 99))
    job.process(frame(spark, rows[:2]), 0)
    assert to_sorted_rows(job.alerts.read()) == [(1, 2, None, 1, 100, 100)]
    job.process(frame(spark, rows[2:]), 1)
    assert to_sorted_rows(job.alerts.read()) == [(1, 2, 4, 2, -1, 100)]


@pytest.mark.parametrize("job", [windows.QueueWindowJob, LateSplitJob])
def test_batch_out_of_arrival_order_fails(spark, tmp_path, job):
    stream = FileSource(spark, tmp_path / "in", "readings").add(
        GOLDEN_READINGS[:5], GOLDEN_READINGS[4:]
    )
    with pytest.raises(StreamingQueryException, match="goes back in arrival order"):
        job(spark, tmp_path / "out").catch_up(stream)


def test_malformed_message_fails_job_until_quarantine_is_enabled(spark, tmp_path):
    # The last payload is deliberately corrupted for this test.
    messages = [*to_messages(GOLDEN_READINGS), (12, 1, b"broken", None)]
    stream = FileSource(spark, tmp_path / "in", "messages").add(messages)
    strict_job = QueueJob(spark, tmp_path / "out")
    with pytest.raises(
        StreamingQueryException, match="malformed message 12: one_token"
    ):
        strict_job.catch_up(stream)
    assert not strict_job.statistics.exists() and not strict_job.readings_log.exists()

    lenient_job = QueueJob(spark, tmp_path / "out", quarantine=True).catch_up(stream)
    assert_same_rows(lenient_job.statistics.read(), GOLDEN_STATISTICS)
    assert to_sorted_rows(lenient_job.rejects.read()) == [
        (12, 1, b"broken", "one_token")
    ]


def test_reused_batch_id_with_new_rows_raises(spark, tmp_path):
    job = LateSplitJob(spark, tmp_path)
    job.process(frame(spark, GOLDEN_READINGS[:5]), 0)
    with pytest.raises(ArrivalOrderError, match="checkpoint reset"):
        job.process(frame(spark, GOLDEN_READINGS[5:]), 0)


def test_resuming_with_different_window_config_raises(spark, tmp_path):
    windows.QueueWindowJob(spark, tmp_path).process(
        frame(spark, GOLDEN_READINGS[:5]), 0
    )
    with pytest.raises(ValueError, match="was built by"):
        windows.QueueWindowJob(spark, tmp_path, HOUR_MS).process(
            frame(spark, GOLDEN_READINGS[5:]), 1
        )


def test_large_unordered_table_is_replayed_in_consecutive_batches(
    spark, hostile_dir, tmp_path, low_limits
):
    job = LateSplitJob(spark, tmp_path).catch_up(
        replay_table(spark, hostile_dir, "readings")
    )
    assert job.state.last_batch() >= 1
    assert_outputs(job, ORDERED_CASES["late split"], hostile_dir)


def test_running_job_picks_up_new_files(spark, tmp_path):
    file_source = FileSource(spark, tmp_path / "in", "readings")
    job = LateSplitJob(spark, tmp_path / "out")
    query = job.start(file_source.add(GOLDEN_READINGS[:4]), every="100 milliseconds")
    try:
        query.processAllAvailable()
        file_source.add(GOLDEN_READINGS[4:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row[0] for row in to_sorted_rows(job.late.read())] == [5, 8, 10]
