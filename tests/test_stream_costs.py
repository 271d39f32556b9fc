"""Tests that micro-batch I/O and scoring costs scale with batch size, not stream history."""

from collections import defaultdict

import pytest

from tests.compare import to_sorted_rows
from tests.support import at, frame, make_readings
from tidemark import schemas
from tidemark.functions.time import DAY_MS
from tidemark.models import anomalies
from tidemark.sinks.folder import Folder
from tidemark.streaming.anomalies import AnomalyScoringJob
from tidemark.streaming.upserts import DailyTotalsJob
from tidemark.streaming.windows import DeduplicatedWindowJob


@pytest.fixture
def written(spark, monkeypatch):
    """Record the row count of each write, keyed by output folder name."""
    row_counts = defaultdict(list)
    original_publish = Folder.publish

    def spy_publish(folder, staged, name):
        original_publish(folder, staged, name)
        row_counts[folder.path.rpartition("/")[2]].append(
            spark.read.parquet(folder / name).count()
        )

    monkeypatch.setattr(Folder, "publish", spy_publish)
    return row_counts


def test_deduplication_writes_each_reading_once_and_evicts_closed_windows(
    spark, tmp_path, written
):
    job = DeduplicatedWindowJob(spark, tmp_path)
    rows = make_readings(*((at(0) + i % 350, 1) for i in range(400)), (at(6), 9))
    for batch_id in range(5):
        job.process(frame(spark, rows[100 * batch_id : 100 * (batch_id + 1)]), batch_id)
    assert written == {
        "_waiting": [100] * 4 + [1],
        "_state": [1] * 5,
        "statistics": [1],
    }
    assert to_sorted_rows(job.statistics.read()) == [
        (1, at(0), 350, 50, 350, 1, 1, 1.0)
    ]
    assert job.waiting.read().count() == 1


def test_late_upload_reads_only_affected_day_partitions(spark, tmp_path, monkeypatch):
    def make_uploads(first_seq, days):
        rows = [
            (seq, 1, day * DAY_MS, 1, 5, 5, 5, 0)
            for seq, day in enumerate(days, first_seq)
        ]
        return frame(spark, rows, schemas.INPUT_SCHEMAS["partials"])

    job = DailyTotalsJob(spark, tmp_path)
    ledger_reads = []
    job.process(make_uploads(0, range(20)))
    original_read_days = job.ledger.read_days
    monkeypatch.setattr(
        job.ledger,
        "read_days",
        lambda ms: ledger_reads.append(original_read_days(ms)) or ledger_reads[-1],
    )
    job.process(make_uploads(100, [0, 19]))
    assert [(df.count(), len(df.inputFiles())) for df in ledger_reads] == [(2, 2)]
    assert [row[2] for row in to_sorted_rows(job.daily.read())] == [2, *[1] * 18, 2]


def test_scores_only_sensors_with_newly_closed_windows(
    spark, tmp_path, monkeypatch, written
):
    scored_counts = []
    original_with_scores = anomalies.with_scores

    def spy_with_scores(windows, look_back):
        scored_counts.append(windows.count())
        return original_with_scores(windows, look_back)

    monkeypatch.setattr(anomalies, "with_scores", spy_with_scores)
    job = AnomalyScoringJob(spark, tmp_path)
    baseline_rows = [(n, n % 10, at(6 * (n // 10)), 50, None) for n in range(60)]
    spike_rows = [(100, 3, at(31), 5000, None)]
    window_closing_rows = [(101, 3, at(36), 50, None)]
    for batch_id, rows in enumerate([baseline_rows, spike_rows, window_closing_rows]):
        job.process(frame(spark, rows), batch_id)
    assert scored_counts == [50, 6]
    assert written == {"scores": [50, 1], "_history": [50, 1], "_state": [10] * 3}
    anomalies_df = (
        job.scores.read().filter("score > 6").select("sensor_id", "window_start")
    )
    assert to_sorted_rows(anomalies_df) == [(3, at(30))]
