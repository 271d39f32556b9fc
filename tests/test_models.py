"""Tests that the models outperform their baselines on held-out data without data leakage."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.support import GOLDEN_READINGS, frame
from tidemark.functions.time import DAY_MS, HOUR_MS, WINDOW_MS, utc_date
from tidemark.models import anomalies, faults, forecast, imputation, profiles
from tidemark.plans import models, sql
from tidemark.schemas import INPUT_SCHEMAS
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


TEST_DAY_SQL = (
    f"(SELECT {sql.floor('max(arrival_ms)', DAY_MS)} - {DAY_MS} FROM readings)"
)

NUMBERED_MEANS_SQL = f"""(
    SELECT *, window_ms // {WINDOW_MS} AS number, (sensor_id::HUGEINT + number) % 19 = 0 AS hidden
    FROM {sql.window_means()}
)"""


def test_forecast_covers_each_window_of_last_full_day(spark, data_dir):
    expected_sql = f"""
        SELECT sensor_id, window_ms, mean,
            avg(mean) FILTER (window_ms < {TEST_DAY_SQL}) OVER (PARTITION BY sensor_id) AS baseline
        FROM {sql.window_means()} WHERE window_ms < {TEST_DAY_SQL} + {DAY_MS}
        QUALIFY window_ms >= {TEST_DAY_SQL} AND baseline IS NOT NULL"""
    result = to_sorted_rows(models.forecast_window_average(spark, data_dir))
    assert_same_rows([row[:4] for row in result], run_sql(expected_sql, data_dir))
    assert result and all(0 <= row[4] <= 99 for row in result)


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    *_, actual, baseline, predicted = np.array(
        to_sorted_rows(models.forecast_window_average(spark, sample_dir))
    ).T
    assert np.abs(predicted - actual).mean() < 0.5 * np.abs(baseline - actual).mean()


def test_forecast_does_not_leak_test_day_values(spark, sample_dir):
    readings_df = read_table(spark, sample_dir, "readings")
    ((test_day_ms,),) = to_sorted_rows(run_sql(TEST_DAY_SQL, sample_dir))
    perturbed_df = readings_df.withColumn(
        "value", F.expr(f"IF(ts_ms < {test_day_ms}, value, 1)")
    )
    predictions = {
        row[:2]: row[4]
        for row in to_sorted_rows(forecast.backtest_last_day(perturbed_df))
    }
    for row in to_sorted_rows(forecast.backtest_last_day(readings_df)):
        assert row[4] == pytest.approx(predictions[row[:2]], abs=1e-9)


def test_forecast_is_empty_without_arrival_times(spark):
    assert forecast.backtest_last_day(frame(spark, GOLDEN_READINGS)).isEmpty()


def test_imputation_covers_held_out_windows_and_short_gaps(spark, data_dir):
    expected_sql = f"""
        SELECT sensor_id, window_ms, mean FROM {NUMBERED_MEANS_SQL} WHERE hidden
        UNION ALL
        SELECT sensor_id, unnest(range(number + 1, later)) * {WINDOW_MS}, NULL
        FROM (
            SELECT *, lead(number) OVER (PARTITION BY sensor_id ORDER BY number) AS later
            FROM {NUMBERED_MEANS_SQL} QUALIFY later - number <= 8
        )"""
    result = to_sorted_rows(models.impute_empty_windows(spark, data_dir))
    assert_same_rows([row[:3] for row in result], run_sql(expected_sql, data_dir))
    assert result and all(0 <= row[3] <= 99 for row in result)


def test_imputation_outperforms_mean_baseline(spark, sample_dir):
    baseline_sql = f"SELECT sensor_id, avg(mean) FROM {NUMBERED_MEANS_SQL} WHERE NOT hidden GROUP BY ALL"
    baselines = dict(to_sorted_rows(run_sql(baseline_sql, sample_dir)))
    held_out = to_sorted_rows(
        models.impute_empty_windows(spark, sample_dir).filter("actual_avg IS NOT NULL")
    )
    total_error = sum(abs(estimate - actual) for _, _, actual, estimate in held_out)
    assert total_error < 0.4 * sum(
        abs(baselines.get(sensor_id, 50) - actual)
        for sensor_id, _, actual, _ in held_out
    )


def test_imputation_does_not_leak_held_out_readings(spark, sample_dir):
    readings_df = read_table(spark, sample_dir, "readings").filter(
        "value BETWEEN 0 AND 99"
    )
    is_held_out = f"pmod(sensor_id + floor(ts_ms / {WINDOW_MS}), 19) = 0"
    perturbed_df = readings_df.withColumn(
        "value", F.expr(f"IF({is_held_out}, 99 - value, value)")
    )
    sensors_df = read_table(spark, sample_dir, "sensors")
    assert_same_rows(
        imputation.impute_windows(perturbed_df, sensors_df, hide_one_in=19).drop(
            "actual_avg"
        ),
        imputation.impute_windows(readings_df, sensors_df, hide_one_in=19).drop(
            "actual_avg"
        ),
    )


def test_every_sensor_day_has_latest_label_and_fault_score(spark, data_dir):
    expected_sql = f"""
        SELECT sensor_id, day, arg_max(faulty, inspection_id), sensor_id % 5 = 0
        FROM (SELECT DISTINCT sensor_id, {sql.day("ts_ms")} AS day FROM readings)
        LEFT JOIN (SELECT *, checked_on::VARCHAR AS day FROM inspections WHERE faulty IN (0, 1))
            USING (sensor_id, day)
        GROUP BY ALL"""
    result = to_sorted_rows(models.classify_faulty_days(spark, data_dir))
    assert_same_rows([row[:4] for row in result], run_sql(expected_sql, data_dir))
    assert all(0 <= row[4] <= 1 for row in result)


def roc_auc(labels_and_scores):
    """Return the area under the ROC curve."""
    labels, scores = np.array(to_sorted_rows(labels_and_scores)).T
    positive_scores = scores[labels == 1]
    negative_scores = scores[labels == 0]
    assert min(len(positive_scores), len(negative_scores)) >= 30
    return (positive_scores[:, None] > negative_scores).mean()


def test_fault_classifier_exceeds_auc_threshold_on_held_out_data(spark, large_dir):
    labeled_df = models.classify_faulty_days(spark, large_dir).filter(
        "held_out AND label IS NOT NULL"
    )
    assert roc_auc(labeled_df.select("label", "score")) > 0.88


def test_fault_classifier_does_not_leak_held_out_labels(spark, sample_dir):
    readings_df = read_table(spark, sample_dir, "readings")
    inspections_df = read_table(spark, sample_dir, "inspections")
    flipped_df = inspections_df.withColumn(
        "faulty", F.expr("IF(sensor_id % 5 = 0, 1 - faulty, faulty)")
    )
    is_held_out = F.expr("sensor_id % 5 = 0")
    assert_same_rows(
        faults.score_days(readings_df, flipped_df, is_held_out).drop("label"),
        faults.score_days(readings_df, inspections_df, is_held_out).drop("label"),
    )


def test_single_class_labels_yield_neutral_fault_scores(spark):
    inspections_df = frame(spark, [(1, 1, 19723, 1)], INPUT_SCHEMAS["inspections"])
    result = faults.score_days(
        frame(spark, GOLDEN_READINGS), inspections_df, F.lit(False)
    )
    assert to_sorted_rows(result) == [
        (1, "2024-01-01", 1, False, 0.5),
        (1, "2024-01-02", None, False, 0.5),
    ]


def test_each_sensor_is_assigned_to_nearest_centroid(spark, large_dir):
    hourly_means_sql = f"""
        SELECT sensor_id, {sql.floor("ts_ms", HOUR_MS)} - {sql.floor("ts_ms", DAY_MS)}, avg(value)
        FROM readings WHERE value BETWEEN 0 AND 99 GROUP BY ALL"""
    hourly_means = defaultdict(list)
    for sensor_id, _, mean in to_sorted_rows(run_sql(hourly_means_sql, large_dir)):
        hourly_means[sensor_id].append(mean)
    expected_ids = [
        sensor_id for sensor_id, means in hourly_means.items() if len(means) == 24
    ]
    features = np.array([hourly_means[sensor_id] for sensor_id in expected_ids])
    features -= features.mean(axis=1, keepdims=True)

    sensor_ids, peak_to_peak, cluster_ids, actual_distances = np.array(
        to_sorted_rows(models.cluster_daily_profiles(spark, large_dir))
    ).T
    assert sensor_ids.tolist() == expected_ids and set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert peak_to_peak == pytest.approx(np.ptp(features, axis=1))
    assert (cluster_ids == centroid_distances.argmin(axis=1)).all()
    assert actual_distances == pytest.approx(centroid_distances.min(axis=1))


@pytest.mark.parametrize("peaks", [[9], [9, 9, 40], [0] * 60 + [1, 2, 99]], ids=len)
def test_few_distinct_profiles_form_separate_clusters(spark, peaks):
    rows = [
        (0, sensor_id, hour * HOUR_MS, peak if hour == 12 else 0, None)
        for sensor_id, peak in enumerate(peaks)
        for hour in range(24)
    ]
    result = to_sorted_rows(profiles.cluster_profiles(frame(spark, rows)))
    assert len({row[2] for row in result}) == len(set(peaks))
    assert [row[3] for row in result] == pytest.approx([0] * len(peaks), abs=1e-9)


def test_clustering_raises_when_not_converged(spark):
    rng = random.Random(2)
    rows = [
        (0, n // 24, n % 24 * HOUR_MS, rng.randrange(100), None)
        for n in range(300 * 24)
    ]
    with pytest.raises(profiles.ConvergenceError):
        profiles.cluster_profiles(frame(spark, rows), attempts=2, max_iterations=1)


def test_anomaly_scoring_covers_every_closed_window(spark, data_dir):
    expected_sql = f"""
        SELECT sensor_id, window_ms, count(*), avg(value)
        FROM {sql.CLOSED_ON_TIME_PER_SENSOR} GROUP BY ALL"""
    result = to_sorted_rows(models.window_anomaly_scores(spark, data_dir))
    assert_same_rows([row[:4] for row in result], run_sql(expected_sql, data_dir))
    for previous_row, row in zip([(None,), *result], result):
        assert 0 <= row[6] < np.inf if previous_row[0] == row[0] else row[6] is None


def test_anomaly_scores_detect_days_labeled_faulty(spark, sample_dir):
    daily_max_df = (
        models.window_anomaly_scores(spark, sample_dir)
        .groupBy("sensor_id", utc_date("unix_millis(window_start)").alias("checked_on"))
        .agg(F.max("score").alias("score"))
    )
    labels_df = read_table(spark, sample_dir, "inspections").filter(
        "faulty IS NOT NULL"
    )
    labeled_scores_df = daily_max_df.join(labels_df, ["sensor_id", "checked_on"])
    assert roc_auc(labeled_scores_df.select("faulty", "score")) > 0.8


@pytest.fixture
def planted(spark):
    """Return 20 days of a noisy daily cycle with injected level, range and count anomalies."""
    rng = random.Random(8)
    rows = []
    for window in range(80):
        level = (
            (20, 40, 70, 50)[window % 4] + rng.gauss(0, 1) + (30 if window == 40 else 0)
        )
        half_range = 45 if window == 55 else rng.randrange(4, 6)
        n = 3 if window == 70 else rng.randrange(22, 25)
        rows.append(
            (
                1,
                window * WINDOW_MS,
                n,
                round(level) - half_range,
                round(level) + half_range,
                level,
            )
        )
    base_schema = "sensor_id BIGINT, window_start TIMESTAMP, n BIGINT, min_value INT, max_value INT"
    return frame(spark, rows, f"{base_schema}, avg_value DOUBLE")


def test_detects_injected_anomalies_with_cause(planted):
    anomalies_df = (
        anomalies.score_windows(planted)
        .filter("score > 6")
        .select("window_start", "cause")
    )
    assert to_sorted_rows(anomalies_df) == [
        (40 * WINDOW_MS, "level"),
        (55 * WINDOW_MS, "range"),
        (70 * WINDOW_MS, "count"),
    ]


def test_detects_spike_on_second_day(planted):
    spike_expr = f"avg_value + IF(unix_millis(window_start) = {5 * WINDOW_MS}, 400, 0)"
    scores_df = anomalies.score_windows(
        planted.withColumn("avg_value", F.expr(spike_expr))
    )
    assert to_sorted_rows(scores_df.filter("score > 6").select("window_start"))[0] == (
        5 * WINDOW_MS,
    )


def test_anomaly_scores_do_not_depend_on_future_windows(planted):
    cutoff_filter = f"unix_millis(window_start) <= {55 * WINDOW_MS}"
    full_history_scores_df = anomalies.score_windows(planted).filter(cutoff_filter)
    assert_same_rows(
        anomalies.score_windows(planted.filter(cutoff_filter)), full_history_scores_df
    )
