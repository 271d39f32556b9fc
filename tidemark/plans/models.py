"""Machine learning queries, each with the holdout data used to evaluate its model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.models import anomalies, faults, forecast, imputation, profiles
from tidemark.operators.lateness import mark_late_per_sensor
from tidemark.operators.statistics import window_statistics
from tidemark.scratch import scratch_folder
from tidemark.sources.streams import replay_table
from tidemark.sources.tables import read_table
from tidemark.streaming.anomalies import AnomalyScoringJob


def forecast_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor's window averages one day ahead, backtesting on the last full day."""
    return forecast.backtest_last_day(read_table(spark, data_dir, "readings"))


def classify_faulty_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fault score per sensor and day, holding out the labels of every fifth sensor."""
    readings = read_table(spark, data_dir, "readings")
    inspections = read_table(spark, data_dir, "inspections")
    return faults.score_days(
        readings, inspections, held_out=F.expr("sensor_id % 5 = 0")
    )


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by daily profile to help identify misplaced sensors."""
    return profiles.cluster_profiles(read_table(spark, data_dir, "readings"))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per sensor and window from the data available at window close."""
    marked = mark_late_per_sensor(read_table(spark, data_dir, "readings"))
    return anomalies.score_windows(window_statistics(marked, ["sensor_id"]))


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream anomaly scores, emitting each in the micro-batch that closes its window."""
    job = AnomalyScoringJob(spark, scratch_folder(spark, "anomalies"))
    return job.catch_up(replay_table(spark, data_dir, "readings")).scores.read()


def impute_empty_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute averages for missing windows, holding out one in 19 known windows for validation."""
    readings = read_table(spark, data_dir, "readings")
    sensors = read_table(spark, data_dir, "sensors")
    return imputation.impute_windows(readings, sensors, hide_one_in=19)
