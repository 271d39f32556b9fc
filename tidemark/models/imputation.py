"""Imputation of a sensor's missing window averages."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS, WINDOW_MS
from tidemark.functions.values import NORMAL_MAX, NORMAL_MIN, clamp_to_normal
from tidemark.models.regression import fit_residual_correction
from tidemark.operators.lookup import join_lookup
from tidemark.operators.statistics import in_range_means
from tidemark.scratch import materialize

_WINDOWS_PER_DAY = DAY_MS // WINDOW_MS

# Peer residuals are clipped to this magnitude. Larger ones suggest a fault, not shared weather.
_MAX_PEER_DEVIATION = 10


def impute_windows(
    readings: DataFrame,
    sensors: DataFrame,
    max_gap: int = 8,
    hide_one_in: int | None = None,
) -> DataFrame:
    """Impute each missing window between two observed means at most ``max_gap`` windows apart.

    The ``estimate`` starts from a seasonal baseline: the sensor's mean at that time of day. A
    regression then predicts the residual from neighbouring windows and from peers (sensors of the
    same kind on the same gateway). Features are leave-one-out, so observed windows train the model.

    ``hide_one_in=N`` holds out one in N observed means. These are imputed too, and their true
    values are returned as ``actual_avg`` to measure the model's error.
    """
    windows = _add_gap_windows(in_range_means(readings), max_gap)
    windows = _add_history_features(
        windows.withColumn("known", _masked_mean(hide_one_in))
    )
    windows = _add_peer_features(windows, sensors)
    correction = fit_residual_correction(
        windows.filter("known IS NOT NULL"),
        ["off_adjacent", "off_around", "off_peers"],
        "off",
    )
    return windows.filter("known IS NULL").select(
        "sensor_id",
        F.timestamp_millis(F.col("number") * WINDOW_MS).alias("window_start"),
        F.col("mean").alias("actual_avg"),
        clamp_to_normal(F.col("usual") + correction).alias("estimate"),
    )


def _add_gap_windows(means: DataFrame, max_gap: int) -> DataFrame:
    """Index windows from the epoch (``number``) and fill short gaps with null-mean rows."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("own")
    end_index_sql = f"IF(following - own <= {max_gap}, following - 1, own)"
    return (
        means.withColumn("own", F.expr(f"window_ms div {WINDOW_MS}"))
        .withColumn("following", F.lead("own").over(sensor_window))
        .withColumn("number", F.explode(F.expr(f"sequence(own, {end_index_sql})")))
        .selectExpr("sensor_id", "number", "IF(number = own, mean, NULL) AS mean")
    )


def _masked_mean(hide_one_in: int | None) -> Column:
    if hide_one_in is None:
        return F.col("mean")
    fold = F.pmod(F.col("sensor_id") % hide_one_in + F.col("number"), hide_one_in)
    return F.when(fold != 0, F.col("mean"))


def _leave_one_out_mean(column: str, window: WindowSpec) -> Column:
    """Return the column's mean over a window, excluding the current row."""
    total = F.sum(column).over(window) - F.zeroifnull(column)
    return F.try_divide(
        total, F.count(column).over(window) - F.isnotnull(column).cast("int")
    )


def _add_history_features(windows: DataFrame) -> DataFrame:
    """Add the seasonal baseline (``usual``), residual (``off``) and mean neighbouring residuals."""
    sensor_window = Window.partitionBy("sensor_id")
    seasonal_window = Window.partitionBy(
        "sensor_id", F.pmod("number", _WINDOWS_PER_DAY)
    )
    seasonal_baseline = F.coalesce(
        _leave_one_out_mean("known", seasonal_window),
        _leave_one_out_mean("known", sensor_window),
        F.lit((NORMAL_MIN + NORMAL_MAX) / 2),
    )

    def mean_neighbour_residual(radius: int) -> Column:
        neighbour_window = sensor_window.orderBy("number").rangeBetween(-radius, radius)
        return F.zeroifnull(_leave_one_out_mean("off", neighbour_window))

    return (
        windows.withColumn("usual", seasonal_baseline)
        .withColumn("off", F.expr("known - usual"))
        .withColumn("off_adjacent", mean_neighbour_residual(1))
        .withColumn("off_around", mean_neighbour_residual(_WINDOWS_PER_DAY - 1))
    )


def _add_peer_features(windows: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add the peers' mean residual in the same window, shrunk towards zero for small groups."""
    peers = sensors.filter("gateway_id IS NOT NULL").selectExpr(
        "sensor_id", "xxhash64(gateway_id, lower(trim(kind))) AS peer_group"
    )
    clipped_residual = F.expr(f"sign(off) * least(abs(off), {_MAX_PEER_DEVIATION})")
    residuals = materialize(
        windows.join(peers, "sensor_id", "left").withColumn("vote", clipped_residual)
    )
    group_totals = (
        residuals.filter("peer_group IS NOT NULL")
        .groupBy("peer_group", "number")
        .agg(F.sum("vote").alias("vote_sum"), F.count("vote").alias("voters"))
    )
    peer_mean_sql = "(vote_sum - zeroifnull(vote)) / (voters + int(vote IS NULL))"
    joined = join_lookup(
        residuals, group_totals, ["peer_group", "number"], spread_by="sensor_id"
    )
    return joined.withColumn("off_peers", F.zeroifnull(F.expr(peer_mean_sql)))
