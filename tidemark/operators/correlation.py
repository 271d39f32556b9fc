"""Correlation between sensors on the same gateway.

Pairwise comparison is quadratic in the number of sensors on a gateway. Large gateways are
therefore hash-partitioned into blocks, and each pair of blocks is a *tile* that one task processes
with matrix products. :func:`compute_peer_agreement` is a linear-time alternative.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import limits
from tidemark.operators.components import connected_components
from tidemark.operators.lookup import join_lookup
from tidemark.operators.statistics import in_range_means
from tidemark.scratch import materialize

MIN_SHARED_WINDOWS = 8
LINK_CORRELATION = 0.9

_PAIRS_SCHEMA = "sensor_a BIGINT, sensor_b BIGINT, gateway_id BIGINT, windows_n BIGINT, correlation DOUBLE"

# A variance below this fraction of the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-4


def correlate_sensors(
    readings: DataFrame, sensors: DataFrame, min_windows: int = MIN_SHARED_WINDOWS
) -> DataFrame:
    """Compute the Pearson correlation of window means for each pair of sensors on a gateway.

    Only shared windows are used. The result is null if either series is constant over them.
    """
    return _apply_per_tile(
        readings, sensors, lambda tile: _tile_pairs(tile, min_windows), _PAIRS_SCHEMA
    )


def find_redundant_groups(
    readings: DataFrame,
    sensors: DataFrame,
    min_correlation: float = LINK_CORRELATION,
    min_windows: int = MIN_SHARED_WINDOWS,
) -> DataFrame:
    """Assign every registered sensor to a connected component of highly correlated sensors.

    Each tile emits at most one edge per sensor instead of all its pairs.
    """
    edges = _apply_per_tile(
        readings,
        sensors,
        lambda tile: _spanning_links(tile, min_windows, min_correlation),
        "high BIGINT, low BIGINT",
    )
    non_roots = connected_components(edges).selectExpr(
        "high AS sensor_id", "low AS group_id"
    )
    sizes = non_roots.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    members = join_lookup(
        non_roots, sizes, ["group_id"], spread_by="sensor_id"
    ).unionByName(sizes.withColumn("sensor_id", F.col("group_id")))
    return sensors.join(members, "sensor_id", "left").selectExpr(
        "sensor_id",
        "coalesce(group_id, sensor_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def compute_peer_agreement(
    readings: DataFrame, sensors: DataFrame, min_windows: int = MIN_SHARED_WINDOWS
) -> DataFrame:
    """Compute each sensor's correlation with, and offset from, the mean of its gateway peers."""
    members = sensors.where("gateway_id IS NOT NULL").select("sensor_id", "gateway_id")
    means = materialize(in_range_means(readings).join(members, "sensor_id"))
    gateway_totals = means.groupBy("gateway_id", "window_ms").agg(
        F.expr("sum(mean) AS total"), F.expr("count(*) AS reporting")
    )
    # Round so that floating-point error from the leave-one-out subtraction does not add variance.
    peer_mean_sql = "round((total - mean) / (reporting - 1), 9)"
    correlation_sql = (
        "try_divide(covar_pop(mean, others), stddev_pop(mean) * stddev_pop(others))"
    )
    return (
        join_lookup(
            means, gateway_totals, ["gateway_id", "window_ms"], spread_by="sensor_id"
        )
        .where("reporting > 1")
        .withColumn("others", F.expr(peer_mean_sql))
        .groupBy("sensor_id", "gateway_id")
        .agg(
            F.expr("count(*) AS windows_n"),
            F.expr(f"{correlation_sql} AS correlation"),
            F.expr("avg(mean - others) AS avg_offset"),
        )
        .where(f"windows_n >= {min_windows}")
    )


def _apply_per_tile(
    readings: DataFrame,
    sensors: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile, which holds the window-mean series of at most two blocks."""
    block_size = limits.BLOCK_SENSORS.of(readings.sparkSession)
    members = sensors.where("gateway_id IS NOT NULL").select("sensor_id", "gateway_id")
    large_gateways = (
        members.groupBy("gateway_id")
        .agg(F.expr(f"ceil(count(*) / {block_size}) AS blocks"))
        .where("blocks > 1")
    )
    return (
        in_range_means(readings)
        .groupBy("sensor_id")
        .agg(F.expr("collect_list(struct(window_ms, mean)) AS series"))
        .join(
            members.join(large_gateways, "gateway_id", "left").fillna(1, "blocks"),
            "sensor_id",
        )
        .selectExpr("*", "pmod(xxhash64(sensor_id), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr(
            "*", "least(block, other) * blocks + greatest(block, other) AS tile"
        )
        .groupBy("gateway_id", "tile")
        .applyInArrow(func, schema)
    )


def _matrix_of_means(tile: pa.Table) -> np.ndarray:
    """Pivot means to a sensor-by-window matrix (NaN if missing), dropping single-sensor windows."""
    series = tile["series"].combine_chunks()
    points = series.flatten()
    windows = points.field("window_ms").to_numpy()
    means = points.field("mean").to_numpy()
    _, window_index, sensor_counts = np.unique(
        windows, return_inverse=True, return_counts=True
    )
    is_shared = sensor_counts[window_index] > 1
    column = np.cumsum(sensor_counts > 1)[window_index] - 1
    matrix = np.full((len(tile), np.count_nonzero(sensor_counts > 1)), np.nan)
    matrix[series.value_parent_indices().to_numpy()[is_shared], column[is_shared]] = (
        means[is_shared]
    )
    return matrix


def _tile_correlations(
    tile: pa.Table, min_windows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's pairwise matrices: eligibility mask, shared window count and correlation."""
    means = _matrix_of_means(tile)
    present = np.isfinite(means).astype(float)
    # Shift each series by its maximum so that a constant series becomes exactly zero.
    shifted = np.nan_to_num(
        means - np.fmax.reduce(means, axis=1, keepdims=True, initial=-np.inf)
    )
    overlap = present @ present.T
    ids = tile["sensor_id"].to_numpy()
    in_tile = tile["block"].to_numpy()[:, None] == tile["other"].to_numpy()
    eligible = in_tile & (ids[:, None] < ids) & (overlap >= min_windows)

    sums = shifted @ present.T
    sum_squares = shifted**2 @ present.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev = sum_squares - sums**2 / overlap
        correlation = (shifted @ shifted.T - sums * sums.T / overlap) / np.sqrt(
            sum_sq_dev * sum_sq_dev.T
        )
        precision = np.minimum(sum_sq_dev / sum_squares, (sum_sq_dev / sum_squares).T)
    imprecise = eligible & (precision < _CANCELLATION_THRESHOLD)
    for row in np.flatnonzero(imprecise.any(axis=1)):
        correlation[row, imprecise[row]] = _stable_correlations(
            means[row], means[imprecise[row]]
        )
    return eligible, overlap, np.clip(correlation, -1, 1)


def _tile_pairs(tile: pa.Table, min_windows: int) -> pa.Table:
    """Return one row per sensor pair in this tile that shares at least ``min_windows`` windows."""
    eligible, overlap, correlation = _tile_correlations(tile, min_windows)
    a, b = np.nonzero(eligible)
    return pa.table(
        {
            "sensor_a": tile["sensor_id"].take(a),
            "sensor_b": tile["sensor_id"].take(b),
            "gateway_id": tile["gateway_id"].take(a),
            "windows_n": overlap[a, b].astype(np.int64),
            "correlation": pa.array(correlation[a, b], from_pandas=True),
        }
    )


def _stable_correlations(reference: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Correlate one series with many, centring each pair on its shared windows for stability.

    The result is NaN if either series is constant over those windows.
    """
    is_shared = np.isfinite(reference) & np.isfinite(peers)

    def subtract_mean(series: np.ndarray) -> np.ndarray:
        values = np.where(is_shared, series, np.nan)
        values -= np.nanmax(values, axis=1, keepdims=True)
        return np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))

    x = subtract_mean(reference)
    y = subtract_mean(peers)
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _spanning_links(
    tile: pa.Table, min_windows: int, min_correlation: float
) -> pa.Table:
    """Link each sensor to the smallest id in its component of the tile's correlation graph."""
    eligible, _, correlation = _tile_correlations(tile, min_windows)
    endpoint_rows = np.concatenate(
        np.nonzero(eligible & (correlation >= min_correlation))
    )
    endpoints = tile["sensor_id"].to_numpy()[endpoint_rows]
    sensor_ids, endpoints = np.unique(endpoints, return_inverse=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(sensor_ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, endpoints, np.tile(np.minimum(root[a], root[b]), 2))
        root = root[root]
    is_non_root = sensor_ids[root] < sensor_ids
    return pa.table(
        {"high": sensor_ids[is_non_root], "low": sensor_ids[root][is_non_root]}
    )
