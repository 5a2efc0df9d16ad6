"""Deterministic k-means clustering that needs few passes over the points.

One pass aggregates the points into a fixed-size raster. Several initializations are evaluated cheaply
on that raster, and the best is then refined on the full data until it converges.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit

from gridwright.functions.shapes import extent_aggregates
from gridwright.geometry import Box, Point
from gridwright.operators.nearest import with_nearest_site
from gridwright.plans.shaping import create_local_table

RASTER_CELLS_PER_CENTRE_AXIS = 24
N_INITIALIZATIONS = 4
MIN_GAIN = 0.002
# Normalized positions are summed as fixed-point integers, so sums do not depend on row order.
_FIXED_POINT_SCALE = 1 << 40

_SQUARED_DISTANCE = "(x - site_x) * (x - site_x) + (y - site_y) * (y - site_y)"


def find_centres(points: DataFrame, bounds: Box, k: int, seed: int = 0) -> DataFrame:
    """Return up to ``k`` centres for points within ``bounds`` as ``centre_id, x, y, n_points, cost``.

    Centres are numbered from west to east. ``cost`` is the sum of squared distances from a centre to its
    points. Fewer than ``k`` centres are returned only if there are fewer than ``k`` distinct positions.
    """
    sites, clusters, best_cost = (
        _init_centres_from_raster(points, bounds, k, seed),
        [],
        math.inf,
    )
    while sites:
        assigned = with_nearest_site(points, sorted(set(sites)))
        aggregates = expr(f"sum({_SQUARED_DISTANCE}) AS cost"), *_position_sums(bounds)
        clusters = sorted(
            assigned.groupBy("site_x", "site_y").agg(*aggregates).collect()
        )
        sites, cost = [Point(row.site_x, row.site_y) for row in clusters], sum(
            row.cost for row in clusters
        )
        if len(clusters) < k and cost > 0:
            sites += _find_farthest_points(assigned, k - len(clusters))
            continue
        means = [_mean_position(row, bounds) for row in clusters]
        gain = sum(
            row.n * math.dist(site, mean) ** 2
            for row, site, mean in zip(clusters, sites, means)
        )
        if gain <= MIN_GAIN * cost or cost >= best_cost:
            break
        sites, best_cost = means, cost
    rows = [
        (centre_id, row.site_x, row.site_y, row.n, row.cost)
        for centre_id, row in enumerate(clusters)
    ]
    return create_local_table(
        points.sparkSession,
        rows,
        "centre_id int, x double, y double, n_points bigint, cost double",
    )


def _normalized_position(bounds: Box) -> Point:
    """Return the position columns scaled to [0, 1] relative to ``bounds``."""
    x, y = Point.columns()
    return Point(
        (x - bounds.min_x) / (bounds.max_x - bounds.min_x),
        (y - bounds.min_y) / (bounds.max_y - bounds.min_y),
    )


def _position_sums(bounds: Box) -> list[Column]:
    """Return the aggregates that ``_mean_position`` needs to compute a group's mean position."""
    fixed_point_sums = [
        F.sum(floor(coord * _FIXED_POINT_SCALE).cast("decimal(14,0)")).alias(
            f"ticks_{axis}"
        )
        for axis, coord in _normalized_position(bounds)._asdict().items()
    ]
    return [
        F.count("*").alias("n"),
        *fixed_point_sums,
        *extent_aggregates(Box(*Point.columns(), *Point.columns())),
    ]


def _mean_position(group: Row, bounds: Box) -> Point:
    """Return the group's mean position, clamped to its extent so that the mean of identical positions is exact."""
    x = bounds.min_x + int(group.ticks_x) / (group.n * _FIXED_POINT_SCALE) * (
        bounds.max_x - bounds.min_x
    )
    y = bounds.min_y + int(group.ticks_y) / (group.n * _FIXED_POINT_SCALE) * (
        bounds.max_y - bounds.min_y
    )
    return Point(
        min(max(x, group.min_x), group.max_x), min(max(y, group.min_y), group.max_y)
    )


def _find_farthest_points(assigned: DataFrame, count: int) -> list[Point]:
    """Return the distinct positions farthest from their assigned centres, used to reseed empty clusters."""
    candidates = (
        assigned.selectExpr("x", "y", f"{_SQUARED_DISTANCE} AS cost")
        .filter("cost > 0")
        .distinct()
    )
    return [
        Point(row.x, row.y)
        for row in candidates.orderBy(col("cost").desc(), "x", "y").take(count)
    ]


def _init_centres_from_raster(
    points: DataFrame, bounds: Box, k: int, seed: int
) -> list[Point]:
    """Return the lowest-cost centres on the raster, trying a uniform grid and several k-means++ initializations."""
    n_rows = math.isqrt(k)
    grid_shape = (k // n_rows, n_rows)
    sizes = [count * RASTER_CELLS_PER_CENTRE_AXIS for count in grid_shape]
    cell = [
        least(floor(coord * size), lit(size - 1))
        for coord, size in zip(_normalized_position(bounds), sizes)
    ]
    raster = sorted(points.groupBy(*cell).agg(*_position_sums(bounds)).collect())
    if not raster:
        return []
    coords = np.array([_mean_position(row, bounds) for row in raster])
    weights = np.array([row.n for row in raster], float)
    grid_labels = (
        np.array([row[:2] for row in raster])
        // RASTER_CELLS_PER_CENTRE_AXIS
        @ (n_rows, 1)
    )
    rng = np.random.default_rng(seed)
    initial_labels = [
        grid_labels,
        *(
            _init_kmeans_plus_plus(coords, weights, k, rng)
            for _ in range(N_INITIALIZATIONS)
        ),
    ]
    _, centres = min(
        (_run_lloyd(coords, weights, labels) for labels in initial_labels),
        key=lambda result: result[0],
    )
    return [Point(*centre) for centre in centres.tolist()]


def _init_kmeans_plus_plus(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return initial k-means++ labels, sampling each seed by weighted squared distance to the nearest earlier seed."""
    labels = np.zeros(len(coords), int)
    min_sq_dists = np.full(len(coords), np.inf)
    sampling_weights = weights
    for label in range(k):
        if sampling_weights.any():
            sq_dists = (
                (
                    coords
                    - rng.choice(coords, p=sampling_weights / sampling_weights.sum())
                )
                ** 2
            ).sum(axis=1)
            labels[sq_dists < min_sq_dists] = label
            min_sq_dists = np.minimum(min_sq_dists, sq_dists)
            sampling_weights = weights * min_sq_dists
    return labels


def _run_lloyd(
    coords: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm from the initial labels and return the final cost and centres."""
    previous_cost = np.inf
    while True:
        cluster_weights = np.bincount(labels, weights)
        weighted_sums = np.column_stack(
            [np.bincount(labels, weights * axis) for axis in coords.T]
        )
        centres = (
            weighted_sums[cluster_weights > 0]
            / cluster_weights[cluster_weights > 0, None]
        )
        sq_dists = (coords[:, :1] - centres[:, 0]) ** 2 + (
            coords[:, 1:] - centres[:, 1]
        ) ** 2
        labels, cost = sq_dists.argmin(axis=1), weights @ sq_dists.min(axis=1)
        if cost >= previous_cost * (1 - MIN_GAIN / 10):
            return cost, centres
        previous_cost = cost
