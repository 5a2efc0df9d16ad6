"""Per-window aggregates of spatial joins, including windows with no matches.

Totals are partially aggregated in the tasks that find the pairs, so even a window containing a third
of all points adds only one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    size,
    sort_array,
)

from gridwright.functions.shapes import box_contains_box
from gridwright.geometry import BOUNDS, POSITION, Box, get_bounds, shape_columns
from gridwright.operators.cell_join import WINDOW, WINDOW_BOUNDS
from gridwright.operators.joins import (
    distance_join,
    index_polygons,
    locate_points,
    spatial_join,
)
from gridwright.operators.layers import distinct_shapes
from gridwright.plans.checkpoints import materialize
from gridwright.plans.skew import join_lookup


def count_points_in_boxes(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Add the point count, ``n_points``, and the distinct position count, ``n_positions``, to every box."""
    return _totals_per_box(
        _count_by_position(points),
        windows,
        n_points=F.sum("_copies"),
        n_positions=count("*"),
    )


def estimate_points_in_boxes(
    points: DataFrame, windows: DataFrame, tolerance: float
) -> DataFrame:
    """Add ``est_points`` to every box; only points within ``tolerance`` of an edge can be miscounted.

    Points are snapped to the centres of cells of width ``2 * tolerance``, so the join scales with the area
    covered rather than the number of points.
    """

    def snap_to_cell_centre(axis: str) -> Column:
        cell_index = floor(col(axis) / (2 * tolerance)).cast("double")
        return ((2 * cell_index + 1) * tolerance).alias(axis)

    snapped = points.select(*map(snap_to_cell_centre, POSITION))
    return _totals_per_box(
        _count_by_position(snapped), windows, est_points=F.sum("_copies")
    )


def count_shapes_in_boxes(layer: DataFrame, windows: DataFrame) -> DataFrame:
    """Add counts of fully contained shapes, ``n_contained``, and intersecting shapes, ``n_meeting``, to every box."""
    is_contained = box_contains_box(Box.columns(WINDOW), get_bounds(layer))
    shapes = layer.select(*shape_columns(layer))
    return _totals_per_box(
        shapes, windows, n_contained=count_if(is_contained), n_meeting=count("*")
    )


def count_points_in_polygons(
    points: DataFrame, polygons: DataFrame, id_column: str
) -> DataFrame:
    """Add counts of strictly interior points, ``n_inside``, and boundary points, ``n_on_edge``, to every polygon."""
    indexed_polygons = index_polygons(
        polygons.select(id_column, *shape_columns(polygons))
    )
    matches = locate_points(
        points.select(*POSITION), indexed_polygons, include_edges=True
    )
    totals = matches.groupBy(id_column).agg(
        count_if(~col("on_edge")).alias("n_inside"),
        count_if("on_edge").alias("n_on_edge"),
    )
    return with_totals(polygons, totals, [id_column])


def set_sizes(
    objects: DataFrame, windows: DataFrame, id_column: str, predicate: str = "contains"
) -> DataFrame:
    """Count the distinct matching shapes, ``n_members``, for each distinct window, identified by its lowest id."""
    distinct_windows = materialize(distinct_shapes(windows, id_column).drop("n_copies"))
    pairs = spatial_join(
        objects.select(*shape_columns(objects)).distinct(), distinct_windows, predicate
    )
    member_counts = pairs.groupBy(id_column).agg(count("*").alias("n_members"))
    return with_totals(distinct_windows.select(id_column), member_counts, [id_column])


def near_sets(points: DataFrame, id_column: str, radius: float) -> DataFrame:
    """List each distinct position's neighbours closer than ``radius`` in ``near_ids``, using their lowest ids."""
    positions = materialize(
        distinct_shapes(points, id_column).select(id_column, *POSITION)
    )
    # Distance is symmetric, so group by the side that is not replicated across cells to build each list in one task.
    near_ids = sort_array(collect_list(WINDOW + id_column)).alias("near_ids")
    neighbours = (
        distance_join(positions, positions, radius)
        .groupBy(*positions.columns)
        .agg(near_ids)
    )
    return neighbours.select(
        *positions.columns, size("near_ids").cast("bigint").alias("n_near"), "near_ids"
    )


def with_totals(
    windows: DataFrame, totals: DataFrame, unique_keys: Sequence[str]
) -> DataFrame:
    """Left-join totals to windows, filling in zeros for unmatched windows."""
    total_columns = [name for name in totals.columns if name not in unique_keys]
    return windows.join(totals, list(unique_keys), "left").fillna(0, total_columns)


def _count_by_position(points: DataFrame) -> DataFrame:
    return points.groupBy(*POSITION).agg(count("*").alias("_copies"))


def _totals_per_box(
    objects: DataFrame, windows: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate once per distinct box, so that duplicate windows do not multiply the join output."""
    pairs = spatial_join(objects, windows.select(*BOUNDS).distinct(), "meets")
    box_totals = (
        pairs.groupBy(*WINDOW_BOUNDS)
        .agg(*aggregates.values())
        .toDF(*BOUNDS, *aggregates)
    )
    return join_lookup(windows, box_totals, BOUNDS).fillna(0, list(aggregates))
