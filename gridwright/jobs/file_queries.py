"""Range and nearest-neighbour queries on text files, directly or through a spatial store.

A direct query reads and parses each line once. It does not persist the layer: it writes only the query result
and the malformed lines, which go to ``output_dir/quarantine``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridwright.geometry import Box, Kind, Point
from gridwright.operators.layers import distinct_shapes
from gridwright.operators.nearest import (
    distance_order,
    nearest_per_point,
    with_distance,
)
from gridwright.operators.ranges import check_predicate, in_windows, matches_window
from gridwright.plans.ordering import top_rows
from gridwright.sources.files import write_table
from gridwright.sources.shape_files import TextSource, load_layer, read_filtered_layer
from gridwright.sources.spatial_store import SpatialStore

log = logging.getLogger(__name__)


def range_job(
    spark: SparkSession,
    kind: Kind,
    sources: Sequence[TextSource],
    window: Box,
    output_dir: str,
    partitions: int | None = None,
    predicate: str = "contains",
) -> DataFrame:
    """Write the shapes that match a window, with their source lines, to ``output_dir/matches``."""
    check_predicate(predicate)

    def flag_matches(shapes: DataFrame) -> DataFrame:
        return shapes.withColumn("wanted", matches_window(shapes, window, predicate))

    filtered = read_filtered_layer(
        spark, kind, sources, flag_matches, partitions=partitions
    )
    write_table(filtered.quarantine, output_dir, "quarantine")
    matches = write_table(filtered.shapes, output_dir, "matches")
    log.info("%d shapes match the window", matches.count())
    return matches


def nearest_job(
    spark: SparkSession,
    kind: Kind,
    sources: Sequence[TextSource],
    point: Point,
    k: int,
    output_dir: str,
    partitions: int | None = None,
) -> DataFrame:
    """Write the ``k`` shapes nearest to a point, with their source lines, to ``output_dir/nearest``."""

    def add_distance_cost(shapes: DataFrame) -> DataFrame:
        return with_distance(shapes, point).withColumns(
            {"wanted": lit(False), "cost": distance_order(shapes)}
        )

    filtered = read_filtered_layer(
        spark, kind, sources, add_distance_cost, k, partitions
    )
    write_table(filtered.quarantine, output_dir, "quarantine")
    return write_table(
        top_rows(filtered.shapes, k, [distance_order(filtered.shapes), "line_id"]),
        output_dir,
        "nearest",
    )


def store_job(
    spark: SparkSession,
    kind: Kind,
    sources: Sequence[TextSource],
    output_dir: str,
    partitions: int | None = None,
) -> SpatialStore:
    """Load the files to ``output_dir/<kind>`` and sort their shapes into a store of at least ``partitions`` files."""
    shapes = load_layer(spark, kind, sources, output_dir, partitions=partitions).shapes
    return SpatialStore.write(shapes, "line_id", f"{output_dir}/store", partitions)


def query_store_ranges(
    store: SpatialStore,
    windows: Sequence[Box],
    id_column: str,
    predicate: str = "meets",
) -> DataFrame:
    """Return the stored shapes matching each ``window_no``, deduplicated by keeping the lowest id."""
    return in_windows(
        distinct_shapes(store.meeting(windows), id_column), windows, predicate
    )


def query_store_nearest(
    store: SpatialStore, points: Sequence[Point], k: int, id_column: str
) -> DataFrame:
    """Return the ``k`` nearest stored shapes for each ``query_no``."""
    return nearest_per_point(store.around(points, k), points, k, id_column)
