"""Spatial joins between two text inputs, returning the distinct shapes in each distinct window."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gridwright.geometry import Kind
from gridwright.operators.grids import GridBuilder, check_grid_type
from gridwright.operators.joins import distance_join, spatial_join
from gridwright.operators.layers import distinct_shapes
from gridwright.operators.ranges import check_predicate
from gridwright.operators.tagging import Grid
from gridwright.operators.window_totals import with_totals
from gridwright.plans.checkpoints import materialize, materialize_counted
from gridwright.sources.files import write_table
from gridwright.sources.gridded_store import GriddedStore
from gridwright.sources.shape_files import TextSource, load_layer

log = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 10
WINDOW_ID = "window_line_id"


@dataclass(frozen=True)
class WindowSets:
    """Spatial join result: the distinct ``windows`` and their matching shapes (``members``).

    Each member is a separate row, so set size is unbounded. Windows and members use their shape's lowest line id.
    """

    windows: DataFrame
    members: DataFrame
    n_windows: int

    def sizes(self, count_column: str) -> DataFrame:
        """Return every window with its member count."""
        return with_totals(
            self.windows,
            self.members.groupBy(WINDOW_ID).agg(count("*").alias(count_column)),
            [WINDOW_ID],
        )

    def pairs(self) -> DataFrame:
        """Return all (window, member) line id pairs, plus a row with a null member for each empty window."""
        empty_windows = self.sizes("n").filter("n = 0").select(WINDOW_ID, lit(None))
        return self.members.select(WINDOW_ID, "line_id").union(empty_windows)


def join_job(
    spark: SparkSession,
    kind: Kind,
    object_sources: Sequence[TextSource],
    window_sources: Sequence[TextSource],
    output_dir: str,
    partitions: int = DEFAULT_PARTITIONS,
    grid_type: str | None = None,
    predicate: str = "contains",
    window_kind: Kind = "boxes",
) -> WindowSets:
    """Write each window's matches to ``output_dir/members``. Results are independent of grid type and partition count.

    Inputs are loaded to ``output_dir/objects`` and ``output_dir/windows``, where malformed lines are quarantined.
    """
    check_predicate(predicate)
    if grid_type is not None:
        check_grid_type(grid_type)
    shapes = materialize(
        _load_distinct(spark, kind, object_sources, output_dir, "objects", partitions)
    )
    windows, n_windows = _load_windows(spark, window_kind, window_sources, output_dir)
    if grid_type is None:
        pairs = spatial_join(shapes, windows, predicate)
    else:
        cells = GridBuilder(shapes, "line_id", partitions).build_or_one_cell(grid_type)
        pairs = Grid(cells).join(shapes, windows, predicate)
    return WindowSets(
        windows,
        write_table(pairs.select(WINDOW_ID, *shapes.columns), output_dir, "members"),
        n_windows,
    )


def distance_join_job(
    spark: SparkSession,
    kind: Kind,
    object_sources: Sequence[TextSource],
    centre_sources: Sequence[TextSource],
    radius: float,
    output_dir: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> WindowSets:
    """Like ``join_job``, but match each point to the shapes at a distance strictly less than ``radius``."""
    shapes = materialize(
        _load_distinct(spark, kind, object_sources, output_dir, "objects", partitions)
    )
    windows, n_windows = _load_windows(spark, "points", centre_sources, output_dir)
    members = distance_join(shapes, windows, radius).select(
        WINDOW_ID, *shapes.columns, "dist"
    )
    return WindowSets(windows, write_table(members, output_dir, "members"), n_windows)


def partition_job(
    spark: SparkSession,
    kind: Kind,
    object_sources: Sequence[TextSource],
    grid_type: str,
    partitions: int,
    output_dir: str,
) -> GriddedStore:
    """Load and deduplicate shapes, then write them to ``output_dir/cells``, partitioned by grid cell."""
    check_grid_type(grid_type)
    shapes = materialize(
        _load_distinct(spark, kind, object_sources, output_dir, "objects", partitions)
    )
    return GriddedStore.write(
        shapes, "line_id", grid_type, partitions, f"{output_dir}/cells"
    )


def stored_join_job(
    spark: SparkSession,
    store_path: str,
    window_sources: Sequence[TextSource],
    output_dir: str,
    predicate: str = "contains",
    window_kind: Kind = "boxes",
) -> WindowSets:
    """Like ``join_job``, but for objects written by ``partition_job``. Reads only cells that intersect a window."""
    store = GriddedStore.open(spark, store_path)
    windows, n_windows = _load_windows(spark, window_kind, window_sources, output_dir)
    members = store.join(windows, predicate).select(
        WINDOW_ID, *store.shapes.drop("grid_id").columns
    )
    return WindowSets(windows, write_table(members, output_dir, "members"), n_windows)


def _load_distinct(
    spark: SparkSession,
    kind: Kind,
    sources: Sequence[TextSource],
    output_dir: str,
    name: str,
    partitions: int | None,
) -> DataFrame:
    layer = load_layer(spark, kind, sources, output_dir, name, partitions)
    return distinct_shapes(layer.shapes, "line_id").drop("n_copies")


def _load_windows(
    spark: SparkSession, kind: Kind, sources: Sequence[TextSource], output_dir: str
) -> tuple[DataFrame, int]:
    windows, n_windows = materialize_counted(
        _load_distinct(spark, kind, sources, output_dir, "windows", None)
    )
    log.info("joining %d distinct windows", n_windows)
    return windows.withColumnRenamed("line_id", WINDOW_ID), n_windows
