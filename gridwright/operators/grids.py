"""Grids: small tables of cells (``grid_id`` and a bounding box) that spatially partition a layer."""

import logging
import math
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from gridwright.functions.hilbert import with_hilbert_value
from gridwright.functions.numbers import constant_array, with_bucket
from gridwright.functions.shapes import extent_aggregates
from gridwright.geometry import (
    BOUNDS,
    BOUNDS_SCHEMA,
    Box,
    Point,
    get_bounds,
    get_centre,
)
from gridwright.operators.layers import bounding_boxes, measure
from gridwright.operators.nearest import with_nearest_site
from gridwright.operators.sampling import (
    TooFewShapesError,
    check_partitions,
    sample_exact,
    sample_size,
)
from gridwright.plans.ordering import keys_at_ranks
from gridwright.plans.shaping import create_local_table

log = logging.getLogger(__name__)

GRID_TYPES = ("equalgrid", "hilbert", "rtree", "voronoi")
GRID_SCHEMA = f"grid_id int, {BOUNDS_SCHEMA}"


def check_grid_type(grid_type: str) -> None:
    if grid_type not in GRID_TYPES:
        raise ValueError(
            f"unknown grid type {grid_type!r}; expected one of {', '.join(GRID_TYPES)}"
        )


class GridBuilder:
    """Builds grids of about ``partitions`` cells for a layer. Sample-based grids share a single 1% sample.

    They fall back to a single cell, with a warning, only if the sample has fewer shapes than partitions. Cells
    fitted to a sample may not cover the whole layer; ``tagging`` assigns the remaining shapes to overflow.
    """

    def __init__(self, layer: DataFrame, id_column: str, partitions: int):
        self._layer = layer
        self._id_column = id_column
        self._partitions = partitions
        self.count, self.extent = measure(layer)

    def build(self, grid_type: str) -> DataFrame:
        """Build a grid, raising ``TooFewShapesError`` unless the layer has more shapes than partitions."""
        check_grid_type(grid_type)
        check_partitions(self.count, self._partitions)
        if grid_type == "equalgrid":
            cells = equal_grid(self._layer.sparkSession, self.extent, self._partitions)
        elif self.sample_size == 0:
            cells = self.one_cell()
        elif grid_type == "hilbert":
            cells = hilbert_grid(self._sample, self._partitions, self.extent)
        elif grid_type == "rtree":
            cells = str_grid(self._sample, self._id_column, self._partitions)
        else:
            cells = voronoi_grid(self._sample, self._id_column, self._partitions)
        return cells.select("grid_id", *BOUNDS)

    def build_or_one_cell(self, grid_type: str) -> DataFrame:
        """Build a grid with a single-cell fallback, for jobs that must handle layers of any size."""
        try:
            return self.build(grid_type)
        except TooFewShapesError as error:
            log.warning("%s; one cell must serve", error)
            return self.one_cell()

    def one_cell(self) -> DataFrame:
        return equal_grid(self._layer.sparkSession, self.extent, 1)

    @cached_property
    def sample_size(self) -> int:
        return sample_size(self.count, self._partitions)

    @cached_property
    def _sample(self) -> DataFrame:
        boxes = bounding_boxes(self._layer).select(self._id_column, *BOUNDS)
        return sample_exact(boxes, self._id_column, self.count, self.sample_size).drop(
            "rank"
        )


def equal_grid(spark: SparkSession, extent: Box | None, partitions: int) -> DataFrame:
    """Build a uniform grid with ``a = floor(sqrt(partitions))`` cells per axis.

    The cell in column i and row j has the id ``i * (a + 1) + j``.
    """
    cells_per_axis = math.isqrt(partitions)
    if extent is None:
        return create_local_table(spark, [], GRID_SCHEMA)

    def split_axis(low: float, high: float) -> list[tuple[float, float]]:
        starts = [
            low + i * ((high - low) / cells_per_axis) for i in range(cells_per_axis)
        ]
        return list(zip(starts, [*starts[1:], high]))

    cells = [
        (i * (cells_per_axis + 1) + j, min_x, min_y, max_x, max_y)
        for i, (min_x, max_x) in enumerate(split_axis(extent.min_x, extent.max_x))
        for j, (min_y, max_y) in enumerate(split_axis(extent.min_y, extent.max_y))
    ]
    return create_local_table(spark, cells, GRID_SCHEMA)


def hilbert_grid(
    layer: DataFrame, partitions: int, extent: Box | None = None
) -> DataFrame:
    """Split the Hilbert curve into ranges of similar row count, each with ``h_min``, ``h_max`` and ``n_shapes``."""
    keyed = with_hilbert_value(layer, extent or measure(layer)[1] or Box(0, 0, 0, 0))
    probabilities = [(i + 1) / partitions for i in range(partitions)]
    [quantiles] = keyed.agg(
        percentile_approx("h", probabilities, max(10_000, 100 * partitions))
    ).first()
    grouped = with_bucket(
        keyed, "grid_id", ["h"], [(h,) for h in (quantiles or [])[:-1]]
    ).groupBy("grid_id")
    return grouped.agg(
        F.min("h").alias("h_min"), F.max("h").alias("h_max"), *_cell_aggregates(layer)
    )


def str_grid(layer: DataFrame, id_column: str, partitions: int) -> DataFrame:
    """Build a sort-tile-recursive (STR) grid: equal-count slices by x, each split into equal-count tiles by y.

    The tiles are the leaves of a packed R-tree (Leutenegger, Lopez and Edgington, ICDE 1997).
    """
    n_slices = math.ceil(math.sqrt(partitions))
    n_tiles = math.ceil(partitions / n_slices)
    centre = Box.columns().centre
    boxes = bounding_boxes(layer).select(
        id_column, *BOUNDS, centre.x.alias("_x"), centre.y.alias("_y")
    )
    slices = _split_ranks_evenly(range(boxes.count()), n_slices)
    tiles = [tile for ranks in slices for tile in _split_ranks_evenly(ranks, n_tiles)]
    sliced = _with_rank_bucket(boxes, "_slice", ["_x", id_column], slices)
    tiled = _with_rank_bucket(sliced, "grid_id", ["_slice", "_y", id_column], tiles)
    return tiled.groupBy("grid_id").agg(*_cell_aggregates(tiled))


def voronoi_grid(layer: DataFrame, id_column: str, partitions: int) -> DataFrame:
    """Pick sites evenly spaced in id order and return the bounding box of the shapes nearest to each site."""
    centre = get_centre(layer)
    centres = layer.select(id_column, centre.x.alias("x"), centre.y.alias("y"))
    count = centres.count()
    ranks = [i * count // partitions for i in range(partitions) if count]
    keys_by_rank = keys_at_ranks(centres, centres.columns, count, ranks)
    sites = [Point(*keys_by_rank[rank][1:]) for rank in ranks] or [Point(0.0, 0.0)]
    assigned = with_nearest_site(layer, sites).withColumnRenamed("site", "grid_id")
    return assigned.groupBy("grid_id", "site_x", "site_y").agg(*_cell_aggregates(layer))


def _split_ranks_evenly(ranks: range, n_buckets: int) -> list[range]:
    """Split n ranks into contiguous buckets, assigning index r to bucket ``floor(n_buckets * r / n)``."""
    return [
        ranks[start:stop]
        for start, stop in pairwise(
            -(-i * len(ranks) // n_buckets) for i in range(n_buckets + 1)
        )
    ]


def _with_rank_bucket(
    df: DataFrame,
    bucket_column: str,
    order_by: Sequence[str],
    rank_ranges: Sequence[range],
) -> DataFrame:
    """Add the index of the range that contains each row's rank. Only the last key of each range is looked up."""
    last_rank_by_bucket = {
        bucket: ranks[-1] for bucket, ranks in enumerate(rank_ranges) if ranks
    } or {0: 0}
    last_ranks = list(last_rank_by_bucket.values())[:-1]
    last_keys = keys_at_ranks(df, order_by, sum(map(len, rank_ranges)), last_ranks)
    bucketed = with_bucket(
        df, bucket_column, order_by, [last_keys[rank] for rank in last_ranks]
    )
    return bucketed.withColumn(
        bucket_column, constant_array(last_rank_by_bucket, "int")[col(bucket_column)]
    )


def _cell_aggregates(layer: DataFrame) -> list[Column]:
    return [F.count("*").alias("n_shapes"), *extent_aggregates(get_bounds(layer))]
