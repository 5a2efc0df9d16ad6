"""A layer stored in Hilbert order, so that a spatial query reads only nearby files and row groups.

This replaces a tree index. ``shapes`` stores the rows, and ``files`` stores the row count and extent of
each data file. Both are ordinary Parquet tables, and a new version of the store replaces them together.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gridwright.functions.hilbert import with_hilbert_value
from gridwright.functions.shapes import (
    boxes_intersect,
    extent_aggregates,
    intersects_any,
)
from gridwright.geometry import BOUNDS, Box, Point, get_bounds
from gridwright.operators.layers import measure
from gridwright.operators.nearest import nearest_per_point, search_bounds
from gridwright.sources.files import (
    SUCCESS_MARKER,
    latest_version_path,
    next_version_path,
    write_parquet,
)

ROWS_PER_FILE = 4_000_000
DEFAULT_MIN_FILES = 8


@dataclass(frozen=True)
class SpatialStore:
    path: str
    shapes: DataFrame
    files: DataFrame

    @classmethod
    def write(
        cls, layer: DataFrame, id_column: str, folder: str, min_files: int | None = None
    ) -> "SpatialStore":
        """Write similarly sized files sorted by ``h``. The id is a tiebreaker, so a skewed location can span files."""
        n_rows, extent = measure(layer)
        n_files = max(min_files or DEFAULT_MIN_FILES, math.ceil(n_rows / ROWS_PER_FILE))
        keyed_df = with_hilbert_value(layer, extent or Box(0, 0, 0, 0))
        sorted_df = keyed_df.repartitionByRange(
            n_files, "h", id_column
        ).sortWithinPartitions("h", id_column)
        version_path = next_version_path(layer.sparkSession, folder)
        shapes = write_parquet(sorted_df, f"{version_path}/shapes")
        file_stats = shapes.groupBy(col("_metadata.file_name").alias("file_name")).agg(
            count("*").alias("n_rows"),
            F.min("h").alias("h_min"),
            F.max("h").alias("h_max"),
            *extent_aggregates(get_bounds(shapes)),
        )
        return cls(
            version_path, shapes, write_parquet(file_stats, f"{version_path}/files")
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "SpatialStore":
        """Open the latest complete version of the store. Raises ``FileNotFoundError`` if there is none."""
        version_path = latest_version_path(
            spark, folder, marker=f"files/{SUCCESS_MARKER}"
        )
        return cls(
            version_path,
            spark.read.parquet(f"{version_path}/shapes"),
            spark.read.parquet(f"{version_path}/files"),
        )

    def meeting(self, windows: Sequence[Box]) -> DataFrame:
        """Return the shapes whose bounding box intersects any window, skipping files outside all windows."""
        candidates_df = self._scan(
            file
            for file in self._listing
            if any(boxes_intersect(_extent(file), w) for w in windows)
        )
        return candidates_df.filter(intersects_any(get_bounds(candidates_df), windows))

    def around(self, points: Sequence[Point], k: int) -> DataFrame:
        """Return a candidate set guaranteed to contain the ``k`` nearest shapes to each point.

        The k-th distance within the nearest files is an upper bound on each point's search radius.
        """
        nearby_df = self._scan(
            file for point in points for file in self._nearest_files(point, k)
        )
        search_radii = dict(
            nearest_per_point(nearby_df, points, k, "h")
            .groupBy("query_no")
            .agg(F.max("dist"))
            .collect()
        )
        return self.meeting(
            [
                search_bounds(point, search_radii.get(query_no, 0.0))
                for query_no, point in enumerate(points)
            ]
        )

    def _nearest_files(self, point: Point, k: int) -> Iterator[Row]:
        """Yield all files whose extent contains the point, then the next nearest until they total ``k`` shapes."""
        for distance, file in sorted(
            (_distance_to_box(_extent(file), point), file) for file in self._listing
        ):
            if k <= 0 < distance:
                return
            k -= file.n_rows
            yield file

    def _scan(self, files: Iterable[Row]) -> DataFrame:
        paths = sorted({f"{self.path}/shapes/{file.file_name}" for file in files})
        reader = self.shapes.sparkSession.read.schema(self.shapes.schema)
        return reader.parquet(*paths) if paths else self.shapes.limit(0)

    @cached_property
    def _listing(self) -> list[Row]:
        """File statistics collected to the driver. One small row per file is no more than Spark needs to plan a scan."""
        return self.files.collect()


def _extent(file: Row) -> Box:
    return Box(*(file[name] for name in BOUNDS))


def _distance_to_box(box: Box, point: Point) -> float:
    dx = max(box.min_x - point.x, 0, point.x - box.max_x)
    dy = max(box.min_y - point.y, 0, point.y - box.max_y)
    return math.hypot(dx, dy)
