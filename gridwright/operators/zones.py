"""Zone assignment: label rows with the polygons that contain them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, when

from gridwright.functions import edges as edge
from gridwright.functions import strips
from gridwright.functions.numbers import all_finite
from gridwright.functions.sql_text import SqlBox
from gridwright.geometry import POSITION, shape_columns
from gridwright.operators.joins import (
    index_polygons,
    keep_points_inside,
    relate_polygons,
)
from gridwright.operators.layers import as_points
from gridwright.operators.profiles import (
    LARGEST_SIZE_CLASS,
    SMALLEST_SIZE_CLASS,
    Profile,
    profile_layers,
)
from gridwright.operators.repeats import PreparedWindows
from gridwright.plans.limits import broadcast_bytes, shuffle_partitions
from gridwright.plans.shaping import with_pinned_columns
from gridwright.plans.skew import LookupTable, join_lookup

MAX_TILES = 400_000


def assign_to_zones(
    shapes: DataFrame, zones: DataFrame, shape_id: str, zone_id: str
) -> DataFrame:
    """Assign each polygon or box to the lowest-id zone that fully contains it.

    ``n_zones`` counts the zones it intersects. ``status`` is contained, outside (intersects no zone) or straddling.
    """
    indexed_zones = index_polygons(zones.select(zone_id, *shape_columns(zones)))
    pairs = relate_polygons(
        shapes.select(shape_id, *shape_columns(shapes)),
        indexed_zones,
        "meets",
        flags=["contains"],
    )
    assigned = (
        pairs.select(shape_id, zone_id, "contains")
        .unionByName(shapes.select(shape_id), allowMissingColumns=True)
        .groupBy(shape_id)
        .agg(
            F.min(when(col("contains"), col(zone_id))).alias(zone_id),
            count("contains").cast("int").alias("n_zones"),
        )
    )
    status = when(col(zone_id).isNotNull(), "contained").when(
        col("n_zones") == 0, "outside"
    )
    return assigned.withColumn("status", status.otherwise("straddling"))


class Geofences:
    """Polygons indexed and profiled once for point-in-polygon queries across many batches."""

    def __init__(self, polygons: DataFrame, id_column: str):
        self.id_column = id_column
        self.indexed = index_polygons(
            polygons.select(id_column, *shape_columns(polygons))
        )
        [self.profile] = profile_layers(self.indexed)
        self._windows = PreparedWindows(self.indexed, self.profile)

    def holding(self, points: DataFrame) -> DataFrame:
        """Return each point once per polygon that strictly contains it.

        The points are profiled too, so a small batch can be broadcast instead of shuffling a large polygon layer.
        """
        return self._windows.match(
            points, keep_points_inside, *profile_layers(points)
        ).drop("on_edge")

    def memberships(
        self, points: DataFrame, point_id: str, output_column: str
    ) -> DataFrame:
        """Return one row per point id, with the sorted array of containing polygon ids in ``output_column``."""
        matches = self.holding(points.select(point_id, *POSITION)).select(
            point_id, self.id_column
        )
        all_points = matches.unionByName(
            points.select(point_id), allowMissingColumns=True
        )
        return all_points.groupBy(point_id).agg(
            sort_array(collect_list(self.id_column)).alias(output_column)
        )


class ZoneMap:
    """Maps a position to its zone: the lowest-id polygon that strictly contains it.

    A moderately sized zone layer is split into square tiles and broadcast, so labelling needs no shuffle. Most
    tiles lie within one zone; the rest store only the edges needed for the point-in-polygon test. If the tile
    index is too large to broadcast, the distinct positions are joined to the zones and the result is joined back.
    """

    def __init__(self, zones: DataFrame, id_column: str):
        self._zones = Geofences(zones.withColumnRenamed(id_column, "_zone"), "_zone")
        self._tile_level = _tile_level(self._zones.profile)
        self._tiles = None
        if (
            self._tile_level is not None
            and self._zones.profile.n_bytes <= broadcast_bytes(zones.sparkSession)
        ):
            self._tiles = LookupTable(
                _build_tile_index(self._zones.indexed, self._tile_level), ["_tx", "_ty"]
            )

    def label(self, df: DataFrame, x: str, y: str, output_column: str) -> DataFrame:
        """Add the zone of ``(x, y)`` as ``output_column``; null if no zone matches or a coordinate is not finite."""
        if self._tiles is None or not self._tiles.is_small:
            matches = self._zones.holding(as_points(df.select(x, y), x, y).distinct())
            return join_lookup(
                df,
                matches.groupBy(*POSITION)
                .agg(F.min("_zone"))
                .toDF(x, y, output_column),
                [x, y],
            )

        def to_tile(coordinate: str) -> Column:
            return when(
                all_finite(coordinate), expr(_tile_number(coordinate, self._tile_level))
            )

        tiled = self._tiles.attach_to(
            df.withColumns({"_tx": to_tile(x), "_ty": to_tile(y)})
        )
        containing_zones = (
            f"filter(_partial, part -> {edge.locate('part._edges', x, y)} > 0D)"
        )
        zone = expr(f"least(_whole, array_min({containing_zones}._zone))")
        return with_pinned_columns(tiled, **{output_column: zone}).select(
            *df.columns, output_column
        )


def _tile_level(profile: Profile) -> int | None:
    """Return the lowest level (tile size ``2**level``) at which the zones' bounds cover at most ``MAX_TILES``."""
    for level in range(SMALLEST_SIZE_CLASS, LARGEST_SIZE_CLASS):
        n_tiles = sum(
            n_rows * (2 ** max(exponent - level, 0) + 1) ** 2
            for exponent, n_rows, _ in profile.size_classes
        )
        if n_tiles <= MAX_TILES:
            return level
    return None


def _tile_number(coordinate: str, level: int) -> str:
    return f"floor({coordinate} * pow(2, {-level}))"


def _build_tile_index(indexed_zones: DataFrame, level: int) -> DataFrame:
    """Map each tile to its lowest-id containing zone (``_whole``) and the zones crossing it (``_partial``)."""

    def explode_tiles(axis: str) -> Column:
        return expr(
            f"explode(sequence({_tile_number(f'min_{axis}', level)}, {_tile_number(f'max_{axis}', level)}))"
        )

    tile = SqlBox(
        *(
            f"({index}) * pow(2, {level})"
            for index in ("_tx", "_ty", "_tx + 1D", "_ty + 1D")
        )
    )
    bands = indexed_zones.withColumn("_ty", explode_tiles("y"))
    bands = strips.with_edges_between(bands, tile.min_y, tile.max_y, _near="edge_index")
    bands = bands.repartition(shuffle_partitions(indexed_zones.sparkSession), "_ty")
    band_bounds = tile._replace(min_x="min_x", max_x="max_x")
    bands = with_pinned_columns(
        bands,
        _band=expr(f"filter(_near, e -> {edge.bbox_intersects('e', band_bounds)})"),
    )
    tiles = with_pinned_columns(
        bands.select("_zone", "_band", "_ty", explode_tiles("x").alias("_tx")),
        _crossed=expr(f"exists(_band, e -> {edge.bbox_intersects('e', tile)})"),
        _inside=expr(f"{edge.locate('_band', tile.min_x, tile.min_y)} > 0D"),
    )
    ray_casting_edges = (
        f"filter(_band, e -> {edge.bbox_intersects('e', tile.open_to_the_right())})"
    )
    return (
        tiles.filter("_crossed OR _inside")
        .groupBy("_tx", "_ty")
        .agg(
            expr("min(IF(_crossed, NULL, _zone)) AS _whole"),
            expr(
                f"collect_list(IF(_crossed, struct(_zone, {ray_casting_edges} AS _edges), NULL)) AS _partial"
            ),
        )
    )
