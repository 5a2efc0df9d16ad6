"""Build layers from raw columns, convert between shape kinds, and compute layer summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from gridwright.functions.numbers import all_finite
from gridwright.functions.polygons import (
    has_self_crossing,
    polygon_bounds,
    ring_validation_error,
)
from gridwright.functions.shapes import box_from_corners, extent_aggregates
from gridwright.geometry import BOUNDS, POSITION, Box, Circle, get_bounds, shape_columns

CORNERS = ("x1", "y1", "x2", "y2")


def as_points(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Build a point layer from the rows with finite coordinates."""
    return df.filter(all_finite(x, y)).withColumnsRenamed({x: "x", y: "y"})


def as_boxes(df: DataFrame, corners: Sequence[str] = CORNERS) -> DataFrame:
    """Build a box layer from the rows with two finite opposite corners, given in either order."""
    boxes = df.filter(all_finite(*corners)).withColumns(
        box_from_corners(*corners)._asdict()
    )
    return boxes.drop(*(name for name in corners if name not in BOUNDS))


def as_polygons(df: DataFrame) -> DataFrame:
    """Build a polygon layer from the rows whose ``rings`` are all closed and finite, with at least four vertices."""
    return df.filter(ring_validation_error().isNull()).withColumns(
        polygon_bounds()._asdict()
    )


def buffer(points: DataFrame, radius: float | Column) -> DataFrame:
    """Buffer each point into a circle of the given radius."""
    return points.withColumn("radius", lit(radius).cast("double")).withColumns(
        Circle.columns().bounds._asdict()
    )


def circles_from_boxes(boxes: DataFrame) -> DataFrame:
    """Convert bounding boxes to the circles they bound; see ``Circle.from_bounds``."""
    return boxes.withColumns(Circle.from_bounds(Box.columns())._asdict()).withColumns(
        Circle.columns().bounds._asdict()
    )


def centres(circles: DataFrame) -> DataFrame:
    """Return the circle centres as a point layer."""
    return circles.drop("radius", *BOUNDS)


def bounding_boxes(layer: DataFrame) -> DataFrame:
    """Replace each shape with its minimum bounding rectangle."""
    return layer.withColumns(get_bounds(layer)._asdict()).drop(
        *POSITION, "radius", "rings"
    )


def distinct_shapes(
    layer: DataFrame,
    id_column: str,
    count_column: str = "n_copies",
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate shapes, returning the lowest id and row count of each. Duplicates are combined before the shuffle."""
    grouped = layer.groupBy(*within, *shape_columns(layer))
    return grouped.agg(
        F.min(id_column).alias(id_column), F.count("*").alias(count_column)
    )


def measure(layer: DataFrame) -> tuple[int, Box | None]:
    """Compute the layer's row count and extent in a single pass."""
    count, *extent = layer.agg(
        F.count("*"), *extent_aggregates(get_bounds(layer))
    ).first()
    return count, Box(*extent) if count else None


def extent_summary(df: DataFrame, is_valid: Column, bounds: Box) -> DataFrame:
    """Summarise a raw table in one row: the valid and skipped row counts, and the extent of the valid shapes."""
    flagged = df.select(
        is_valid.eqNullSafe(True).alias("usable"),
        *(bound.alias(name) for name, bound in zip(BOUNDS, bounds)),
    )
    return flagged.agg(
        count_if("usable").alias("n_shapes"),
        count_if(~col("usable")).alias("n_skipped"),
        *extent_aggregates(
            Box(*(when(col("usable"), bound) for bound in Box.columns()))
        ),
    )


def extreme_shapes(layer: DataFrame, id_column: str) -> DataFrame:
    """Return the minimum and maximum ``coordinate`` of each bounding box side, with the lowest id at that value."""
    extremes = []
    for name, bound in get_bounds(layer)._asdict().items():
        for extreme, sign in (("lowest", 1), ("highest", -1)):
            min_struct = F.min(struct((bound * sign).alias("key"), id_column))
            labels = lit(name).alias("side"), lit(extreme).alias("extreme")
            values = min_struct[id_column].alias(id_column), (
                min_struct["key"] * sign
            ).alias("coordinate")
            extremes.append(struct(*labels, *values))
    return (
        layer.agg(array(*extremes).alias("extremes"))
        .select(inline("extremes"))
        .filter("coordinate IS NOT NULL")
    )


def validate_polygons(df: DataFrame) -> DataFrame:
    """Add ``status``: the error from ``ring_validation_error``, ``crossing`` if two edges cross, or ``ok``."""
    return df.withColumn(
        "status",
        coalesce(
            ring_validation_error(),
            when(has_self_crossing(), "crossing").otherwise("ok"),
        ),
    )
