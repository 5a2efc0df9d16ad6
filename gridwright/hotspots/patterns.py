"""Temporal patterns per location and connected regions of hot cells.

Each location's time series has one entry per time step of the cube, regardless of the number of events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    length,
    lit,
    min_by,
    regexp_count,
    row_number,
    when,
)

from gridwright.hotspots.cube import CELL, Cube
from gridwright.hotspots.scores import (
    BLOCK_OFFSETS,
    HOT_Z_THRESHOLD,
    score_all_cells,
    explode_to_neighbours,
)
from gridwright.operators.components import with_component
from gridwright.plans.checkpoints import materialize
from gridwright.plans.shaping import with_pinned_columns

# A spot is persistent if it is hot, or cold, in at least this fraction of the time steps.
PERSISTENT_FRACTION = 0.9
# A spot is new if its only run is ongoing and covers at most this fraction of the time steps.
RECENT_FRACTION = 0.25


def compute_persistence(cube: Cube) -> DataFrame:
    """Compute ``hot_steps, first_step, last_step, longest_run, max_z`` for each location with a hot step."""
    runs = (
        _get_hot_cells(cube)
        .withColumn(
            "run",
            col("step")
            - row_number().over(Window.partitionBy("cx", "cy").orderBy("step")),
        )
        .groupBy("cx", "cy", "run")
        .agg(
            count("*").cast("int").alias("length"),
            F.min("step").alias("start"),
            F.max("z").alias("z"),
        )
    )
    return runs.groupBy("cx", "cy").agg(
        F.sum("length").cast("int").alias("hot_steps"),
        F.min("start").alias("first_step"),
        F.max(col("start") + col("length") - 1).alias("last_step"),
        F.max("length").alias("longest_run"),
        F.max("z").alias("max_z"),
    )


def find_hot_regions(cube: Cube) -> DataFrame:
    """Return ``last_step, n_cells, value, max_z`` per connected component of hot cells, keyed by its first cell."""
    hot_cells = materialize(
        _get_hot_cells(cube).select(*CELL, "value", "z", cube.number().alias("number"))
    )
    forward_neighbours = explode_to_neighbours(
        hot_cells, [offset for offset in BLOCK_OFFSETS if offset > (0, 0, 0)]
    ).selectExpr(*CELL, "number AS behind")
    region_cells = with_component(
        hot_cells,
        "number",
        forward_neighbours.join(hot_cells, list(CELL)).select("behind", "number"),
        "region",
    )
    summary = region_cells.groupBy("region").agg(
        *(min_by(name, "number").alias(name) for name in ("step", "cx", "cy")),
        F.max("step").alias("last_step"),
        count("*").alias("n_cells"),
        F.sum("value").alias("value"),
        F.max("z").alias("max_z"),
    )
    return summary.drop("region")


def detect_trends(cube: Cube) -> DataFrame:
    """Run the Mann-Kendall test per non-empty location: ``s``, ``trend_z`` and ``trend`` (rising, falling or none)."""
    locations = cube.cells.groupBy("cx", "cy").agg(
        expr("map_from_entries(collect_list(struct(step, value))) AS filled")
    )
    series = expr(
        f"transform(sequence({cube.steps[0]}, {cube.steps[-1]}), step -> coalesce(filled[step], 0))"
    )
    trend = (
        when(col("trend_z") >= HOT_Z_THRESHOLD, "rising")
        .when(col("trend_z") <= -HOT_Z_THRESHOLD, "falling")
        .otherwise("none")
    )
    return with_mann_kendall(with_pinned_columns(locations, series=series)).select(
        "cx", "cy", "s", "trend_z", trend.alias("trend")
    )


def emerging_patterns(cube: Cube) -> DataFrame:
    """Classify every location by its time series of Gi* scores; see ``label_patterns``."""
    series = expr("sort_array(collect_list(struct(step, z))).z AS series")
    return label_patterns(score_all_cells(cube).groupBy("cx", "cy").agg(series)).drop(
        "series", "s"
    )


def label_patterns(locations: DataFrame) -> DataFrame:
    """Derive ``hot_steps``, ``cold_steps``, ``last_z``, trend statistics and a ``pattern`` from a score ``series``.

    The latest significant step determines whether a location is a hot or cold spot. The first matching label applies:

    - former: not significant in the last step, after a single run or after reaching ``PERSISTENT_FRACTION``;
    - intensifying, fading or persistent: reaches ``PERSISTENT_FRACTION`` or has a single long ongoing run,
      with scores trending more extreme, less extreme or neither;
    - new: has a single short ongoing run;
    - sporadic: intermittently significant.

    A location that was never significant is labelled ``no pattern``.
    """
    latest_significant = (
        f"try_element_at(filter(series, z -> abs(z) >= {HOT_Z_THRESHOLD}), -1)"
    )
    signed_df = with_pinned_columns(
        with_mann_kendall(locations), sign=expr(f"signum({latest_significant})")
    )
    # Encode each step as one character: x if the score is significant in the direction of ``sign``.
    encoded_df = with_pinned_columns(
        signed_df,
        marks=expr(
            f"array_join(transform(series, z -> IF(z * sign >= {HOT_Z_THRESHOLD}, 'x', '.')), '')"
        ),
    )
    significant_fraction = regexp_count("marks", lit("x")) / length("marks")
    is_persistent = significant_fraction >= PERSISTENT_FRACTION
    has_single_run = regexp_count("marks", lit("x+")) == 1
    is_ongoing = col("marks").endswith("x")
    is_established = is_persistent | (
        has_single_run & (significant_fraction > RECENT_FRACTION)
    )
    intensity_trend = col("trend_z") * col("sign")
    category = (
        when(~is_ongoing & (is_persistent | has_single_run), "former")
        .when(is_established & (intensity_trend >= HOT_Z_THRESHOLD), "intensifying")
        .when(is_established & (intensity_trend <= -HOT_Z_THRESHOLD), "fading")
        .when(is_established, "persistent")
        .when(has_single_run, "new")
        .otherwise("sporadic")
    )
    spot_type = when(col("sign") > 0, " hot spot").when(col("sign") < 0, " cold spot")
    return encoded_df.select(
        *locations.columns,
        coalesce(concat(category, spot_type), lit("no pattern")).alias("pattern"),
        _count_steps(f"z >= {HOT_Z_THRESHOLD}").alias("hot_steps"),
        _count_steps(f"z <= -{HOT_Z_THRESHOLD}").alias("cold_steps"),
        element_at("series", -1).alias("last_z"),
        "s",
        "trend_z",
    )


def with_mann_kendall(df: DataFrame) -> DataFrame:
    """Add the Mann-Kendall ``s`` (increasing minus decreasing pairs) and its z-score ``trend_z`` for each ``series``."""
    s = """aggregate(transform(series, (later, i) -> aggregate(slice(series, 1, i), 0,
        (s, earlier) -> s + int(later > earlier) - int(later < earlier))), 0, (s, part) -> s + part)"""
    # Tie correction: t equal values reduce the variance by t (t - 1) (2 t + 5) / 18, split evenly across those values.
    variance = """aggregate(transform(series, value -> size(series) - size(array_remove(series, value))),
        size(series) * (size(series) - 1D) * (2 * size(series) + 5), (v, t) -> v - (t - 1D) * (2 * t + 5)) / 18"""
    return with_pinned_columns(df, s=expr(s)).withColumn(
        "trend_z", expr(f"IF(s = 0, 0D, (s - signum(s)) / sqrt({variance}))")
    )


def _count_steps(condition: str) -> Column:
    return expr(f"size(filter(series, z -> {condition}))")


def _get_hot_cells(cube: Cube) -> DataFrame:
    return score_all_cells(cube).filter(col("z") >= HOT_Z_THRESHOLD)
