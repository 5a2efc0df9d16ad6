"""Co-location analysis of point categories using Ripley's cross-K and the participation ratio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from gridwright.functions.shapes import box_area, extent_aggregates
from gridwright.geometry import BOUNDS, POSITION, Box, get_bounds
from gridwright.operators.joins import distance_join
from gridwright.plans.checkpoints import materialize_measured
from gridwright.plans.ordering import with_rank


def colocation(points: DataFrame, band_width: float, n_bands: int) -> DataFrame:
    """Return co-location metrics per ``band``, ``category`` and ``other_category``, ignoring null categories.

    Two points are neighbours in band b if they are less than ``b * band_width`` apart. ``n_pairs`` counts the
    ordered neighbour pairs, ``participation`` is the fraction of the category's points in such a pair, and ``k``
    is the area of the layer's extent times the fraction of possible pairs that are neighbours. Points with the
    same position and category are aggregated before the join.
    """
    sites, extent = materialize_measured(
        points.filter("category IS NOT NULL")
        .groupBy(*POSITION, "category")
        .agg(count("*").alias("n")),
        **dict(zip(BOUNDS, extent_aggregates(get_bounds(points)))),
    )
    area = box_area(Box(*(extent[side] or 0.0 for side in BOUNDS)))
    bands = range(1, n_bands + 1)
    pair_keys = ["category", "w_category"]
    n_neighbours = expr("w_n - int(x = w_x AND y = w_y AND category = w_category)")
    counts = array(
        *(
            F.sum(when(col("dist") < band * band_width, n_neighbours).otherwise(0))
            for band in bands
        )
    )
    totals = (
        distance_join(sites, sites, n_bands * band_width)
        .groupBy(*POSITION, "n", *pair_keys)
        .agg(counts.alias("near"))
        .select(*pair_keys, "n", posexplode("near").alias("place", "partners"))
        .groupBy(*pair_keys, expr("place + 1 AS band"))
        .agg(
            expr("sum(n * partners) AS n_pairs"),
            expr("sum(IF(partners > 0, n, 0)) AS n_near"),
        )
    )
    pair_bands = _category_pairs(sites).withColumn("band", explode(lit([*bands])))
    pair_counts = pair_bands.join(totals, [*pair_keys, "band"], "left").fillna(0)
    return pair_counts.select(
        "band",
        "category",
        col("w_category").alias("other_category"),
        "n_pairs",
        expr("n_near / n AS participation"),
        try_divide(
            area * col("n_pairs"),
            expr("double(n) * (w_n - int(category = w_category))"),
        ).alias("k"),
    )


def _category_pairs(sites: DataFrame) -> DataFrame:
    """Return every ordered pair of categories, with the point count of each."""
    counts, n_categories = with_rank(
        sites.groupBy("category").agg(F.sum("n").alias("n")), ["category"]
    )
    exploded = counts.select(
        "category", "n", explode(sequence(lit(0), lit(n_categories - 1))).alias("rank")
    )
    return exploded.join(counts.toDF("w_category", "w_n", "rank"), "rank")
