"""Spatio-temporal hot spot analysis of taxi demand."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridwright import taxi
from gridwright.hotspots import patterns, significance
from gridwright.hotspots.autocorrelation import morans_i
from gridwright.hotspots.cube import Cube, fit_cube
from gridwright.hotspots.scores import (
    Population,
    block_sums,
    top_k_hotspots,
    score_all_cells,
    with_z_score,
)
from gridwright.jobs.hotspot_report import save_cube
from gridwright.operators.sampling import sample_stored_rows
from gridwright.plans.checkpoints import work_folder
from gridwright.queries import inputs
from gridwright.taxi import CELLS_PER_DEGREE, REPORTED_HOT_SPOTS

PREVIEW_FRACTION = 0.1
NEIGHBOURHOOD_RADII = range(1, 6)
_CELL_COLUMNS = ("cx", "cy", "step AS day")


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pick-ups per 0.01-degree cell and day of the month, with the origin at the data's lower-left corner."""
    cube, extent = fit_cube(
        taxi.pickups(inputs.trips(spark, data_dir)), CELLS_PER_DEGREE
    )
    return save_cube(cube, extent, work_folder(spark, "cell-counts")).selectExpr(
        *_CELL_COLUMNS, "value AS n_trips"
    )


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* and neighbourhood size and sum per ``cell_counts`` cell, using non-empty cells as the population."""
    scored = _fitted_scores(spark, data_dir, whole_numbers=False)
    return scored.selectExpr(
        *_CELL_COLUMNS,
        "value AS n_trips",
        "block_cells",
        "block_sum AS block_trips",
        "z"
    )


def hotspot_scores_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``hotspot_scores`` z-scores with integer division, to show the effect of truncation."""
    return _fitted_scores(spark, data_dir, whole_numbers=True).selectExpr(
        *_CELL_COLUMNS, "z"
    )


def hotspot_full_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* for every cell in the study area and month, treating empty cells as zero."""
    return score_all_cells(_build_month_cube(spark, data_dir)).selectExpr(
        *_CELL_COLUMNS, "value AS n_trips", "z"
    )


def hotspot_fine_hourly(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: int = 1000,
    step: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the top 50 hot spots by street block and hour. Of 164 million cells, only non-empty ones are processed."""
    cube = taxi.study_layout(cells_per_degree, step, first_step=0).cube(
        taxi.pickups(inputs.trips(spark, data_dir))
    )
    return top_k_hotspots(cube, REPORTED_HOT_SPOTS).selectExpr(
        "place", "cx", "cy", "step AS hour_no", "value AS n_trips", "z"
    )


def hotspot_dropoff_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 drop-off hot spots, weighted by passenger count."""
    dropoffs = taxi.dropoffs(inputs.trips(spark, data_dir)).filter(
        "passenger_count > 0"
    )
    cube = taxi.study_layout().cube(
        dropoffs.withColumnRenamed("passenger_count", "weight")
    )
    return top_k_hotspots(cube, REPORTED_HOT_SPOTS).selectExpr(
        "place", *_CELL_COLUMNS, "value AS passengers", "z"
    )


def approx_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 50 hot spots from a reproducible 10% random sample of the trips."""
    sample = taxi.pickups(
        sample_stored_rows(inputs.trips(spark, data_dir), PREVIEW_FRACTION, "trip_id")
    )
    return top_k_hotspots(
        taxi.study_layout().cube(sample), REPORTED_HOT_SPOTS
    ).selectExpr("place", *_CELL_COLUMNS, "z AS est_z")


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot cells that remain significant after multiple testing correction."""
    return significance.significant_cells(
        _build_month_cube(spark, data_dir)
    ).selectExpr(*_CELL_COLUMNS, "z", "confidence")


def hotspot_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a permutation test p-value for each cell's neighbour trip count, without assuming normality."""
    results = significance.permutation_test(_build_month_cube(spark, data_dir))
    return results.selectExpr(
        *_CELL_COLUMNS, "neighbour_sum AS neighbour_trips", "p_value"
    )


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days on which each location is hot, to distinguish persistent from transient hot spots."""
    column_mapping = {
        "hot_steps": "hot_days",
        "first_step": "first_day",
        "last_step": "last_day",
    }
    return patterns.compute_persistence(
        _build_month_cube(spark, data_dir)
    ).withColumnsRenamed(column_mapping)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hot cells into regions, so that each event or busy area is reported once."""
    column_mapping = {"step": "day", "last_step": "last_day", "value": "n_trips"}
    return patterns.find_hot_regions(
        _build_month_cube(spark, data_dir)
    ).withColumnsRenamed(column_mapping)


def cell_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rising or falling pick-up trends per location over the month, using the Mann-Kendall test."""
    return patterns.detect_trends(_build_month_cube(spark, data_dir))


def emerging_hotspot_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each location as a new, intensifying, persistent, fading, sporadic or former hot/cold spot, or none."""
    column_mapping = {"hot_steps": "hot_days", "cold_steps": "cold_days"}
    return patterns.emerging_patterns(
        _build_month_cube(spark, data_dir)
    ).withColumnsRenamed(column_mapping)


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I per neighbourhood radius, to show whether and at what scale pick-ups cluster."""
    return morans_i(_build_month_cube(spark, data_dir), NEIGHBOURHOOD_RADII)


def _build_month_cube(spark: SparkSession, data_dir: str) -> Cube:
    return taxi.study_layout().cube(taxi.pickups(inputs.trips(spark, data_dir)))


def _fitted_scores(
    spark: SparkSession, data_dir: str, whole_numbers: bool
) -> DataFrame:
    cube, _ = fit_cube(taxi.pickups(inputs.trips(spark, data_dir)), CELLS_PER_DEGREE)
    return with_z_score(
        block_sums(cube), Population.of(cube, with_empty_cells=False), whole_numbers
    )
