"""Clustering, co-location and prediction queries."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from gridwright import taxi
from gridwright.models.categories import predict_categories
from gridwright.models.centres import find_centres
from gridwright.models.colocation import colocation
from gridwright.models.demand import DemandModel, count_demand, with_actual
from gridwright.models.density_clusters import find_clusters
from gridwright.plans.checkpoints import materialize, materialize_measured, work_folder
from gridwright.queries import inputs
from gridwright.sources.files import write_table

log = logging.getLogger(__name__)

MIN_CLUSTER_POINTS = 5
BAND_WIDTH, BANDS = 1 / 4096, 8
NUM_CENTROIDS = 20
TRAINING_DAYS = (date(2015, 1, 1), date(2015, 1, 24))
FORECAST_DAYS = (date(2015, 1, 25), date(2015, 1, 31))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster landmarks by density and label each as a core, border or noise point."""
    clustered = find_clusters(
        inputs.landmarks(spark, data_dir),
        "point_id",
        inputs.NEAR_RADIUS,
        MIN_CLUSTER_POINTS,
    )
    return clustered.select("point_id", "kind", "cluster_id")


def category_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure co-location of landmark categories at eight distances from about 25 to 200 metres."""
    return colocation(inputs.landmarks(spark, data_dir, "category"), BAND_WIDTH, BANDS)


def pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save 20 pick-up cluster centroids, for use as taxi stand locations or Voronoi grid seeds."""
    centroids = find_centres(
        taxi.places(inputs.trips(spark, data_dir)), taxi.STUDY_AREA, NUM_CENTROIDS
    )
    renamed = centroids.toDF("centre_id", "lon", "lat", "n_trips", "cost")
    return write_table(
        renamed.coalesce(1), work_folder(spark, "pickup-centres"), "centres"
    )


def cell_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast pick-ups per cell and six-hour slot for the last week of the month, training on the earlier days."""
    model_dir = work_folder(spark, "demand-model")
    demand = materialize(
        count_demand(taxi.pickups(inputs.trips(spark, data_dir)), taxi.CELLS_PER_DEGREE)
    )
    DemandModel.fit(demand, *TRAINING_DAYS).save(model_dir)
    forecast, metrics = materialize_measured(
        with_actual(
            DemandModel.load(spark, model_dir).forecast(*FORECAST_DAYS), demand
        ),
        model=expr("sum(pow(predicted - actual, 2))"),
        baseline=expr("sum(pow(baseline - actual, 2))"),
    )
    log.info(
        "summed squared error: %(model)s for the model, %(baseline)s for the baseline",
        metrics,
    )
    return forecast.selectExpr(
        "cx", "cy", "dayofmonth(date) AS day", "slot", "actual", "predicted"
    )


def landmark_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled landmarks and for a 20% holdout set used to measure accuracy."""
    landmarks = inputs.landmarks(spark, data_dir, "category")
    needs_prediction = expr("category IS NULL OR point_id % 5 = 0")
    predictions = predict_categories(
        landmarks.filter(~needs_prediction),
        landmarks.filter(needs_prediction),
        "point_id",
        "category",
    )
    predictions, metrics = materialize_measured(
        predictions.select("point_id", "category", "predicted"),
        accuracy=expr("avg(int(predicted = category))"),
        known=count("category"),
    )
    log.info("accuracy %(accuracy)s on %(known)d held-out landmarks", metrics)
    return predictions
