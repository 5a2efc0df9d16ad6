"""Point category prediction using weighted k-nearest-neighbour (k-NN) classification."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from gridwright.functions.numbers import deterministic_uniform
from gridwright.geometry import POSITION
from gridwright.operators.nearest_join import nearest_join
from gridwright.plans.checkpoints import materialize_measured
from gridwright.plans.skew import join_lookup

log = logging.getLogger(__name__)

K_CANDIDATES = (1, 5, 9)
VALIDATION_FRACTION = 0.1


def predict_categories(
    train_df: DataFrame,
    targets_df: DataFrame,
    id_column: str,
    label_column: str,
    k_values: Sequence[int] = K_CANDIDATES,
) -> DataFrame:
    """Add ``predicted`` to the targets, using only their positions. IDs must be unique across both tables.

    Selects the k in ``k_values`` with the best leave-one-out accuracy on a 10% sample of the
    training points.
    """
    validation_df = train_df.filter(
        deterministic_uniform(id_column) < VALIDATION_FRACTION
    )
    query_df = targets_df.select(id_column, *POSITION).union(
        validation_df.select(id_column, *POSITION)
    )
    predictions_df = _predict_by_weighted_vote(
        _get_neighbour_votes(
            query_df, train_df, id_column, label_column, max(k_values)
        ),
        id_column,
        k_values,
    )

    labels_df = validation_df.select(id_column, col(label_column).alias("truth"))
    metrics = {str(k): expr(f"count_if(winner_{k} = truth)") for k in k_values}
    predictions_df, correct_counts = materialize_measured(
        predictions_df.join(labels_df, id_column, "left"), **metrics
    )
    best_k = max(metrics, key=correct_counts.get)
    log.info("voting among the %s nearest points", best_k)
    return targets_df.join(
        predictions_df.select(id_column, col(f"winner_{best_k}").alias("predicted")),
        id_column,
        "left",
    )


def _get_neighbour_votes(
    query_df: DataFrame, train_df: DataFrame, id_column: str, label_column: str, k: int
) -> DataFrame:
    """Return the label (``choice``) and rank (``place``) of each query point's nearest neighbours, excluding itself."""
    candidates_df = train_df.select(
        col(id_column).alias("voter"), *POSITION, col(label_column).alias("choice")
    )
    neighbours_df = nearest_join(
        query_df, candidates_df, k + 1, id_column, "voter"
    ).filter(col(id_column) != col("voter"))
    rank = row_number().over(Window.partitionBy(id_column).orderBy("dist", "voter"))
    return join_lookup(
        neighbours_df.withColumn("place", rank),
        candidates_df.select("voter", "choice"),
        ["voter"],
        "inner",
    )


def _predict_by_weighted_vote(
    votes_df: DataFrame, id_column: str, k_values: Sequence[int]
) -> DataFrame:
    """Return one prediction column, ``winner_<k>``, for each k.

    The nearest neighbour has about twice the weight of the farthest. Ties go to the label with the closest neighbour.
    """
    vote_sums = (
        expr(f"sum(IF(place <= {k}, {2 * k + 1} - place, 0)) AS votes_{k}")
        for k in k_values
    )
    totals_df = votes_df.groupBy(id_column, "choice").agg(
        F.min("place").alias("nearest"), *vote_sums
    )
    predictions = (
        expr(f"max_by(choice, (votes_{k}, -nearest)) AS winner_{k}") for k in k_values
    )
    return totals_df.groupBy(id_column).agg(*predictions)
