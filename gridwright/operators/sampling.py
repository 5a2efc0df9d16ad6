"""Random sampling that is independent of input partitioning, used for example to build grids."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridwright.functions.numbers import deterministic_uniform
from gridwright.plans.ordering import with_rank

log = logging.getLogger(__name__)

ROWS_PER_SAMPLED_ROW = 100


class TooFewShapesError(ValueError):
    """Raised when a layer's shape count does not exceed the partition count."""


def check_partitions(n_shapes: int, n_partitions: int) -> None:
    if n_partitions < 1:
        raise ValueError(f"cannot make {n_partitions} partitions")
    if n_shapes <= n_partitions:
        raise TooFewShapesError(
            f"cannot divide {n_shapes} shapes into {n_partitions} partitions"
        )


def sample_size(n_shapes: int, n_partitions: int, multiple_of: int = 1) -> int:
    """Return 1% of ``n_shapes`` rounded down to the given multiple, or 0 if that is under one shape per partition."""
    check_partitions(n_shapes, n_partitions)
    size = n_shapes // ROWS_PER_SAMPLED_ROW // multiple_of * multiple_of
    if size < n_partitions:
        log.warning(
            "%d shapes are too few to sample for %d partitions; one cell must serve",
            n_shapes,
            n_partitions,
        )
        return 0
    return size


def sample_stored_rows(table: DataFrame, fraction: float, *columns: str) -> DataFrame:
    """Bernoulli-sample a Parquet table by file name and row index, so duplicate rows are sampled independently."""
    return table.filter(
        deterministic_uniform("_metadata.file_name", "_metadata.row_index", *columns)
        < fraction
    )


def sample_exact(
    df: DataFrame, id_column: str, n_rows: int, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly ``size`` of the ``n_rows`` rows. Any prefix by ``rank`` is also a uniform sample.

    The rows with the lowest random keys are selected. Only slightly more than ``size`` rows are sorted.
    """
    random_key = deterministic_uniform(id_column, seed=seed)
    fraction = (size + 6 * math.sqrt(size) + 20) / max(n_rows, 1)
    while True:
        candidates, n_candidates = with_rank(
            df.filter(random_key < fraction), [random_key, id_column]
        )
        if n_candidates >= size or fraction >= 1:
            return candidates.filter(col("rank") < size)
        fraction *= 2
