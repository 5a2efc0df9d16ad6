"""Layer statistics for join planning: shape size distribution and duplicate frequency."""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, xxhash64

from gridwright.functions.sql_text import SqlBox
from gridwright.plans.limits import row_bytes

SMALLEST_SIZE_CLASS = -40
LARGEST_SIZE_CLASS = 1024
_SAMPLING_BITS = 4


class SizeClass(NamedTuple):
    """Row and byte counts for shapes whose longer side is in ``(2**(exponent - 1), 2**exponent]``."""

    exponent: int
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class Profile:
    """A layer's size classes in ascending order, and the estimated mean number of rows sharing a row's bounds."""

    size_classes: list[SizeClass]
    mean_copies: float

    @property
    def n_rows(self) -> int:
        return sum(size_class.n_rows for size_class in self.size_classes)

    @property
    def n_bytes(self) -> int:
        return sum(size_class.n_bytes for size_class in self.size_classes)

    def exponent_at(self, quantile: float) -> int:
        """Return the size class exponent at the given quantile of shape sizes."""
        running_counts = accumulate(
            size_class.n_rows for size_class in self.size_classes
        )
        return next(
            size.exponent
            for size, n in zip(self.size_classes, running_counts)
            if n >= quantile * self.n_rows
        )


def profile_layers(*layers: DataFrame) -> list[Profile]:
    """Profile all layers in a single job that collects one row per layer and size class."""
    row_stats = reduce(
        DataFrame.union,
        (_measure_rows(layer, index) for index, layer in enumerate(layers)),
    )
    sign_sums = array(
        *(expr(f"sum(2 * getbit(coins, {bit}) - 1)") for bit in range(_SAMPLING_BITS))
    )
    class_stats = (
        row_stats.groupBy("layer", "exponent")
        .agg(
            count("*").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
            sign_sums.alias("tosses"),
        )
        .collect()
    )
    return [
        _profile([row for row in class_stats if row.layer == index])
        for index in range(len(layers))
    ]


def _measure_rows(layer: DataFrame, layer_index: int) -> DataFrame:
    bounds = SqlBox.of(layer)
    longer_side = f"greatest({bounds.longer_side}, pow(2, {SMALLEST_SIZE_CLASS}))"
    return layer.select(
        lit(layer_index).alias("layer"),
        expr(f"least(ceil(log2({longer_side})), {LARGEST_SIZE_CLASS}) AS exponent"),
        row_bytes(layer).alias("n_bytes"),
        xxhash64(*bounds).alias("coins"),
    )


def _profile(class_stats: list[Row]) -> Profile:
    """Build a profile, estimating duplicates with an AMS sketch (Alon, Matias and Szegedy, STOC 1996).

    Each row adds 1 or -1 based on a hash of its bounds. Distinct shapes cancel out while duplicates accumulate,
    so the squared sum estimates the number of ordered pairs of equal rows without a shuffle.
    """
    sign_sums = [
        sum(row.tosses[bit] for row in class_stats) for bit in range(_SAMPLING_BITS)
    ]
    equal_pairs = sum(total**2 for total in sign_sums) / _SAMPLING_BITS
    size_classes = sorted(
        SizeClass(row.exponent, row.n_rows, row.n_bytes) for row in class_stats
    )
    return Profile(
        size_classes, equal_pairs / max(sum(row.n_rows for row in class_stats), 1)
    )
