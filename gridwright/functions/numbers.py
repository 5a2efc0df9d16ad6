"""Numeric column helpers."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftrightunsigned, split, when, xxhash64


def all_finite(*cols: Column | str) -> Column:
    """Return true if all values are finite, false if any is NaN or infinite, and otherwise null."""
    return reduce(and_, (F.abs(col) < math.inf for col in cols))


def finite_or_zero(col_name: str) -> Column:
    return when(all_finite(col_name), F.col(col_name)).otherwise(0)


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a lookup array from one string, so it constant-folds to a literal instead of an expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def with_bucket(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    boundaries: Sequence[Sequence[float]],
) -> DataFrame:
    """Add a bucket index: the number of ``boundaries`` that sort before the row's ``keys``.

    Uses an unrolled binary search, so ``boundaries`` must be in ascending order.
    """
    key_types = [df.schema[key].dataType.simpleString() for key in keys]
    boundary_cols = {
        f"_cuts_{i}": constant_array(values, key_types[i])
        for i, values in enumerate(zip(*boundaries))
    }
    df = df.withColumns({output_col: lit(0), **boundary_cols})
    for bit in reversed(range(len(boundaries).bit_length())):
        sorts_before = "false"
        for key, boundary_col in reversed(list(zip(keys, boundary_cols))):
            boundary = f"get({boundary_col}, {output_col} + {(1 << bit) - 1})"
            sorts_before = (
                f"IF({boundary} = `{key}`, {sorts_before}, {boundary} < `{key}`)"
            )
        df = df.withColumn(
            output_col, expr(f"{output_col} + IF({sorts_before}, {1 << bit}, 0)")
        )
    return df.drop(*boundary_cols)


def deterministic_uniform(*cols: Column | str, seed: int = 0) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is reproducible across reruns and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(1 << 53)
