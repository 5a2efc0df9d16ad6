"""Equi-joins that handle data skew by salting hot keys.

The rows of a hot key are distributed across splits, and the matching rows on the other side are
replicated to each split. A row's salt is derived from its values and its input partition rather than
a random number, so a retried task sends every row to the same split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from gridwright.plans.checkpoints import materialize_counted, materialize_measured
from gridwright.plans.limits import broadcast_bytes, row_bytes, task_rows

# Per-task capacity in sampled rows and pairs. By default, these represent 250,000 rows and 100 million pairs.
SAMPLED_ROWS_PER_TASK = 100
SAMPLED_PAIRS_PER_TASK = 16

_SALT_COLUMNS = ("_left_salt", "_right_salt")
_HOT_KEY_BYTES = 32


class LookupTable:
    """A table with one or a few rows per key, materialized and sized once for reuse across joins.

    A small table is broadcast; otherwise both sides are shuffled and the other side's hot keys are salted.
    Additional ``aggregates`` over the table are evaluated in the same pass and stored in ``measured``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **aggregates: Column):
        self._keys = list(keys)
        self.table, self.measured = materialize_measured(
            table, n_bytes=F.sum(row_bytes(table)), **aggregates
        )
        self.is_small = (self.measured["n_bytes"] or 0) <= broadcast_bytes(
            table.sparkSession
        )

    def attach_to(
        self, df: DataFrame, how: str = "left", num_partitions: int | None = None
    ) -> DataFrame:
        """Join ``df`` to this table. In a shuffle join, ``num_partitions`` overrides the session's partition count."""
        if self.is_small:
            return df.join(broadcast(self.table), self._keys, how)
        df, lookup_df, keys = salt_hot_keys(
            df, self.table, self._keys, split_right=False
        )
        if num_partitions:
            df = df.repartition(num_partitions, *keys)
            lookup_df = lookup_df.repartition(num_partitions, *keys)
        return df.join(lookup_df.hint("merge"), keys, how).drop(*_SALT_COLUMNS)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use ``LookupTable``."""
    return LookupTable(lookup_df, keys).attach_to(df, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    like_left: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner sort-merge join, salting the hot keys of either side to spread them across tasks."""
    left, right, salted_keys = salt_hot_keys(left, right, keys, like_left=like_left)
    return left.join(right.hint("merge"), salted_keys).drop(*_SALT_COLUMNS)


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    split_right: bool = True,
    like_left: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and their join keys, with salt columns added if sampling detects hot keys.

    With ``split_right=False`` no left row is replicated, as outer and semi joins require. If the left side is
    expensive to compute, pass a DataFrame with the same keys as ``like_left`` to sample that instead.
    """
    hot_keys, n_hot = materialize_counted(
        _estimate_hot_keys(keys, like_left or left, right if split_right else None)
    )
    if not n_hot:
        return left, right, list(keys)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"the join keys {list(keys)} must have the same types on both sides"
        )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            _with_split_counts(
                df.withColumn("_row_hash", _row_hash(df)), keys, hot_keys, n_hot
            )
            .withColumn(
                f"_{side}_salt", pmod("_row_hash", expr(f"coalesce(_{side}_splits, 1)"))
            )
            .withColumn(
                f"_{other_side}_salt",
                expr(f"explode(sequence(0, coalesce(_{other_side}_splits, 1) - 1))"),
            )
            .drop("_row_hash", *hot_keys.columns)
        )

    return (
        add_salt(left, "left", "right"),
        add_salt(right, "right", "left"),
        [*keys, *_SALT_COLUMNS],
    )


def _with_split_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, n_hot: int
) -> DataFrame:
    """Add the split counts for each row's key. Above the broadcast limit, only the hottest keys avoid a shuffle."""
    condition = xxhash64(*keys) == col("_key")
    max_keys = broadcast_bytes(df.sparkSession) // _HOT_KEY_BYTES
    if n_hot <= max_keys:
        return df.join(broadcast(hot_keys), condition, "left")
    top_keys = broadcast(
        hot_keys.orderBy(
            greatest("_left_splits", "_right_splits").desc(), "_key"
        ).limit(max_keys)
    )
    remaining_df = df.join(top_keys, condition, "left_anti").join(
        hot_keys.hint("merge"), condition, "left"
    )
    return df.join(top_keys, condition).union(remaining_df)


def _estimate_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None
) -> DataFrame:
    """Estimate from a sample which keys have too many rows or pairs for a task, and how to split each side.

    Neither the number of hot keys nor the number of splits per key is capped.
    """
    spark = left.sparkSession
    samples_per_split = min(SAMPLED_ROWS_PER_TASK, task_rows(spark))

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        hashed_keys = df.select(
            xxhash64(*keys).alias("_key"), lit(is_left).alias("is_left")
        )
        return hashed_keys.sample(fraction=samples_per_split / task_rows(spark), seed=0)

    def count_splits(side: str, other_side: str) -> Column:
        """Compute one side's split count. Square tiles minimize replication; tiles lengthen if the other side is small."""
        tile_size = f"greatest(sqrt({SAMPLED_PAIRS_PER_TASK}), {SAMPLED_PAIRS_PER_TASK} / greatest(n_{other_side}, 1))"
        return expr(
            f"int(greatest(ceil(n_{side} / least({tile_size}, {samples_per_split})), 1))"
        ).alias(f"_{side}_splits")

    sample = (
        sample_keys(left, True)
        if right is None
        else sample_keys(left, True).union(sample_keys(right, False))
    )
    return (
        sample.groupBy("_key")
        .agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
        .select("_key", count_splits("left", "right"), count_splits("right", "left"))
        .filter("_left_splits > 1 OR _right_splits > 1")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash the numeric columns, which distinguish most rows, with the partition ID, which spreads duplicates."""
    numeric_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    return F.hash(spark_partition_id(), *numeric_cols)
