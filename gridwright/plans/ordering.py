"""Global ranking without shuffling the whole table into a single partition."""

import math
from bisect import bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, pmod, shiftright

from gridwright.functions.numbers import (
    constant_array,
    deterministic_uniform,
    with_bucket,
)
from gridwright.plans.checkpoints import materialize
from gridwright.plans.limits import shuffle_partitions, task_rows
from gridwright.plans.shaping import with_pinned_columns

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_PARTITION_SHIFT = 33
# Each histogram pass retains about 2 / BUCKETS_PER_RANK of the rows.
BUCKETS_PER_RANK = 64


def top_rows(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], k: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``place``. No task receives all rows of a large group."""

    def keep_top_k(candidates: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_by, *salt).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(col("place") <= k)

    # For k up to this threshold, Spark already limits each task to its top k rows before the shuffle.
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = keep_top_k(df, pmod(F.hash(*order_by), shuffle_partitions(spark)))
    return keep_top_k(df)


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> tuple[DataFrame, int]:
    """Add a global 0-based ``rank`` column and return the result with its row count.

    Rows are range-partitioned and sorted; only the partition sizes are collected, to compute rank offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id())
    )
    partition_id = shiftright("_serial", _PARTITION_SHIFT).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    rank = constant_array(offsets, "bigint")[partition_id] + col("_serial") % (
        1 << _PARTITION_SHIFT
    )
    return sorted_df.withColumn("rank", rank).drop("_serial"), offsets[-1]


def keys_at_ranks(
    df: DataFrame, keys: Sequence[str], n_rows: int, ranks: Collection[int]
) -> dict[int, tuple]:
    """Return the numeric ``keys`` at the given 0-based ranks among ``n_rows`` rows, without a full sort.

    Bucket boundaries are sampled from the keys, and the bucket sizes determine which bucket contains each rank.
    Only those buckets are sorted; if they are still too large for a task, they are split recursively.
    """
    if not ranks:
        return {}
    df, max_task_rows = df.select(*keys), task_rows(df.sparkSession)
    n_buckets = max(
        BUCKETS_PER_RANK * len(ranks),
        4 * math.isqrt(len(ranks) * n_rows // max_task_rows),
    )
    splits = (
        df.filter(deterministic_uniform(*keys, seed=n_rows) < n_buckets / n_rows)
        .orderBy(*keys)
        .take(2 * n_buckets)
    )
    bucketed = with_pinned_columns(
        with_bucket(df, "_found", keys, splits), _bucket=col("_found")
    )
    sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = list(
        accumulate((sizes.get(bucket, 0) for bucket in range(len(splits))), initial=0)
    )
    bucket_by_rank = {rank: bisect_right(offsets, rank) - 1 for rank in ranks}
    target_buckets = sorted(set(bucket_by_rank.values()))
    candidates = bucketed.filter(col("_bucket").isin(target_buckets))
    *candidate_offsets, n_candidates = accumulate(
        (sizes[bucket] for bucket in target_buckets), initial=0
    )
    if (
        max(map(sizes.get, target_buckets)) > max_task_rows
        and 2 * n_candidates < n_rows
    ):
        skipped_counts = {
            bucket: offsets[bucket] - offset
            for bucket, offset in zip(target_buckets, candidate_offsets)
        }
        candidate_ranks = {
            rank: rank - skipped_counts[bucket]
            for rank, bucket in bucket_by_rank.items()
        }
        candidate_keys = keys_at_ranks(
            materialize(candidates), keys, n_candidates, candidate_ranks.values()
        )
        return {
            rank: candidate_keys[candidate_rank]
            for rank, candidate_rank in candidate_ranks.items()
        }
    local_rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)) - 1
    ranked = candidates.select(
        (constant_array(offsets, "bigint")[col("_bucket")] + local_rank).alias("_rank"),
        *keys
    )
    return {
        rank: tuple(key)
        for rank, *key in ranked.filter(col("_rank").isin(*ranks)).collect()
    }
