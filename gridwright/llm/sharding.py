"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table to store. When
shards are added, rows move only to the new shards, and only as many as are needed to keep the shards balanced.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    floor,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from gridwright.plans.limits import shuffle_partitions, task_rows
from gridwright.plans.ordering import with_rank
from gridwright.plans.skew import LookupTable, join_lookup

ROWS_PER_FILE = 100_000

# Multiplier of the linear congruential generator used in the paper.
_JUMP_HASH_MULTIPLIER = 2862933555777941757
_RANGES_PER_PARTITION = 16
_RANGE_KEYS = ["shard", "range"]


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each uint64 key. Vectorized: iterates until every key has jumped past the last shard."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _JUMP_HASH_MULTIPLIER + 1
        next_shards = (shards[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        in_bounds = next_shards < n_shards
        active_indices = active_indices[in_bounds]
        keys = keys[in_bounds]
        shards[active_indices] = next_shards[in_bounds]
    return shards


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard of a key.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is a valid key.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError(f"cannot make {n_shards} shards")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    key = col(key) if isinstance(key, str) else key
    return arrow_udf(jump_hash_batch, "int")(xxhash64(key.cast("string")))


def assign_shards(
    df: DataFrame,
    key: str,
    n_shards: int,
    row_id: Sequence[str] = (),
    run_rows: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based index within the shard in deterministic pseudorandom order.

    Slots are ordered by a hash of the key and the ``row_id`` columns; rows that tie on all of them get adjacent
    slots in arbitrary order. To avoid numbering a whole shard in one task, each shard is split into hash ranges
    whose cumulative counts give their starting slots. Ranges skewed by tied rows are numbered across multiple
    tasks. All rows and columns are preserved, including nulls and duplicates, except that existing shard and slot
    columns are replaced. Empty input returns no rows.

    Setting ``run_rows`` gives the same slots, but keeps each run of that many consecutive slots in one partition.
    ``write_shards`` can then write one file per run without another shuffle.
    """
    df, spark = df.drop("shard", "slot"), df.sparkSession
    ranges_per_shard = max(
        _RANGES_PER_PARTITION * shuffle_partitions(spark) // n_shards, 1
    )
    sort_hash = xxhash64(lit("slot"), key, *row_id)
    bucketed_df = df.select(
        struct("*").alias("row"),
        struct(sort_hash.alias("position"), key, *row_id).alias("order"),
        shard_for_key(key, n_shards).alias("shard"),
        shiftright(sort_hash, 64 - ranges_per_shard.bit_length()).alias("range"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    offsets_df = (
        bucketed_df.groupBy(_RANGE_KEYS)
        .count()
        .withColumn("first", running_count - col("count"))
    )
    in_one_run = (
        col("first") % run_rows + col("count") <= run_rows if run_rows else lit(True)
    )
    range_stats = LookupTable(
        offsets_df,
        _RANGE_KEYS,
        total=F.sum("count"),
        largest=F.max("count"),
        straddling=count_if(~in_one_run),
    )
    bucketed_df = range_stats.attach_to(bucketed_df)
    if not run_rows:
        return _assign_slots_by_range(bucketed_df, range_stats).select(
            "row.*", "shard", "slot"
        )
    # A range's starting slot identifies the run for all of its rows, unless the range crosses a run boundary.
    provisional_df = _with_slot(bucketed_df.filter(in_one_run), lit(0))
    if range_stats.measured["straddling"]:
        provisional_df = provisional_df.union(
            _assign_slots_by_range(bucketed_df.filter(~in_one_run), range_stats)
        )
    return _assign_slots_by_run(provisional_df, run_rows).select(
        "row.*", "shard", "slot"
    )


def _assign_slots_by_run(provisional_df: DataFrame, run_rows: int) -> DataFrame:
    """Replace provisional slots, which only need to fall in the correct run, with final unique slots."""
    index_in_run = (
        row_number().over(Window.partitionBy("shard", "run").orderBy("order")) - 1
    )
    runs_df = provisional_df.withColumn("run", floor(col("slot") / run_rows))
    return runs_df.withColumn("slot", col("run") * run_rows + index_in_run)


def _assign_slots_by_range(df: DataFrame, range_stats: LookupTable) -> DataFrame:
    spark = df.sparkSession
    max_task_rows = max(
        task_rows(spark),
        (range_stats.measured["total"] or 0) // shuffle_partitions(spark),
    )
    if (range_stats.measured["largest"] or 0) <= max_task_rows:
        return _assign_slots_single_task(df)
    fits_in_task = col("count") <= max_task_rows
    return _assign_slots_single_task(df.filter(fits_in_task)).union(
        _assign_slots_distributed(df.filter(~fits_in_task))
    )


def _assign_slots_single_task(df: DataFrame) -> DataFrame:
    return _with_slot(
        df, row_number().over(Window.partitionBy(_RANGE_KEYS).orderBy("order")) - 1
    )


def _assign_slots_distributed(df: DataFrame) -> DataFrame:
    """Assign slots by global rank. The input partition ID breaks ties so range partitioning can split equal rows."""
    ranked_df, _ = with_rank(
        df.withColumn("origin", spark_partition_id()), [*_RANGE_KEYS, "order", "origin"]
    )
    min_ranks_df = ranked_df.groupBy(_RANGE_KEYS).agg(F.min("rank").alias("start"))
    return _with_slot(
        join_lookup(ranked_df, min_ranks_df, _RANGE_KEYS), col("rank") - col("start")
    )


def _with_slot(df: DataFrame, index_in_range: Column) -> DataFrame:
    return df.select(
        "row", "order", "shard", (col("first") + index_in_range).alias("slot")
    )


def find_moved_rows(
    df: DataFrame, key: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows reassigned when the shard count increases, with ``old_shard`` and the new ``shard``."""
    if new_n_shards < n_shards:
        raise ValueError("shards can only be appended")
    shard_columns = {
        "old_shard": shard_for_key(key, n_shards),
        "shard": shard_for_key(key, new_n_shards),
    }
    return df.withColumns(shard_columns).filter(col("shard") >= n_shards)


def write_shards(
    sharded_df: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    in_runs: bool = False,
) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned as ``path/shard=N`` and sorted by slot.

    Set ``in_runs`` if the input comes directly from ``assign_shards`` with ``run_rows=rows_per_file``. This writes
    the same files without a shuffle.
    """
    runs_df = (
        sharded_df
        if in_runs
        else sharded_df.repartition("shard", floor(col("slot") / rows_per_file))
    )
    sorted_df = runs_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
