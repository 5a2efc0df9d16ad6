"""Helpers for controlling query plan optimization and partitioning."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_pinned_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row, at this point in the plan.

    The optimizer inlines an ordinary column's expression into every filter that uses it, and may
    move it past the operator that should have consumed a large input. It does neither to the
    output of a generator, so a single-element ``inline`` acts as an optimization barrier.
    """
    return rows.select(
        "*",
        inline(
            array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def with_min_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Ensure a scan has at least ``min_partitions`` partitions. Large inputs already do and are not shuffled."""
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small parameter or summary table. Arrow makes it a local relation, which needs no Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
