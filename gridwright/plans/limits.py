"""Planning thresholds read from the session config, and row size estimation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

BROADCAST_BYTES = "spark.gridwright.broadcastBytes"
TASK_ROWS = "spark.gridwright.taskRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_WORD = 8


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. A table is broadcast only if its measured size does not exceed it."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def task_rows(spark: SparkSession) -> int:
    """Return the row count above which a key, cell or block is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in a join, including strings and arrays."""
    fixed_bytes, variable_terms = _fields_size("", df.schema, 0)
    return F.expr(" + ".join([f"{fixed_bytes}L", *variable_terms]))


def _fields_size(prefix: str, schema: StructType, depth: int) -> tuple[int, list[str]]:
    sizes = [
        _value_size(f"{prefix}`{field.name}`", field.dataType, depth)
        for field in schema
    ]
    return _WORD + sum(fixed_bytes for fixed_bytes, _ in sizes), [
        term for _, terms in sizes for term in terms
    ]


def _value_size(expr: str, data_type: DataType, depth: int) -> tuple[int, list[str]]:
    """Return a value's fixed size in bytes and the SQL terms for its variable-length parts."""
    if isinstance(data_type, StructType):
        fixed_bytes, variable_terms = _fields_size(f"{expr}.", data_type, depth)
        return _WORD + fixed_bytes, variable_terms
    if isinstance(data_type, ArrayType):
        item, acc = f"item{depth}", f"total{depth}"
        fixed_bytes, variable_terms = _value_size(
            item, data_type.elementType, depth + 1
        )
        terms = [f"coalesce(array_size({expr}), 0) * {fixed_bytes}L"]
        if variable_terms:
            terms.append(
                f"coalesce(aggregate({expr}, 0L, ({acc}, {item}) -> {acc} + {' + '.join(variable_terms)}), 0)"
            )
        return 3 * _WORD, terms
    if isinstance(data_type, StringType | BinaryType | MapType | VariantType):
        return 2 * _WORD, [f"coalesce(octet_length(string({expr})), 0)"]
    return _WORD, []
