"""Parquet tables that ingest labelled batches with exactly-once semantics.

Each batch is written to a new folder and is committed only once Spark writes that folder's success marker.
Nothing is modified in place, so a job that fails mid-write leaves the table unchanged, and a replayed batch
is detected by its label. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, month, year
from pyspark.sql.types import StructType

from gridwright.plans.checkpoints import materialize_measured
from gridwright.plans.shaping import create_local_table
from gridwright.plans.skew import LookupTable
from gridwright.sources.files import SUCCESS_MARKER, glob_paths

# A partition covers 2 ** 22 ids or the range of ids sharing their ten leading bits, whichever is larger.
ID_BITS_PER_PART, LEADING_BITS = 22, 10
# Batches spanning more partitions than this are rebalanced first, to avoid one file per task per partition.
MAX_UNPRUNED_PARTITIONS = 16
# Number of batches compacted into a run, and of runs compacted into a run at the next level.
COMPACTION_FAN_IN = 8


def id_range_partition(id_column: str) -> Column:
    """Return an id range partition key, so a batch of recent ids touches only a few recent partitions."""
    shift_bits = f"greatest(length(bin({id_column} ^ ({id_column} >> 63))) - {LEADING_BITS}, {ID_BITS_PER_PART})"
    return expr(f"shiftleft(shiftright({id_column}, {shift_bits}), {shift_bits})")


def month_partition(time_column: str) -> Column:
    return year(time_column) * 100 + month(time_column)


@dataclass(frozen=True)
class _BatchFolder:
    """A folder containing the batches from ``first`` (inclusive) to ``stop`` (exclusive)."""

    spark: SparkSession
    path: str
    first: int
    stop: int

    @cached_property
    def parts(self) -> dict[int, str]:
        return {
            int(path.rsplit("=", 1)[1]): path
            for path in glob_paths(self.spark, self.path, "part=*")
        }


class AppendTable:
    """An append-only table of batches, partitioned by the integer expression ``part``.

    Batches are compacted into progressively larger runs. Both the number of folders opened per read and the
    number of times a row is rewritten therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, part: Column | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.part = lit(0) if part is None else part
        self._batches, self._runs = {}, []
        for marker_path in glob_paths(
            spark, folder, f"{{batch,run}}-*/{SUCCESS_MARKER}"
        ):
            self._register(marker_path.removesuffix(f"/{SUCCESS_MARKER}"))

    @property
    def labels(self) -> list[str]:
        """Labels of the committed batches, oldest first."""
        return list(self._batches)

    def commit(self, label: str, df: DataFrame, n_partitions: int = 1) -> None:
        """Write a batch spanning about ``n_partitions`` partitions, unless its label is already committed."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a batch label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if label not in self._batches:
            self._write(
                df,
                "batch",
                len(self._batches),
                label,
                rebalance=n_partitions > MAX_UNPRUNED_PARTITIONS,
            )
            self._compact()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._scan(
            [
                path
                for part, path in self._live_parts(0)
                if partitions is None or part in partitions
            ]
        )

    def read_batch(self, label: str) -> DataFrame:
        return self._scan(list(self._batches[label].parts.values()))

    def _compact(self) -> None:
        n_batches, run_size = len(self._batches), 1
        while n_batches % (run_size * COMPACTION_FAN_IN) == 0:
            run_size *= COMPACTION_FAN_IN
        if run_size > 1:
            df = self._scan(
                [path for _, path in self._live_parts(n_batches - run_size)]
            )
            self._write(
                self._condense(df),
                "run",
                n_batches - run_size,
                str(n_batches),
                rebalance=True,
            )

    def _condense(self, df: DataFrame) -> DataFrame:
        return df

    def _live_parts(self, first_batch: int) -> list[tuple[int, str]]:
        """Return the partitions of the fewest folders that cover all batches from ``first_batch`` on, oldest first."""
        largest_runs = {
            run.first: run
            for run in sorted(
                [*self._batches.values(), *self._runs], key=lambda run: run.stop
            )
        }
        partitions = []
        while first_batch < len(self._batches):
            partitions += largest_runs[first_batch].parts.items()
            first_batch = largest_runs[first_batch].stop
        return partitions

    def _write(
        self, df: DataFrame, kind: str, first_batch: int, name: str, rebalance: bool
    ) -> None:
        """Write a batch or run, sorted by the first column so that Parquet statistics allow data skipping on it."""
        path = f"{self.folder}/{kind}-{first_batch:08d}-{uuid.uuid4().hex[:8]}-{name}"
        df = df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )
        df = df.withColumn("part", self.part)
        df = df.hint("rebalance", "part") if rebalance else df
        df.sortWithinPartitions("part", df.columns[0]).write.partitionBy(
            "part"
        ).parquet(path)
        self._register(path)

    def _register(self, path: str) -> None:
        kind, first_batch, _, name = path.rsplit("/", 1)[1].split("-", 3)
        if kind == "batch":
            self._batches[name] = _BatchFolder(
                self.spark, path, int(first_batch), int(first_batch) + 1
            )
        else:
            self._runs.append(
                _BatchFolder(self.spark, path, int(first_batch), int(name))
            )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable(AppendTable):
    """An append-only log keyed by its first column, a bigint id. ``compact_fn`` reduces rows during compaction."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._id = StructType.fromDDL(schema).names[0]
        super().__init__(
            spark, folder, schema, id_range_partition(f"bigint({self._id})")
        )
        self._condense = compact_fn or self._condense

    def update(
        self,
        label: str,
        incoming_df: DataFrame,
        diff_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Append ``diff_fn(incoming_df, existing_df)``, where ``existing_df`` has the stored rows for the incoming ids.

        The scan is pruned to those ids' partitions and range. Small id sets are broadcast to avoid a shuffle.
        """
        if label in self._batches:
            return
        lookup = LookupTable(
            incoming_df,
            [self._id],
            parts=collect_set(self.part),
            low=F.min(self._id),
            high=F.max(self._id),
        )
        partitions, min_id, max_id = (
            lookup.measured[name] for name in ("parts", "low", "high")
        )
        existing_df = lookup.attach_to(
            self.read(set(partitions)).filter(col(self._id).between(min_id, max_id)),
            "left_semi",
        )
        self.commit(label, diff_fn(lookup.table, existing_df), len(partitions))


class SnapshotTable(AppendTable):
    """A table in which each batch is a full snapshot that replaces the previous one."""

    def _live_parts(self, first_batch: int) -> list[tuple[int, str]]:
        return super()._live_parts(max(len(self._batches) - 1, first_batch))

    def _compact(self) -> None:
        """Skip compaction, since only the latest batch is read."""


class CountTable(AppendTable):
    """Running totals: the ``counters`` of a batch are added to those stored under the same key.

    A batch replaces only the partitions it has rows in; other partitions are neither read nor rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key_schema: str,
        counters: Sequence[str],
        part: Column,
    ):
        super().__init__(
            spark,
            folder,
            ", ".join([key_schema, *(f"{name} bigint" for name in counters)]),
            part,
        )
        self._keys = StructType.fromDDL(key_schema).names
        self._counters = counters

    def add(self, label: str, deltas_df: DataFrame) -> None:
        if label in self._batches:
            return
        deltas_df, metrics = materialize_measured(
            self._summed(deltas_df), parts=collect_set(self.part)
        )
        partitions = set(metrics["parts"])
        self.commit(
            label,
            self._summed(self.read(partitions).unionByName(deltas_df)),
            len(partitions),
        )

    def _live_parts(self, first_batch: int) -> list[tuple[int, str]]:
        return list(dict(super()._live_parts(first_batch)).items())

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._keys).agg(
            *(F.sum(name).alias(name) for name in self._counters)
        )
