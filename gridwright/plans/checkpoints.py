"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without it. It then gets a new folder, which is removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridwright-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the outputs of one run."""
    return f"{shared_folder(spark)}/gridwright/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage. Use for results that are read multiple times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint like ``materialize``, and compute aggregates over all rows in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = materialize_measured(rows, n=count("*"))
    return checkpointed, metrics["n"]
