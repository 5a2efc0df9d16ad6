"""Streaming sources backed by folders and tables, and a micro-batch runner for streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from gridwright.plans.limits import SHUFFLE_PARTITIONS
from gridwright.sources.files import list_inputs, write_parquet
from gridwright.sources.lines import (
    extract_numbered_lines,
    extract_plain_lines,
    write_numbered_lines,
)


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int, numbered: bool = False
) -> DataFrame:
    """Stream lines from text files as they arrive in a folder. Pass each batch to ``lines.number_within_files``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return (
        extract_numbered_lines(reader.text(path, lineSep="\n"))
        if numbered
        else extract_plain_lines(reader.text(path))
    )


def replay_table(df: DataFrame, key: str, folder: str, n_batches: int) -> DataFrame:
    """Replay a table as about ``n_batches`` micro-batches, hash-partitioned by ``key``, to backfill a streaming job."""
    files = write_parquet(
        _assign_batches(df, key, n_batches), f"{folder}/feed", split_by=["_batch"]
    ).inputFiles()
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", _files_per_batch(files, n_batches)
    )
    return reader.parquet(f"{folder}/feed").select(*df.columns)


def replay_lines(lines: DataFrame, folder: str, n_batches: int) -> DataFrame:
    """Replay an archive of raw lines as a stream of text files, like ``replay_table``."""
    path = write_numbered_lines(
        _assign_batches(lines, "line_id", n_batches),
        folder,
        "feed",
        split_by=["_batch"],
    )
    return read_line_stream(
        lines.sparkSession,
        path,
        _files_per_batch(list_inputs(lines.sparkSession, path), n_batches),
        numbered=True,
    )


def run_batches(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``process_batch`` on every micro-batch, with a label that is stable across retries."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"stream-{batch_id}")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query's state partition count is fixed by the session's shuffle partition setting when it first starts.
    conf = stream_df.sparkSession.conf
    original_partitions = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, state_partitions or original_partitions)
    try:
        query = writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _assign_batches(df: DataFrame, key: str, n_batches: int) -> DataFrame:
    return df.withColumn("_batch", pmod(F.hash(key), n_batches))


def _files_per_batch(files: list[str], n_batches: int) -> int:
    return max(math.ceil(len(files) / n_batches), 1)
