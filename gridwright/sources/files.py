"""Write outputs and list files on any file system that Spark supports.

Nothing is ever deleted. Each write creates a new numbered table version (``<name>/v00001`` and so on), and
readers use the latest complete version. A rerun therefore replaces a result atomically, and a failed run
leaves the last successful result in place.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Marker file that Spark creates once a folder is fully written.
SUCCESS_MARKER = "_SUCCESS"
_VERSION_DIGITS = 5
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


def write_table(
    df: DataFrame, folder: str, name: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new version of the Parquet table ``folder/name`` and read it back."""
    return write_parquet(
        df, next_version_path(df.sparkSession, f"{folder}/{name}"), split_by
    )


def read_latest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest complete version of the Parquet table ``folder/name``."""
    return spark.read.parquet(latest_version_path(spark, f"{folder}/{name}"))


def write_parquet(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write to a path that must not exist yet, then read the data back so downstream steps do not recompute it."""
    df.write.partitionBy(*split_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_text_table(
    lines: DataFrame, folder: str, name: str, split_by: Sequence[str] = ()
) -> str:
    """Write a single text column as a new version of ``folder/name`` and return that version's path."""
    path = next_version_path(lines.sparkSession, f"{folder}/{name}")
    lines.write.partitionBy(*split_by).text(path)
    return path


def write_report(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text to a single file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def next_version_path(spark: SparkSession, table_path: str) -> str:
    """Return the path for the next version. Paths of incomplete versions are never reused."""
    versions = [
        int(path[-_VERSION_DIGITS:])
        for path in glob_paths(spark, table_path, _VERSION_GLOB)
    ]
    return f"{table_path}/v{max(versions, default=0) + 1:0{_VERSION_DIGITS}d}"


def latest_version_path(
    spark: SparkSession, table_path: str, marker: str = SUCCESS_MARKER
) -> str:
    """Return the path of the latest version that contains the ``marker`` file."""
    marker_paths = glob_paths(spark, table_path, f"{_VERSION_GLOB}/{marker}")
    if not marker_paths:
        raise FileNotFoundError(
            f"{table_path} has no complete version; it has to be written first"
        )
    return marker_paths[-1].removesuffix(f"/{marker}")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_inputs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted input files that Spark would read for a file, folder or glob."""
    return sorted(map(unquote, spark.read.text(path).inputFiles()))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a string. PySpark has no public API to list or write single files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
