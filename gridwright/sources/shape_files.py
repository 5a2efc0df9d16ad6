"""Read and write spatial layers as text files."""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridwright.functions import geojson
from gridwright.functions.polygons import polygon_bounds
from gridwright.geometry import Kind
from gridwright.plans.shaping import with_min_partitions
from gridwright.sources.files import glob_paths, write_table
from gridwright.sources.lines import (
    Parser,
    read_lines,
    read_filtered_lines,
    write_numbered_lines,
)
from gridwright.sources.shape_formats import validate_format, parse_shapes


@dataclass(frozen=True)
class TextSource:
    """A file, folder or glob whose lines share one format. ``numbered`` lines are prefixed with their id."""

    path: str
    file_format: str = "csv"
    field_offset: int = 0
    numbered: bool = False

    def __post_init__(self) -> None:
        validate_format(self.file_format)
        if self.field_offset < 0:
            raise ValueError(
                f"fields count from 0, so the offset cannot be {self.field_offset}"
            )


@dataclass(frozen=True)
class LoadedLayer:
    """One row per input line. ``status`` is either ``ok``, with a shape, or ``quarantine``, with a ``reason``."""

    lines: DataFrame

    @property
    def shapes(self) -> DataFrame:
        """The valid rows as a layer."""
        return _with_bounds(
            self.lines.filter("status = 'ok'").drop("status", "reason", "source_file")
        )

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.filter("status = 'quarantine'").select(
            "line_id", "source_file", "reason", "user_data"
        )


def read_layer(
    spark: SparkSession,
    kind: Kind,
    sources: Sequence[TextSource],
    partitions: int | None = None,
) -> LoadedLayer:
    """Parse every line into a shape, keeping the raw line as ``user_data``.

    ``partitions`` is the minimum partition count across all sources; inputs with more splits are not coalesced.
    """
    parsers = _build_parsers(kind, sources, partitions)
    return _union_parsed_sources(
        read_lines(spark, source.path, source.numbered, parse)
        for source, parse in parsers
    )


def read_filtered_layer(
    spark: SparkSession,
    kind: Kind,
    sources: Sequence[TextSource],
    flag_fn: Parser,
    k: int = 0,
    partitions: int | None = None,
) -> LoadedLayer:
    """Parse the files once, checkpointing only the malformed lines and the shapes selected by ``flag_fn``.

    ``flag_fn`` takes a layer and adds the columns described in ``lines.read_filtered_lines``.
    """

    def parse_and_flag(parse: Parser, lines: DataFrame) -> DataFrame:
        return flag_fn(_with_bounds(parse(lines))).withColumn(
            "wanted", expr("reason IS NOT NULL OR wanted")
        )

    parsers = _build_parsers(kind, sources, partitions)
    return _union_parsed_sources(
        read_filtered_lines(
            spark, source.path, source.numbered, partial(parse_and_flag, parse), k
        )
        for source, parse in parsers
    )


def load_layer(
    spark: SparkSession,
    kind: Kind,
    sources: Sequence[TextSource],
    output_dir: str,
    name: str | None = None,
    partitions: int | None = None,
) -> LoadedLayer:
    """Parse the files once and write the valid and quarantined rows to ``output_dir/name``, partitioned by status."""
    lines = read_layer(spark, kind, sources, partitions).lines
    return LoadedLayer(
        write_table(lines, output_dir, name or kind, split_by=["status"])
    )


def export_geojson(points: DataFrame, output_dir: str) -> DataFrame:
    """Export exactly one GeoJSON line per point to ``output_dir/geojson`` and return the points with their GeoJSON.

    The export is idempotent: a rerun appends only missing lines. Nothing is deleted, so ``FileExistsError`` is raised
    if the folder contains any other lines.
    """
    spark = points.sparkSession
    folder = f"{output_dir}/geojson"
    exported_df = points.withColumn("geojson", geojson.format_point("x", "y"))
    missing_df = exported_df.select("geojson")
    if glob_paths(spark, folder, "[^_.]*"):
        existing_df = spark.read.text(folder)
        if not existing_df.exceptAll(missing_df).isEmpty():
            raise FileExistsError(
                f"{folder} holds lines of other points; export to another folder"
            )
        missing_df = missing_df.exceptAll(existing_df)
    missing_df.write.mode("append").text(folder)
    return exported_df


def unpack_archive(
    lines: DataFrame, folder: str, name: str, empty_as: str = "csv"
) -> list[TextSource]:
    """Restore archived lines (``line_id, line_text, file_format, field_offset``) as files, one source per layout."""
    path = write_numbered_lines(
        lines, folder, name, split_by=["file_format", "field_offset"]
    )
    layout_paths = glob_paths(lines.sparkSession, path, "file_format=*/field_offset=*")
    matches = [
        re.search(r"file_format=([^/]+)/field_offset=([^/]+)$", layout_path)
        for layout_path in layout_paths
    ]
    sources = [
        TextSource(match.string, match[1], int(match[2]), numbered=True)
        for match in matches
    ]
    return sources or [TextSource(path, empty_as, numbered=True)]


def _build_parsers(
    kind: Kind, sources: Sequence[TextSource], partitions: int | None
) -> list[tuple[TextSource, Parser]]:
    def parse(source: TextSource, raw_df: DataFrame) -> DataFrame:
        lines = (
            with_min_partitions(raw_df, math.ceil(partitions / len(sources)))
            if partitions
            else raw_df
        )
        return parse_shapes(lines, kind, source.file_format, source.field_offset)

    return [(source, partial(parse, source)) for source in sources]


def _union_parsed_sources(parsed_dfs: Iterable[DataFrame]) -> LoadedLayer:
    lines = reduce(DataFrame.unionByName, parsed_dfs).withColumnRenamed(
        "line_text", "user_data"
    )
    return LoadedLayer(
        lines.withColumn("status", expr("IF(reason IS NULL, 'ok', 'quarantine')"))
    )


def _with_bounds(df: DataFrame) -> DataFrame:
    return df.withColumns(polygon_bounds()._asdict()) if "rings" in df.columns else df
