"""Spatial and spatiotemporal jobs on Spark. Each job writes its tables and files to the output directory."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gridwright.geometry import Box, Point
from gridwright.jobs import file_joins, file_queries
from gridwright.jobs.hotspot_report import report_hot_spots
from gridwright.jobs.trip_ingest import TripLoader
from gridwright.jobs.trip_merge import CurrentCellCounts
from gridwright.operators.grids import GRID_TYPES
from gridwright.operators.ranges import PREDICATES
from gridwright.queries.index import all_queries
from gridwright.session import build_session
from gridwright.sources.files import write_table
from gridwright.sources.geometry_parts import load_parts
from gridwright.sources.shape_files import TextSource, export_geojson, load_layer
from gridwright.sources.shape_formats import FORMATS, SUPPORTED_KINDS
from gridwright.sources.spatial_store import SpatialStore
from gridwright.streaming.feeds import read_line_stream
from gridwright.streaming.trip_counts import count_trip_lines

log = logging.getLogger(__name__)

DEFAULT_NEIGHBOURS = 1000
DEFAULT_FILES_PER_BATCH = 1000


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid or missing arguments, print usage without starting Spark."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridwright").setLevel(logging.INFO)
    args.run(build_session(f"gridwright {args.job}", args.master), args)


def hotspots(spark: SparkSession, args: Namespace) -> None:
    """Report the top 50 spatiotemporal hotspot cells in raw trip CSV files."""
    report_hot_spots(spark, args.input, args.output, whole_numbers=args.whole_numbers)


def ingest_trips(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load raw trip CSV files into a typed table."""
    log.info("loaded %d new files", TripLoader(spark, args.output).load(args.input))


def merge_trips(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet batch of trip records into the current trips and their cell counts."""
    CurrentCellCounts(spark, args.output).merge(
        args.label, spark.read.parquet(args.input)
    )


def watch_trips(spark: SparkSession, args: Namespace) -> None:
    """Stream raw trip CSV files from a directory and maintain pickup counts per cell and date."""
    count_trip_lines(
        read_line_stream(spark, args.input, args.files_per_batch),
        args.output,
        args.interval,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a text file of shapes into a typed table, quarantining malformed lines."""
    loaded = load_layer(
        spark,
        args.kind,
        _get_input_sources(args),
        args.output,
        partitions=args.partitions,
    )
    log.info(
        "loaded %d shapes and quarantined %d lines",
        loaded.shapes.count(),
        loaded.quarantine.count(),
    )


def parts(spark: SparkSession, args: Namespace) -> None:
    """Split the geometries of a GeoJSON or WKT file into single points, lines and polygons."""
    load_parts(spark, _get_input_sources(args), args.output)


def to_geojson(spark: SparkSession, args: Namespace) -> None:
    """Convert a text file of points to newline-delimited GeoJSON."""
    export_geojson(
        load_layer(spark, "points", _get_input_sources(args), args.output).shapes,
        args.output,
    )


def in_range(spark: SparkSession, args: Namespace) -> None:
    """Run a range query on a text file of shapes."""
    window = _window(args.window)
    file_queries.range_job(
        spark,
        args.kind,
        _get_input_sources(args),
        window,
        args.output,
        args.partitions,
        args.predicate,
    )


def nearest(spark: SparkSession, args: Namespace) -> None:
    """Find the k nearest neighbours of a point in a text file of shapes."""
    file_queries.nearest_job(
        spark,
        args.kind,
        _get_input_sources(args),
        Point(*args.point),
        args.k,
        args.output,
        args.partitions,
    )


def store(spark: SparkSession, args: Namespace) -> None:
    """Load a text file of shapes into OUTPUT/store, sorted for spatial locality."""
    file_queries.store_job(
        spark, args.kind, _get_input_sources(args), args.output, args.partitions
    )


def stored_range(spark: SparkSession, args: Namespace) -> None:
    """Run one or more range queries on a spatial store."""
    spatial_store = SpatialStore.open(spark, args.input)
    windows = [_window(corners) for corners in args.window]
    write_table(
        file_queries.query_store_ranges(
            spatial_store, windows, "line_id", args.predicate
        ),
        args.output,
        "matches",
    )


def stored_nearest(spark: SparkSession, args: Namespace) -> None:
    """Find the k nearest neighbours of one or more points in a spatial store."""
    spatial_store = SpatialStore.open(spark, args.input)
    points = [Point(*coords) for coords in args.point]
    write_table(
        file_queries.query_store_nearest(spatial_store, points, args.k, "line_id"),
        args.output,
        "nearest",
    )


def join(spark: SparkSession, args: Namespace) -> None:
    """Spatially join two text files, listing the distinct shapes that match each distinct window."""
    file_joins.join_job(
        spark,
        args.kind,
        _get_input_sources(args),
        [TextSource(args.windows, args.windows_format, args.windows_offset)],
        args.output,
        partitions=args.partitions,
        grid_type=args.grid_type,
        predicate=args.predicate,
        window_kind=args.windows_kind,
    )


def distance_join(spark: SparkSession, args: Namespace) -> None:
    """Join two text files by distance, listing the distinct shapes near each distinct point."""
    centres = [TextSource(args.centres, args.centres_format, args.centres_offset)]
    file_joins.distance_join_job(
        spark,
        args.kind,
        _get_input_sources(args),
        centres,
        args.radius,
        args.output,
        args.partitions,
    )


def partition(spark: SparkSession, args: Namespace) -> None:
    """Load a text file of shapes into OUTPUT/cells, partitioned by grid cell for reuse across joins."""
    file_joins.partition_job(
        spark,
        args.kind,
        _get_input_sources(args),
        args.grid_type,
        args.partitions,
        args.output,
    )


def stored_join(spark: SparkSession, args: Namespace) -> None:
    """Spatially join a partitioned layer to a text file, listing the shapes that match each distinct window."""
    windows = [TextSource(args.windows, args.windows_format, args.windows_offset)]
    file_joins.stored_join_job(
        spark, args.input, windows, args.output, args.predicate, args.windows_kind
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of the standard tables and write the result to OUTPUT/NAME."""
    write_table(all_queries()[args.name](spark, args.input), args.output, args.name)


def _get_input_sources(args: Namespace) -> list[TextSource]:
    return [TextSource(args.input, args.format, args.offset)]


def _window(corners: Sequence[float]) -> Box:
    xs, ys = corners[::2], corners[1::2]
    return Box(min(xs), min(ys), max(xs), max(ys))


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridwright", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        handler: Callable[[SparkSession, Namespace], None], *extra_inputs: str
    ) -> ArgumentParser:
        job_parser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for name in ("input", *extra_inputs):
            job_parser.add_argument(name, help="file, folder or glob")
        job_parser.add_argument("output", help="folder")
        job_parser.set_defaults(run=handler)
        return job_parser

    _add_trip_jobs(add_job)
    _add_shape_jobs(add_job)
    _add_join_jobs(add_job)

    job_parser = add_job(query)
    queries = all_queries()
    job_parser.add_argument("--name", required=True, choices=queries, metavar="NAME")
    job_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    return parser


def _add_trip_jobs(add_job: Callable[..., ArgumentParser]) -> None:
    add_job(hotspots).add_argument(
        "--whole-numbers", action="store_true", help="score with whole-number divisions"
    )
    add_job(ingest_trips)
    add_job(merge_trips).add_argument(
        "--label", required=True, help="names the delivery, which is merged only once"
    )

    job_parser = add_job(watch_trips)
    job_parser.add_argument(
        "--files-per-batch", type=_count, default=DEFAULT_FILES_PER_BATCH
    )
    job_parser.add_argument(
        "--interval",
        help="keep running and look this often, such as '1 minute'; else stop when done",
    )


def _add_shape_jobs(add_job: Callable[..., ArgumentParser]) -> None:
    _add_format_args(add_job(to_geojson))
    job_parser = add_job(parts)
    job_parser.add_argument("--format", choices=("geojson", "wkt"), required=True)
    job_parser.add_argument(
        "--offset", type=int, default=0, help="field, from 0, that holds the WKT"
    )
    _add_shape_input_args(add_job(load))
    _add_shape_input_args(add_job(store))

    job_parser = _add_shape_input_args(add_job(in_range))
    _add_window_args(job_parser, action="store", predicate="contains")
    _add_window_args(add_job(stored_range), action="append", predicate="meets")

    job_parser = _add_shape_input_args(add_job(nearest))
    _add_knn_args(job_parser, action="store")
    _add_knn_args(add_job(stored_nearest), action="append")


def _add_join_jobs(add_job: Callable[..., ArgumentParser]) -> None:
    job_parser = _add_shape_input_args(
        add_job(join, "windows"), file_joins.DEFAULT_PARTITIONS
    )
    _add_window_input_args(job_parser)
    job_parser.add_argument(
        "--grid-type",
        choices=GRID_TYPES,
        help="also key the join by the cells of such a grid",
    )

    job_parser = _add_shape_input_args(
        add_job(partition), file_joins.DEFAULT_PARTITIONS
    )
    job_parser.add_argument("--grid-type", choices=GRID_TYPES, default="rtree")
    _add_window_input_args(add_job(stored_join, "windows"))

    job_parser = _add_shape_input_args(
        add_job(distance_join, "centres"), file_joins.DEFAULT_PARTITIONS
    )
    _add_format_args(job_parser, prefix="centres-")
    job_parser.add_argument("--radius", type=float, required=True)


def _add_shape_input_args(
    job_parser: ArgumentParser, partitions: int | None = None
) -> ArgumentParser:
    job_parser.add_argument("--kind", choices=SUPPORTED_KINDS, required=True)
    _add_format_args(job_parser)
    job_parser.add_argument(
        "--partitions",
        type=_count,
        default=partitions,
        help="least number of partitions",
    )
    return job_parser


def _add_window_input_args(job_parser: ArgumentParser) -> None:
    _add_format_args(job_parser, prefix="windows-")
    job_parser.add_argument(
        "--windows-kind", choices=("boxes", "polygons"), default="boxes"
    )
    job_parser.add_argument("--predicate", choices=PREDICATES, default="contains")


def _add_format_args(job_parser: ArgumentParser, prefix: str = "") -> None:
    job_parser.add_argument(f"--{prefix}format", choices=FORMATS, default="csv")
    job_parser.add_argument(
        f"--{prefix}offset",
        type=int,
        default=0,
        help="field, from 0, where the geometry starts",
    )


def _add_window_args(job_parser: ArgumentParser, action: str, predicate: str) -> None:
    job_parser.add_argument(
        "--window",
        type=float,
        nargs=4,
        metavar=("X1", "Y1", "X2", "Y2"),
        action=action,
        required=True,
    )
    job_parser.add_argument("--predicate", choices=PREDICATES, default=predicate)


def _add_knn_args(job_parser: ArgumentParser, action: str) -> None:
    job_parser.add_argument(
        "--point", type=float, nargs=2, metavar=("X", "Y"), action=action, required=True
    )
    job_parser.add_argument(
        "-k", type=_count, default=DEFAULT_NEIGHBOURS, help="number of neighbours"
    )


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(
            f"expected a whole number above 0, found {text!r}"
        )
    return int(text)
