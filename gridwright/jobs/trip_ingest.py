"""Incrementally ingest raw trip files into a typed table, loading each file once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gridwright.plans.shaping import create_local_table
from gridwright.sources.batch_tables import AppendTable
from gridwright.sources.files import escape_glob, glob_paths, list_inputs, write_parquet
from gridwright.sources.lines import read_lines
from gridwright.sources.trip_files import TRIP_FIELDS, first_line, parse_trips
from gridwright.taxi import in_study_area

_SCHEMA = """line_id bigint, source_file string, line_text string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,
    passenger_count int, pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double,
    fare_amount double, load int, status string, pickup_date date"""
_PARTITION_COLUMNS = ("status", "pickup_date")


class TripLoader:
    """Maintains ``folder/lines``, partitioned by load, status and (for valid trips) pick-up date, and a file ledger.

    A line's ``status`` is header, unreadable, outside (the study area) or ok. The first line ever loaded,
    and any identical line, is a header. Ids for unnumbered lines continue from the previous load.
    A load is committed once its files are in the ledger; an uncommitted load is ignored, and the next
    call reloads its files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self._lines = spark, f"{folder}/lines"
        self._ledger = AppendTable(
            spark,
            f"{folder}/files",
            "source_file string, header string, last_line_id bigint",
        )

    def load(self, path: str, numbered: bool = False) -> int:
        """Load any new files under ``path`` and return the number of files loaded."""
        ledger = self._ledger.read()
        input_files = create_local_table(
            self.spark, zip(list_inputs(self.spark, path)), "source_file string"
        )
        new_files = sorted(
            file
            for (file,) in input_files.join(
                ledger, "source_file", "left_anti"
            ).collect()
        )
        if not new_files:
            return 0
        header, last_id = ledger.agg(F.max("header"), F.max("last_line_id")).first()
        lines = read_lines(
            self.spark,
            list(map(escape_glob, new_files)),
            numbered,
            first_id=(last_id or 0) + 1,
        )
        header, load_id = header or first_line(lines), self._next_load()
        classified = _classify(lines, header).hint("rebalance", *_PARTITION_COLUMNS)
        [last_id] = (
            write_parquet(
                classified, f"{self._lines}/load={load_id}", _PARTITION_COLUMNS
            )
            .agg(F.max("line_id"))
            .first()
        )
        entries = create_local_table(
            self.spark,
            [(file, header, last_id) for file in new_files],
            self._ledger.schema,
        )
        self._ledger.commit(str(load_id), entries.coalesce(1))
        return len(new_files)

    def lines(self) -> DataFrame:
        """Return all lines from committed loads, regardless of status."""
        load_paths = [f"{self._lines}/load={label}" for label in self._ledger.labels]
        if not load_paths:
            return create_local_table(self.spark, [], _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA)
            .option("basePath", self._lines)
            .parquet(*load_paths)
        )

    def trips(self) -> DataFrame:
        return self.lines().filter("status = 'ok'").drop("status", "line_text")

    def quarantine(self) -> DataFrame:
        quarantined = self.lines().filter("status IN ('unreadable', 'outside')")
        return quarantined.select("line_id", "source_file", "status", "line_text")

    def _next_load(self) -> int:
        return 1 + max(
            (
                int(path.rsplit("=", 1)[1])
                for path in glob_paths(self.spark, self._lines, "load=*")
            ),
            default=-1,
        )


def _classify(lines: DataFrame, header: str | None) -> DataFrame:
    """Parse lines into typed columns and assign each a status. The raw text is set to null for valid trips."""
    status = (
        when(col("line_text") == lit(header), "header")
        .when(~col("readable"), "unreadable")
        .when(~in_study_area(), "outside")
        .otherwise("ok")
    )
    classified = parse_trips(lines).withColumn("status", status)
    return classified.selectExpr(
        "line_id",
        "source_file",
        "IF(status = 'ok', NULL, line_text) AS line_text",
        *(f"IF(status = 'header', NULL, {name}) AS {name}" for name in TRIP_FIELDS),
        "status",
        "IF(status = 'ok', date(pickup_ts), NULL) AS pickup_date",
    )
