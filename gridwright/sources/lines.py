"""Read text files with line numbers, so that malformed lines can be quarantined and traced to their source.

Plain files are numbered consecutively from 1 across all files, in path order. Numbered files include
their own ids, as ``<line_id><tab><text>``; archives of raw lines are exported in that format.

A plain line's number is known only after all preceding input splits have been counted. Lines are therefore
scanned with provisional ids, parsed and filtered, and only the remaining data is checkpointed and renumbered.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    stack,
    struct,
    when,
    xxhash64,
)

from gridwright.plans.checkpoints import materialize
from gridwright.plans.limits import shuffle_partitions
from gridwright.plans.shaping import create_local_table
from gridwright.plans.skew import join_lookup
from gridwright.sources.files import write_text_table

LINE_SCHEMA = "line_id bigint, source_file string, line_text string"

Parser = Callable[[DataFrame], DataFrame]

_SPLIT_KEY_COLUMNS = ["source_file", "_block"]
# A provisional id stores the row index within its partition in this many low bits, and the partition id above them.
_PARTITION_ID_SHIFT = 33


def read_lines(
    spark: SparkSession,
    paths: str | list[str],
    numbered: bool = False,
    parse: Parser = lambda lines: lines,
    parse_once: bool = False,
    first_id: int = 1,
) -> DataFrame:
    """Read each line as ``line_id``, ``source_file`` and ``line_text``. Plain lines are numbered from ``first_id``.

    ``parse`` may add or replace columns but must keep every row. Plain lines are checkpointed before
    numbering, and parsing first keeps that checkpoint small. Numbered lines are checkpointed only
    if ``parse_once`` is set, which helps when the result is reused.
    """
    parsed_df = parse(_scan(spark, paths, numbered))
    if numbered:
        return (
            materialize(parsed_df.drop("_block"))
            if parse_once
            else parsed_df.drop("_block")
        )
    checkpointed_df = materialize(parsed_df)
    return _renumber(checkpointed_df, checkpointed_df, first_id)


def read_filtered_lines(
    spark: SparkSession,
    paths: str | list[str],
    numbered: bool,
    parse: Parser,
    k: int = 0,
) -> DataFrame:
    """Parse all lines in a single pass and checkpoint only the selected ones, preserving their line numbers.

    ``parse`` must keep every row and add a boolean ``wanted`` column. If ``k`` is set, it must also add ``cost``, and
    the result then includes at least the ``k`` lowest-cost unflagged lines, with ties broken by line order.
    """
    parsed_df = parse(_scan(spark, paths, numbered))
    line = struct(
        *(name for name in parsed_df.columns if name not in ("wanted", "cost"))
    )
    checkpointed_df = materialize(
        _select_flagged_and_top_k_lines(parsed_df, line, k)
        if k
        else _select_flagged_lines(parsed_df, line)
    )
    selected_df = checkpointed_df.filter("line IS NOT NULL").select("line.*")
    return (
        selected_df.drop("_block")
        if numbered
        else _renumber(selected_df, checkpointed_df)
    )


def number_within_files(batch_df: DataFrame, parse: Parser) -> DataFrame:
    """Parse and checkpoint a ``streaming.feeds.read_line_stream`` batch. Plain lines are numbered from 1 per file."""
    if "line_id" in batch_df.columns:
        return materialize(parse(batch_df))
    checkpointed_df = materialize(
        parse(batch_df.withColumn("line_id", monotonically_increasing_id()))
    )
    return _renumber(checkpointed_df, checkpointed_df, per_file=True)


def extract_plain_lines(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text source along with its input split."""
    return text_df.selectExpr(
        "_metadata.file_path source_file",
        "_metadata.file_block_start _block",
        "value line_text",
    )


def extract_numbered_lines(text_df: DataFrame) -> DataFrame:
    """Split each line of a batch or streaming text source into its id prefix and its text."""
    return text_df.selectExpr(
        r"bigint(substring_index(value, '\t', 1)) AS line_id",
        "_metadata.file_path AS source_file",
        r"substring(value, instr(value, '\t') + 1) AS line_text",
    )


def write_numbered_lines(
    lines: DataFrame, folder: str, name: str, split_by: Sequence[str] = ()
) -> str:
    """Export ``line_id`` and ``line_text`` as numbered text files and return their folder."""
    text_df = lines.select(
        concat_ws("\t", "line_id", "line_text").alias("value"), *split_by
    )
    return write_text_table(text_df, folder, name, split_by)


def _scan(spark: SparkSession, paths: str | list[str], numbered: bool) -> DataFrame:
    if numbered:
        return extract_numbered_lines(spark.read.text(paths, lineSep="\n")).withColumn(
            "_block", lit(None).cast("bigint")
        )
    return extract_plain_lines(spark.read.text(paths)).select(
        monotonically_increasing_id().alias("line_id"), "*"
    )


def _select_flagged_lines(parsed_df: DataFrame, line: Column) -> DataFrame:
    """Return one row per flagged ``line``. Partial aggregation collapses the unflagged lines to one row per split."""
    return parsed_df.groupBy(
        *_SPLIT_KEY_COLUMNS, when(col("wanted"), line).alias("line")
    ).agg(F.max("line_id").alias("line_id"))


def _select_flagged_and_top_k_lines(
    parsed_df: DataFrame, line: Column, k: int
) -> DataFrame:
    """Return the flagged and lowest-cost lines, plus marker rows with a null ``line`` for each split's last lines.

    A single window ranking handles all three, because each flagged line gets its own window partition. For ``k`` up to
    Spark's window group limit threshold (1,000 by default), each task shuffles only the top ``k`` rows per group.
    """
    bucket = pmod(
        xxhash64(*_SPLIT_KEY_COLUMNS), shuffle_partitions(parsed_df.sparkSession)
    )
    group_key = when(col("wanted"), xxhash64(*_SPLIT_KEY_COLUMNS, "line_id")).otherwise(
        bucket
    )
    candidate = group_key, col("cost").cast("double"), line
    end_marker = (
        xxhash64(*_SPLIT_KEY_COLUMNS),
        -(col("line_id") % (1 << _PARTITION_ID_SHIFT)).cast("double"),
        lit(None),
    )
    stacked_df = parsed_df.select(
        *_SPLIT_KEY_COLUMNS,
        "line_id",
        stack(lit(2), *candidate, *end_marker).alias("race", "cost", "line")
    )
    is_plain = col("_block").isNotNull()
    rank_window = Window.partitionBy("race").orderBy(
        "cost", when(is_plain, col("source_file")), "_block", "line_id"
    )
    ranked_df = stacked_df.filter(is_plain | col("line").isNotNull()).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked_df.filter(col("place") <= k).select(
        *_SPLIT_KEY_COLUMNS, "line_id", "line"
    )


def _renumber(
    lines: DataFrame, markers_df: DataFrame, first_id: int = 1, per_file: bool = False
) -> DataFrame:
    """Convert provisional ids to line numbers. ``markers_df`` must include the last id of each input split.

    Collects one row per split to the driver, which is comparable in size to the file listing.
    """
    split_ends = (
        markers_df.groupBy(_SPLIT_KEY_COLUMNS)
        .agg(F.max("line_id").alias("last"))
        .select("last", *_SPLIT_KEY_COLUMNS)
    )
    id_ranges, next_start = [], 0
    for end_id, *split_key in sorted(split_ends.collect()):
        id_ranges.append(
            (
                *split_key,
                max(next_start, end_id >> _PARTITION_ID_SHIFT << _PARTITION_ID_SHIFT),
                end_id,
            )
        )
        next_start = end_id + 1
    offsets, next_id = [], first_id
    for source_file, block_start, start_id, end_id in sorted(id_ranges):
        next_id = first_id if per_file and block_start == 0 else next_id
        offsets.append((source_file, block_start, next_id - start_id))
        next_id += end_id - start_id + 1
    offsets_df = create_local_table(
        lines.sparkSession, offsets, "source_file string, _block bigint, _shift bigint"
    )
    return (
        join_lookup(lines, offsets_df, _SPLIT_KEY_COLUMNS)
        .withColumn("line_id", expr("line_id + _shift"))
        .drop("_block", "_shift")
    )
