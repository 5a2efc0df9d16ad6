"""Read and write web pages as a WARC archive of seekable Zstandard bundles with deduplicated payloads.

    <folder>/bundles/<hash>.warc.zst   records in independent frames, and a seek table (see ``seekable``)
    <folder>/index/                    Parquet: record_id, page_id, refers_to, bundle, frame, offset in the frame, length

Tasks write the bundles, and Spark commits the index after all tasks finish. The index is the source of truth,
so orphaned files from failed or retried tasks are harmless.
"""

import os
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, length, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwright.llm.batches import slice_by_bytes
from gridwright.llm.seekable import BundleWriter, open_bundle
from gridwright.llm.warc_records import (
    NO_URL,
    format_record,
    parse_record,
    revisited_id,
)
from gridwright.plans.checkpoints import materialize
from gridwright.plans.limits import shuffle_partitions
from gridwright.plans.skew import join_lookup

INDEX_SCHEMA = "record_id string, page_id bigint, refers_to string, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = """record_id string, record_type string, page_id bigint, url string, digest string, refers_to string,
    payload binary"""

# Adjacent frames are read by the same task, in groups of at most this many.
FRAMES_PER_READ = 16
_CHUNK_BYTES = 1 << 21


def write_archive(
    pages: DataFrame,
    folder: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 128 << 20,
    level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to a new archive, and return its index.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest page_id (nulls last, ties broken by url) becomes
    a response record and the others become revisit records. Duplicate rows produce duplicate records, a null url is
    written as ``about:invalid``, other columns are ignored, and empty input produces an empty archive.

    Frame and bundle sizes are measured before compression, and a record is never split, regardless of size.
    ``captured`` is the record timestamp and defaults to now. On a cluster, ``folder`` must be a URI that every
    executor can write to.
    """
    folder = _resolve_path(folder)
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.selectExpr(
        "bigint(page_id) page_id",
        "string(url) url",
        "binary(coalesce(string(html), '')) payload",
    )
    df = df.selectExpr("*", "length(payload) size", "sha2(payload, 256) digest")
    page_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    duplicates_df = (
        df.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    records_df = (
        join_lookup(df, duplicates_df, ["digest"])
        .withColumn("original", when(col("first") != page_key, col("first")))
        .selectExpr(
            "page_id",
            "url",
            "size",
            "digest",
            "original",
            "if(original IS NULL, payload, NULL) payload",
        )
    )
    options = {
        "date": date,
        "frame_bytes": frame_bytes,
        "bundle_bytes": bundle_bytes,
        "level": level,
    }
    write_partition = partial(
        _write_bundles,
        folder=f"{folder}/bundles",
        schema=_arrow_schema(INDEX_SCHEMA),
        **options,
    )
    records_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{_resolve_path(folder)}/index")


def read_records(entries_df: DataFrame, folder: str) -> DataFrame:
    """Return the records for the given index entries as ``RECORD_SCHEMA`` rows, reading only the frames needed."""
    read_partition = partial(
        _read_frames,
        folder=f"{_resolve_path(folder)}/bundles",
        schema=_arrow_schema(RECORD_SCHEMA),
    )
    return (
        entries_df.select("bundle", "frame", "offset")
        .repartition(
            shuffle_partitions(entries_df.sparkSession),
            "bundle",
            expr(f"frame DIV {FRAMES_PER_READ}"),
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def read_pages(entries_df: DataFrame, folder: str) -> DataFrame:
    """Return the page (page_id, url, html) for each given index entry, with the url as stored in its record.

    A revisit gets the html of the response it refers to, which need not be in ``entries_df``. That response is looked
    up in the index by record ID and read once for all of its revisits. The html of other responses is not shuffled.
    """
    responses_df = entries_df.where("refers_to IS NULL")
    revisits_df = entries_df.where("refers_to IS NOT NULL")
    original_ids_df = revisits_df.selectExpr("refers_to record_id").distinct()
    originals_df = (
        read_index(entries_df.sparkSession, folder)
        .join(original_ids_df, "record_id")
        .dropDuplicates(["record_id"])
    )
    payloads_df = read_records(originals_df, folder).selectExpr(
        "record_id refers_to", "payload"
    )
    resolved_df = join_lookup(
        materialize(read_records(revisits_df, folder).drop("payload")),
        payloads_df,
        ["refers_to"],
    )
    pages = read_records(responses_df, folder).unionByName(resolved_df)
    return pages.selectExpr(
        "page_id", f"nullif(url, '{NO_URL}') url", "string(payload) html"
    )


def summarize_records(records_df: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and refers_to (the original's page_id) per record.

    Sizes and digests are computed from the payloads as read. A revisit takes them from the response it refers to,
    and they are null if that response is not in ``records_df``.
    """
    metadata_df = materialize(
        records_df.withColumns(
            {"size": length("payload").cast("bigint"), "sha256": sha2("payload", 256)}
        ).select("record_id", "record_type", "page_id", "refers_to", "size", "sha256")
    )
    responses_df = metadata_df.where("record_type = 'response'")
    revisits_df = metadata_df.where("record_type = 'revisit'")
    originals_df = (
        responses_df.selectExpr(
            "record_id refers_to", "page_id original", "size", "sha256"
        )
        .join(revisits_df.select("refers_to").distinct(), "refers_to")
        .distinct()
    )
    resolved_df = join_lookup(
        revisits_df.drop("size", "sha256"), originals_df, ["refers_to"]
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).selectExpr(
        "page_id",
        "size payload_bytes",
        "sha256 payload_digest",
        "record_type",
        "original refers_to",
    )


def _resolve_path(folder: str) -> str:
    """Convert a path without a scheme to an absolute file URI, so Spark and the tasks resolve the same location."""
    return (
        folder.rstrip("/")
        if urlsplit(folder).scheme
        else f"file://{os.path.abspath(folder)}"
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    schema: pa.Schema,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"], _CHUNK_BYTES)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    for first_page in pages:
        bundle = BundleWriter(frame_bytes, level)
        entries = []
        bytes_written = 0
        for page in chain([first_page], pages):
            identifier, record = format_record(page, date)
            entries.append(
                (
                    identifier,
                    page["page_id"],
                    revisited_id(page),
                    *bundle.add(record),
                    len(record),
                )
            )
            bytes_written += len(record)
            if bytes_written >= bundle_bytes:
                break
        record_ids, page_ids, original_ids, *location_columns = map(list, zip(*entries))
        bundle_names = [bundle.save(folder, ".warc.zst")] * len(entries)
        yield pa.record_batch(
            [record_ids, page_ids, original_ids, bundle_names, *location_columns],
            schema=schema,
        )


def _read_frames(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for entry in zip(*(column.to_pylist() for column in batch.columns))
    )
    for bundle_name, bundle_entries in groupby(entries, itemgetter(0)):
        with open_bundle(folder, bundle_name) as bundle:
            for frame_index, frame_entries in groupby(bundle_entries, itemgetter(1)):
                frame = bundle.frame(frame_index)
                yield pa.RecordBatch.from_pylist(
                    [parse_record(frame, offset)[0] for *_, offset in frame_entries],
                    schema,
                )
