"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches (see ``parity``).

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Count block frequencies across all sketches, with partial aggregation. Prune sets that have more unique blocks
   than the maximum symmetric difference allows. This eliminates most of a corpus.
3. Apply a prefix filter: assign each remaining set to the buckets of its ``difference + 1`` rarest blocks.
   Boilerplate blocks are frequent, so they fall outside the prefix.
4. Prune sets with too many unique shingles from large buckets. Split all buckets into tiles of bounded size, and
   filter the pairs in each tile by their folded sketches.
5. Verify the remaining candidate pairs against their full shingle sets.

Connected components do not need every edge. ``groups`` first verifies a spanning forest of each tile, which connects
a large cluster of near-duplicates in linear time, and then compares only sets in different components.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridwright.llm.batches import byte_buffer, to_int64_list_array, slice_by_bytes
from gridwright.llm.parity import (
    BAND_MASK,
    JaccardThreshold,
    SketchTile,
    block_keys,
    folded_sketch,
)
from gridwright.llm.shingles import shingle_sets
from gridwright.llm.tables import only, exclude_documents
from gridwright.operators.components import with_component
from gridwright.plans.checkpoints import materialize, materialize_measured
from gridwright.plans.shaping import repartition_for_parallelism
from gridwright.plans.skew import LookupTable, join_lookup, salted_join

_OUTPUT_BATCH_BYTES = 1 << 21
_KEYS_SCHEMA = "doc_id bigint, keys array<bigint>"
_BANDS_TYPE = pa.list_(pa.struct([("band", pa.int64()), ("difference", pa.int64())]))

Batches = Iterable[pa.RecordBatch]


class JaccardJoin:
    """Match documents (``doc_id``, ``text``) whose ``width``-word shingle sets meet the ``similarity`` threshold.

    A text shorter than ``width`` words has one shingle. Null texts and texts without words have none and never match.
    Texts are never truncated, and the threshold is inclusive. Rows with a null doc_id are dropped, and extra columns
    are ignored. Rows with the same doc_id are treated as one document with their maximum text, and each row receives
    that document's result. Empty input produces empty output. A task compares about ``tile_rows`` by ``tile_rows``
    sets at a time.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        similarity: float = 0.8,
        tile_rows: int = 2048,
    ):
        if width < 1:
            raise ValueError("a shingle has at least one word")
        self._width = width
        self._threshold = JaccardThreshold(similarity)
        self._tile_rows = tile_rows
        valid_docs = docs.selectExpr(
            "bigint(doc_id) doc_id", "string(text) text"
        ).dropna(subset="doc_id")
        self._texts, self._repeats = _deduplicate_by_id(valid_docs)
        self._docs = self._collapse_copies()
        self._sets = self._sets_in_doubt()
        self._entries, max_block_frequency = self._choose_buckets()
        self._hub_pairs = None
        if max_block_frequency > tile_rows:
            self._entries, self._hub_pairs = self._thin_crowds(self._entries)

    def members(self) -> DataFrame:
        """Return each document's doc_id, n_shingles and ``representative``, the smallest doc_id with the same set."""
        members = self._docs.select("doc_id", "n_shingles", "representative")
        if not self._repeats:
            return members
        duplicate_ids = self._repeats.distinct()
        return exclude_documents(members, duplicate_ids).unionByName(
            join_lookup(self._repeats, only(members, duplicate_ids), ["doc_id"])
        )

    def links(self) -> DataFrame:
        """Return each similar pair of representatives once, with ``doc_id`` < ``other_id``."""
        return self._verify(
            self._pairs_across(self._entries.withColumn("component_id", col("doc_id")))
        )

    def groups(self) -> DataFrame:
        """Return each document's doc_id, n_shingles and ``component_id``, the smallest doc_id in its component."""
        forest = materialize(self._verify(self._forest_pairs()))
        entries = materialize(
            with_component(self._entries, "doc_id", forest, "component_id")
        )
        edges = forest.union(materialize(self._verify(self._pairs_across(entries))))
        components = with_component(
            self.members(), "representative", edges, "component_id"
        )
        return components.select("doc_id", "n_shingles", "component_id")

    def _collapse_copies(self) -> DataFrame:
        compute_signatures = partial(
            _compute_signatures, width=self._width, threshold=self._threshold
        )
        schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<struct<band:bigint,difference:bigint>>"
        signatures = materialize(self._texts.mapInArrow(compute_signatures, schema))
        duplicate_digests = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        docs = join_lookup(signatures, duplicate_digests, ["digest"])
        return materialize(
            docs.selectExpr(
                "doc_id",
                "n_shingles",
                "bands",
                "coalesce(first, doc_id) representative",
            )
        )

    def _sets_in_doubt(self) -> DataFrame:
        """Return the shingle sets of representatives that share enough blocks with other sets to be candidates."""
        distinct_texts = exclude_documents(
            self._texts, self._docs.filter("doc_id != representative")
        )
        compute_block_keys = partial(
            _non_empty_block_keys, width=self._width, threshold=self._threshold
        )
        unique_block_counts = (
            _find_singleton_keys(
                distinct_texts.mapInArrow(compute_block_keys, _KEYS_SCHEMA)
            )
            .groupBy("doc_id", col("key").bitwiseAND(BAND_MASK).alias("band"))
            .agg(count("*").alias("own"))
        )
        candidates = (
            self._docs.filter("doc_id = representative")
            .select("doc_id", inline("bands"))
            .join(unique_block_counts, ["doc_id", "band"], "left")
            .filter("coalesce(own, 0) <= difference")
        )
        texts = only(self._texts, candidates)
        return materialize(
            texts.mapInArrow(
                partial(_sets, width=self._width), "doc_id bigint, hashes binary"
            )
        )

    def _choose_buckets(self) -> tuple[DataFrame, int]:
        """Return the size, folded sketch and buckets per set and band, and the highest frequency of any chosen block.

        All sets sort their blocks in the same order, rarest first, so the first block that two similar sets share is
        among the first ``difference + 1`` of both. A bucket is keyed by the documents that contain the block rather
        than by the block itself, so blocks shared by exactly the same sets collapse into one bucket.
        """
        schema = "doc_id bigint, band bigint, size bigint, spare bigint, sketch binary, keys array<bigint>"
        sketches = materialize(
            self._sets.mapInArrow(partial(_sketches, threshold=self._threshold), schema)
        )
        blocks = sketches.select("doc_id", "band", explode("keys").alias("key"))
        shared_blocks = materialize(
            blocks.groupBy("key")
            .agg(
                count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("bucket")
            )
            .filter("holders > 1")
        )
        prefix_expr = "slice(shared, 1, size(shared) - int(spare))"
        entries, metrics = materialize_measured(
            salted_join(blocks, shared_blocks, ["key"])
            .groupBy("doc_id", "band")
            .agg(sort_array(collect_list(struct("holders", "bucket"))).alias("shared"))
            .join(sketches.drop("keys"), ["doc_id", "band"])
            .filter("size(shared) > spare")
            .selectExpr(
                "doc_id",
                "band",
                "size",
                "sketch",
                f"array_distinct({prefix_expr}) buckets",
            ),
            fullest=F.max(array_max("buckets.holders")),
        )
        return entries, metrics["fullest"] or 0

    def _thin_crowds(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Prune sets from large buckets in which they cannot match, and pair the remaining sets with a hub.

        A large bucket typically comes from many documents that each add a few words to one long passage. Its hub is
        the set with the largest margin. If that margin cannot offset a set's unique shingles, no other margin can.
        """
        is_large = col("holders") > self._tile_rows
        join_keys = ["band", "bucket"]
        large_bucket_entries = entries.filter(
            array_max("buckets.holders") > self._tile_rows
        )
        unique_counts = (
            _find_singleton_keys(
                only(self._sets, large_bucket_entries).mapInArrow(
                    _shingle_keys, _KEYS_SCHEMA
                )
            )
            .groupBy("doc_id")
            .count()
        )
        margin = self._threshold.margin(col("size"), coalesce("count", lit(0))).alias(
            "margin"
        )
        bucketed = materialize(
            entries.join(unique_counts, "doc_id", "left").select(
                "doc_id", "band", margin, inline("buckets")
            )
        )
        hubs = (
            bucketed.filter(is_large)
            .groupBy(join_keys)
            .agg(F.max(struct("margin", "doc_id")).alias("hub"))
        )
        retained = materialize(
            join_lookup(bucketed, hubs, join_keys)
            .filter("hub IS NULL OR margin + hub.margin >= 0")
            .groupBy("doc_id", "band")
            .agg(
                collect_list(struct("holders", "bucket")).alias("buckets"),
                F.max("hub")["doc_id"].alias("hub"),
            )
            .join(entries.drop("buckets"), ["doc_id", "band"])
        )
        pairs = retained.filter("hub != doc_id").selectExpr(
            "least(doc_id, hub) doc_id", "greatest(doc_id, hub) other_id"
        )
        return retained.drop("hub"), pairs

    def _forest_pairs(self) -> DataFrame:
        """Return candidate pairs from each tile's spanning forest, plus any hub pairs.

        Each bucket is tiled differently, so the forests overlap and connect clusters that span several tiles.
        """
        bucketed = self._entries.select("*", inline("buckets")).withColumn(
            "tile", _tile_id(self._n_tiles("holders"))
        )
        tiles = bucketed.groupBy("band", "bucket", "tile").agg(
            _collect_sketches().alias("sets")
        )
        pairs = self._compare(tiles.select("sets"))
        return pairs.union(self._hub_pairs) if self._hub_pairs else pairs

    def _pairs_across(self, entries: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs, skipping tile pairs within a bucket's largest component."""
        bucketed = entries.select("*", explode("buckets.bucket").alias("bucket")).drop(
            "buckets"
        )
        is_small = col("total") <= self._tile_rows
        multi_component_buckets = (
            bucketed.groupBy("band", "bucket", "component_id")
            .agg(count("*").alias("n"))
            .groupBy("band", "bucket")
            .agg(
                F.sum("n").alias("total"),
                F.max(struct("n", "component_id")).alias("largest"),
            )
            .filter("largest.n < total")
            .select(
                "band",
                "bucket",
                when(~is_small, col("largest.component_id")).alias("crowd"),
                when(is_small, 0)
                .otherwise(self._n_tiles("largest.n"))
                .alias("crowd_tiles"),
                self._n_tiles("total - largest.n").alias("other_tiles"),
            )
        )
        in_largest_component = expr("component_id <=> crowd")
        component_tiles = col("crowd_tiles")
        other_tiles = col("other_tiles")
        tile = when(
            in_largest_component, other_tiles + _tile_id(component_tiles)
        ).otherwise(_tile_id(other_tiles))
        n_partner_tiles = when(in_largest_component, other_tiles).otherwise(
            other_tiles + component_tiles
        )
        tile_pairs = (
            join_lookup(bucketed, multi_component_buckets, ["band", "bucket"], "inner")
            .select(
                "*",
                tile.alias("tile"),
                explode(sequence(lit(0), n_partner_tiles - 1)).alias("partner"),
            )
            .withColumns(
                {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
            )
            .groupBy("band", "bucket", "low", "high")
            .agg(_collect_sketches("component_id", "tile").alias("sets"))
        )
        return self._compare(tile_pairs.selectExpr("sets", "low < high two_tiles"))

    def _n_tiles(self, count_expr: str) -> Column:
        return ceil(expr(count_expr) / self._tile_rows)

    def _compare(self, tiles: DataFrame) -> DataFrame:
        generate_pairs = partial(_generate_candidate_pairs, threshold=self._threshold)
        return tiles.filter("size(sets) > 1").mapInArrow(
            generate_pairs, "doc_id bigint, other_id bigint"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by exact similarity, shuffling only the referenced sets and salting hot keys."""
        pairs = materialize(pairs.distinct())
        sets = only(
            self._sets, pairs.selectExpr("stack(2, doc_id, other_id) doc_id").distinct()
        )
        with_first_set = salted_join(pairs, sets, ["doc_id"]).selectExpr(
            "doc_id first_id", "hashes first_hashes", "other_id"
        )
        with_both_sets = salted_join(
            with_first_set,
            sets.toDF("other_id", "hashes"),
            ["other_id"],
            like_left=pairs,
        )
        return with_both_sets.mapInArrow(
            partial(_filter_similar_pairs, threshold=self._threshold),
            "doc_id bigint, other_id bigint",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null doc_id or no words form singleton groups. Of the rows that share a doc_id, at most one is kept:
    a row with the maximum text, since that is the text that was compared.
    """
    groups = JaccardJoin(docs, width, similarity).groups()
    duplicate_ids = materialize(
        groups.groupBy("doc_id")
        .agg(
            expr("min(component_id) = doc_id").alias("leads"),
            count("*").alias("n_rows"),
        )
        .filter("NOT leads OR n_rows > 1")
    )
    unique_docs = exclude_documents(docs, duplicate_ids)
    ids_to_deduplicate = duplicate_ids.filter("leads")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    return unique_docs.unionByName(
        only(docs, ids_to_deduplicate)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )


def _deduplicate_by_id(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return one row per doc_id, and the doc_id of every row with a duplicate id (None if there are none).

    Only the texts of rows with duplicate ids are shuffled for deduplication.
    """
    duplicate_ids = LookupTable(
        docs.groupBy("doc_id").count().filter("count > 1"), ["doc_id"], n=count("*")
    )
    if not duplicate_ids.measured["n"]:
        return repartition_for_parallelism(docs), None
    duplicates = duplicate_ids.attach_to(docs, "left_semi")
    max_texts = materialize(
        duplicates.groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    return duplicate_ids.attach_to(
        repartition_for_parallelism(docs), "left_anti"
    ).unionByName(max_texts), duplicates.select("doc_id")


def _find_singleton_keys(doc_keys: DataFrame) -> DataFrame:
    """Return the ``keys`` found in only one document, with its doc_id. Partial aggregation handles hot keys."""
    exploded = doc_keys.select("doc_id", explode("keys").alias("key"))
    return (
        exploded.groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
    )


def _tile_id(n_tiles: Column) -> Column:
    return pmod(xxhash64("doc_id", "bucket"), n_tiles)


def _collect_sketches(*extra_columns: str) -> Column:
    return sort_array(collect_list(struct("doc_id", "size", "sketch", *extra_columns)))


def _shingle_batches(
    batches: Batches, width: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _OUTPUT_BATCH_BYTES):
            yield batch["doc_id"][row_slice], list(
                shingle_sets(batch["text"][row_slice], width)
            )


def _compute_signatures(
    batches: Batches, width: int, threshold: JaccardThreshold
) -> Batches:
    for ids, sets in _shingle_batches(batches, width):
        sizes = [len(hashes) for hashes in sets]
        digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
        bands = pa.array([threshold.bands(size) for size in sizes], _BANDS_TYPE)
        yield pa.record_batch(
            {"doc_id": ids, "n_shingles": sizes, "digest": digests, "bands": bands}
        )


def _non_empty_block_keys(
    batches: Batches, width: int, threshold: JaccardThreshold
) -> Batches:
    for ids, sets in _shingle_batches(batches, width):
        row_bands = [
            (row, band)
            for row, hashes in enumerate(sets)
            for band, _ in threshold.bands(len(hashes))
        ]
        keys = [
            block_keys(sets[row], band, threshold.n_blocks(band), with_empty=False)
            for row, band in row_bands
        ]
        if row_bands:
            yield pa.record_batch(
                {
                    "doc_id": ids.take([row for row, _ in row_bands]),
                    "keys": to_int64_list_array(keys),
                }
            )


def _sets(batches: Batches, width: int) -> Batches:
    for ids, sets in _shingle_batches(batches, width):
        yield pa.record_batch(
            {"doc_id": ids, "hashes": [hashes.tobytes() for hashes in sets]}
        )


def _decode_hashes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint64)


def _shingle_keys(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["hashes"], _OUTPUT_BATCH_BYTES)
        ):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "keys": to_int64_list_array(
                        list(map(_decode_hashes, chunk["hashes"]))
                    ),
                }
            )


def _sketches(batches: Batches, threshold: JaccardThreshold) -> Batches:
    """Yield the folded sketch and block keys per set and band. ``spare`` is the number of blocks outside the prefix."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["hashes"], _OUTPUT_BATCH_BYTES):
            records, keys = [], []
            for doc_id, hashes in zip(
                batch["doc_id"][row_slice].to_pylist(),
                map(_decode_hashes, batch["hashes"][row_slice]),
            ):
                for band, max_difference in threshold.bands(len(hashes)):
                    keys.append(block_keys(hashes, band, threshold.n_blocks(band)))
                    suffix_length = len(keys[-1]) - max_difference - 1
                    sketch = folded_sketch(hashes, band)
                    records.append(
                        dict(
                            doc_id=doc_id,
                            band=band,
                            size=len(hashes),
                            spare=suffix_length,
                            sketch=sketch,
                        )
                    )
            if records:
                yield pa.RecordBatch.from_pylist(records).append_column(
                    "keys", to_int64_list_array(keys)
                )


def _generate_candidate_pairs(batches: Batches, threshold: JaccardThreshold) -> Batches:
    """For each row of ``sets``, yield cross-component pairs if component ids are present, else a spanning forest."""
    for batch in batches:
        sets = pa.RecordBatch.from_struct_array(batch["sets"].flatten())
        sketches, sketch_offsets = byte_buffer(sets["sketch"])
        columns = {
            name: sets[name].to_numpy()
            for name in sets.column_names
            if name != "sketch"
        }
        offsets = batch["sets"].offsets.to_numpy()
        buffered_pairs, buffered_bytes = [], 0
        for row, (start, stop) in enumerate(pairwise(offsets - offsets[0])):
            tile = SketchTile(
                columns["size"][start:stop],
                sketches[sketch_offsets[start] : sketch_offsets[stop]],
                threshold,
            )
            if "component_id" in columns:
                tile_ids = (
                    columns["tile"][start:stop]
                    if batch["two_tiles"][row].as_py()
                    else None
                )
                pairs = tile.pairs_across(columns["component_id"][start:stop], tile_ids)
            else:
                pairs = tile.spanning_forest()
            buffered_pairs.append(
                np.sort(
                    columns["doc_id"][start:stop][np.fromiter(pairs, (np.int64, 2))],
                    axis=1,
                )
            )
            buffered_bytes += buffered_pairs[-1].nbytes
            if buffered_bytes > _OUTPUT_BATCH_BYTES or row == len(batch) - 1:
                yield _distinct_pairs(buffered_pairs)
                buffered_pairs, buffered_bytes = [], 0


def _distinct_pairs(pair_arrays: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.vstack(pair_arrays), axis=0)
    return pa.record_batch({"doc_id": pairs[:, 0], "other_id": pairs[:, 1]})


def _filter_similar_pairs(batches: Batches, threshold: JaccardThreshold) -> Batches:
    for batch in batches:
        is_similar = [
            threshold.similar(_decode_hashes(a), _decode_hashes(b))
            for a, b in zip(batch["first_hashes"], batch["hashes"])
        ]
        pairs = pa.record_batch(
            {"doc_id": batch["first_id"], "other_id": batch["other_id"]}
        )
        yield pairs.filter(pa.array(is_similar, pa.bool_()))
