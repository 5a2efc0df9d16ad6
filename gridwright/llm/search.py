"""Exact top-k inner product search, using MaxScore (Turtle and Flood, 1995) within each shard.

A vector is a row of ``id``, ``terms array<int>`` and ``weights array<bigint>``. Candidates are hash-partitioned into
shards and queries into blocks, both of bounded size. Each task runs one query block against the inverted index of
one shard. Nothing is broadcast, so both sides may be of any size. Per-shard results are merged by a window that
Spark limits to k rows per query before the shuffle.

Shards are searched in waves of increasing size. Each query's current k-th best hit becomes its cutoff for the next
wave. Later shards can therefore prune from their first row and return few rows, so the number of rows to merge
grows logarithmically with the number of shards.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from gridwright.plans.checkpoints import materialize, materialize_counted

# A shard's first segment is small, so each query has a pruning threshold before the larger segments are searched.
FIRST_SEGMENT_ROWS = 1024
SEGMENT_ROWS = 16_384
# The first wave runs one task per core. Each later wave multiplies the number of searched shards by this factor.
WAVE_GROWTH = 8

_NO_THRESHOLD = np.iinfo(np.int64).min


def quantize(
    rows: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize dense vectors for search: each dimension becomes a term with weight ``floor(scale * x)``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_valid = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return rows.filter(is_valid).select(
        col(id_column).alias("id"),
        transform(vector, lambda _, dimension: dimension).alias("terms"),
        transform(vector, lambda x: floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_self: bool = True,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as query_id, rank (1-based), id and score.

    Weights may be negative, and scores must fit in a bigint. Missing terms have weight 0, so an empty vector scores
    0 against everything; the weights of duplicate terms are summed. Ties go to the smaller id. ``skip_self`` excludes
    the query's own id from its results. Vectors with any null, or with different numbers of terms and weights, are
    dropped. Rows are deduplicated by id, keeping the maximum vector. Extra columns are ignored, and the result is
    empty if either input is. ``shard_rows`` is the target size of both a shard and a query block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries = materialize_counted(_select_valid_vectors(queries))
    candidates, n_candidates = materialize_counted(_select_valid_vectors(candidates))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_candidates / shard_rows),
        min(parallelism, n_candidates // (2 * FIRST_SEGMENT_ROWS)),
        1,
    )
    n_blocks = max(math.ceil(n_queries / shard_rows), 1)

    def hash_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("id"), lit(n_partitions)).cast("int")

    def explode_range(start: int, stop: int) -> Column:
        return explode(sequence(lit(start), lit(stop - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, skip_self)

    def search_wave(wave_queries: DataFrame, start: int, stop: int) -> DataFrame:
        replicated_queries = wave_queries.select(
            "*",
            explode_range(start, stop).alias("shard"),
            hash_partition(n_blocks).alias("block"),
        )
        wave_candidates = candidates.withColumn(
            "shard", hash_partition(n_shards)
        ).filter(col("shard").between(start, stop - 1))
        return (
            replicated_queries.groupBy("shard", "block")
            .cogroup(
                wave_candidates.withColumn("block", explode_range(0, n_blocks)).groupBy(
                    "shard", "block"
                )
            )
            .applyInArrow(search, "query_id bigint, id bigint, score bigint")
        )

    n_searched = min(math.ceil(parallelism / n_blocks), n_shards)
    top_hits = _merge(search_wave(queries, 0, n_searched), k)
    while n_searched < n_shards:
        top_hits, stop = materialize(top_hits), min(WAVE_GROWTH * n_searched, n_shards)
        cutoffs = top_hits.filter(col("rank") == k).selectExpr(
            "struct(score, id) bar", "query_id id"
        )
        new_hits = search_wave(
            queries.join(cutoffs.hint("merge"), "id", "left"), n_searched, stop
        )
        top_hits = _merge(new_hits.unionByName(top_hits.drop("rank")), k)
        n_searched = stop
    return top_hits


def _merge(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return found.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    return (
        rows.selectExpr(
            "bigint(id) id",
            "cast(terms AS array<int>) terms",
            "cast(weights AS array<bigint>) weights",
        )
        .filter("id IS NOT NULL AND array_size(terms) = array_size(weights)")
        .filter(
            "forall(terms, term -> term IS NOT NULL) AND forall(weights, weight -> weight IS NOT NULL)"
        )
        .groupBy("id")
        .agg(F.max(struct("terms", "weights")).alias("vector"))
        .select("id", "vector.*")
    )


class Postings:
    """The posting list (rows and weights) of one term in a segment, stored densely if most rows contain the term."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        rows = rows[starts]
        weights = np.add.reduceat(weights, starts)
        self.lowest = min(int(weights.min()), 0)
        self.highest = max(int(weights.max()), 0)
        self.rows, self.weights = rows, weights
        if 2 * len(rows) > n_rows:
            self.rows = None
            self.weights = np.zeros(n_rows, np.int64)
            self.weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on the term's contribution to any score."""
        return query_weight * (self.highest if query_weight > 0 else self.lowest)

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        if self.rows is None:
            scores += query_weight * self.weights
        else:
            scores[self.rows] += query_weight * self.weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self.rows is None:
            return self.weights[rows]
        positions = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class Segment:
    """An inverted index over a contiguous range of a shard's vectors."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["id"].to_numpy()
        term_lists = vectors["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(self.ids)), term_lists.value_lengths().to_numpy()
        )
        weights = vectors["weights"].combine_chunks().flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        distinct_terms, starts = np.unique(terms[order], return_index=True)
        self.postings = {
            term: Postings(rows[indices], weights[indices], len(self.ids))
            for term, indices in zip(
                distinct_terms.tolist(), np.split(order, starts[1:])
            )
        }

    def above(
        self, terms: list[int], weights: list[int], threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the vectors that score above ``threshold``.

        The terms with the lowest upper bounds are non-essential while their sum does not exceed the threshold. Only
        essential posting lists are traversed. The rest are probed, highest bound first, for rows still competitive.
        """
        posting_lists = [
            (self.postings[t], weight)
            for t, weight in zip(terms, weights)
            if weight and t in self.postings
        ]
        posting_lists.sort(key=lambda entry: entry[0].bound(entry[1]))
        scores = np.zeros(len(self.ids), np.int64)
        non_essential = []
        remaining_bound = 0
        for postings, weight in posting_lists:
            if remaining_bound + postings.bound(weight) <= threshold:
                remaining_bound += postings.bound(weight)
                non_essential.append((postings, weight))
            else:
                postings.traverse(weight, scores)
        rows = np.flatnonzero(scores > threshold - remaining_bound)
        scores = scores[rows]
        while non_essential and len(rows):
            postings, weight = non_essential.pop()
            scores += weight * postings.probe(rows)
            remaining_bound -= postings.bound(weight)
            is_competitive = scores > threshold - remaining_bound
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        return self.ids[rows], scores


def search_shard(block: pa.Table, shard: pa.Table, k: int, skip_self: bool) -> pa.Table:
    """Return each query's top ``k`` hits in a shard that rank ahead of its optional ``bar`` cutoff (score, id).

    Segments are searched in ascending id order, so a later row must strictly exceed the k-th score.
    """
    shard = shard.sort_by("id")
    boundaries = [0, *range(FIRST_SEGMENT_ROWS, len(shard), SEGMENT_ROWS), len(shard)]
    segments = [
        Segment(shard[start:stop])
        for start, stop in pairwise(boundaries)
        if stop > start
    ]
    results = [np.empty((3, 0), np.int64)]
    cutoffs = (
        block["bar"].to_pylist() if "bar" in block.column_names else [None] * len(block)
    )
    for query_id, terms, weights, cutoff in zip(
        block["id"].to_pylist(), block["terms"], block["weights"], cutoffs
    ):
        terms = terms.values.to_numpy().tolist()
        weights = weights.values.to_numpy().tolist()
        ids = scores = np.empty(0, np.int64)
        initial_threshold = cutoff["score"] - 1 if cutoff else _NO_THRESHOLD
        for segment in segments:
            new_ids, new_scores = segment.above(
                terms, weights, int(scores[-1]) if len(ids) == k else initial_threshold
            )
            is_eligible = (new_ids != query_id) | (not skip_self)
            if cutoff:
                is_eligible &= (new_scores > cutoff["score"]) | (new_ids < cutoff["id"])
            ids = np.append(ids, new_ids[is_eligible])
            scores = np.append(scores, new_scores[is_eligible])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        results.append(np.vstack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])
