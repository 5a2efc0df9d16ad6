"""Detect benchmark passages in training documents using spaced seeds, allowing for word substitutions.

A seed is the hash of the words selected by a fixed mask such as ``###-###``, where ``-`` skips a word (Ma, Tromp
and Li, 2002). The masks are validated to be lossless: for any placement of substitutions in a window, at least one
mask avoids them all. Document seeds are joined to benchmark seeds, and each hit is verified against its context.
The implementation uses only DataFrame expressions, and the texts are scanned once and never shuffled.

Templated benchmark items share seeds, creating hot join keys where every hit would have to be verified against
all of those items. Windows around a hot seed are instead hashed with full-length masks, one per combination of
substituted positions. These hashes determine the match directly, at a per-hit cost independent of benchmark size.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    lower,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gridwright.llm.tables import exclude_documents
from gridwright.plans.checkpoints import materialize
from gridwright.plans.skew import LookupTable, join_lookup

# Maximum Bloom filter size, in (index, 64-bit word) rows. A larger benchmark only raises the false positive rate.
MAX_FILTER_WORDS = 1 << 22


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``window`` consecutive words of a benchmark item, with at most ``substitutions`` replaced.

    Items shorter than the window must match exactly and in full. Items with fewer than ``min_words`` words are too
    short to indicate contamination and never match. Words are lowercased runs of letters, marks and digits.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("###-###", "###-#--##")

    def __post_init__(self):
        if not self.masks or any(
            set(mask) - set("#-") or not mask.startswith("#") for mask in self.masks
        ):
            raise ValueError("a mask is made of # and -, and starts with #")
        if not self.shortest_mask <= self.min_words <= self.window <= 32:
            raise ValueError("expected: shortest mask <= min_words <= window <= 32")
        placements = [
            {start + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in placements):
                raise ValueError(
                    f"the masks miss a window in which the words {replaced} are replaced"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest_mask

    @property
    def full_masks(self) -> list[tuple[int, int]]:
        """All (length, bitmask) match patterns for windows and short items. Set bits mark words that must match."""
        patterns = [(length, ()) for length in range(self.min_words, self.window)]
        patterns += [
            (self.window, replaced)
            for replaced in combinations(range(self.window), self.substitutions)
        ]
        return [
            (length, (1 << length) - 1 - sum(1 << pos for pos in replaced))
            for length, replaced in patterns
        ]


def find_leaked_spans(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the spans of ``docs`` (doc_id, text) that match items in ``benchmark`` (item_id, text).

    Output columns are doc_id, first_word (zero-based), n_words and item_id. Overlapping or adjacent matching
    windows are merged into one span with their minimum item_id. Texts are scanned in full; null and empty texts
    never match. Documents with a null ID are skipped, duplicate rows count once, and other columns are ignored.
    The result is empty if either input is empty.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _find_matching_windows(docs, benchmark, overlap)
        .withColumn(
            "opens",
            coalesce(col("start") > F.max("stop").over(preceding_window), lit(True)),
        )
        .withColumn(
            "first_word", F.max(when(col("opens"), col("start"))).over(running_window)
        )
        .groupBy("doc_id", "first_word")
        .agg(
            (F.max("stop") - col("first_word")).alias("n_words"),
            F.min("item_id").alias("item_id"),
        )
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return doc_id, contaminated, leaked_words and spans (see ``find_leaked_spans``) for each row of ``docs``."""
    spans = sort_array(collect_list(struct("first_word", "n_words", "item_id")))
    spans_by_doc = find_leaked_spans(docs, benchmark, overlap).groupBy("doc_id")
    leaks = spans_by_doc.agg(F.sum("n_words").alias("n"), spans.alias("all"))
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL contaminated",
            "coalesce(n, 0) leaked_words",
            "nvl(all, array()) spans",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that contain a leaked span, preserving all columns. Rows with a null ID are kept."""
    return exclude_documents(
        docs,
        _find_matching_windows(docs, benchmark, overlap).select("doc_id").distinct(),
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the maximum stop offset and minimum item_id of the matching windows for each (doc_id, start)."""
    context_expr = f"slice(words, place + 1, {overlap.lead + overlap.window})"
    item_seeds = LookupTable(
        _generate_seeds(benchmark, "item_id", overlap)
        .selectExpr(
            "item_id",
            "seed",
            f"{context_expr} expected",
            f"least(n_words, {overlap.window}) length",
        )
        .groupBy("seed", "expected", "length")
        .agg(F.min("item_id").alias("item_id")),
        ["seed"],
    )
    candidates = _apply_bloom_filter(
        _generate_seeds(docs.filter(col("doc_id").isNotNull()), "doc_id", overlap),
        item_seeds.table,
    )
    candidates = candidates.selectExpr(
        "doc_id", "seed", "place", f"{context_expr} found"
    )
    seed_counts = item_seeds.table.groupBy("seed").count()
    hot_seeds = LookupTable(
        seed_counts.filter(col("count") > len(overlap.full_masks)),
        ["seed"],
        n=count("*"),
    )
    if hot_seeds.measured["n"]:
        candidates = materialize(candidates)
        hits = join_lookup(
            candidates,
            hot_seeds.attach_to(item_seeds.table, "left_anti"),
            ["seed"],
            "inner",
        )
        skewed_sides = (
            hot_seeds.attach_to(side, "left_semi")
            for side in (candidates, item_seeds.table)
        )
        matches = _verify(hits, overlap).unionByName(
            _match_by_full_masks(*skewed_sides, overlap)
        )
    else:
        matches = _verify(
            item_seeds.attach_to(
                candidates if item_seeds.is_small else materialize(candidates), "inner"
            ),
            overlap,
        )
    stop = F.max(col("start") + col("length")).alias("stop")
    return matches.groupBy("doc_id", "start").agg(
        stop, F.min("item_id").alias("item_id")
    )


def _generate_seeds(
    rows: DataFrame, id_column: str, overlap: OverlapConfig
) -> DataFrame:
    """Emit one seed per offset (``place``) and mask. ``words`` holds null-padded word hashes, starting at ``lead``."""
    hashes = transform(
        array_remove(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), ""),
        lambda w: xxhash64(w),
    )
    padded = f"concat(array_repeat(bigint(NULL), {overlap.lead}), words, array_repeat(bigint(NULL), {overlap.window}))"
    seed_exprs = [
        f"xxhash64({mask_id}, {', '.join(f'get(words, place + {overlap.lead + pos})' for pos in _mask_positions(mask))})"
        for mask_id, mask in enumerate(overlap.masks)
    ]
    offsets_expr = f"CASE WHEN n_words >= {overlap.min_words} THEN sequence(0, n_words - {overlap.shortest_mask}) END"
    return (
        rows.select(id_column, hashes.alias("words"))
        .selectExpr(id_column, "array_size(words) n_words", f"{padded} words")
        .selectExpr("*", f"explode({offsets_expr}) place")
        .selectExpr("*", f"stack({len(seed_exprs)}, {', '.join(seed_exprs)}) seed")
    )


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter by a Bloom filter of ``item_seeds`` (4 bits in one 64-bit word). A few false positives may remain."""
    n_words = min(4 * item_seeds.count() + 1, MAX_FILTER_WORDS)
    word_index = expr(f"pmod(seed >> 24, {n_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = item_seeds.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(bitmask).alias("bloom_bits")
    )
    join_condition = (word_index == col("bloom_word")) & (
        col("bloom_bits").bitwiseAND(bitmask) == bitmask
    )
    return doc_seeds.join(broadcast(bloom_filter), join_condition, "left_semi")


def _verify(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the windows around each hit that are in bounds for both texts and within the substitution limit."""

    def build_bitmask(condition: str) -> str:
        positions = range(overlap.lead + overlap.window)
        return " + ".join(
            f"if({condition.format(pos)}, {1 << pos}L, 0L)" for pos in positions
        )

    def count_bits(bitmask: str) -> str:
        return f"bit_count(({bitmask} >> shift) & (shiftleft(1L, length) - 1))"

    max_mismatches = f"if(length = {overlap.window}, {overlap.substitutions}, 0)"
    shifts = f"filter(sequence(0, {overlap.lead}), shift -> {count_bits('outside')} = 0 AND {count_bits('differs')} <= {max_mismatches})"
    return (
        hits.withColumn("differs", expr(build_bitmask("found[{0}] != expected[{0}]")))
        .withColumn(
            "outside",
            expr(build_bitmask("found[{0}] IS NULL OR expected[{0}] IS NULL")),
        )
        .selectExpr("doc_id", "item_id", "place", "length", f"explode({shifts}) shift")
        .selectExpr(
            "doc_id", "item_id", f"place - {overlap.lead} + shift start", "length"
        )
    )


def _match_by_full_masks(
    hits: DataFrame, item_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Find the same matches as ``_verify`` with one lookup per masked window, avoiding a many-to-many seed join."""
    shift_expr = f"explode(sequence(0, {overlap.lead})) shift"
    doc_windows = hits.selectExpr("*", shift_expr).selectExpr(
        "doc_id",
        f"place - {overlap.lead} + shift start",
        f"slice(found, shift + 1, {overlap.window}) words",
    )
    item_windows = item_seeds.selectExpr("*", shift_expr).selectExpr(
        "item_id", "slice(expected, shift + 1, length) words"
    )
    item_keys = (
        _hash_masked_windows(item_windows.distinct(), overlap)
        .filter("length = size(words)")
        .groupBy("key")
        .agg(F.min("item_id").alias("item_id"))
    )
    matches = join_lookup(
        _hash_masked_windows(doc_windows.distinct(), overlap).drop("words"),
        item_keys,
        ["key"],
        "inner",
    )
    return matches.select("doc_id", "item_id", "start", "length")


def _hash_masked_windows(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Emit one row per full mask that fits ``words``, with its ``length`` and the selected words' hash as ``key``."""
    masks = ", ".join(
        f"struct({length} AS length, {bitmask}L AS kept)"
        for length, bitmask in overlap.full_masks
    )
    masked_words = ", ".join(
        f"if(getbit(kept, {pos}) = 1, get(words, {pos}), 0L)"
        for pos in range(overlap.window)
    )
    return (
        windows.selectExpr("*", f"inline(array({masks}))")
        .filter("get(words, 0) IS NOT NULL AND get(words, length - 1) IS NOT NULL")
        .withColumn("key", expr(f"xxhash64(length, kept, {masked_words})"))
        .drop("kept")
    )
