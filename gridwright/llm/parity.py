"""Parity sketches of sets, and the Jaccard similarity bounds derived from them.

Each element flips the sketch bit indexed by its hash. Elements common to two sets flip the same bits, so the
Hamming distance between their sketches is at most the size of their symmetric difference. The full sketch has one
bit per possible hash and is never materialized. Two compact forms are used instead:

- **Blocks.** The sketch is split into more blocks than similar sets can have differences, and each block is XORed
  into one word. By the pigeonhole principle, similar sets share at least one block, so blocks serve as join keys.
- **Folded.** The sketch is XOR-folded down to a few bits per element. Folding never increases the Hamming
  distance, so the folded sketch filters out most false positives without introducing false negatives.

Both forms depend on the size band, which covers set sizes in ``[2 ** band, 2 ** (band + 1))``. Two sets are compared
in the band of the smaller one.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

# The low bits of a block key store its band.
BAND_MASK = 63
MAX_FOLDED_BITS = 8192

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction so that comparisons are exact."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self._above, self._below = (
            Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def max_difference(self, size, other_size):
        """Return the maximum symmetric difference of two similar sets of these sizes. Accepts scalars or arrays."""
        return (
            (self._below - self._above)
            * (size + other_size)
            // (self._below + self._above)
        )

    def margin(self, size, n_unshared):
        """Return a set's slack against the threshold when ``n_unshared`` of its elements occur in no other set.

        The margins of two similar sets sum to at least 0.
        """
        return (self._below - self._above) * size - (
            self._below + self._above
        ) * n_unshared

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return (band, maximum symmetric difference) for each band in which a set of this size can match."""
        if size == 0:
            return []
        min_size = -(-size * self._above // self._below)
        max_size = size * self._below // self._above
        size_band = size.bit_length() - 1
        return [
            (
                band,
                self.max_difference(
                    size, max_size if band == size_band else (2 << band) - 1
                ),
            )
            for band in range(min_size.bit_length() - 1, size_band + 1)
        ]

    def n_blocks(self, band: int) -> int:
        """Return a block count slightly above the pigeonhole minimum, so sets can skip their most frequent blocks."""
        _, max_difference = self.bands((2 << band) - 1)[-1]
        return max_difference + max_difference // 8 + 4

    def similar(self, hashes: np.ndarray, other_hashes: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(hashes, other_hashes, assume_unique=True))
        return len(hashes) + len(other_hashes) - 2 * n_shared <= self.max_difference(
            len(hashes), len(other_hashes)
        )


def block_keys(
    hashes: np.ndarray, band: int, n_blocks: int, with_empty: bool = True
) -> np.ndarray:
    """Return one join key per sketch block, derived from the band, the block index and the block's content."""
    blocks = np.zeros(n_blocks, np.uint64)
    np.bitwise_xor.at(blocks, ((hashes >> 32) * n_blocks >> 32).view(np.int64), hashes)
    keys = (blocks + np.arange(n_blocks, dtype=np.uint64) * _GOLDEN_RATIO) * (
        BAND_MASK + 1
    ) + band
    return keys if with_empty else keys[blocks != 0]


def folded_sketch(hashes: np.ndarray, band: int) -> bytes:
    n_bits = min(max(8 << band, 64), MAX_FOLDED_BITS)
    flip_counts = np.bincount((hashes & (n_bits - 1)).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


class SketchTile:
    """The sizes and folded sketches of a bounded number of sets in one band."""

    def __init__(
        self, sizes: np.ndarray, sketches: np.ndarray, threshold: JaccardThreshold
    ):
        self._sizes, self._threshold = sizes, threshold
        self._sketches = sketches.view(np.uint64).reshape(len(sizes), -1)

    def excess(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return a lower bound on each pair's symmetric difference, minus the maximum allowed.

        A pair with a positive excess cannot be similar.
        """
        hamming = np.bitwise_count(
            self._sketches[other_rows] ^ self._sketches[row]
        ).sum(axis=1, dtype=np.int64)
        size = self._sizes[row]
        other_sizes = self._sizes[other_rows]
        return np.maximum(
            hamming, abs(other_sizes - size)
        ) - self._threshold.max_difference(size, other_sizes)

    def spanning_forest(self) -> Iterator[tuple[int, int]]:
        """Yield the edges of a minimum spanning forest of the candidate pairs, weighted by excess (Prim, 1957)."""
        row, unvisited = 0, np.arange(1, len(self._sizes))
        min_excess = np.ones(len(self._sizes), np.int64)
        parent = np.zeros(len(self._sizes), np.int64)
        while len(unvisited):
            excess = self.excess(row, unvisited)
            is_closer = excess < min_excess[unvisited]
            min_excess[unvisited[is_closer]], parent[unvisited[is_closer]] = (
                excess[is_closer],
                row,
            )
            row = unvisited[min_excess[unvisited].argmin()]
            unvisited = unvisited[unvisited != row]
            if min_excess[row] <= 0:
                yield parent[row], row

    def pairs_across(
        self, component_ids: np.ndarray, tile_ids: np.ndarray | None
    ) -> Iterator[tuple[int, int]]:
        """Yield all candidate pairs from different components and, if ``tile_ids`` is given, from different tiles."""
        distinct_ids, counts = np.unique(component_ids, return_counts=True)
        remaining = np.arange(len(component_ids))
        for component_id in distinct_ids[np.argsort(counts, kind="stable")][:-1]:
            in_component = component_ids[remaining] == component_id
            rows = remaining[in_component]
            remaining = remaining[~in_component]
            for row in rows:
                other_rows = (
                    remaining
                    if tile_ids is None
                    else remaining[tile_ids[remaining] != tile_ids[row]]
                )
                yield from (
                    (row, other_row)
                    for other_row in other_rows[self.excess(row, other_rows) <= 0]
                )
