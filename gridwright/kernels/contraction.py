"""Compute connected components over the edges within a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def contract(
    batches: Iterable[pa.RecordBatch], chunk_links: int, seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Buffer edges until there are at least ``chunk_links`` or the input ends, then emit one (node, label) row per node.

    The label is the lowest node id in the chunk-local component or, given a seed, the id with the lowest hash.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.vstack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
        if n_buffered >= chunk_links:
            yield _label_components(np.hstack(buffer), seed)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _label_components(np.hstack(buffer), seed)


def _label_components(edges: np.ndarray, seed: int | None) -> pa.RecordBatch:
    """Run union-find: attach each edge's higher root to its lower root and compress paths until no edge spans two trees."""
    sort_keys = edges if seed is None else _hash_ids(edges, seed)
    _, first_idx, endpoints = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_idx]
    parent = np.arange(len(first_idx))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch([nodes, nodes[parent]], names=["node", "label"])


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids without collisions: multiplication by an odd number and xorshift are both invertible."""
    hashes = ids.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        1 << 63, size=2, dtype=np.uint64
    ):
        hashes = hashes * (multiplier | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
    return hashes
