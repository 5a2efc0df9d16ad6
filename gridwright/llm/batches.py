"""Views of Arrow columns for the routines that run inside tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_bytes(texts: pa.Array) -> pa.Array:
    """Strings as their UTF-8 bytes; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() for text in as_bytes(texts))


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets, from 0, between which each value lies."""
    values = as_bytes(texts)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, run_bytes: int) -> Iterator[slice]:
    """Cut a batch into even runs of whole values of about ``run_bytes`` at most, to bound the work arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    total = max(int(sizes.sum()), 1)
    run_of_value = (np.cumsum(sizes) - sizes) * -(-total // run_bytes) // total
    starts = np.flatnonzero(np.diff(run_of_value, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def to_int64_list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """Arrays of 64-bit words as one ``array<bigint>`` column."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(offsets, values)
