"""Link directed boundary segments into closed rings."""

import numpy as np
import pyarrow as pa

# A ring with fewer segments has no area: it is a sliver whose vertices were collapsed by rounding.
MIN_RING_SEGMENTS = 3
# Tolerances for rounding gaps between segment endpoints, relative to outline length and coordinate magnitude.
GAP_PER_LENGTH, GAP_PER_COORDINATE = 1e-9, 1e-14


def link_rings(outlines: pa.Array) -> pa.Array:
    """Convert each list of segments ``(x1, y1, x2, y2)`` into a list of closed rings of ``(x, y)``.

    Raises ``ValueError`` if an outline has a gap larger than the rounding tolerance.
    """
    segments = outlines.flatten()
    outline_idx = np.repeat(
        np.arange(len(outlines)), outlines.value_lengths().fill_null(0).to_numpy()
    )
    x1, y1, x2, y2 = (
        segments.field(name).to_numpy(zero_copy_only=False)
        for name in ("x1", "y1", "x2", "y2")
    )
    start, end = x1 + 1j * y1, x2 + 1j * y2
    head, ranks = _rank_ring_segments(_predecessors(outline_idx, start, end))

    order = np.lexsort((ranks, head))
    order = order[
        np.bincount(head, minlength=len(head))[head[order]] >= MIN_RING_SEGMENTS
    ]
    ring_heads, ring_sizes = np.unique(head[order], return_counts=True)
    vertices = start[np.insert(order, np.cumsum(ring_sizes), ring_heads)]
    points = pa.StructArray.from_arrays(
        [pa.array(vertices.real), pa.array(vertices.imag)], ["x", "y"]
    )
    rings = pa.ListArray.from_arrays(_offsets(ring_sizes + 1), points)
    return pa.ListArray.from_arrays(
        _offsets(np.bincount(outline_idx[ring_heads], minlength=len(outlines))), rings
    )


def _predecessors(
    outline_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Match each segment one-to-one to a predecessor in the same outline that ends at its start point."""
    previous = np.empty(len(outline_idx), int)
    previous[np.lexsort((start.imag, start.real, outline_idx))] = np.lexsort(
        (end.imag, end.real, outline_idx)
    )
    # Where three edges meet at one point, the computed intersections can differ in the last bit: match by distance.
    unmatched = np.flatnonzero(end[previous] != start)
    lengths = np.bincount(outline_idx, np.abs(end - start))
    for group in np.split(
        unmatched, np.flatnonzero(np.diff(outline_idx[unmatched])) + 1
    ):
        candidates = previous[group]
        for segment in group:
            gaps = np.abs(end[candidates] - start[segment])
            nearest = np.argmin(gaps)
            if gaps[nearest] > GAP_PER_LENGTH * lengths[
                outline_idx[segment]
            ] + GAP_PER_COORDINATE * abs(start[segment]):
                raise ValueError(
                    f"an outline is open at ({start[segment].real}, {start[segment].imag})"
                )
            previous[segment], candidates = candidates[nearest], np.delete(
                candidates, nearest
            )
    return previous


def _rank_ring_segments(previous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's ring head (lowest segment index) and its offset from that head, using pointer jumping."""
    head = np.arange(len(previous))
    ranks = np.zeros(len(previous), int)
    stride = 1
    while (has_lower_head := head[previous] < head).any():
        ranks = np.where(has_lower_head, ranks[previous] + stride, ranks)
        head = np.minimum(head, head[previous])
        previous, stride = previous[previous], 2 * stride
    return head, ranks


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
