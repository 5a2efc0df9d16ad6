"""Vectorized nearest-neighbour search over a k-d tree of bounding boxes.

The tree is implicit: the boxes are ordered so that node ``j`` at depth ``d`` holds the ``j``-th of
``2**d`` equal slices. Box arrays have shape (4, n) and point arrays have shape (2, n).
"""

import numpy as np

LEAF_SIZE = 8


def split_at_medians(
    centres: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition points at the median of their wider axis, down to ``depth`` levels.

    Returns the point order, and the axis and median point of every split. Split 1 is the root; points
    below the median of split ``s`` go to child ``2 * s`` and the rest to ``2 * s + 1``. Ties keep their order.
    """
    n = centres.shape[1]
    ranks = np.argsort(np.argsort(centres, axis=1, kind="stable"), axis=1)
    order = np.arange(n)
    axes = [np.zeros(1, int)]
    medians = [np.zeros((2, 1))]
    for level in range(depth):
        offsets = _node_offsets(n, level)
        scaled = centres[:, order] / 2
        axis = np.argmax(
            np.maximum.reduceat(scaled, offsets[:-1], 1)
            - np.minimum.reduceat(scaled, offsets[:-1], 1),
            0,
        )
        node_idx = np.repeat(np.arange(1 << level), np.diff(offsets))
        order = order[np.argsort(node_idx * n + ranks[axis[node_idx], order])]
        axes.append(axis)
        medians.append(centres[:, order[_node_offsets(n, level + 1)[1::2]]])
    return order, np.concatenate(axes), np.hstack(medians)


def build(boxes: np.ndarray, weights: np.ndarray, leaf_size: int = LEAF_SIZE) -> dict:
    """Build a tree over one or more boxes, where box ``i`` fully contains ``weights[i]`` shapes."""
    n = boxes.shape[1]
    depth = max((n // leaf_size).bit_length() - 1, 0)
    order, axes, medians = split_at_medians(boxes[:2] / 2 + boxes[2:] / 2, depth)
    boxes = boxes[:, order]
    weights = weights[order]
    split_values = np.choose(axes, medians)
    levels = []
    for level in range(1, depth + 1):
        starts = _node_offsets(n, level)[:-1]
        extents = np.vstack(
            [
                np.minimum.reduceat(boxes[:2], starts, 1),
                np.maximum.reduceat(boxes[2:], starts, 1),
            ]
        )
        levels.append((extents, np.add.reduceat(weights, starts)))
    return {
        "order": order,
        "boxes": boxes,
        "weights": weights,
        "axes": axes,
        "cuts": split_values,
        "levels": levels,
    }


def search(
    tree: dict, points: np.ndarray, k: int, limit: np.ndarray, slack: float
) -> tuple[np.ndarray, ...]:
    """Find every box that may contain one of the ``k`` shapes nearest to each query point.

    A point's search radius is the smallest distance known to fully cover ``k`` shapes, capped at its
    ``limit``. Returns (query index, box index, distance) for all boxes within radius + ``slack``, and the radii.
    """
    radius = limit.astype(float)
    query_idx = np.arange(points.shape[1])
    split_idx = np.ones_like(query_idx)
    for _ in tree["levels"]:
        split_idx = 2 * split_idx + (
            points[tree["axes"][split_idx], query_idx] >= tree["cuts"][split_idx]
        )
    _scan_leaves(
        tree,
        points,
        query_idx,
        split_idx - (1 << len(tree["levels"])),
        k,
        radius,
        slack,
    )

    node_idx = np.zeros_like(query_idx)
    for extents, weights in tree["levels"]:
        query_idx = np.repeat(query_idx, 2)
        node_idx = (2 * node_idx[:, None] + (0, 1)).ravel()
        min_dist, max_dist = _min_max_distances(
            extents[:, node_idx], points[:, query_idx]
        )
        covers_k = weights[node_idx] >= k
        np.minimum.at(radius, query_idx[covers_k], max_dist[covers_k])
        in_range = min_dist <= radius[query_idx] + slack
        query_idx = query_idx[in_range]
        node_idx = node_idx[in_range]
    query_idx, box_idx, min_dist = _scan_leaves(
        tree, points, query_idx, node_idx, k, radius, slack
    )
    return query_idx, tree["order"][box_idx], min_dist, radius


def _scan_leaves(
    tree: dict,
    points: np.ndarray,
    query_idx: np.ndarray,
    leaf_idx: np.ndarray,
    k: int,
    radius: np.ndarray,
    slack: float,
) -> tuple[np.ndarray, ...]:
    """Compute box distances for each (query, leaf), shrink ``radius`` in place and return the boxes still in range."""
    offsets = _node_offsets(len(tree["order"]), len(tree["levels"]))
    sizes = np.diff(offsets)[leaf_idx]
    box_idx = np.arange(sizes.sum()) + np.repeat(
        offsets[leaf_idx] - (np.cumsum(sizes) - sizes), sizes
    )
    query_idx = np.repeat(query_idx, sizes)
    min_dist, max_dist = _min_max_distances(
        tree["boxes"][:, box_idx], points[:, query_idx]
    )

    closer_idx = np.flatnonzero(max_dist < radius[query_idx])
    closer_idx = closer_idx[np.lexsort((max_dist[closer_idx], query_idx[closer_idx]))]
    sorted_query_idx = query_idx[closer_idx]
    weights = tree["weights"][box_idx[closer_idx]]
    cum_weights = np.cumsum(weights)
    covers_k = (
        cum_weights
        - (cum_weights - weights)[np.searchsorted(sorted_query_idx, sorted_query_idx)]
        >= k
    )
    np.minimum.at(radius, sorted_query_idx[covers_k], max_dist[closer_idx[covers_k]])
    in_range = min_dist <= radius[query_idx] + slack
    return query_idx[in_range], box_idx[in_range], min_dist[in_range]


def _min_max_distances(
    boxes: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distance from each point to its corresponding box."""
    with np.errstate(over="ignore"):
        below = boxes[:2] - points
        above = points - boxes[2:]
        gap = np.maximum(np.maximum(below, above), 0)
        span = np.minimum(below, above)
        return np.sqrt(gap[0] * gap[0] + gap[1] * gap[1]), np.sqrt(
            span[0] * span[0] + span[1] * span[1]
        )


def _node_offsets(n: int, depth: int) -> np.ndarray:
    return (np.arange((1 << depth) + 1) * n) >> depth
