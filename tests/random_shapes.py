"""Random geometry generators that use coarse grids so touching, overlapping and degenerate cases are common."""

import math
import random

from tests.helpers import rectangle, ring


def lattice_polygon(rng, x0=0, y0=0, size=4):
    """Generate a polygon that may be rectangular, self-intersect, self-overlap, have holes or collapse to a line or point."""

    def random_vertex():
        return x0 + rng.randint(0, size), y0 + rng.randint(0, size)

    def random_ring():
        if rng.random() < 0.35:
            return rectangle(*random_vertex(), *random_vertex())
        return ring(*(random_vertex() for _ in range(rng.choice([3, 3, 4, 5, 7]))))

    selector = rng.random()
    if selector < 0.04:
        return [[random_vertex()] * 4]
    if selector < 0.3:
        return [rectangle(x0, y0, x0 + size, y0 + size), random_ring()]
    return [random_ring() for _ in range(rng.choice([1, 1, 1, 2]))]


def star_polygon(rng, x, y, radius, n_vertices):
    """Generate a star-shaped ring with enough vertices to be partitioned into strips."""
    angles = [2 * math.pi * n / n_vertices for n in range(n_vertices)]
    polar_coords = [(radius * rng.uniform(0.4, 1), angle) for angle in angles]
    return ring(
        *(
            (x + round(r * math.cos(angle)), y + round(r * math.sin(angle)))
            for r, angle in polar_coords
        )
    )


# (x, y, grid precision in decimal places) for the origin, London and Georgia.
ORIGINS_AND_PRECISIONS = [(0, 0, 1), (0, 51.4, 4), (-84, 34, 4)]


def adjacent_rotated_rectangles(rng, x0, y0, precision, inwards=False):
    """Generate a rotated rectangle and a second one based on one of its edges.

    Floating-point rounding of the decimal coordinates leaves the vertices slightly off the shared edge.
    """
    x, y, dx, dy = (rng.randint(-9, 9) for _ in range(4))

    def make_rectangle(start, stop, height):
        offsets = [
            (x + a * (dx or 1) - b * dy, y + a * dy + b * (dx or 1))
            for a, b in rectangle(start, 0, stop, height)
        ]
        return [
            [
                (
                    round(x0 + i / 10**precision, precision),
                    round(y0 + j / 10**precision, precision),
                )
                for i, j in offsets
            ]
        ]

    return make_rectangle(0, 7, 3), make_rectangle(
        rng.randint(0, 3), rng.randint(4, 8), 2 if inwards else -2
    )


def mixed_size_boxes(seed, count):
    """Generate boxes ranging from zero area to the whole plane. About a third are duplicates of one box."""
    rng = random.Random(seed)
    boxes = [(-1e308, -1e308, 1e308, 1e308), (5, 5, 5, 5), (-0.0, 0.0, 0.0, -0.0)]
    while len(boxes) < count:
        x = rng.randint(-40, 40) / 2
        y = rng.randint(-40, 40) / 2
        scale = rng.choice([0, 1 / 64, 1 / 64, 1, 1, 1, 1, 2, 2, 30])
        box = (x, y, x + scale * rng.randint(-2, 2), y + scale * rng.randint(-2, 2))
        boxes.append((1, 1, 2, 3) if rng.random() < 1 / 3 else box)
    return boxes


def skewed_points(seed, count):
    """Generate points on a half-unit grid, about a third at one position, plus an outlier and a signed-zero point."""
    rng = random.Random(seed)
    uniform_points = [
        (rng.randint(-40, 40) / 2, rng.randint(-40, 40) / 2) for _ in range(count)
    ]
    return [(2, 2) if rng.random() < 1 / 3 else point for point in uniform_points] + [
        (1e6, -1e6),
        (-0.0, 0.0),
    ]
