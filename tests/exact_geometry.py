"""Brute-force reference geometry using exact rational arithmetic.

Uses slab decomposition and midpoint tests, which are independent of the library's algorithms.
"""

import math
from fractions import Fraction
from itertools import combinations, pairwise

_EPSILON = Fraction(1, 10**40)


def edges_of(rings):
    return [
        edge
        for ring in rings
        for edge in pairwise((Fraction(x), Fraction(y)) for x, y in ring)
    ]


def bounds_of(rings):
    xs, ys = zip(*(vertex for ring in rings for vertex in ring))
    return min(xs), min(ys), max(xs), max(ys)


def bounds_meet(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def locate(edges, point):
    """Return 1 if the point is inside the polygon, 0 if on its boundary and -1 if outside."""
    x, y = point = tuple(map(Fraction, point))
    side = -1
    for a, b in edges:
        if min(a[0], b[0]) <= x <= max(a[0], b[0]):
            if _cross_product(a, b, point) == 0 and min(a[1], b[1]) <= y <= max(
                a[1], b[1]
            ):
                return 0
            if (a[0] > x) != (b[0] > x) and _interpolate_y((a, b), x) > y:
                side = -side
    return side


def meets(a_rings, b_rings):
    if not bounds_meet(bounds_of(a_rings), bounds_of(b_rings)):
        return False
    a = _edges_in_x_range(a_rings, b_rings)
    b = _edges_in_x_range(b_rings, a_rings)
    bounding_boxes = [bounds_of(a_rings), bounds_of(b_rings)]
    nodes = [
        point
        for point in _nodes(a + b)
        if all(bounds_meet(box, point * 2) for box in bounding_boxes)
    ]
    return any(locate(a, point) >= 0 and locate(b, point) >= 0 for point in nodes)


def covers(outer_rings, inner_rings):
    if not bounds_meet(bounds_of(outer_rings), bounds_of(inner_rings)):
        return False
    outer = _edges_in_x_range(outer_rings, inner_rings)
    inner = edges_of(inner_rings)
    boundary_points = [edge[0] for edge in inner] + [
        _midpoint(*segment) for edge in inner for segment in _pieces(edge, outer)
    ]
    if any(locate(outer, point) < 0 for point in boundary_points):
        return False
    return not any(
        covering_ids == {1} for _, covering_ids in _trapezoids([outer, inner])
    )


def union_area(shapes):
    return float(
        sum(
            area
            for area, covering_ids in _trapezoids([edges_of(rings) for rings in shapes])
            if covering_ids
        )
    )


def intersection_area(large_polygon, small_polygon):
    trapezoids = _trapezoids(
        [_edges_in_x_range(large_polygon, small_polygon), edges_of(small_polygon)]
    )
    return float(
        sum(area for area, covering_ids in trapezoids if len(covering_ids) == 2)
    )


def symmetric_difference_area(rings, shapes):
    """Return the area of the symmetric difference between a polygon and the union of ``shapes``."""
    trapezoids = _trapezoids([edges_of(shape) for shape in (rings, *shapes)])
    return float(
        sum(
            area
            for area, covering_ids in trapezoids
            if (0 in covering_ids) != bool(covering_ids - {0})
        )
    )


def outline_length(shapes):
    polygons = [edges_of(rings) for rings in shapes]
    edges = [edge for polygon in polygons for edge in polygon]
    total = 0.0
    for a, b in {
        tuple(sorted(segment)) for edge in edges for segment in _pieces(edge, edges)
    }:
        x, y = _midpoint(a, b)
        offset_points = [
            (x + sign * _EPSILON * (a[1] - b[1]), y + sign * _EPSILON * (b[0] - a[0]))
            for sign in (1, -1)
        ]
        left_inside, right_inside = (
            any(locate(polygon, point) > 0 for polygon in polygons)
            for point in offset_points
        )
        total += (
            math.hypot(b[0] - a[0], b[1] - a[1]) if left_inside != right_inside else 0.0
        )
    return total


def distance(rings, point):
    edges, (x, y) = edges_of(rings), map(Fraction, point)
    if locate(edges, point) >= 0:
        return 0.0

    def squared_distance_to_edge(a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = min(
            max(((x - a[0]) * dx + (y - a[1]) * dy) / (dx * dx + dy * dy or 1), 0), 1
        )
        return (a[0] + t * dx - x) ** 2 + (a[1] + t * dy - y) ** 2

    return math.sqrt(min(squared_distance_to_edge(*edge) for edge in edges))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger.extend(smaller)
            component_by_node.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(members): min(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }
    return {node: min_nodes[id(members)] for node, members in component_by_node.items()}


def _edges_in_x_range(rings, other_rings):
    """Return the edges overlapping the other polygon's x range; no other edges affect results in that range."""
    min_x, _, max_x, _ = bounds_of(other_rings)
    edges = (edge for ring in rings for edge in pairwise(ring))
    return edges_of(
        [
            (a, b)
            for a, b in edges
            if min(a[0], b[0]) <= max_x and max(a[0], b[0]) >= min_x
        ]
    )


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _midpoint(a, b):
    return (a[0] + b[0]) / 2, (a[1] + b[1]) / 2


def _interpolate_y(edge, x):
    (x1, y1), (x2, y2) = edge
    return y1 + (x - x1) * (y2 - y1) / (x2 - x1)


def _intersection_points(edge, other):
    if not bounds_meet(bounds_of([edge]), bounds_of([other])):
        return []
    start_cross = _cross_product(*other, edge[0])
    end_cross = _cross_product(*other, edge[1])
    if (
        start_cross * end_cross < 0
        and _cross_product(*edge, other[0]) * _cross_product(*edge, other[1]) < 0
    ):
        t = start_cross / (start_cross - end_cross)
        return [tuple(a + t * (b - a) for a, b in zip(*edge))]
    return [point for point in other if locate([edge], point) == 0]


def _nodes(edges):
    intersections = {
        point
        for edge, other in combinations(edges, 2)
        for point in _intersection_points(edge, other)
    }
    return intersections | {point for edge in edges for point in edge}


def _pieces(edge, other_edges):
    return pairwise(
        sorted(
            {
                *edge,
                *(
                    point
                    for other in other_edges
                    for point in _intersection_points(edge, other)
                ),
            }
        )
    )


def _trapezoids(polygons):
    """Split the plane into slabs at every node's x; yield each trapezoid's area and covering polygon indices."""
    edges = [
        (edge, polygon_id)
        for polygon_id, polygon in enumerate(polygons)
        for edge in polygon
    ]
    for left, right in pairwise(
        sorted({x for x, _ in _nodes([edge for edge, _ in edges])})
    ):
        x, covering_ids = (left + right) / 2, set()
        crossings = sorted(
            (_interpolate_y(edge, x), polygon_id)
            for edge, polygon_id in edges
            if (edge[0][0] > x) != (edge[1][0] > x)
        )
        for (lower_y, polygon_id), (upper_y, _) in pairwise(crossings):
            covering_ids = covering_ids ^ {polygon_id}
            if upper_y > lower_y:
                yield (upper_y - lower_y) * (right - left), covering_ids
