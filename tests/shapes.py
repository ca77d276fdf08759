"""Unoptimized reference geometry for tests. Shares no code with the library under test.

A shape is a list of polygons, a polygon a list of closed rings, and a ring a list of (x, y).
"""

import math
import struct
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import numpy as np

EARTH_RADIUS_M = 6370997


def ring(*coordinates: float) -> list[tuple]:
    points = list(zip(coordinates[::2], coordinates[1::2]))
    return [*points, points[0]]


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return ring(west, south, east, south, east, north, west, north)


def to_lon_lat(shape: list, scale: float = 1 / 32) -> list:
    """Map a shape to lon/lat in the central US. By default, a unit square is about 10 km²."""
    return transform_shape(shape, lambda x, y: (-99 + scale * x, 35 + scale * y))


def transform_shape(shape: list, transform) -> list:
    return [
        [[transform(*point) for point in points] for points in polygon]
        for polygon in shape
    ]


def wkb(shape: list, order: str = "<", multi: bool = False) -> bytes:
    def pack_header(geometry_type: int, count: int) -> bytes:
        return struct.pack(f"{order}BII", order == "<", geometry_type, count)

    polygons = [
        pack_header(3, len(polygon))
        + b"".join(
            struct.pack(f"{order}I{2 * len(r)}d", len(r), *np.ravel(r)) for r in polygon
        )
        for polygon in shape
    ]
    return (
        polygons[0]
        if len(shape) == 1 and not multi
        else pack_header(6, len(shape)) + b"".join(polygons)
    )


def parse(data: bytes | None) -> list | None:
    offset = 0

    def unpack_next(fmt: str) -> tuple:
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack_from(fmt, data, offset - struct.calcsize(fmt))

    def read_shape() -> list:
        order = "<" if unpack_next("B")[0] else ">"
        geometry_type, count = unpack_next(f"{order}II")
        if geometry_type == 6:
            return [read_shape()[0] for _ in range(count)]
        return [
            [
                [unpack_next(f"{order}dd") for _ in range(*unpack_next(f"{order}I"))]
                for _ in range(count)
            ]
        ]

    try:
        return read_shape()
    except (struct.error, TypeError):
        return None


def project(lon: float, lat: float) -> tuple[float, float]:
    """Project a point to EPSG:2163 using its distance and bearing from the projection centre."""
    lat0, lat1, delta_lon = map(math.radians, (45, lat, lon + 100))
    chord = (
        2
        * EARTH_RADIUS_M
        * math.sin(distance((-100, 45), (lon, lat)) / EARTH_RADIUS_M / 2)
    )
    north = math.cos(lat0) * math.tan(lat1) - math.sin(lat0) * math.cos(delta_lon)
    bearing = math.atan2(math.sin(delta_lon), north)
    return chord * math.sin(bearing), chord * math.cos(bearing)


def distance(a: tuple, b: tuple) -> float:
    def to_unit_vector(lon: float, lat: float) -> tuple:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def signed_area(points: list) -> float:
    return float(sum(cross_product(points[0], a, b) for a, b in pairwise(points)) / 2)


def area(shape: list) -> float:
    return sum(
        (-1 if n else 1) * abs(signed_area(r))
        for rings in shape
        for n, r in enumerate(rings)
    )


def wkt(shape: list, multi: bool = False) -> str:
    def format_coords(item) -> str:
        if isinstance(item, tuple):
            return " ".join(f"{value:z.6f}".rstrip("0").rstrip(".") for value in item)
        return "(" + ", ".join(map(format_coords, item)) + ")" if item else "EMPTY"

    return (
        f"MULTIPOLYGON {format_coords(shape)}"
        if multi
        else f"POLYGON {format_coords(shape[0])}"
    )


def cross_product(a: tuple, b: tuple, p: tuple) -> Fraction:
    ax, ay, bx, by, px, py = map(Fraction, (*a, *b, *p))
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def is_on_segment(p: tuple, a: tuple, b: tuple) -> bool:
    return min(a, b) <= p <= max(a, b) and cross_product(a, b, p) == 0


def is_in_ring(p: tuple, points: list) -> bool:
    spanning_edges = (
        (a, b) for a, b in pairwise(points) if (a[1] > p[1]) != (b[1] > p[1])
    )
    return (
        sum((cross_product(a, b, p) > 0) == (b[1] > a[1]) for a, b in spanning_edges)
        % 2
        == 1
    )


def covers(shape: list, p: tuple) -> bool:
    inside = (
        is_in_ring(p, shell) and not any(is_in_ring(p, h) for h in holes)
        for shell, *holes in shape
    )
    return any(inside) or any(
        is_on_segment(p, *e) for rings in shape for r in rings for e in pairwise(r)
    )


def is_valid(shape: list | None) -> bool:
    """Check each OGC Simple Features validity rule using exact arithmetic."""
    if shape is None:
        return False
    rings = {
        (p, n): [points[0], *(b for a, b in pairwise(points) if a != b)]
        for p, polygon in enumerate(shape)
        for n, points in enumerate(polygon)
    }
    if any(len(points) < 4 for points in rings.values()):
        return False
    edges = [
        (key, i, *edge)
        for key, points in rings.items()
        for i, edge in enumerate(pairwise(points))
    ]
    touches = set()
    for (r, i, a, b), (s, j, c, d) in _find_candidate_edge_pairs(edges):
        if (
            cross_product(a, b, c) * cross_product(a, b, d) < 0
            and cross_product(c, d, a) * cross_product(c, d, b) < 0
        ):
            return False
        shared_points = {
            p for p in (a, b, c, d) if is_on_segment(p, a, b) and is_on_segment(p, c, d)
        }
        if len(shared_points) > 1 or (
            shared_points and r == s and j - i not in (1, len(rings[r]) - 2)
        ):
            return False
        touches |= {(key, p) for key in (r, s) for p in shared_points if r != s}

    def get_sample_points(key: tuple) -> list[tuple]:
        touch_points = [p for ring_key, p in touches if ring_key == key]
        segments = [
            (p, q)
            for e in pairwise(rings[key])
            for p in touch_points
            if is_on_segment(p, *e)
            for q in e
            if q != p
        ]
        return [
            tuple(
                Fraction(u) + (Fraction(v) - Fraction(u)) / 2**80
                for u, v in zip(*segment)
            )
            for segment in segments or [rings[key][:2]]
        ]

    containment = {
        (r, s): {is_in_ring(p, rings[s]) for p in get_sample_points(r)}
        for r, s in permutations(rings, 2)
    }
    if any(len(results) > 1 for results in containment.values()):
        return False
    for key in rings:
        for polygon in range(len(shape)):
            enclosing_rings = [
                s[1]
                for s in rings
                if s[0] == polygon and s != key and containment[key, s] == {True}
            ]
            is_own_hole = polygon == key[0] and key[1] > 0
            if (enclosing_rings == [0]) != is_own_hole:
                return False

    # Repeatedly prune leaves from each polygon's touch graph. Edges remain only if it has a cycle.
    touch_edges = [(key, (key[0], p)) for key, p in touches]
    while True:
        degree = Counter(node for edge in touch_edges for node in edge)
        core_edges = [edge for edge in touch_edges if min(map(degree.get, edge)) > 1]
        if core_edges == touch_edges:
            return not touch_edges
        touch_edges = core_edges


def compute_overlay_areas(shapes: list[list]) -> Counter:
    """Return the area covered by exactly each subset of ``shapes``, using slab decomposition."""
    edges = [
        ((s, p, n), 0, *sorted(edge))
        for s, shape in enumerate(shapes)
        for p, polygon in enumerate(shape)
        for n, points in enumerate(polygon)
        for edge in pairwise(points)
    ]
    slab_bounds = {point[0] for edge in edges for point in edge[2:]}
    for (*_, a, b), (*_, c, d) in _find_candidate_edge_pairs(edges):
        if (
            len({a, b, c, d}) == 4
            and (cross_a := cross_product(c, d, a))
            * (cross_b := cross_product(c, d, b))
            < 0
        ):
            slab_bounds.add(a[0] + (b[0] - a[0]) * float(cross_a / (cross_a - cross_b)))
    x1, y1, x2, y2 = np.array([(*a, *b) for *_, a, b in edges], float).reshape(-1, 4).T
    areas = Counter()
    for west, east in pairwise(sorted(slab_bounds)):
        active = np.flatnonzero((x1 <= west) & (x2 >= east))
        heights = y1[active] + (y2[active] - y1[active]) * (
            (west + east) / 2 - x1[active]
        ) / (x2[active] - x1[active])
        enclosing_rings = set()
        for (low, edge), (high, _) in pairwise(sorted(zip(heights.tolist(), active))):
            enclosing_rings ^= {edges[edge][0]}
            polygons = {key[:2] for key in enclosing_rings} - {
                key[:2] for key in enclosing_rings if key[2]
            }
            areas[frozenset(s for s, _ in polygons)] += (high - low) * (east - west)
    del areas[frozenset()]
    return areas


def _find_candidate_edge_pairs(edges: list[tuple]):
    if len(edges) < 40:
        yield from combinations(edges, 2)
        return
    endpoints = np.array([edge[2:] for edge in edges], float)
    (west, south), (east, north) = endpoints.min(axis=1).T, endpoints.max(axis=1).T
    for i, edge in enumerate(edges):
        bbox_overlaps = (
            (west <= east[i])
            & (east >= west[i])
            & (south <= north[i])
            & (north >= south[i])
        )
        yield from ((edge, edges[j]) for j in np.flatnonzero(bbox_overlaps) if j > i)


SQUARE = [[box(0, 0, 4, 4)]]
BOW_TIE = [[ring(0, 0, 4, 0, 1, 4, 2, 4)]]
OVERLAPPING_PARTS = [[box(0, 0, 4, 4)], [box(2, 2, 6, 6)]]
