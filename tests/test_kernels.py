"""Test the batch geometry kernels without Spark."""

import math
import random
import struct
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.kernels import planar
from loadloom.kernels.outlines import polygonize_edges, simplify_shapes
from loadloom.kernels.planar import (
    build_edge_index,
    find_intersecting_boxes,
    orientation,
)
from loadloom.kernels.shapes import decode_wkb, encode_wkb, from_arrow
from loadloom.kernels.validity import find_defects, name_defects
from tests import shapes
from tests.shapes import BOW_TIE, OVERLAPPING_PARTS, SQUARE, box, parse, ring, wkb
from tests.strategies import random_shape

OUTER_RING = box(0, 0, 8, 8)
DIAMOND = ring(4, 0, 6, 4, 4, 8, 2, 4)

DEFECT_CASES = {
    "square": (SQUARE, None),
    "no polygons": ([], None),
    "no rings": ([[]], None),
    "repeated vertex": ([[ring(0, 0, 4, 0, 4, 0, 4, 4)]], None),
    "hole touches shell": ([[OUTER_RING, ring(4, 0, 6, 4, 2, 4)]], None),
    "holes meet in one point": (
        [[OUTER_RING, ring(4, 0, 5, 4, 4, 4), ring(4, 0, 3, 4, 2, 4)]],
        None,
    ),
    "island in a lake": (
        [[OUTER_RING, box(1, 1, 7, 7)], [box(2, 2, 6, 6), box(3, 3, 4, 4)]],
        None,
    ),
    "island touches both shores": (
        [[OUTER_RING, box(1, 1, 7, 7)], [ring(1, 4, 4, 3, 7, 4)]],
        None,
    ),
    "parts touch at a corner": ([[box(0, 0, 1, 1)], [box(1, 1, 2, 2)]], None),
    "two points": ([[ring(0, 0, 1, 1)]], "ring has fewer than three distinct points"),
    "bow tie": (BOW_TIE, "edges cross"),
    "overlapping parts": (OVERLAPPING_PARTS, "edges cross"),
    "flat": ([[ring(0, 0, 1, 1, 2, 2)]], "edges overlap"),
    "spike": ([[ring(0, 0, 4, 0, 4, 4, 6, 6, 4, 4, 0, 4)]], "edges overlap"),
    "shared edge": ([[box(0, 0, 1, 1)], [box(1, 0, 2, 1)]], "edges overlap"),
    "pinched": ([[ring(0, 0, 4, 0, 4, 4, 2, 0, 0, 4)]], "ring touches itself"),
    "crossing at vertices": (
        [[OUTER_RING, ring(2, 0, 3, -1, 4, 0, 3, 1)]],
        "rings cross at a vertex",
    ),
    "stray hole": ([[OUTER_RING, box(9, 9, 10, 10)]], "hole lies outside its shell"),
    "nested holes": (
        [[OUTER_RING, box(1, 1, 7, 7), box(2, 2, 3, 3)]],
        "hole lies inside another ring",
    ),
    "nested shells": ([[OUTER_RING], [box(1, 1, 2, 2)]], "polygons overlap"),
    "split interior": ([[OUTER_RING, DIAMOND]], "interior is split"),
}


def to_geometry_array(*geometries: list) -> pa.Array:
    return decode_wkb(pa.array([wkb(shape) for shape in geometries], pa.binary()))


def make_jagged_ring(num_vertices: int) -> list[tuple]:
    angles = np.linspace(0, math.tau, num_vertices, endpoint=False)
    jitter = np.random.default_rng(0).random(num_vertices) * 20 / num_vertices
    radii = 1 + 0.1 * np.sin(40 * angles) + jitter
    return ring(
        *np.column_stack([radii * np.cos(angles), radii * np.sin(angles)])
        .ravel()
        .tolist()
    )


@pytest.mark.parametrize("name", DEFECT_CASES)
def test_defect_names_are_independent_of_winding_order_and_start_vertex(name):
    shape, defect = DEFECT_CASES[name]
    reordered = [
        [[*points[1:], points[1]][::-1] for points in polygon] for polygon in shape
    ]
    assert name_defects(to_geometry_array(shape, reordered)).to_pylist() == [
        defect,
        defect,
    ]
    assert shapes.is_valid(shape) == (defect is None)


def test_validity_agrees_with_brute_force():
    rng = random.Random(1)
    geometries = [random_shape(rng) for _ in range(4000)]
    valid_flags = [
        defect is None
        for defect in name_defects(to_geometry_array(*geometries)).to_pylist()
    ]
    assert valid_flags == list(map(shapes.is_valid, geometries))
    assert 500 < sum(valid_flags) < 3500


def test_large_ring_yields_few_candidate_edge_pairs():
    edges = build_edge_index(
        from_arrow(to_geometry_array([[make_jagged_ring(100_000)]]))
    )
    assert sum(len(i) for i, _ in find_intersecting_boxes(edges.boxes())) < 5 * len(
        edges.ring
    )


def measure_validation_peak_memory(polygon: list) -> int:
    column = to_geometry_array([polygon])
    tracemalloc.start()
    try:
        assert name_defects(column).to_pylist() == [None]
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_validation_memory_per_vertex_is_bounded():
    hole = box(0, 0, 0.1, 0.1)
    small_peak, large_peak = (
        measure_validation_peak_memory([make_jagged_ring(n), hole])
        for n in (100_000, 300_000)
    )
    assert large_peak - small_peak < 64 * 200_000


def test_validation_memory_is_subquadratic_in_hole_count():
    def make_polygon(num_holes: int) -> list:
        return [
            box(0, 0, 3, 2 * num_holes + 1),
            *(box(1, y, 2, y + 1) for y in range(1, 2 * num_holes, 2)),
        ]

    assert measure_validation_peak_memory(
        make_polygon(2000)
    ) < 2 * measure_validation_peak_memory(make_polygon(1000))


@pytest.mark.parametrize("edges_at_once", [3, 50])
def test_defects_are_independent_of_edge_chunk_size(monkeypatch, edges_at_once):
    rng = random.Random(3)
    case_shapes = [shape for shape, _ in DEFECT_CASES.values()]
    batch = from_arrow(
        to_geometry_array(*case_shapes, *(random_shape(rng) for _ in range(200)))
    )
    expected = [array.tolist() for array in find_defects(batch)]
    monkeypatch.setattr(planar, "_EDGES_AT_ONCE", edges_at_once)
    assert [array.tolist() for array in find_defects(batch)] == expected


@given(st.floats(0, 1), st.lists(st.integers(-(10**9), 10**9), min_size=4, max_size=4))
@settings(deadline=None, database=None)
def test_orientation_is_exact_for_nearly_collinear_points(fraction, endpoints):
    a, b = np.reshape(endpoints, (2, 1, 2)) / 1e7
    p = a + round(fraction, 9) * (b - a)
    assert orientation(a, b, p)[0] == np.sign(shapes.cross_product(a[0], b[0], p[0]))


@pytest.mark.parametrize("order", "<>")
def test_wkb_round_trip(order):
    geometries = [shape for shape, _ in DEFECT_CASES.values()]
    column = pa.array([*(wkb(shape, order) for shape in geometries), None])
    assert encode_wkb(decode_wkb(column)).to_pylist() == [*map(wkb, geometries), None]


def test_invalid_wkb_decodes_to_null():
    # Synthetic WKB, deliberately corrupted for this test.
    invalid_wkb = [
        b"",
        b"not a shape",
        wkb(SQUARE)[:-3],
        wkb(SQUARE) + b"\0",
        struct.pack("<BIdd", 1, 1, 0, 0),
        struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1),
        wkb([[box(0, 0, 1, 1)[:-1]]]),
        wkb([[ring(0, 0, math.nan, 0, 1, 1)]]),
        wkb([[ring(0, 0, math.inf, 0, 1, 1)]]),
    ]
    column = decode_wkb(pa.array([*invalid_wkb, wkb(SQUARE)]))
    assert encode_wkb(column).to_pylist() == [None] * len(invalid_wkb) + [wkb(SQUARE)]
    assert name_defects(column).null_count == 1


@pytest.mark.parametrize("geometries", [[], [None], [wkb([]), None, wkb([[]])]])
def test_batches_without_vertices(geometries):
    column = decode_wkb(pa.array(geometries, pa.binary()))
    assert encode_wkb(simplify_shapes(column, 1.0)).to_pylist() == geometries
    assert name_defects(column).is_valid().to_pylist() == [
        data is None for data in geometries
    ]


def test_handles_empty_inner_lists_without_offsets():
    """The JVM sends zero-row Arrow list arrays without offsets, even the leading zero."""
    column = pa.array([], pa.struct({"x": pa.float64(), "y": pa.float64()}))
    for _ in range(2):
        column = pa.Array.from_buffers(
            pa.list_(column.type), 0, [None, None], children=[column]
        )
    empty_shape = pa.ListArray.from_arrays([0, 0], column)
    assert parse(encode_wkb(empty_shape)[0].as_py()) == []


def test_simplification_preserves_rings_and_validity():
    rng = random.Random(2)
    hole_near_shell = [
        [ring(0, 0, 50, -1, 100, 0, 100, 50, 0, 50), box(49, -0.6, 51, -0.3)]
    ]
    geometries = [
        hole_near_shell,
        *filter(shapes.is_valid, (random_shape(rng) for _ in range(1500))),
    ]
    simplified = map(
        parse,
        encode_wkb(simplify_shapes(to_geometry_array(*geometries), 3.0)).to_pylist(),
    )
    for before, after in zip(geometries, simplified):
        assert shapes.is_valid(after)
        assert list(map(len, after)) == list(map(len, before))


def test_random_cell_boundaries_polygonize_to_valid_geometries():
    def get_boundary_edges(cells: np.ndarray) -> list[tuple]:
        edge_offsets = (0, 0, 1, 0), (1, 0, 1, 1), (1, 1, 0, 1), (0, 1, 0, 0)
        corners = np.argwhere(cells).tolist()
        cell_edges = {
            (x + a, y + b, x + c, y + d)
            for x, y in corners
            for a, b, c, d in edge_offsets
        }
        return sorted(
            edge for edge in cell_edges if edge[2:] + edge[:2] not in cell_edges
        )

    rng = np.random.default_rng(0)
    boundaries = [
        get_boundary_edges(rng.random((9, 9)) < density)
        for density in np.linspace(0, 1, 100)
    ]
    edge_list_type = pa.list_(
        pa.struct(dict.fromkeys(("x1", "y1", "x2", "y2"), pa.float64()))
    )
    polygonized = polygonize_edges(pa.array(boundaries, edge_list_type))
    assert name_defects(polygonized).null_count == len(boundaries)
    for shape, edges in zip(polygonized.to_pylist(), boundaries):
        segments = (
            segment
            for polygon in shape
            for points in polygon
            for segment in pairwise(points)
        )
        assert (
            sorted((*start.values(), *end.values()) for start, end in segments) == edges
        )
