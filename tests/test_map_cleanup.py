"""Dissolved, repaired and simplified geometries are valid and cover the expected area."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from loadloom.operators.boundaries import decode, encode
from loadloom.operators.overlay import (
    SNAP_DEGREES,
    polygonize_by_owner,
    build_owner_faces,
    build_boundary_arcs,
    polygons,
)
from loadloom.plans import map_cleanup
from tests import shapes
from tests.shapes import BOW_TIE, SQUARE, box, to_lon_lat, parse, ring, wkb
from tests.strategies import random_shape
from tests.support import create_df, collect_as_dict, stored, table


def assert_matches_union(result: list, sources: list[list]) -> float:
    """Assert that ``result`` is valid and equals the union of ``sources``; return its area."""
    assert shapes.is_valid(result)
    areas = shapes.compute_overlay_areas([result, *sources])
    shared_area = sum(
        area for indices, area in areas.items() if 0 in indices and len(indices) > 1
    )
    assert shared_area == pytest.approx(areas.total(), rel=1e-8, abs=1e-12)
    return shared_area


def run_overlay(
    spark, features: list[tuple], grid: float = SNAP_DEGREES, close_gaps: bool = False
) -> dict:
    """Overlay (layer, owner, shape) features into a shape per owner; the lowest id has priority."""
    rows = [(layer, owner, owner, wkb(shape)) for layer, owner, shape in features]
    rows = decode(
        create_df(spark, "layer int, owner int, rank int, geometry binary", rows), 4326
    )
    arcs_df = build_boundary_arcs(rows, grid)
    if close_gaps:
        filled_df = polygons(
            build_owner_faces(arcs_df, grid, heir=lambda neighbour: neighbour)
        )
        arcs_df = build_boundary_arcs(
            filled_df.selectExpr("0 AS layer", "0 AS rank", "*"), grid
        )
    result_df = encode(polygonize_by_owner(arcs_df))
    return {owner: parse(data) for owner, data in result_df.collect()}


def distance_to_segment(p: tuple, a: tuple, b: tuple) -> float:
    p = complex(*p) - complex(*a)
    segment = complex(*b) - complex(*a)
    return abs(p - segment * min(max((p / segment).real, 0), 1)) if segment else abs(p)


def douglas_peucker_count(points: list, tolerance: float) -> int:
    distances = [distance_to_segment(p, points[0], points[-1]) for p in points]
    if max(distances) <= tolerance:
        return 2
    split_index = distances.index(max(distances))
    halves = points[: split_index + 1], points[split_index:]
    return sum(douglas_peucker_count(half, tolerance) for half in halves) - 1


def test_overlay_preserves_coverage_of_self_intersecting_shapes(spark):
    rng = random.Random(4)
    geometries = [
        to_lon_lat(random_shape(rng), rng.choice([1 / 32, 0.1])) for _ in range(400)
    ]
    results = run_overlay(spark, [(n, n, shape) for n, shape in enumerate(geometries)])
    for n, shape in enumerate(geometries):
        assert_matches_union(results.get(n, []), [shape])


@pytest.mark.parametrize("grid", [1.0, 0.25])
def test_coarse_grid_produces_valid_non_overlapping_geometries(spark, grid):
    rng = random.Random(5)
    features = [(n // 3, n, random_shape(rng, 12)) for n in range(300)]
    results = run_overlay(spark, features, grid, close_gaps=True)
    assert all(map(shapes.is_valid, results.values()))
    for layer in range(100):
        areas = shapes.compute_overlay_areas(
            [results.get(3 * layer + n, []) for n in range(3)]
        )
        assert sum(area for indices, area in areas.items() if len(indices) > 1) < 1e-9


@pytest.mark.usefixtures("as_on_a_cluster")
def test_gap_filling_uses_longest_shared_border_and_preserves_islands(spark):
    features = [
        (0, 1, [[ring(0, 0, 20, 0, 20, 20, 18, 20, 18, 2, 2, 2, 2, 20, 0, 20)]]),
        (0, 2, [[box(0, 20, 20, 22)]]),
        (0, 3, [[box(5, 5, 12, 12), box(6, 6, 11, 11)]]),
        (0, 4, [[box(8, 8, 9, 9)], [box(30, 0, 31, 1)]]),
    ]
    results = run_overlay(spark, features, close_gaps=True)
    areas = {owner: shapes.area(shape) for owner, shape in results.items()}
    assert areas == {1: 351, 2: 40, 3: 48, 4: 2}
    assert all(map(shapes.is_valid, results.values()))


def test_dissolved_territories(spark, odd_dir):
    features = defaultdict(list)
    for row in stored(odd_dir, "service_territories"):
        shape = parse(row["geometry"])
        if row["name"] is not None and shape and shapes.is_valid(shape):
            features[row["name"]].append(shapes.transform_shape(shape, shapes.project))
    result = map_cleanup.dissolve_territories(spark, odd_dir).collect()
    assert sorted(row.name for row in result) == sorted(features)
    for row in result:
        assert row.features == len(features[row.name])
        assert (
            row.area_m2
            <= row.summed_area_m2
            == pytest.approx(sum(map(shapes.area, features[row.name])), rel=1e-9)
        )
        assert row.area_m2 == pytest.approx(
            assert_matches_union(parse(row.geometry), features[row.name]), rel=1e-9
        )


def test_repaired_territories(spark, odd_dir):
    originals = {
        row["feature_id"]: parse(row["geometry"])
        for row in stored(odd_dir, "service_territories")
    }
    invalid = {
        key: shape
        for key, shape in originals.items()
        if shape and not shapes.is_valid(shape)
    }
    result = map_cleanup.repair_territories(spark, odd_dir).collect()
    assert sorted(row.feature_id for row in result) == sorted(invalid)
    for row in result:
        expected_area = assert_matches_union(
            parse(row.geometry), [invalid[row.feature_id]]
        )
        assert row.area_deg2 == pytest.approx(expected_area, rel=1e-9)


def test_repair_preserves_valid_wkb_and_quarantines_unreadable_wkb(spark, tmp_path):
    geometries = [
        wkb(SQUARE, ">", multi=True),
        wkb(BOW_TIE),
        wkb([[ring(0, 0, 1, 1, 2, 2)]]),
        None,
        b"\1",
    ]
    rows = [{"feature_id": n, "geometry": data} for n, data in enumerate(geometries)]
    map_cleanup.write_repaired(
        table(spark, "service_territories", *rows), str(tmp_path)
    )
    repaired, quarantined = (
        collect_as_dict(
            spark.read.parquet(f"{tmp_path}/{name}_territories.parquet"),
            "feature_id",
            "geometry",
        )
        for name in ("repaired", "quarantined")
    )
    assert sorted(repaired) == [0, 1, 2] and repaired[0] == geometries[0]
    assert len(parse(repaired[1])) == 2 and parse(repaired[2]) == []
    assert quarantined == {3: None, 4: b"\1"}


def test_resolved_map_assigns_overlaps_to_smallest_territory(spark, sample_dir):
    features = [
        (row["name"], parse(row["geometry"]))
        for row in stored(sample_dir, "service_territories")
    ]
    features = [
        (name, shape)
        for name, shape in features
        if name is not None and shape is not None
    ]
    features.sort(
        key=lambda f: (
            round(abs(shapes.area(shapes.transform_shape(f[1], shapes.project)))),
            f[0],
        )
    )
    result = map_cleanup.resolve_territory_overlaps(spark, sample_dir).collect()
    assert {row.name for row in result} == set(dict(features))
    resolved = [(row.name, parse(row.geometry)) for row in result]
    assert all(len(shape) <= 1 and shapes.is_valid(shape) for _, shape in resolved)

    layers = features + resolved
    area_by_match = Counter()
    for indices, area in shapes.compute_overlay_areas(
        [shape for _, shape in layers]
    ).items():
        assigned_names = [layers[n][0] for n in indices if n >= len(features)]
        area_by_match[assigned_names == [layers[min(indices)][0]]] += area
    assert area_by_match[False] < 1e-9 * area_by_match[True]
    (union,) = run_overlay(spark, [(0, 0, shape) for _, shape in resolved]).values()
    assert all(len(polygon) == 1 for polygon in union)


def test_resolved_map_has_one_row_per_polygon_and_flags_filled_gaps(spark):
    features = [
        ("Ring", [[box(0, 0, 9, 9), box(1, 1, 8, 8)], [box(20, 0, 21, 1)]]),
        ("Isle", [[box(4, 4, 6, 6)]]),
        ("Lost", [[box(4, 4, 6, 6)]]),
    ]
    rows = [
        {"name": name, "geometry": wkb(to_lon_lat(shape))} for name, shape in features
    ]
    resolved_df = map_cleanup.build_non_overlapping_territories(
        table(spark, "service_territories", *rows)
    )
    actual = [
        (*row[:2], 32**2 * shapes.area(parse(row.geometry)))
        for row in resolved_df.collect()
    ]
    assert sorted(actual) == [
        ("Isle", False, 4),
        ("Lost", False, 0),
        ("Ring", False, 1),
        ("Ring", False, 81 - 49),
        ("Ring", True, 49 - 4),
    ]


def test_simplified_territories(spark, odd_dir):
    originals = {
        row["feature_id"]: parse(row["geometry"])
        for row in stored(odd_dir, "service_territories")
    }
    originals = {
        key: shape
        for key, shape in originals.items()
        if shape and shapes.is_valid(shape)
    }
    result = map_cleanup.simplify_territories(spark, odd_dir).collect()
    assert sorted(row.feature_id for row in result) == sorted(originals)
    reference_vertex_count = 0
    for row in result:
        before, after = originals[row.feature_id], parse(row.geometry)
        assert shapes.is_valid(after)
        ring_pairs = [
            ring_pair
            for polygon_pair in zip(before, after, strict=True)
            for ring_pair in zip(*polygon_pair, strict=True)
        ]
        assert [row.vertices_before, row.vertices_after] == [
            sum(map(len, rings)) for rings in zip(*ring_pairs)
        ]
        for original, simplified in ring_pairs:
            reference_vertex_count += max(4, douglas_peucker_count(original, 0.001))
            position = 0
            for a, b in pairwise(simplified):
                start, position = position, original.index(b, position + 1)
                assert (
                    max(distance_to_segment(p, a, b) for p in original[start:position])
                    <= 0.001
                )
            assert set(original[position:]) == {simplified[0]}
    assert sum(row.vertices_after for row in result) <= math.floor(
        1.1 * reference_vertex_count
    )
