"""Test spatial joins and rasterization against brute-force reference results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from loadloom.operators.allocation import allocate
from loadloom.operators.boundaries import decode
from loadloom.plans import coverage
from tests import shapes
from tests.shapes import box, to_lon_lat, parse, wkb
from tests.strategies import random_shape
from tests.support import assert_same_rows, create_df, stored, table, values

LAYERS = ["block_group_shapes", "place_boundaries", "service_territories"]


@pytest.fixture(scope="module")
def usable(odd_dir) -> list[dict]:
    rows = [
        row | {"layer": layer} for layer in LAYERS for row in stored(odd_dir, layer)
    ]
    rows = [row | {"shape": parse(row["geometry"])} for row in rows]
    rows = [row for row in rows if row["shape"] and shapes.is_valid(row["shape"])]
    for row in rows:
        row["projected"] = shapes.transform_shape(row["shape"], shapes.project)
        row["area"] = shapes.area(row["projected"])
    return rows


@pytest.fixture(scope="module")
def overlaps(usable) -> dict[tuple, list[tuple]]:
    """Return overlapping pairs of valid shapes and their intersection areas, by layer pair."""
    by_layers = defaultdict(list)
    for (a, b), area in compute_pairwise_areas(
        [row["projected"] for row in usable]
    ).items():
        by_layers[usable[a]["layer"], usable[b]["layer"]].append(
            (usable[a], usable[b], area)
        )
    return by_layers


@pytest.fixture(scope="module")
def drawings() -> list[list]:
    rng = random.Random(3)
    return [
        shape
        for shape in (random_shape(rng) for _ in range(200))
        if shapes.is_valid(shape)
    ]


def compute_pairwise_areas(geometries: list[list]) -> Counter:
    areas = Counter()
    for covering_ids, area in shapes.compute_overlay_areas(geometries).items():
        areas.update(dict.fromkeys(combinations(sorted(covering_ids), 2), area))
    return areas


def bounding_box(shape: list) -> tuple:
    xs, ys = zip(*(point for polygon in shape for point in polygon[0]))
    return min(xs), min(ys), max(xs), max(ys)


def make_indexed_shapes_df(spark, geometries: list[list]):
    df = create_df(
        spark, "n int, geometry binary", list(enumerate(map(wkb, geometries)))
    )
    return decode(df, 2163).drop("geometry")


def test_locate_block_groups(spark, odd_dir, usable):
    expected = []
    for layer, source in (("place", LAYERS[1]), ("territory", LAYERS[2])):
        candidates = [
            (row, bounding_box(row["shape"]))
            for row in usable
            if row["layer"] == source
        ]
        for point in stored(odd_dir, LAYERS[0]):
            x, y = point["lon"], point["lat"]
            matches = [
                (str(row.get("feature_id", row.get("geoid"))), row["name"])
                for row, (west, south, east, north) in candidates
                if west <= x <= east
                and south <= y <= north
                and shapes.covers(row["shape"], (x, y))
            ]
            expected += [
                (point["geoid"], layer, *match) for match in matches or [(None, None)]
            ]
    assert_same_rows(coverage.locate_block_groups(spark, odd_dir).collect(), expected)


def test_area_crosswalk(spark, odd_dir, overlaps):
    expected = [
        (
            group["geoid"],
            place["geoid"],
            place["name"],
            place["stusps"],
            area,
            area / group["area"],
        )
        for group, place, area in overlaps[LAYERS[0], LAYERS[1]]
        if area >= 0.001 * group["area"]
    ]
    assert_same_rows(
        coverage.build_area_crosswalk(spark, odd_dir).collect(), expected, 1e-8
    )


def test_place_coverage(spark, odd_dir, usable, overlaps):
    expected = [
        (
            place["geoid"],
            territory["feature_id"],
            territory["name"],
            area,
            area / place["area"],
            area / territory["area"],
        )
        for place, territory, area in overlaps[LAYERS[1], LAYERS[2]]
        if area >= 0.001 * place["area"]
    ]
    place_geoids = {row["geoid"] for row in usable if row["layer"] == LAYERS[1]}
    unmatched_geoids = place_geoids - {row[0] for row in expected}
    expected += [(geoid, *[None] * 5) for geoid in unmatched_geoids]
    assert_same_rows(
        coverage.place_utility_overlap(spark, odd_dir).collect(), expected, 1e-8
    )


def test_overlapping_territories(spark, odd_dir, overlaps):
    expected = []
    for *pair, area in overlaps[LAYERS[2], LAYERS[2]]:
        a, b = sorted(pair, key=lambda row: row["feature_id"])
        ratio = area / min(a["area"], b["area"])
        if ratio >= 0.001 and len({a["name"], b["name"]} - {None}) == 2:
            expected.append(
                (a["feature_id"], b["feature_id"], a["name"], b["name"], area, ratio)
            )
    assert_same_rows(
        coverage.overlapping_territories(spark, odd_dir).collect(), expected, 1e-8
    )


def test_grid_cover(spark, odd_dir, usable):
    names_by_cell = defaultdict(set)
    for row in usable:
        for polygon in (
            row["projected"] if row["layer"] == LAYERS[2] and row["name"] else []
        ):
            west, south, east, north = (
                math.floor(bound / 860) for bound in bounding_box([polygon])
            )
            for x, y in product(range(west, east + 1), range(south, north + 1)):
                if shapes.covers([polygon], (860 * x + 430, 860 * y + 430)):
                    names_by_cell[x, y].add(row["name"])
    expected = [
        (*cell, len(names), min(names)) for cell, names in names_by_cell.items()
    ]
    assert_same_rows(coverage.territory_grid_cover(spark, odd_dir).collect(), expected)


def test_allocates_load_with_generated_crosswalk(spark, tmp_path):
    block_groups_df = table(
        spark, LAYERS[0], {"geometry": wkb(to_lon_lat([[box(0, 0, 4, 1)]]))}
    )
    places_df = table(
        spark,
        LAYERS[1],
        {"name": "Alder", "geometry": wkb(to_lon_lat([[box(3, -1, 9, 9)]]))},
    )
    loads_df = table(
        spark,
        "load_curves",
        {"kw": 8.0},
        {"charge_category": "work_l2"},
        {"charge_category": None},
    )
    crosswalk_df = coverage.write_crosswalk(
        coverage.compute_place_weights(block_groups_df, places_df),
        loads_df,
        str(tmp_path),
    )
    allocated_df = allocate(loads_df, crosswalk_df, ["place_name"]).select(
        "place_name", "charge_category", "h0"
    )
    assert_same_rows(
        allocated_df.collect(),
        [("Alder", "home_l2", 2.0), ("Alder", "work_l2", 0.25)],
        1e-3,
    )


def test_utility_weights_count_overlapping_area_once(spark):
    block_groups = [
        {"geoid": "a", "geometry": wkb(to_lon_lat([[box(0, 0, 4, 1)]]))},
        {"geoid": "no shape"},
    ]
    boundaries = [
        ("Region", box(-9, -9, 3, 9)),
        ("Region", box(-9, -9, 3, 9)),
        ("Town", box(1, -1, 2, 2)),
        (None, box(0, 0, 9, 9)),
    ]
    territories = [
        {"name": name, "geometry": wkb(to_lon_lat([[points]]))}
        for name, points in boundaries
    ]
    weights_df = coverage.compute_utility_weights(
        table(spark, LAYERS[0], *block_groups),
        table(spark, LAYERS[2], *territories, {"name": "No shape"}),
    )
    expected = [("a", "Region", 0.5, 0.0), ("a", "Town", 0.25, 0.0)]
    assert_same_rows(weights_df.drop("overlap_m2").collect(), expected, 1e-3)


def test_utility_weights_report_share_in_filled_holes(spark):
    block_group = {"geoid": "a", "geometry": wkb(to_lon_lat([[box(0, 3, 4, 4)]]))}
    territory = {
        "name": "Ring",
        "geometry": wkb(to_lon_lat([[box(0, 0, 9, 9), box(1, 1, 8, 8)]])),
    }
    inputs = table(spark, LAYERS[0], block_group), table(spark, LAYERS[2], territory)
    weights_df = coverage.compute_utility_weights(*inputs)
    assert_same_rows(
        weights_df.drop("overlap_m2").collect(), [("a", "Ring", 1.0, 0.75)], 1e-3
    )


def test_utility_crosswalk_assigns_area_to_smallest_covering_territory(
    spark, sample_dir
):
    def read_projected(layer: str, key: str, predicate) -> list[tuple]:
        geometries = [
            (row[key], parse(row["geometry"])) for row in stored(sample_dir, layer)
        ]
        geometries = [
            (name, shape)
            for name, shape in geometries
            if name and shape and predicate(shape)
        ]
        return [
            (name, shapes.transform_shape(shape, shapes.project))
            for name, shape in geometries
        ]

    block_groups = read_projected(LAYERS[0], "geoid", shapes.is_valid)
    territories = read_projected(LAYERS[2], "name", bool)
    territories.sort(
        key=lambda territory: (round(abs(shapes.area(territory[1]))), territory[0])
    )
    features = territories + block_groups
    expected = Counter()
    for covering_ids, area in shapes.compute_overlay_areas(
        [shape for _, shape in features]
    ).items():
        for geoid, shape in (
            features[n]
            for n in covering_ids
            if min(covering_ids) < len(territories) <= n
        ):
            expected[geoid, features[min(covering_ids)][0]] += area / shapes.area(shape)

    rows = coverage.build_utility_crosswalk(spark, sample_dir).collect()
    actual = {row[:2]: row.weight - row.filled_weight for row in rows}
    assert {key for key, weight in expected.items() if weight >= 0.001} <= actual.keys()
    assert actual == pytest.approx({key: expected[key] for key in actual}, abs=1e-6)
