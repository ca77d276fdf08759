"""Test H3 indexing: known cell IDs, global coverage and cell centre containment."""

from collections import Counter
from itertools import product

import pytest

from loadloom.operators.boundaries import decode
from loadloom.operators.hexagons import polygons_to_cells
from loadloom.plans import census_places, coverage, utility_polygons
from loadloom.schemas import HOURS
from tests import shapes
from tests.shapes import box, parse, wkb
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    stored,
    table,
    values,
)

# Well-known H3 examples: longitude, latitude and the cell containing the point.
KNOWN_CELLS = [
    (-122.0553238, 37.3615593, "87283472bffffff"),
    (-122.418307270836, 37.7752702151959, "8928308280fffff"),
    (-74.044444, 40.689167, "8a2a1072b59ffff"),
    (-87.6298, 41.8781, "882664c1a9fffff"),
    (2.373012457671282, 48.85458622023985, "8a1fb46622dffff"),
]


def compute_hexagon_cover(spark, geometries: list[list], resolution: int):
    df = create_df(
        spark, "n int, geometry binary", list(enumerate(map(wkb, geometries)))
    )
    return polygons_to_cells(decode(df, 4326), ["n"], resolution)


@pytest.mark.parametrize(("lon", "lat", "cell"), KNOWN_CELLS)
def test_tiny_polygon_maps_to_containing_cell(spark, lon, lat, cell):
    tiny_polygon = [[box(lon, lat, lon + 1e-9, lat + 1e-9)]]
    cells_df = compute_hexagon_cover(spark, [tiny_polygon], int(cell[1], 16))
    assert values(cells_df, "cell", "centre_inside") == [(cell, False)]


@pytest.mark.parametrize("resolution", [2, 3])
def test_global_cover_contains_every_cell_once(spark, resolution):
    tiles = [
        [[box(x, y, x + 10, y + 10)]]
        for x, y in product(range(-180, 180, 10), range(-90, 90, 10))
    ]
    cells = compute_hexagon_cover(spark, tiles, resolution).filter("centre_inside")
    cells = values(
        cells.selectExpr(
            "cell", "round(centre_lon, 5)", "round(centre_lat, 5)"
        ).distinct()
    )
    assert len(cells) == len({cell for cell, *_ in cells}) == 2 + 120 * 7**resolution
    child_counts = Counter(int(cell, 16) >> 45 & 127 for cell, *_ in cells)
    pentagons = sorted(
        base for base, count in child_counts.items() if count < 7**resolution
    )
    assert pentagons == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]


def test_prepared_boundaries_are_indexed(spark, sample_dir):
    features = {
        row["feature_id"]: row["geometry"]
        for row in stored(sample_dir, "service_territories")
    }
    prepared_ids = values(
        utility_polygons.prepare_utility_polygons(spark, sample_dir), "feature_id"
    )
    places = collect_as_dict(
        census_places.prepare_census_places(spark, sample_dir), "geoid", "geometry"
    )
    boundaries = {
        ("utility", str(key)): parse(features[key]) for (key,) in prepared_ids
    }
    boundaries |= {("place", geoid): parse(data) for geoid, data in places.items()}

    cells = coverage.boundary_hex_cover(spark, sample_dir).collect()
    assert {row[:2] for row in cells} == set(boundaries)
    assert len({(*row[:2], row.cell) for row in cells}) == len(cells)
    # Allow a few mismatches: great-circle edges and straight lon/lat edges differ by up to a metre.
    containment_matches = [
        shapes.covers(boundaries[r[:2]], (r.centre_lon, r.centre_lat))
        == r.centre_inside
        for r in cells
    ]
    assert sum(containment_matches) >= 0.999 * len(cells)
    area = sum(
        shapes.area(shapes.transform_shape(shape, shapes.project))
        for shape in boundaries.values()
    )
    assert 0.75e6 < area / sum(row.centre_inside for row in cells) < 0.9e6


def test_hexagon_allocation_conserves_energy(spark, odd_dir):
    known_geoids = {row["geoid"] for row in stored(odd_dir, "block_group_shapes")}
    expected = Counter()
    for row in stored(odd_dir, "load_curves"):
        kwh = sum(row[hour] or 0.0 for hour in HOURS)
        expected[row["scenario"], row["year"], row["geoid"] in known_geoids] += kwh
    cells_df = coverage.allocate_load_to_hexagons(spark, odd_dir)
    energy_totals = (
        cells_df.groupBy("scenario", "year", cells_df.cell.isNotNull())
        .sum("energy_kwh")
        .collect()
    )
    assert_same_rows(energy_totals, [(*key, kwh) for key, kwh in expected.items()])


def test_small_and_null_geometries_fall_back_to_internal_point_cell(spark):
    lon, lat, cell = KNOWN_CELLS[1]
    # The sliver polygon spans several cells but contains no cell centre.
    sliver = box(lon - 0.01, lat - 1e-9, lon + 0.01, lat + 1e-9)
    geometries = [wkb([[sliver]]), wkb([[sliver[1:] + sliver[1:2]]]), None]
    block_groups = [
        {"geoid": geoid, "lon": lon, "lat": lat, "geometry": geometry}
        for geoid, geometry in zip("abc", geometries)
    ]
    loads = [
        {"geoid": "a", "h1": 5.0},
        {"geoid": "b", "h2": 4.0},
        {"geoid": "c", "h2": 3.0},
    ]
    loads = table(spark, "load_curves", *loads, {"geoid": "unknown", "kw": 2.0})
    result = coverage.aggregate_load_by_hexagon(
        loads, table(spark, "block_group_shapes", *block_groups), 9
    )
    assert values(result, "cell", "energy_kwh", "peak_kw") == [
        (None, 48, 2),
        (cell, 81, 8),
    ]
