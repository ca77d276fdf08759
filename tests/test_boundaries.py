"""Test boundary measurement, validation and preparation against pure Python and hand-made cases."""

import json
import math
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadloom.functions import geometry
from loadloom.operators import boundaries
from loadloom.operators.boundaries import CoordinateSystemError
from loadloom.plans import boundary_reports, utility_polygons
from loadloom.plans.common_sql import ENERGY, crosswalk_join_sql
from loadloom.plans.peaks_sql import UTILITY_PEAK_LOAD
from loadloom.sources.tables import MissingColumnsError
from tests import shapes
from tests.shapes import (
    BOW_TIE,
    OVERLAPPING_PARTS,
    SQUARE,
    box,
    to_lon_lat,
    parse,
    ring,
    wkb,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    run_sql,
    stored,
    table,
    values,
)


@pytest.fixture(scope="module")
def features(odd_dir) -> list[dict]:
    rows = stored(odd_dir, "service_territories")
    for row in rows:
        row["shape"] = parse(row["geometry"])
        row["projected"] = shapes.transform_shape(row["shape"] or [], shapes.project)
        row["area"] = (
            None if row["shape"] is None else float(shapes.area(row["projected"]))
        )
        row["sizeable"] = (row["area"] or 0) > 2_220_000
    return rows


@pytest.fixture(scope="module")
def polygons_by_name(features) -> dict[str, list[tuple]]:
    by_name = defaultdict(list)
    for row in features:
        if row["sizeable"] and row["name"] is not None:
            by_name[row["name"]] += [
                (row, part, shapes.is_valid([part])) for part in row["shape"]
            ]
    return dict(by_name)


@pytest.fixture(scope="module")
def sound_utilities(polygons_by_name) -> dict[str, list[tuple]]:
    return {
        name: rows
        for name, rows in polygons_by_name.items()
        if all(is_valid for *_, is_valid in rows)
    }


def write_territories(path, metadata=None, **columns) -> str:
    data = {"STATE": [None], "geometry": [wkb(to_lon_lat(SQUARE))], **columns}
    types = {name: pa.binary() if name == "geometry" else pa.string() for name in data}
    pq.write_table(pa.table(data, pa.schema(types, metadata)), path)
    return str(path)


def test_territory_areas_match_reference(spark, odd_dir, features):
    expected = [(row["feature_id"], row["area"], row["sizeable"]) for row in features]
    assert_same_rows(
        boundary_reports.territory_areas(spark, odd_dir).collect(), expected, 1e-6
    )
    feature_counts = collect_as_dict(
        utility_polygons.sizeable_utility_names(spark, odd_dir), "name", "features"
    )
    assert feature_counts == Counter(row["name"] for row in features if row["sizeable"])


def test_projection_matches_reference(spark, odd_dir, features):
    def compute_metrics(row: dict) -> tuple:
        rings = [points for polygon in row["projected"] for points in polygon]
        if not rings:
            return 0, *[None] * 5
        xs, ys = zip(*(point for points in rings for point in points))
        perimeter = sum(
            math.dist(*edge) for points in rings for edge in pairwise(points)
        )
        return len(xs), min(xs), min(ys), max(xs), max(ys), perimeter

    expected = [(row["feature_id"], *compute_metrics(row)) for row in features]
    assert_same_rows(
        boundary_reports.project_territories(spark, odd_dir).collect(), expected
    )


def test_projected_output_has_crs_metadata_and_is_rejected_as_input(spark, tmp_path):
    source_path = write_territories(tmp_path / "in.parquet", feature_id=["7"])
    boundary_reports.run_projection(spark, source_path, str(tmp_path))
    projected_path = str(tmp_path / "projected_territories.parquet")
    output_df = spark.read.parquet(projected_path)
    assert boundaries.get_crs(output_df, "geometry") == 2163
    assert parse(output_df.first().geometry)[0][0][0] == pytest.approx(
        shapes.project(-99, 35)
    )
    with pytest.raises(CoordinateSystemError):
        boundary_reports.run_projection(spark, projected_path, str(tmp_path / "again"))


def test_validity_matches_reference_for_all_layers(spark, odd_dir):
    table_by_layer = {
        "territory": "service_territories",
        "place": "place_boundaries",
        "block_group": "block_group_shapes",
    }
    expected = [
        (
            layer,
            str(row.get("feature_id", row.get("geoid"))),
            shapes.is_valid(parse(row["geometry"])),
        )
        for layer, table_name in table_by_layer.items()
        for row in stored(odd_dir, table_name)
    ]
    result = boundary_reports.boundary_validity(spark, odd_dir).collect()
    assert_same_rows([row[:3] for row in result], expected)
    assert all((row.reason is None) == row.is_valid for row in result)


def test_prepared_polygons_match_reference(spark, odd_dir, sound_utilities):
    expected = [
        (
            *(
                row["feature_id"],
                name,
                "No_State" if row["state"] is None else row["state"],
            ),
            *(row["owner_type"], row["customers"], row["peak_mw"], row["capacity_mw"]),
            *(True, shapes.wkt([polygon])),
        )
        for name, rows in sound_utilities.items()
        for row, polygon, _ in rows
    ]
    assert_same_rows(
        utility_polygons.prepare_utility_polygons(spark, odd_dir).collect(), expected
    )


def test_skipped_utilities_are_reported(
    spark, odd_dir, polygons_by_name, sound_utilities
):
    expected = [
        ("utility", name, len(rows), sum(not is_valid for *_, is_valid in rows))
        for name, rows in polygons_by_name.items()
        if name not in sound_utilities
    ]
    report = boundary_reports.invalid_geometry_report(spark, odd_dir)
    assert_same_rows(report.filter("layer = 'utility'").collect(), expected)


def test_utilities_without_polygons_are_reported(
    spark, odd_dir, features, polygons_by_name, sound_utilities
):
    reasons = {row["name"]: "too_small" for row in features} | dict.fromkeys(
        polygons_by_name, "invalid_geometry"
    )
    load_sql = f"""SELECT utility_name, count(DISTINCT geoid), coalesce(sum(weight * {ENERGY}), 0)
        FROM {crosswalk_join_sql("utility")} WHERE utility_name IS NOT NULL GROUP BY ALL"""
    expected = [
        (name, reasons.get(name, "no_territory"), *metrics)
        for name, *metrics in zip(*run_sql(odd_dir, load_sql).to_pydict().values())
        if name not in sound_utilities
    ]
    assert_same_rows(
        utility_polygons.utilities_without_polygons(spark, odd_dir).collect(), expected
    )


def test_map_layer_matches_reference(spark, odd_dir, sound_utilities):
    def to_geojson_ring(points: list, is_shell: bool) -> list:
        step = 1 if (shapes.signed_area(points) > 0) == is_shell else -1
        return [[round(x, 6), round(y, 6)] for x, y in points[::step]]

    peak_rows = run_sql(odd_dir, f"{UTILITY_PEAK_LOAD} ORDER BY ALL").to_pylist()
    layer = utility_polygons.utility_map_layer(spark, odd_dir).collect()
    assert sorted(row.utility_name for row in layer) == sorted(sound_utilities)
    for name, polygon_count, peak_count, max_peak, geojson in layer:
        feature = json.loads(geojson)
        expected = [
            [to_geojson_ring(r, n == 0) for n, r in enumerate(p)]
            for _, p, _ in sound_utilities[name]
        ]
        assert sorted(feature["geometry"]["coordinates"]) == sorted(expected)
        peaks = [
            {key: row[key] for key in ("scenario", "year", "peak_kw")}
            for row in peak_rows
            if row["utility_name"] == name
        ]
        assert feature["properties"] == {"utility_name": name, "peaks": peaks}
        assert (polygon_count, peak_count) == (len(expected), len(peaks))
        assert max_peak == max((peak["peak_kw"] for peak in peaks), default=None)


def test_exported_place_polygons_match_reference(spark, odd_dir):
    expected = [
        (
            row["geoid"],
            part_number,
            row["stusps"],
            len(polygon) - 1,
            shapes.wkt([polygon]),
        )
        for row in stored(odd_dir, "place_boundaries")
        for part_number, polygon in enumerate(parse(row["geometry"]) or [], start=1)
    ]
    assert_same_rows(
        boundary_reports.export_place_polygons(spark, odd_dir).collect(), expected
    )


def test_invalid_polygon_skips_utility_only_above_area_threshold(spark):
    islands = [[box(x, 0, x + 0.4, 0.4)] for x in range(2)]
    named_shapes = [
        ("broken", to_lon_lat(SQUARE)),
        ("broken", to_lon_lat(BOW_TIE)),
        ("broken ", to_lon_lat(SQUARE)),
        ("tiny flaw", to_lon_lat(SQUARE)),
        ("tiny flaw", to_lon_lat(BOW_TIE, 1e-4)),
        ("overlapping", to_lon_lat(OVERLAPPING_PARTS)),
        ("islands", to_lon_lat(islands)),
        ("small twice", to_lon_lat(islands[:1])),
        ("small twice", to_lon_lat(islands[1:])),
        (None, to_lon_lat(SQUARE)),
    ]
    rows = [{"name": name, "geometry": wkb(shape)} for name, shape in named_shapes]
    polygons_df, skipped_df = utility_polygons.prepare_utilities(
        table(spark, "service_territories", *rows)
    )
    polygon_counts = Counter(row.name for row in polygons_df.collect())
    assert polygon_counts == {
        "broken ": 1,
        "tiny flaw": 1,
        "overlapping": 2,
        "islands": 2,
    }
    assert values(skipped_df) == [("broken", 2, 1)]


def test_wkt_formatting(spark):
    edge_case_shape = [[ring(10.0, 0.0001, -120.1234567, -0.0000001, -0.5, 1e7)]]
    geometries = [
        wkb(edge_case_shape),
        wkb([]),
        wkb([[]]),
        wkb([[ring(0, 0, 1, 0, 0, 1)]], ">", multi=True),
    ]
    df = boundaries.decode(
        create_df(spark, "n int, geometry binary", list(enumerate(geometries))), 4326
    )
    wkt_df = df.selectExpr(
        "n", geometry.to_wkt("shape", geometry.is_multipolygon("geometry"))
    )
    assert [wkt for _, wkt in values(wkt_df)] == [
        "POLYGON ((10 0.0001, -120.123457 0, -0.5 10000000, 10 0.0001))",
        "MULTIPOLYGON EMPTY",
        "POLYGON EMPTY",
        "MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)))",
    ]


def test_handles_columns_that_differ_only_in_case(spark, tmp_path):
    source_path = write_territories(
        tmp_path / "in.parquet", Name=["other"], NAME=["NORTH"], ZIP=["01234"]
    )
    for _ in range(2):
        output_df = utility_polygons.run_utility_polygons(
            spark, source_path, str(tmp_path)
        )
    assert values(output_df.drop("boundary_wkt")) == [
        ("No_State", "NORTH", "01234", True)
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_columns_with_special_names_pass_through(spark, tmp_path):
    extra_columns = {"Shape.Area": ["1"], "peak demand": ["2"], "reason": ["3"]}
    source_path = write_territories(
        tmp_path / "in.parquet", NAME=["NORTH"], **extra_columns
    )
    output_df = utility_polygons.run_utility_polygons(spark, source_path, str(tmp_path))
    assert output_df.toArrow().select(list(extra_columns)).to_pydict() == extra_columns


def test_rejects_territory_files_with_unsupported_crs_or_missing_columns(
    spark, tmp_path
):
    crs = {"id": {"authority": "EPSG", "code": 3857}}
    geo_metadata = json.dumps(
        {"primary_column": "geometry", "columns": {"geometry": {"crs": crs}}}
    )
    projected_path = write_territories(
        tmp_path / "a.parquet", {"geo": geo_metadata}, NAME=["NORTH"]
    )
    with pytest.raises(CoordinateSystemError, match="3857"):
        utility_polygons.run_utility_polygons(
            spark, projected_path, str(tmp_path / "out")
        )
    missing_name_path = write_territories(tmp_path / "b.parquet")
    with pytest.raises(MissingColumnsError, match="name"):
        utility_polygons.run_utility_polygons(
            spark, missing_name_path, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_to_crs_requires_supported_source_crs(spark):
    df = create_df(spark, "geometry binary", [(wkb(SQUARE),)])
    wgs84_df = boundaries.to_crs(
        boundaries.decode(df, boundaries.NAD83), boundaries.WGS84
    )
    assert boundaries.get_crs(wgs84_df) == 4326
    assert values(boundaries.encode(wgs84_df)) == values(df)
    with pytest.raises(CoordinateSystemError):
        boundaries.to_crs(boundaries.decode(df, 3857), boundaries.WGS84)
