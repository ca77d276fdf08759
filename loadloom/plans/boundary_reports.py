"""Per-geometry measurement, validation and conversion jobs for boundary tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.operators.boundaries import (
    EQUAL_AREA,
    MIN_AREA_M2,
    NAD83,
    WGS84,
    decode,
    encode,
    explode_polygons,
    find_invalid_groups,
    to_crs,
    with_area,
)
from loadloom.plans.census_places import filter_and_validate_places, read_place_inputs
from loadloom.plans.utility_polygons import filter_and_validate_polygons
from loadloom.sources.boundaries import read_boundaries, read_boundary_table
from loadloom.sources.storage import new_scratch_path, write_table
from loadloom.sources.tables import get_table_path


def compute_feature_areas(
    territories: DataFrame, min_area_m2: float = MIN_AREA_M2
) -> DataFrame:
    """Compute each feature's area and flag whether it exceeds ``min_area_m2``.

    The area is null if the geometry cannot be parsed.
    """
    is_sizeable = F.coalesce(F.col("area_m2") > min_area_m2, F.lit(False))
    areas = with_area(decode(territories, WGS84))
    return areas.select("feature_id", "area_m2", is_sizeable.alias("is_sizeable"))


def run_projection(
    spark: SparkSession, territories_path: str, outputs_path: str
) -> DataFrame:
    """Write the territories in EPSG:2163 with their vertex count, bounding box and perimeter.

    The CRS is stored in the ``geometry`` column metadata and, for other tools, in ``epsg``.
    """
    territories = read_boundaries(spark, territories_path, WGS84, ["feature_id"])
    with_metrics = to_crs(decode(territories, WGS84), EQUAL_AREA).selectExpr(
        "feature_id",
        "shape",
        f"coalesce(array_size({geometry.points('shape')}), 0L) AS vertices",
        f"{geometry.bounds('shape')} AS box",
    )
    projected = with_metrics.selectExpr(
        *("feature_id", "vertices", "box.*"),
        f"IF(vertices > 0, {geometry.perimeter('shape')}, NULL) AS perimeter_m",
        f"{EQUAL_AREA} AS epsg",
        "shape",
    )
    return write_table(
        encode(projected), f"{outputs_path}/projected_territories.parquet"
    )


def build_validity_report(boundaries: DataFrame, id_column: str) -> DataFrame:
    """Validate each geometry as a whole and report one failure reason if it is invalid."""
    validated = boundaries.select(
        F.col(id_column).cast("string").alias("boundary_id"),
        geometry.invalid_reason(geometry.from_wkb("geometry")).alias("reason"),
    )
    return validated.selectExpr("boundary_id", "reason IS NULL AS is_valid", "reason")


def explode_place_polygons(boundaries: DataFrame) -> DataFrame:
    """Explode places into one row per polygon, including invalid ones, as WKT in WGS 84."""
    return explode_polygons(to_crs(decode(boundaries, NAD83), WGS84)).selectExpr(
        "geoid",
        "polygon_no",
        "stusps AS state",
        "size(shape[0]) - 1 AS holes",
        f"{geometry.to_wkt('shape')} AS boundary_wkt",
    )


def write_place_polygons(boundaries: DataFrame, outputs_path: str) -> DataFrame:
    """Write the output of :func:`explode_place_polygons`, overwriting any previous export."""
    return write_table(
        explode_place_polygons(boundaries), f"{outputs_path}/place_polygons.parquet"
    )


def territory_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each territory feature's area in square metres and whether it exceeds the minimum."""
    return compute_feature_areas(
        read_boundary_table(spark, data_dir, "service_territories")
    )


def project_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each territory's bounding box and perimeter in the national equal-area CRS."""
    territories_path = get_table_path(data_dir, "service_territories")
    projected = run_projection(
        spark, territories_path, new_scratch_path(spark, "projected-territories")
    )
    return projected.drop("epsg", "geometry")


def boundary_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every territory, place and block-group geometry as valid or invalid."""
    layers = [
        ("territory", "service_territories", "feature_id"),
        ("place", "place_boundaries", "geoid"),
        ("block_group", "block_group_shapes", "geoid"),
    ]
    reports = (
        build_validity_report(
            read_boundary_table(spark, data_dir, table), id_column
        ).select(F.lit(layer).alias("layer"), "*")
        for layer, table, id_column in layers
    )
    return reduce(DataFrame.union, reports)


def invalid_geometry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilities and states skipped for invalid geometry, with counts of dropped shapes."""
    polygons = filter_and_validate_polygons(
        read_boundary_table(spark, data_dir, "service_territories")
    )
    places = filter_and_validate_places(*read_place_inputs(spark, data_dir))
    skipped_utilities = find_invalid_groups(polygons, "name").selectExpr(
        "'utility' AS layer", "*"
    )
    skipped_states = find_invalid_groups(places, "state_abbr").selectExpr(
        "'state' AS layer", "*"
    )
    return skipped_utilities.union(skipped_states).withColumnRenamed(
        "name", "group_name"
    )


def export_place_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export place boundaries as single WKT polygons for tools without multipolygon support."""
    boundaries = read_boundary_table(spark, data_dir, "place_boundaries")
    return write_place_polygons(boundaries, new_scratch_path(spark, "place-polygons"))
