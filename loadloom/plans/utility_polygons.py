"""Prepare service territories for mapping: one WKT row per polygon of each valid utility."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.functions.curves import row_energy_kwh, sum_columns_or_zero
from loadloom.operators.allocation import Weights, utility_curves
from loadloom.operators.boundaries import (
    MIN_AREA_M2,
    WGS84,
    decode,
    decode_and_validate_parts,
    explode_polygons,
    filter_by_area,
    find_invalid_groups,
    materialize_shapes,
    drop_groups,
)
from loadloom.sources.boundaries import read_boundaries, read_boundary_table
from loadloom.sources.storage import materialize, new_scratch_path, write_table
from loadloom.sources.tables import read_tables, get_table_path

RESULT_NAME = "utility_service_territories_polygons.parquet"
SKIPPED_NAME = "skipped_utilities.parquet"
UNKNOWN_STATE = "No_State"


class PreparedUtilities(NamedTuple):
    """The retained ``polygons`` and the utilities ``skipped`` for invalid geometry."""

    polygons: DataFrame
    skipped: DataFrame


def filter_and_validate_polygons(
    territories: DataFrame, min_area_m2: float = MIN_AREA_M2
) -> DataFrame:
    """Explode named features above the area threshold into polygons, each with a validity flag.

    The area filter runs before the explode, so small islands of a large feature are retained.
    """
    named_features = decode_and_validate_parts(
        territories.filter(F.col("name").isNotNull()), WGS84
    )
    polygons = explode_polygons(filter_by_area(named_features, min_area_m2))
    return polygons.withColumn("is_valid", F.expr("element_at(is_valid, polygon_no)"))


def prepare_utilities(
    territories: DataFrame, min_area_m2: float = MIN_AREA_M2
) -> PreparedUtilities:
    """Run :func:`filter_and_validate_polygons` and skip utilities with any invalid polygon."""
    validated = materialize_shapes(
        filter_and_validate_polygons(territories, min_area_m2)
    )
    skipped = find_invalid_groups(validated, "name")
    return PreparedUtilities(drop_groups(validated, skipped, "name"), skipped)


def run_utility_polygons(
    spark: SparkSession,
    territories_path: str,
    outputs_path: str,
    min_area_m2: float = MIN_AREA_M2,
) -> DataFrame:
    """Write the prepared polygons as WKT, along with a table of skipped utilities.

    The alternate name column (``name_alt``, or ``Name`` when ``NAME`` exists) is dropped, and
    ``is_valid`` and ``boundary_wkt`` are recomputed. All other columns pass through regardless of
    name. Returns the written polygons.
    """
    territories = read_boundaries(spark, territories_path, WGS84, ["name", "state"])
    territories = territories.drop("name_alt", "is_valid", "boundary_wkt")
    territories = territories.withColumn(
        "state", F.coalesce("state", F.lit(UNKNOWN_STATE))
    )
    attributes = F.struct(
        *(f"`{name}`" for name in territories.columns if name != "geometry")
    )
    polygons, skipped = prepare_utilities(
        territories.select("name", "geometry", attributes.alias("attributes")),
        min_area_m2,
    )
    write_table(skipped, f"{outputs_path}/{SKIPPED_NAME}")
    wkt_expr = f"{geometry.to_wkt('shape')} AS boundary_wkt"
    output = polygons.selectExpr("attributes.*", "is_valid", wkt_expr)
    return write_table(output, f"{outputs_path}/{RESULT_NAME}")


def count_large_features_by_name(
    territories: DataFrame, min_area_m2: float = MIN_AREA_M2
) -> DataFrame:
    """Count features above the area threshold by name, including null names."""
    large_features = filter_by_area(decode(territories, WGS84), min_area_m2)
    return large_features.groupBy("name").agg(F.count("*").alias("features"))


def find_unmapped_utilities(
    loads: DataFrame, crosswalk: DataFrame, territories: DataFrame
) -> DataFrame:
    """Find utilities with load but no prepared polygon, with the ``reason`` and affected load."""
    weighted = Weights.of(
        crosswalk.filter("utility_name IS NOT NULL"), ["utility_name"]
    ).apply(loads.withColumn("energy_kwh", row_energy_kwh()), [], ["energy_kwh"])
    utility_totals = weighted.groupBy("utility_name").agg(
        F.count_distinct("geoid").alias("block_groups"),
        *sum_columns_or_zero(["energy_kwh"]),
    )
    polygon_validity = materialize_shapes(
        filter_and_validate_polygons(territories).select("name", "is_valid")
    )
    territory_validity = (
        territories.select("name")
        .unionByName(polygon_validity, allowMissingColumns=True)
        .groupBy("name")
        .agg(F.bool_and("is_valid").alias("all_valid"))
    )
    reason = (
        F.when(F.col("name").isNull(), "no_territory")
        .when(F.col("all_valid").isNull(), "too_small")
        .when(~F.col("all_valid"), "invalid_geometry")
    )
    return (
        utility_totals.join(
            territory_validity, F.col("utility_name") == F.col("name"), "left"
        )
        .select("utility_name", reason.alias("reason"), "block_groups", "energy_kwh")
        .filter("reason IS NOT NULL")
    )


def build_geojson_features(polygons: DataFrame, curves: DataFrame) -> DataFrame:
    """Build one GeoJSON Feature per utility, with its polygons and peak per scenario and year.

    Polygons are serialized before grouping, so only their GeoJSON text is shuffled.
    """
    geometries = (
        polygons.selectExpr(
            "name AS utility_name", f"{geometry.geojson_rings('shape[0]')} AS rings"
        )
        .groupBy("utility_name")
        .agg(
            F.count("*").alias("polygons"),
            F.array_join(F.sort_array(F.collect_list("rings")), ",").alias(
                "coordinates"
            ),
        )
    )
    peaks = (
        curves.withColumn("peak_kw", F.array_max("curve"))
        .groupBy("utility_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("scenario", "year", "peak_kw"))).alias(
                "peaks"
            )
        )
    )
    feature_json = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct("utility_name", "peaks")),
        F.lit(',"geometry":{"type":"MultiPolygon","coordinates":['),
        "coordinates",
        F.lit("]}}"),
    )
    return (
        geometries.join(peaks, "utility_name", "left")
        .withColumn("peaks", F.coalesce("peaks", F.array()))
        .select(
            "utility_name",
            "polygons",
            F.size("peaks").cast("bigint").alias("curves"),
            F.array_max("peaks.peak_kw").alias("max_peak_kw"),
            feature_json.alias("feature_json"),
        )
    )


def write_map_layer(features: DataFrame, outputs_path: str) -> DataFrame:
    """Overwrite the layer with :func:`build_geojson_features` output as line-delimited GeoJSON."""
    features = materialize(features)
    features.select("feature_json").write.mode("overwrite").text(
        f"{outputs_path}/utility_layer"
    )
    return features


def prepare_utility_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one WKT row per polygon, excluding small features and utilities with invalid parts."""
    territories_path = get_table_path(data_dir, "service_territories")
    return run_utility_polygons(
        spark, territories_path, new_scratch_path(spark, "utility-polygons")
    )


def sizeable_utility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utilities that have a feature above the area threshold."""
    return count_large_features_by_name(
        read_boundary_table(spark, data_dir, "service_territories")
    )


def utilities_without_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utilities whose load cannot be shown on a map, with the reason for each."""
    loads, crosswalk = read_tables(spark, data_dir, "load_curves", "utility_crosswalk")
    territories = read_boundary_table(spark, data_dir, "service_territories")
    return find_unmapped_utilities(loads, crosswalk, territories)


def utility_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a GeoJSON layer of each utility's prepared polygons and charging peaks."""
    curves = utility_curves(
        *read_tables(spark, data_dir, "load_curves", "utility_crosswalk")
    )
    territories = read_boundary_table(spark, data_dir, "service_territories")
    polygons = prepare_utilities(territories.select("name", "geometry")).polygons
    return write_map_layer(
        build_geojson_features(polygons, curves),
        new_scratch_path(spark, "utility-layer"),
    )
