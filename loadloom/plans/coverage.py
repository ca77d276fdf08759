"""Spatial overlap and coverage between block groups, places and service territories.

Unparseable, empty and invalid geometries are excluded. Areas are measured in EPSG:2163.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.functions.curves import energy_and_peak, sum_columns, sum_columns_or_zero
from loadloom.operators.boundaries import (
    EQUAL_AREA,
    NAD83,
    WGS84,
    decode,
    explode_polygons,
    to_crs,
    decode_valid_shapes,
    with_area,
)
from loadloom.operators.hexagons import points_to_cells, polygons_to_cells
from loadloom.operators.joins import lookup_join, cross_join_distinct
from loadloom.operators.overlay import faces_to_regions
from loadloom.operators.raster import rasterize_polygons
from loadloom.operators.spatial_join import Regions, common_areas
from loadloom.plans.census_places import prepare_places, read_place_inputs
from loadloom.plans.map_cleanup import build_non_overlapping_faces
from loadloom.plans.utility_polygons import prepare_utilities
from loadloom.schemas import SCENARIO_YEAR_KEYS, HOURS
from loadloom.sources.boundaries import read_boundary_table
from loadloom.sources.storage import materialize, new_scratch_path, write_table
from loadloom.sources.tables import read_table, ensure_min_parallelism

# Smaller shares are sliver polygons caused by digitising the same border twice.
MIN_SHARE = 0.001

# Side length of a square with roughly the area of an H3 cell at resolution 8.
GRID_CELL_M = 860


def find_covering_boundaries(
    points: DataFrame, places: DataFrame, territories: DataFrame
) -> DataFrame:
    """Find the places and territories covering each block group's point, or nulls if unmatched."""
    layers = decode_valid_shapes(places, NAD83).selectExpr(
        "'place'", "geoid", "name", "shape"
    )
    layers = layers.union(
        decode_valid_shapes(territories, WGS84).selectExpr(
            "'territory'", "string(feature_id)", "name", "shape"
        )
    )
    regions = Regions.of(layers.toDF("layer", "boundary_id", "boundary_name", "shape"))
    matches = regions.covering(points.selectExpr("geoid", "lon AS x", "lat AS y")).drop(
        "x", "y"
    )
    expected_keys = points.selectExpr(
        "geoid", "explode(array('place', 'territory')) AS layer"
    )
    return expected_keys.join(matches, ["geoid", "layer"], "left")


def compute_place_weights(
    block_groups: DataFrame, places: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Compute the share of each block group's area in each place. Shares are not normalised."""
    intersections = common_areas(
        _to_regions_with_area(block_groups, NAD83, "geoid"),
        _to_regions_with_area(places, NAD83, "geoid", "name", "stusps"),
    )
    return intersections.selectExpr(
        "a.geoid AS destination_bgrp",
        "b.geoid AS place_geoid",
        "b.name AS place_name",
        "b.stusps AS place_state",
        "overlap_m2",
        "try_divide(overlap_m2, a.area_m2) AS weight",
    ).filter(F.col("weight") >= min_share)


def compute_utility_weights(
    block_groups: DataFrame, territories: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Compute the share of each block group's area that each utility serves.

    Overlaps and enclosed gaps between territories are resolved first, so a block group's weights
    sum to at most 1 and its load is never double-counted. ``filled_weight`` is the part of the
    weight that comes from filled gaps outside the utility's original territory.
    """
    intersections = common_areas(
        _to_regions_with_area(block_groups, NAD83, "geoid"),
        faces_to_regions(build_non_overlapping_faces(territories, EQUAL_AREA)),
    )
    weight_sql = "try_divide(overlap_m2, a.area_m2)"
    group_keys = F.col("a.geoid").alias("destination_bgrp"), F.col(
        "b.owner.name"
    ).alias("utility_name")
    weights = intersections.groupBy(*group_keys).agg(
        F.sum("overlap_m2").alias("overlap_m2"),
        F.expr(f"sum({weight_sql}) AS weight"),
        F.expr(
            f"greatest(sum(IF(b.owner.is_filled, {weight_sql}, 0)), 0) AS filled_weight"
        ),
    )
    return weights.filter(F.col("weight") >= min_share)


def write_crosswalk(
    weights: DataFrame, loads: DataFrame, outputs_path: str
) -> DataFrame:
    """Write an allocation crosswalk that repeats the area weights per category in ``loads``."""
    charger_types = loads.selectExpr("charge_category AS charger_type").dropna()
    crosswalk = cross_join_distinct(weights, charger_types)
    return write_table(crosswalk, f"{outputs_path}/area_crosswalk.parquet")


def compute_place_coverage(
    places: DataFrame, territories: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Compute the share of each place covered by each territory feature.

    An unmatched place gets a single row with null coverage columns.
    """
    regions = _to_regions_with_area(places, NAD83, "geoid")
    intersections = common_areas(
        regions, _to_regions_with_area(territories, WGS84, "feature_id", "name")
    )
    coverage = intersections.selectExpr(
        "a.geoid",
        "b.feature_id",
        "b.name AS utility_name",
        "overlap_m2",
        "try_divide(overlap_m2, a.area_m2) AS place_share",
        "try_divide(overlap_m2, b.area_m2) AS feature_share",
    ).filter(F.col("place_share") >= min_share)
    return regions.table.select("geoid").join(coverage, "geoid", "left")


def find_territory_overlaps(
    territories: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Find pairs of overlapping features that belong to different utilities.

    Geometries are deduplicated per utility, so duplicates are measured once and are never
    compared with each other.
    """
    features = territories.filter("name IS NOT NULL").selectExpr(
        "feature_id",
        "geometry",
        "struct(name, sha2(geometry, 256) AS digest) AS drawing",
    )
    regions = _to_regions_with_area(
        ensure_min_parallelism(materialize(features.dropDuplicates(["drawing"]))),
        WGS84,
        "drawing",
    )
    intersections = common_areas(
        regions, regions, F.expr("a.drawing.name < b.drawing.name")
    )
    for side in "ab":
        feature_lookup = features.selectExpr(
            "drawing", f"struct(feature_id, drawing.name) AS {side}_copy"
        )
        intersections = lookup_join(
            intersections.withColumn("drawing", F.col(f"{side}.drawing")),
            feature_lookup,
            ["drawing"],
        )
    overlaps = intersections.selectExpr(
        "least(a_copy, b_copy).feature_id AS feature_a",
        "greatest(a_copy, b_copy).feature_id AS feature_b",
        "least(a_copy, b_copy).name AS name_a",
        "greatest(a_copy, b_copy).name AS name_b",
        "overlap_m2",
        "try_divide(overlap_m2, least(a.area_m2, b.area_m2)) AS share_of_smaller",
    )
    return overlaps.filter(F.col("share_of_smaller") >= min_share)


def rasterize_territories(
    territories: DataFrame, cell_size_m: float = GRID_CELL_M
) -> DataFrame:
    """Rasterize named features to a square grid, counting utilities that cover each cell centre."""
    shapes = to_crs(
        decode_valid_shapes(territories.filter("name IS NOT NULL"), WGS84), EQUAL_AREA
    )
    grid_shape_sql = geometry.map_points(
        "shape", *(f"(p.{axis} - {cell_size_m} / 2) / {cell_size_m}" for axis in "xy")
    )
    centres = rasterize_polygons(
        shapes.withColumn("shape", F.expr(grid_shape_sql)), ["feature_id", "name"]
    )
    return centres.groupBy(
        F.expr("int(grid_x) AS cell_x"), F.expr("int(grid_y) AS cell_y")
    ).agg(
        F.count_distinct("name").alias("utilities"), F.min("name").alias("first_name")
    )


def build_hexagon_index(
    utility_polygons: DataFrame, places: DataFrame, resolution: int = 8
) -> DataFrame:
    """Return one row per prepared feature or place and H3 cell, with ``cell`` as the join key."""
    utility_layer = utility_polygons.selectExpr(
        "'utility' AS layer",
        "string(feature_id) AS boundary_id",
        "name",
        "polygon_no",
        "shape",
    )
    place_layer = explode_polygons(decode(places, WGS84)).selectExpr(
        "'place'", "geoid", "name", "polygon_no", "shape"
    )
    boundary_keys = ["layer", "boundary_id", "name"]
    return (
        polygons_to_cells(
            utility_layer.union(place_layer), [*boundary_keys, "polygon_no"], resolution
        )
        .groupBy(*boundary_keys, "cell")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("centre_lon", "centre_lat", "centre_inside")
            )
        )
    )


def aggregate_load_by_hexagon(
    loads: DataFrame, block_groups: DataFrame, resolution: int = 8
) -> DataFrame:
    """Compute daily energy and coincident peak per H3 cell, scenario and year.

    Each block group's curve is split evenly across the cells whose centres it covers. If it covers
    none or has no valid geometry, its load falls back to the cell containing its internal point.
    Total load is preserved: unmatched geoids get a null ``cell``, and null scenarios and years
    form their own groups.
    """
    covered_cells = polygons_to_cells(
        decode_valid_shapes(block_groups, NAD83), ["geoid"], resolution
    )
    covered_cells = materialize(
        covered_cells.filter("centre_inside").select("geoid", "cell").distinct()
    )
    fallback_points = block_groups.select("geoid", "lon", "lat").join(
        covered_cells, "geoid", "left_anti"
    )
    cells = materialize(
        covered_cells.union(points_to_cells(fallback_points, ["geoid"], resolution))
    )
    shared_cells = cells.groupBy("cell").count().filter("count > 1")
    cells = materialize(
        lookup_join(cells, shared_cells, ["cell"], "left").selectExpr(
            "geoid", "cell", "count IS NOT NULL OR cell IS NULL AS is_shared"
        )
    )
    cell_counts = cells.groupBy("geoid").agg(
        F.count("*").alias("cells"), F.max("is_shared").alias("has_shared")
    )
    curves = loads.groupBy("geoid", *SCENARIO_YEAR_KEYS).agg(
        *sum_columns_or_zero(HOURS)
    )
    per_cell_curves = materialize(
        lookup_join(
            curves,
            cell_counts,
            ["geoid"],
            "left",
            few_per_key=True,
            may_broadcast=False,
        )
        .withColumns({hour: F.expr(f"{hour} / coalesce(cells, 1)") for hour in HOURS})
        .drop("cells")
    )

    def join_cells(df: DataFrame, cell_filter: str, how: str) -> DataFrame:
        return lookup_join(
            df, cells.filter(cell_filter), ["geoid"], how, may_broadcast=False
        )

    # Only cells shared by multiple block groups need hourly aggregation to find their peak.
    metrics = per_cell_curves.select("geoid", *SCENARIO_YEAR_KEYS, *energy_and_peak())
    unshared_metrics = join_cells(metrics, "NOT is_shared", "inner")
    shared_metrics = (
        join_cells(
            per_cell_curves.filter("has_shared IS NOT FALSE"), "is_shared", "left"
        )
        .groupBy("cell", *SCENARIO_YEAR_KEYS)
        .agg(*sum_columns(HOURS))
        .select("cell", *SCENARIO_YEAR_KEYS, *energy_and_peak())
    )
    return shared_metrics.union(unshared_metrics.select(*shared_metrics.columns))


def locate_block_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the place and service territories that cover each block group's internal point."""
    return find_covering_boundaries(
        *_read_boundary_tables(
            spark,
            data_dir,
            "block_group_shapes",
            "place_boundaries",
            "service_territories",
        )
    )


def build_area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an area-weighted block-group-to-place crosswalk for use when none is provided."""
    weights = materialize(
        compute_place_weights(
            *_read_boundary_tables(
                spark, data_dir, "block_group_shapes", "place_boundaries"
            )
        )
    )
    loads = read_table(spark, data_dir, "load_curves")
    write_crosswalk(weights, loads, new_scratch_path(spark, "area-crosswalk"))
    return weights


def build_utility_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an area-weighted block-group-to-utility crosswalk for use when none is provided."""
    inputs = _read_boundary_tables(
        spark, data_dir, "block_group_shapes", "service_territories"
    )
    weights = materialize(compute_utility_weights(*inputs))
    loads = read_table(spark, data_dir, "load_curves")
    write_crosswalk(weights, loads, new_scratch_path(spark, "utility-crosswalk"))
    return weights


def place_utility_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the service-territory features that overlap each place, with their area shares."""
    return compute_place_coverage(
        *_read_boundary_tables(
            spark, data_dir, "place_boundaries", "service_territories"
        )
    )


def overlapping_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlaps between utility territories, where load could be double-counted."""
    return find_territory_overlaps(
        *_read_boundary_tables(spark, data_dir, "service_territories")
    )


def territory_grid_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of utility coverage per cell of an equal-area grid."""
    return rasterize_territories(
        *_read_boundary_tables(spark, data_dir, "service_territories")
    )


def boundary_hex_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the prepared utility polygons and places by H3 cell at resolution 8."""
    utilities = prepare_utilities(
        *_read_boundary_tables(spark, data_dir, "service_territories")
    )
    return build_hexagon_index(
        utilities.polygons, prepare_places(*read_place_inputs(spark, data_dir)).places
    )


def allocate_load_to_hexagons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate charging load to resolution 8 H3 cells for heat maps and boundary index joins."""
    block_groups = read_boundary_table(spark, data_dir, "block_group_shapes")
    return aggregate_load_by_hexagon(
        read_table(spark, data_dir, "load_curves"), block_groups
    )


def _to_regions_with_area(boundaries: DataFrame, epsg: int, *columns: str) -> Regions:
    projected = with_area(to_crs(decode_valid_shapes(boundaries, epsg), EQUAL_AREA))
    return Regions.of(projected.select(*columns, "area_m2", "shape"))


def _read_boundary_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return [read_boundary_table(spark, data_dir, table) for table in tables]
