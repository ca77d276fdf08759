"""Clean service territory geometries: repair, dissolve, resolve overlaps and simplify."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.kernels.outlines import simplify_shapes
from loadloom.operators.boundaries import (
    EQUAL_AREA,
    WGS84,
    declare_crs,
    decode,
    decode_and_validate,
    encode,
    materialize_shapes,
    to_crs,
    decode_valid_shapes,
    with_area,
    with_validity,
)
from loadloom.operators.joins import lookup_join
from loadloom.operators.overlay import (
    ARC_EDGES,
    SNAP_DEGREES,
    SNAP_METRES,
    polygonize_by_owner,
    build_owner_faces,
    build_boundary_arcs,
    polygons,
)
from loadloom.sources.boundaries import read_boundaries, read_boundary_table
from loadloom.sources.storage import materialize, new_scratch_path, write_table
from loadloom.sources.tables import get_table_path

SIMPLIFY_TOLERANCE_DEGREES = 0.001


def dissolve(territories: DataFrame) -> DataFrame:
    """Union each utility's valid features as WKB in EPSG:2163, with dissolved and summed areas."""
    named_features = decode_valid_shapes(territories.filter("name IS NOT NULL"), WGS84)
    projected = with_validity(with_area(to_crs(named_features, EQUAL_AREA)))
    features = projected.select("feature_id", "name", "area_m2", "is_valid", "shape")
    features = materialize_shapes(features)
    # Store the aggregates in the owner struct to avoid shuffling dissolved geometries in a join.
    utilities = features.groupBy("name").agg(
        F.min("feature_id").alias("layer"),
        F.expr(
            "struct(name, count(*) AS features, sum(area_m2) AS summed_area_m2) AS owner"
        ),
    )
    with_owner = lookup_join(features, materialize(utilities), ["name"])
    # A single feature needs no union, unless reprojection caused touching rings to cross.
    skip_union = F.expr("owner.features = 1 AND is_valid")
    overlay_input = with_owner.filter(~skip_union).selectExpr(
        "layer", "owner", "0 AS rank", "shape"
    )
    merged = polygonize_by_owner(
        build_boundary_arcs(overlay_input.distinct(), SNAP_METRES, ARC_EDGES)
    )
    shapes = with_owner.filter(skip_union).select("owner", "shape").union(merged)
    return encode(with_area(shapes.select("owner.*", "shape"))).selectExpr(
        "name",
        "features",
        "summed_area_m2",
        "least(area_m2, summed_area_m2) AS area_m2",
        "geometry",
    )


def repair_geometries(features: DataFrame) -> DataFrame:
    """Make each decoded feature's geometry valid, preserving its interior, and add ``area_deg2``.

    The interior is the union of each polygon's shell minus its holes, with the even-odd rule
    applied per ring. Spikes and degenerate rings are removed, and zero-area features become empty.
    """
    overlay_input = features.selectExpr(
        "feature_id AS layer", "feature_id AS owner", "0 AS rank", "shape"
    )
    valid_shapes = materialize_shapes(
        polygonize_by_owner(build_boundary_arcs(overlay_input, SNAP_DEGREES, ARC_EDGES))
    )
    valid_shapes = valid_shapes.withColumnRenamed("owner", "feature_id")
    repaired = (
        features.drop("shape", "geometry")
        .join(valid_shapes.hint("merge"), "feature_id", "left")
        .withColumn("shape", F.coalesce("shape", F.array()))
        .withColumn("area_deg2", F.expr(geometry.area("shape")))
    )
    return encode(declare_crs(repaired, WGS84, "shape"))


def write_repaired(territories: DataFrame, outputs_path: str) -> DataFrame:
    """Write valid and repaired features, and quarantine those that cannot be decoded.

    Valid features are copied byte for byte. Returns those that needed :func:`repair_geometries`.
    """
    validated = materialize_shapes(decode_and_validate(territories, WGS84))
    repaired = materialize_shapes(
        repair_geometries(validated.filter("NOT is_valid AND shape IS NOT NULL"))
    )
    columns = territories.columns
    valid_features = (
        validated.filter("is_valid").select(*columns).union(repaired.select(*columns))
    )
    write_table(valid_features, f"{outputs_path}/repaired_territories.parquet")
    unreadable = validated.filter("shape IS NULL").select(*columns)
    write_table(unreadable, f"{outputs_path}/quarantined_territories.parquet")
    return repaired


def build_non_overlapping_faces(
    territories: DataFrame, epsg: int, close_gaps: bool = True
) -> DataFrame:
    """Return the boundary arcs of each face in a non-overlapping territory coverage in ``epsg``.

    Overlaps are assigned to the smallest feature, since a municipal utility usually overlaps the
    surrounding regional one; ties go to the first name in sort order. With ``close_gaps``, enclosed
    gaps are assigned to the neighbour with the longest shared border. Each owner is a struct of
    ``name`` and ``is_filled``, which flags filled gaps. Invalid geometries are interpreted as in
    :func:`repair_geometries`.
    """
    features = with_area(decode(territories.filter("name IS NOT NULL"), WGS84))
    features = to_crs(features.filter("shape IS NOT NULL"), epsg)
    # Deduplicate identical shapes. Round areas to whole square metres so redigitized copies tie too.
    overlay_input = features.groupBy("shape").agg(
        F.lit(0).alias("layer"),
        F.expr("struct(min(name) AS name, false AS is_filled) AS owner"),
        F.expr("rint(abs(min(area_m2))) AS rank"),
    )
    grid_size = SNAP_METRES if epsg == EQUAL_AREA else SNAP_DEGREES
    arcs = build_boundary_arcs(overlay_input, grid_size, ARC_EDGES)
    return build_owner_faces(arcs, grid_size, _mark_as_filled if close_gaps else None)


def build_non_overlapping_territories(
    territories: DataFrame, close_gaps: bool = True
) -> DataFrame:
    """Return the :func:`build_non_overlapping_faces` coverage in WGS 84, one row per polygon.

    Filled gaps are separate polygons so they can be distinguished from the original territories. A
    utility left with no area is retained as one row with an empty geometry. Adjacent polygons have
    identical vertices along their shared border.
    """
    shapes = polygons(build_non_overlapping_faces(territories, WGS84, close_gaps))
    shapes = materialize(shapes.select("owner.*", "shape"))
    decoded = decode(territories.filter("name IS NOT NULL"), WGS84).filter(
        "shape IS NOT NULL"
    )
    missing_utilities = decoded.select("name").subtract(
        shapes.select("name").distinct()
    )
    shapes = shapes.union(missing_utilities.select("name", F.lit(False), F.array()))
    return encode(with_area(declare_crs(shapes, WGS84, "shape")))


def simplify(
    territories: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify valid features so each removed vertex is within ``tolerance`` of the new boundary.

    All polygons and holes are preserved, and the result is valid.
    """
    simplify_udf = geometry.make_batched_udf(
        lambda batch: simplify_shapes(batch, tolerance), geometry.SHAPE_TYPE
    )
    vertex_count = F.size(F.expr(geometry.points("shape"))).cast("bigint")
    shapes = decode_valid_shapes(territories, WGS84).select(
        "feature_id",
        vertex_count.alias("vertices_before"),
        simplify_udf("shape").alias("shape"),
    )
    return encode(
        declare_crs(shapes.withColumn("vertices_after", vertex_count), WGS84, "shape")
    )


def dissolve_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each utility's features into one geometry so overlapping areas count once."""
    return dissolve(read_boundary_table(spark, data_dir, "service_territories"))


def repair_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid geometries so a territory is not dropped because of one invalid ring."""
    territories = read_boundaries(
        spark,
        get_table_path(data_dir, "service_territories"),
        WGS84,
        ["feature_id", "name"],
    )
    repaired = write_repaired(
        territories, new_scratch_path(spark, "repaired-territories")
    )
    return repaired.select("feature_id", "name", "area_deg2", "geometry")


def resolve_territory_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve service territory overlaps so each covered location belongs to one utility."""
    return build_non_overlapping_territories(
        read_boundary_table(spark, data_dir, "service_territories")
    )


def simplify_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify territory geometries for web maps while preserving validity."""
    return simplify(read_boundary_table(spark, data_dir, "service_territories"))


def _mark_as_filled(owner: Column) -> Column:
    return owner.withField("is_filled", F.lit(True))
