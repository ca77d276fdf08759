"""Transformations for boundary tables.

A boundary table stores WKB in ``geometry``. :func:`decode` adds ``shape``, the nested arrays used
by the other transformations. Both columns store their CRS under the metadata key ``epsg``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.kernels.portions import MAX_BATCH_BYTES
from loadloom.operators.joins import lookup_join
from loadloom.session import settings
from loadloom.sources.storage import materialize

WGS84, NAD83, EQUAL_AREA = 4326, 4269, 2163

# Roughly the area of three H3 cells at resolution 8.
MIN_AREA_M2 = 2_220_000


class CoordinateSystemError(ValueError):
    """Raised when boundaries are not in, or cannot be converted to, the requested CRS."""


def get_crs(boundaries: DataFrame, column: str = "shape") -> int | None:
    """Return the EPSG code from the metadata of ``column``, or None if it is not set."""
    return boundaries.schema[column].metadata.get("epsg")


def declare_crs(
    boundaries: DataFrame, epsg: int, column: str = "geometry"
) -> DataFrame:
    """Set the CRS of ``column`` without reprojecting. Raise if a different CRS is already set."""
    if (existing_epsg := get_crs(boundaries, column)) not in (None, epsg):
        raise CoordinateSystemError(
            f"{column} is declared as EPSG:{existing_epsg}, not EPSG:{epsg}"
        )
    return boundaries.withMetadata(column, {"epsg": epsg})


def decode(boundaries: DataFrame, epsg: int) -> DataFrame:
    """Parse WKB into ``shape``, assuming the CRS ``epsg``. Malformed geometry becomes null."""
    return _with_shape(
        declare_crs(boundaries, epsg), geometry.from_wkb("geometry"), epsg
    )


def decode_and_validate(boundaries: DataFrame, epsg: int) -> DataFrame:
    """Combine :func:`decode` and :func:`with_validity`, using one Python worker per task, not two."""
    return _unpack_validated_shape(
        boundaries, geometry.parse_and_validate_shape("geometry"), epsg
    )


def decode_and_validate_parts(boundaries: DataFrame, epsg: int) -> DataFrame:
    """Like :func:`decode_and_validate`, but ``is_valid`` is an array with one flag per polygon."""
    return _unpack_validated_shape(
        boundaries, geometry.parse_and_validate_parts("geometry"), epsg
    )


def materialize_shapes(df: DataFrame) -> DataFrame:
    """Materialize geometry results with Arrow batches limited to about ``MAX_BATCH_BYTES``.

    With Spark's default batches of 10,000 rows, Python worker memory grows with task size.
    """
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)}
    with settings(df.sparkSession, arrow_conf):
        return materialize(df)


def encode(boundaries: DataFrame) -> DataFrame:
    """Replace ``shape`` with WKB in ``geometry``, preserving the CRS metadata."""
    metadata = boundaries.schema["shape"].metadata
    encoded = geometry.to_wkb("shape").alias("geometry", metadata=metadata)
    return boundaries.drop("geometry").select("*", encoded).drop("shape")


def to_crs(boundaries: DataFrame, epsg: int) -> DataFrame:
    """Convert ``shape`` from NAD83 or WGS 84 (treated as equivalent) to either or to EPSG:2163."""
    source_epsg = get_crs(boundaries)
    if source_epsg == epsg:
        return boundaries
    if source_epsg not in (WGS84, NAD83) or epsg not in (WGS84, NAD83, EQUAL_AREA):
        raise CoordinateSystemError(
            f"no conversion from EPSG:{source_epsg} to EPSG:{epsg}"
        )
    shape_expr = geometry.project_equal_area("shape") if epsg == EQUAL_AREA else "shape"
    return _with_shape(boundaries, F.expr(shape_expr), epsg)


def with_area(boundaries: DataFrame) -> DataFrame:
    """Add ``area_m2``, computed in EPSG:2163, leaving ``shape`` unchanged."""
    projected = to_crs(
        boundaries.withColumn("_unprojected", F.col("shape")), EQUAL_AREA
    )
    areas = projected.withColumn("area_m2", F.expr(geometry.area("shape")))
    return _with_shape(areas, F.col("_unprojected"), get_crs(boundaries)).drop(
        "_unprojected"
    )


def filter_by_area(
    boundaries: DataFrame, min_area_m2: float = MIN_AREA_M2
) -> DataFrame:
    """Keep each feature whose total area exceeds ``min_area_m2``."""
    return with_area(boundaries).filter(F.col("area_m2") > min_area_m2).drop("area_m2")


def explode_polygons(boundaries: DataFrame) -> DataFrame:
    """Return one row per non-empty polygon, with its original 1-based index in ``polygon_no``."""
    parts = boundaries.drop("geometry").selectExpr(
        "*", "posexplode(shape) AS (polygon_no, _part)"
    )
    parts = parts.filter("size(_part) > 0").withColumn(
        "polygon_no", F.col("polygon_no") + 1
    )
    return _with_shape(parts, F.array("_part"), get_crs(boundaries)).drop("_part")


def with_validity(boundaries: DataFrame) -> DataFrame:
    """Add ``is_valid`` according to the OGC Simple Features rules. Null shapes are invalid."""
    return boundaries.withColumn("is_valid", geometry.invalid_reason("shape").isNull())


def decode_valid_shapes(boundaries: DataFrame, epsg: int) -> DataFrame:
    """Decode WKB and keep the shapes that are parseable, non-empty and valid as a whole."""
    validated = decode_and_validate(boundaries, epsg).drop("geometry")
    return validated.filter("is_valid AND size(flatten(shape)) > 0").drop("is_valid")


def find_invalid_groups(validated: DataFrame, key: str) -> DataFrame:
    """Count ``shapes`` and ``invalid_shapes`` for each ``key`` group that has an invalid shape."""
    return (
        validated.groupBy(key)
        .agg(
            F.count("*").alias("shapes"),
            F.expr("count_if(NOT is_valid) AS invalid_shapes"),
        )
        .filter("invalid_shapes > 0")
    )


def drop_groups(boundaries: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Drop ``groups`` entirely, since a partial territory is more misleading than a missing one."""
    filtered = lookup_join(boundaries, groups.select(key), [key], "left_anti")
    return filtered.select(*(f"`{name}`" for name in boundaries.columns))


def ring_edges(boundaries: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per edge of non-zero length, with endpoints ordered (x1, y1) < (x2, y2).

    For a valid shape, ``top`` is 1 if the interior lies below the edge and -1 if it lies above.
    """
    rings = boundaries.selectExpr(*keep_cols, "explode(shape) AS polygon").selectExpr(
        *keep_cols, "posexplode(polygon) AS (ring_no, ring)"
    )
    winding = f"int(signum({geometry.signed_area('ring')})) * IF(ring_no = 0, 1, -1) AS winding"
    return line_edges(rings.selectExpr(*keep_cols, "ring AS line", winding), *keep_cols)


def line_edges(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Like :func:`ring_edges`, for any ``line``; ``winding`` is 1 if the interior is on its left."""
    vertex_pairs = (
        "arrays_zip(slice(line, 1, size(line) - 1), slice(line, 2, size(line) - 1))"
    )
    edges = (
        lines.selectExpr(*keep_cols, "winding", f"inline({vertex_pairs}) AS (_a, _b)")
        .filter("_a.x != _b.x OR _a.y != _b.y")
        .selectExpr("*", "_a.x < _b.x OR (_a.x = _b.x AND _a.y < _b.y) AS forward")
    )
    return edges.selectExpr(
        *keep_cols,
        "IF(forward, _a.x, _b.x) AS x1",
        "IF(forward, _a.y, _b.y) AS y1",
        "IF(forward, _b.x, _a.x) AS x2",
        "IF(forward, _b.y, _a.y) AS y2",
        "IF(forward, -winding, winding) AS top",
    )


def _unpack_validated_shape(
    boundaries: DataFrame, parse_result: Column, epsg: int
) -> DataFrame:
    df = declare_crs(boundaries, epsg).withColumn("shape", parse_result)
    df = df.withColumn("is_valid", F.col("shape.is_valid"))
    return _with_shape(df, F.col("shape.shape"), epsg)


def _with_shape(boundaries: DataFrame, shape: Column, epsg: int | None) -> DataFrame:
    metadata = {} if epsg is None else {"epsg": epsg}
    return boundaries.withColumn("shape", shape).withMetadata("shape", metadata)
