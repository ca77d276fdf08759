"""Expressions over shapes.

A shape is an array of polygons, a polygon an array of closed rings with the shell first, and a
ring an array of ``x``, ``y`` points. The functions returning text give SQL, so that they can be
nested inside array lambdas. Only WKB conversion and the validity check leave the JVM.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.kernels.portions import portions
from loadloom.kernels.shapes import decode_wkb, encode_wkb
from loadloom.kernels.validity import name_defects

SHAPE_TYPE = "array<array<array<struct<x:double,y:double>>>>"

# EPSG:2163, the US National Atlas system: sphere radius in metres and centre in degrees.
EARTH_RADIUS_M = 6_370_997
ATLAS_CENTRE_LON, ATLAS_CENTRE_LAT = -100, 45


def from_wkb(geometry: Column | str) -> Column:
    """The shape in WKB of either byte order; null if the bytes are unreadable."""
    return make_batched_udf(decode_wkb, SHAPE_TYPE)(geometry)


def to_wkb(shape: Column | str) -> Column:
    """A shape as WKB."""
    return make_batched_udf(encode_wkb, "binary")(shape)


def invalid_reason(shape: Column | str) -> Column:
    """What makes a shape invalid under OGC Simple Features; null if it is valid or empty."""
    return make_batched_udf(name_defects, "string")(shape)


def parse_and_validate_shape(geometry: Column | str) -> Column:
    """The ``shape`` of :func:`from_wkb` and whether it ``is_valid``, from one call into Python."""
    return make_batched_udf(
        _check_shapes, f"struct<shape:{SHAPE_TYPE},is_valid:boolean>"
    )(geometry)


def parse_and_validate_parts(geometry: Column | str) -> Column:
    """Like :func:`checked_shape`, but ``is_valid`` lists a verdict on each polygon taken alone."""
    result_type = f"struct<shape:{SHAPE_TYPE},is_valid:array<boolean>>"
    return make_batched_udf(_check_parts, result_type)(geometry)


def make_batched_udf(kernel: Callable, result_type: str) -> Callable[..., Column]:
    """An Arrow function that runs once per row: Spark does not copy it into later filters.

    The kernel sees a bounded number of points at a time, however large Spark's batches are.
    """

    def in_portions(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(column[rows]) for rows in portions(column)])

    in_portions.__name__ = kernel.__name__
    return F.arrow_udf(in_portions, result_type).asNondeterministic()


def is_multipolygon(geometry: str) -> str:
    """Whether readable WKB is typed as a multipolygon, which may still have a single part."""
    return f"substring({geometry}, 2, 4) IN (X'06000000', X'00000006')"


def map_rings(shape: str, of_ring: str) -> str:
    """A shape with every ``ring`` replaced by the expression ``of_ring``."""
    return f"transform({shape}, polygon -> transform(polygon, ring -> {of_ring}))"


def map_points(shape: str, x: str, y: str) -> str:
    """A shape with every point ``p`` moved to the expressions ``x`` and ``y``."""
    return map_rings(shape, f"transform(ring, p -> struct({x} AS x, {y} AS y))")


def project_equal_area(shape: str) -> str:
    """Project degrees to EPSG:2163 metres: Lambert azimuthal equal-area (Snyder 1987, p. 185)."""
    sin0, cos0 = (
        f"{trig(math.radians(ATLAS_CENTRE_LAT))!r}D" for trig in (math.sin, math.cos)
    )
    angles = f"""transform(ring, p -> struct(radians(p.x - ({ATLAS_CENTRE_LON})) AS lon,
        sin(radians(p.y)) AS sin_lat, cos(radians(p.y)) AS cos_lat))"""
    unscaled = f"""transform({angles}, a -> struct(
        a.cos_lat * sin(a.lon) AS east,
        {cos0} * a.sin_lat - {sin0} * a.cos_lat * cos(a.lon) AS north,
        {EARTH_RADIUS_M} * sqrt(
            2 / greatest(1 + {sin0} * a.sin_lat + {cos0} * a.cos_lat * cos(a.lon), 1E-32)) AS k))"""
    return map_rings(
        shape,
        f"transform({unscaled}, u -> struct(u.k * u.east AS x, u.k * u.north AS y))",
    )


def signed_area(ring: str) -> str:
    """A ring's shoelace area, positive if it runs counter-clockwise."""
    base = f"{ring}[0].y"
    return _sum_over_edges(
        ring, lambda a, b: f"({a}.x - {b}.x) * ({a}.y - {base} + ({b}.y - {base})) / 2"
    )


def area(shape: str) -> str:
    """Shells less holes, whatever their winding. Overlapping polygons each count in full."""
    rings = f"transform(polygon, (ring, n) -> IF(n = 0, 1, -1) * abs({signed_area('ring')}))"
    return _total(f"transform({shape}, polygon -> {_total(rings)})")


def perimeter(shape: str) -> str:
    """The straight length of all edges, those of holes included."""
    length = _sum_over_edges(
        "ring", lambda a, b: f"hypot({b}.x - {a}.x, {b}.y - {a}.y)"
    )
    return _total(f"flatten({map_rings(shape, length)})")


def total_edge_width(shape: str) -> str:
    """The widths of all edges, added up."""
    width = _sum_over_edges("ring", lambda a, b: f"abs({b}.x - {a}.x)")
    return _total(f"flatten({map_rings(shape, width)})")


def points(shape: str) -> str:
    """All stored points as one array, closing and repeated ones included."""
    return f"flatten(flatten({shape}))"


def bounds(shape: str) -> str:
    """A shape's :func:`box`; its sides are null if the shape has no points."""
    xs = f"{points(shape)}.x"
    ys = f"{points(shape)}.y"
    return box(
        f"array_min({xs})", f"array_min({ys})", f"array_max({xs})", f"array_max({ys})"
    )


def box(min_x: str, min_y: str, max_x: str, max_y: str) -> str:
    """A bounding box, as the spatial joins expect it."""
    return f"struct({min_x} AS min_x, {min_y} AS min_y, {max_x} AS max_x, {max_y} AS max_y)"


def orientation(edge: tuple[str, str, str, str], x: str, y: str, grid: float) -> str:
    """1 if the point is left of the edge (x1, y1, x2, y2), -1 if right, 0 if exactly on its line.

    Rounding never reverses the order of two products, so doubles decide unless the products come
    out equal. Decimals then do, exactly for coordinates that are multiples of ``grid``.
    """
    rough = approx_orientation(edge, x, y)
    return f"signum(IF({rough} != 0, {rough}, {exact_cross(*_relative_vectors(edge, x, y), grid)}))"


def approx_orientation(edge: tuple[str, str, str, str], x: str, y: str) -> str:
    """A number with the sign of :func:`side`, or 0 where doubles cannot tell."""
    along_x, along_y, towards_x, towards_y = _relative_vectors(edge, x, y)
    return f"({along_x} * {towards_y} - {along_y} * {towards_x})"


def exact_cross(ax: str, ay: str, bx: str, by: str, grid: float) -> str:
    """The cross product of two vectors in units of ``grid``, rounded only at the very end."""
    ax, ay, bx, by = (
        f"CAST(bigint({v} / {grid!r}D) AS DECIMAL(19))" for v in (ax, ay, bx, by)
    )
    return f"double({ax} * {by} - {ay} * {bx})"


def to_wkt(shape: str, is_multi: str = "false") -> str:
    """Well-known text to six decimals; of the first polygon only, unless ``is_multi``."""
    ring = _format_list(
        "ring",
        "p",
        f"concat({_format_number('p.x')}, ' ', {_format_number('p.y')})",
        "()",
        ", ",
    )

    def polygon(value: str) -> str:
        return f"IF(size({value}) = 0, 'EMPTY', {_format_list(value, 'ring', ring, '()', ', ')})"

    multi = _format_list(shape, "polygon", polygon("polygon"), "()", ", ")
    text = f"""CASE WHEN size({shape}) = 0 THEN 'MULTIPOLYGON EMPTY'
        WHEN {is_multi} THEN concat('MULTIPOLYGON ', {multi})
        ELSE concat('POLYGON ', {polygon(f"{shape}[0]")}) END"""
    return _normalize_negative_zero(text)


def geojson_rings(polygon: str) -> str:
    """A polygon's GeoJSON coordinates to six decimals: shell counter-clockwise, holes clockwise."""
    wound = f"IF(({signed_area('ring')} > 0) = (n = 0), ring, reverse(ring))"
    position = (
        f"concat('[', {_format_number('p.x')}, ',', {_format_number('p.y')}, ']')"
    )
    ring = _format_list(wound, "p", position, "[]", ",")
    return _normalize_negative_zero(_format_list(polygon, "(ring, n)", ring, "[]", ","))


def _check_shapes(stored: pa.Array) -> pa.Array:
    shapes = decode_wkb(stored)
    verdicts = name_defects(shapes).is_null()
    return pa.StructArray.from_arrays([shapes, verdicts], ["shape", "is_valid"])


def _check_parts(stored: pa.Array) -> pa.Array:
    shapes = decode_wkb(stored)
    alone = pa.ListArray.from_arrays(range(len(shapes.values) + 1), shapes.values)
    verdicts = pa.ListArray.from_arrays(shapes.offsets, name_defects(alone).is_null())
    return pa.StructArray.from_arrays([shapes, verdicts], ["shape", "is_valid"])


def _relative_vectors(
    edge: tuple[str, str, str, str], x: str, y: str
) -> tuple[str, str, str, str]:
    x1, y1, x2, y2 = edge
    return f"({x2} - {x1})", f"({y2} - {y1})", f"({x} - {x1})", f"({y} - {y1})"


def _sum_over_edges(ring: str, term: Callable[[str, str], str]) -> str:
    """Add up ``term`` of the two ends of each edge."""
    return _total(
        f"transform({ring}, (p, i) -> IF(i = 0, 0D, {term(f'{ring}[i - 1]', 'p')}))"
    )


def _total(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def _format_list(
    items: str, item: str, text: str, brackets: str, separator: str
) -> str:
    joined = f"array_join(transform({items}, {item} -> {text}), '{separator}')"
    return f"concat('{brackets[0]}', {joined}, '{brackets[1]}')"


def _format_number(value: str) -> str:
    return f"format_number({value}, '0.######')"


def _normalize_negative_zero(text: str) -> str:
    return f"regexp_replace({text}, '-0(?![.])', '0')"
