"""Polygon overlay that assigns every covered location to exactly one owner.

This operator implements union, geometry repair and overlap removal. Edges are split at their
intersections, ray casting finds the owner on each side of a segment, and segments with different
owners form the boundaries. For both steps, rings are partitioned into north-south strips with
similar point counts; no intersection or ray spans strips. Each strip emits its boundaries as arcs:
edge sequences without a junction. Joins and windows link the arcs into faces by their endpoints,
without shuffling their point arrays. Only the last step collects a shape, and it collects no more
than the single geometry of an output row.

All points are snapped to a fine binary grid (snap rounding: Hobby, 1999). This makes all predicates
exact and stops rounded intersections from creating new ones, so the output is always valid.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.kernels.outlines import join_arcs
from loadloom.kernels.strips import (
    partition_rings_by_strip,
    find_borders,
    find_snap_points,
)
from loadloom.operators.boundaries import line_edges
from loadloom.operators.graph import connected_components
from loadloom.operators.joins import lookup_join
from loadloom.operators.spatial_join import (
    EDGE,
    SLAB_EDGES,
    Regions,
    in_slabs,
    ray_hits,
)
from loadloom.session import get_rows_per_task
from loadloom.sources.storage import materialize

# Both are about a ten-thousandth of a millimetre.
SNAP_METRES = 2.0**-24
SNAP_DEGREES = 2.0**-40

# Large enough to amortize per-row overhead, small enough to test a ray against all edges of an arc.
ARC_EDGES = 128

_POINTS_PER_STRIP = 2**15
_SAMPLES_PER_STRIP = 32

_RING_KEYS = ["polygon_id", "nth_ring"]
_SPLIT_POINT_COLUMNS = ["position", "ahead_x", "ahead_y", "x", "y"]
_ORIENTED_POINTS_EXPR = "IF(is_left, points, reverse(points))"


def build_boundary_arcs(
    shapes: DataFrame, grid_size: float, max_arc_edges: int = 1
) -> DataFrame:
    """Return arcs of ``points`` whose ``left_owner`` and ``right_owner`` differ (null if unowned).

    ``shapes`` has ``layer``, ``owner``, ``rank`` and a possibly invalid ``shape``. Layers are
    overlaid separately. Each location is assigned to the lowest-ranked polygon that contains it
    (inside the shell and outside the holes), applying the even-odd rule to each ring.

    An arc has up to ``max_arc_edges`` edges. Longer arcs give the same shapes with far less
    shuffling, but only single-edge arcs give rows that are independent of the strip bounds.
    """
    snapped = geometry.map_points(
        "shape", *(f"rint(p.{axis} / {grid_size!r}D) * {grid_size!r}D" for axis in "xy")
    )
    # The lane is the layer's sort key: a hash truncated to fit exactly in a double.
    lane_expr = "double(shiftright(xxhash64(layer), 12)) AS lane"
    rings = materialize(
        shapes.selectExpr(
            "layer", lane_expr, "rank", "owner", f"explode({snapped}) AS rings"
        )
        .withColumn("polygon_id", F.monotonically_increasing_id())
        .selectExpr("*", "posexplode(rings) AS (nth_ring, points)")
        .filter("size(points) > 1")
        .drop("rings")
    )
    bounds = _estimate_strip_bounds(rings)
    points_expr = "CAST(NULL AS array<struct<x:double,y:double>>) AS points"
    owner_exprs = (
        f"IF(false, owner, NULL) AS {side}_owner" for side in ("left", "right")
    )
    orderings = {"priority": ["rank", "owner"], "owner_no": ["owner"]}
    return _group_by_strip(
        _snap_round_rings(rings, bounds, grid_size), bounds, **orderings
    ).applyInArrow(
        lambda strip: find_borders(strip, bounds, max_arc_edges),
        rings.selectExpr("layer", points_expr, *owner_exprs).schema,
    )


def polygonize_by_owner(boundary_arcs: DataFrame) -> DataFrame:
    """Build one valid ``shape`` for each ``owner`` with a non-empty area."""
    return _polygonize_sides(
        _explode_arc_sides(boundary_arcs).filter("owner IS NOT NULL"), ["owner"]
    )


def build_owner_faces(
    boundary_arcs: DataFrame,
    grid_size: float,
    heir: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each owned arc side with its ``owner`` and the ``face`` (polygon) that it bounds.

    The ``points`` are oriented with the face on their left. If ``heir`` is given, enclosed gaps
    without an owner are included as faces. A gap's owner is the result of applying ``heir`` to the
    neighbour with the longest shared boundary.
    """
    arcs = materialize(boundary_arcs.withColumn("arc", F.monotonically_increasing_id()))
    sides = materialize(_label_faces(arcs, grid_size))
    if heir:
        gap_owners = (
            sides.filter("owner IS NULL")
            .groupBy("face", "neighbour")
            .agg(F.sum("length").alias("length"))
            .groupBy("face")
            .agg(
                heir(F.expr("min(struct(-length, neighbour)).neighbour")).alias("heir")
            )
        )
        sides = lookup_join(sides, gap_owners, ["face"], "left")
        sides = sides.withColumn("owner", F.coalesce("owner", "heir"))
    owned = arcs.select("arc", "points").join(
        sides.filter("owner IS NOT NULL").hint("merge"), "arc"
    )
    return owned.selectExpr("owner", "face", f"{_ORIENTED_POINTS_EXPR} AS points")


def polygons(faces: DataFrame) -> DataFrame:
    """Return each face's ``owner`` and valid ``shape``, without collecting faces per owner."""
    return _polygonize_sides(faces, ["owner", "face"]).drop("face")


def faces_to_regions(faces: DataFrame) -> Regions:
    """Build one region per face, with its ``owner``, directly from the edges."""
    lines = faces.selectExpr(
        "face AS region", "owner", "points AS line", "1 AS winding"
    )
    lines = materialize(lines)
    edges = line_edges(lines, "region", "owner")
    extents = materialize(edges.groupBy("region", "owner").agg(*_extent_aggregates()))
    slab_widths = extents.select("region", "slab_width")
    lines = materialize(lookup_join(lines.drop("owner"), slab_widths, ["region"]))
    return Regions(extents, in_slabs(line_edges(lines, "region", "slab_width")))


def _explode_arc_sides(arcs: DataFrame) -> DataFrame:
    sides_expr = """stack(2, left_owner, right_owner, true, right_owner, left_owner, false)
        AS (owner, neighbour, is_left)"""
    return arcs.selectExpr("*", sides_expr).withColumn(
        "points", F.expr(_ORIENTED_POINTS_EXPR)
    )


def _polygonize_sides(sides: DataFrame, keys: list[str]) -> DataFrame:
    grouped_arcs = sides.groupBy(*keys).agg(F.collect_list("points").alias("arcs"))
    shape = geometry.make_batched_udf(join_arcs, geometry.SHAPE_TYPE)("arcs")
    return grouped_arcs.select(*keys, shape.alias("shape"))


def _label_faces(arcs: DataFrame, grid_size: float) -> DataFrame:
    """Label both sides of each ``arc`` with the adjacent ``face`` (connected area).

    Point arrays are dropped, and sides adjacent to the unbounded exterior face are excluded.
    """
    cycle_sides, cycles = _trace_boundary_cycles(_explode_arc_sides(arcs))
    # An island cycle (inner boundary) belongs to the innermost enclosing face, if there is one.
    faces = cycles.filter("NOT is_island").selectExpr(
        "layer", "walk AS region", "box", "box.min_x AS west", "slab_width"
    )
    diagonals = cycle_sides.selectExpr("walk AS region", "arc", *EDGE)
    diagonals = lookup_join(diagonals, faces.select("region", "slab_width"), ["region"])
    island_points = cycles.filter("is_island").selectExpr("layer", "walk", "on_shore.*")
    ray_columns = ["walk", "x", "y", "region", "west"]
    candidates = (
        Regions(faces, in_slabs(diagonals))
        .edges_under(island_points, ["layer"], few_points=True, keep=["arc"])
        .select("arc", *ray_columns)
    )
    lines = lookup_join(
        arcs.selectExpr("arc", "points AS line", "1 AS winding"), candidates, ["arc"]
    )
    enclosing_faces = (
        ray_hits(line_edges(lines, *ray_columns).drop("top"), grid_size / 2)
        .filter("edges_below % 2 = 1")
        .groupBy("walk")
        .agg(F.expr("max_by(region, west) AS face"))
    )
    cycle_faces = faces.selectExpr("region AS walk", "region AS face").union(
        enclosing_faces
    )
    sides = cycle_sides.select(
        "walk", "arc", "is_left", "layer.owner", "neighbour", "length"
    )
    return lookup_join(sides, cycle_faces, ["walk"]).drop("walk")


def _extent_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``box`` and ``slab_width`` of a group of edges."""
    box = geometry.box(
        "min(x1)", "min(least(y1, y2))", "max(x2)", "max(greatest(y1, y2))"
    )
    return [
        F.expr(f"{box} AS box"),
        F.expr(f"{SLAB_EDGES} * avg(x2 - x1) AS slab_width"),
    ]


def _estimate_strip_bounds(rings: DataFrame) -> np.ndarray:
    """Estimate the strips' lower bounds from sampled points. This only affects partitioning."""
    strip_size = min(_POINTS_PER_STRIP, get_rows_per_task(rings.sparkSession))
    sample_size = min(_SAMPLES_PER_STRIP, strip_size)
    points = rings.selectExpr("lane", "explode(points.x) AS x")
    lane, x = (
        axis.to_numpy()
        for axis in points.sample(sample_size / strip_size, seed=0).toArrow().columns
    )
    return np.unique(np.sort(lane + 1j * x)[sample_size::sample_size])


def _group_by_strip(
    rings: DataFrame, bounds: np.ndarray, **orderings: list[str]
) -> GroupedData:
    """Group ring parts by strip, with per-strip dense ranks by layer and each of ``orderings``."""
    part_exprs = [
        "0L AS strip",
        "array(0) AS position",
        "array(0D) AS x",
        "array(0D) AS y",
    ]
    schema = rings.drop("points").selectExpr("*", *part_exprs).schema
    parts = rings.mapInArrow(
        lambda batches: partition_rings_by_strip(batches, bounds), schema
    )
    rank_columns = {
        name: F.dense_rank().over(Window.partitionBy("strip").orderBy(*order_by))
        for name, order_by in {"layer_no": ["layer"], **orderings}.items()
    }
    return parts.withColumns(rank_columns).groupBy("strip")


def _snap_round_rings(
    rings: DataFrame, bounds: np.ndarray, grid_size: float
) -> DataFrame:
    """Snap each ring to every vertex and rounded intersection whose grid cell it passes through."""
    snap_points = _group_by_strip(rings.drop("rank", "owner"), bounds).applyInArrow(
        lambda strip: find_snap_points(strip, bounds, grid_size),
        "polygon_id long, nth_ring int, position int, "
        "ahead_x double, ahead_y double, x double, y double",
    )
    snap_points = snap_points.groupBy(*_RING_KEYS).agg(
        F.collect_list(F.struct(*_SPLIT_POINT_COLUMNS)).alias("stops")
    )
    vertices = """transform(points, (p, i) -> struct(
        i AS position, double('-inf') AS ahead_x, 0D AS ahead_y, p.x AS x, p.y AS y))"""
    snapped = f"transform(sort_array(concat({vertices}, stops)), p -> struct(p.x AS x, p.y AS y))"
    return (
        rings.join(snap_points.hint("merge"), _RING_KEYS, "left")
        .withColumn("points", F.expr(f"IF(stops IS NULL, points, {snapped})"))
        .drop("stops")
    )


def _trace_boundary_cycles(sides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link arc sides into boundary cycles (``walk``); return the labelled sides and the cycles.

    At a vertex, a face occupies the wedge from an edge that has the face on its left to the next
    edge counter-clockwise. A cycle is an island if its westernmost wedge opens to the west.
    """
    by_angle = Window.partitionBy("layer", "vertex.x", "vertex.y").orderBy("angle")
    next_side = F.lead("a").over(by_angle)
    wedges = _explode_arc_endpoints(sides).withColumns(
        {
            "b": F.coalesce(next_side, F.first("a").over(by_angle)),
            "faces_west": next_side.isNull(),
        }
    )
    wedges = wedges.filter("shore IS NOT NULL").select(
        "layer", "a", "b", "faces_west", "shore.*"
    )
    wedges = materialize(wedges)
    components = connected_components(wedges).toDF("a", "walk")
    # A closed arc is not linked to any other, so it forms its own cycle.
    cycle_sides = wedges.join(components.hint("merge"), "a", "left")
    cycle_sides = materialize(cycle_sides.withColumn("walk", F.coalesce("walk", "a")))
    corner_expr = (
        "struct(corner.x, corner.y, coalesce(is_closed, NOT faces_west) AS is_closed)"
    )
    cycles = cycle_sides.groupBy("layer", "walk").agg(
        F.expr(f"NOT min({corner_expr}).is_closed AS is_island"),
        F.min("on_shore").alias("on_shore"),
        *_extent_aggregates(),
    )
    return cycle_sides, materialize(cycles)


def _explode_arc_endpoints(sides: DataFrame) -> DataFrame:
    """Return one row per endpoint of each side, with an arc summary (``shore``) on the start row.

    The summary holds the arc's bounding box diagonal, a point on the arc and its westernmost
    ``corner``. ``is_closed`` tells whether the wedge at that corner is closed to the west. It is
    null if the corner is the arc's start, where the answer depends on other arcs.
    """

    def angle_expr(start: str, end: str) -> str:
        return f"atan2(points[{end}].y - points[{start}].y, points[{end}].x - points[{start}].x)"

    west_index = (
        "int(array_position(points, array_min(slice(points, 1, size(points) - 1)))) - 1"
    )
    summary_expr = f"""struct(arc, is_left,
        IF(owner IS NULL, neighbour, NULL) AS neighbour,
        IF(owner IS NULL, {geometry.perimeter("array(array(points))")}, NULL) AS length,
        array_min(points.x) AS x1, array_min(points.y) AS y1,
        array_max(points.x) AS x2, array_max(points.y) AS y2,
        struct((points[0].x + points[1].x) / 2 AS x, (points[0].y + points[1].y) / 2 AS y)
            AS on_shore,
        points[west] AS corner,
        IF(west = 0, NULL, {angle_expr("west", "west + 1")} < {angle_expr("west", "west - 1")})
            AS is_closed)"""
    endpoints_expr = f"""stack(2, points[0], {angle_expr("0", "1")}, shore,
        points[edges], {angle_expr("edges", "edges - 1")}, NULL) AS (vertex, angle, shore)"""
    return (
        sides.selectExpr("*", f"{west_index} AS west", "size(points) - 1 AS edges")
        .withColumn("shore", F.expr(summary_expr))
        .selectExpr(
            "struct(layer, owner) AS layer",
            "2 * arc + int(is_left) AS a",
            endpoints_expr,
        )
    )
