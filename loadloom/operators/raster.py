"""Scanline rasterization of polygons to grid points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.operators.boundaries import ring_edges


def rasterize_polygons(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the integer points (``grid_x``, ``grid_y``) inside or on each valid ``shape``.

    ``keys`` must uniquely identify a row. Edges are intersected with each scanline (grid row), and
    the crossings are paired into filled spans. This avoids point-in-polygon tests and distributes
    large shapes across tasks by scanline. Points on the boundary may be duplicated.
    """
    edge_scanlines = (
        ring_edges(boundaries, *keys)
        .selectExpr(
            "*",
            "ceil(least(y1, y2)) AS first_row",
            "floor(greatest(y1, y2)) AS last_row",
        )
        .filter("first_row <= last_row")
        .selectExpr("*", "explode(sequence(first_row, last_row)) AS grid_y")
    )
    intersection_x = """CASE grid_y WHEN y1 THEN x1 WHEN y2 THEN x2
        ELSE x1 + (x2 - x1) * (grid_y - y1) / (y2 - y1) END"""
    # Upper endpoints and horizontal edges touch the scanline without crossing it.
    intersections = edge_scanlines.selectExpr(
        *keys,
        "grid_y",
        "grid_y < greatest(y1, y2) AS crosses",
        f"{intersection_x} AS west",
        "IF(y1 = y2, x2, NULL) AS level_end",
    )
    scanline_window = Window.partitionBy(*keys, "grid_y", "crosses").orderBy("west")
    spans = intersections.withColumns(
        {
            "nth": F.row_number().over(scanline_window),
            "next": F.lead("west").over(scanline_window),
        }
    ).filter("nth % 2 = 1 OR NOT crosses")
    return (
        spans.selectExpr(
            "*", "floor(IF(crosses, next, coalesce(level_end, west))) AS last"
        )
        .filter("ceil(west) <= last")
        .selectExpr(*keys, "explode(sequence(ceil(west), last)) AS grid_x", "grid_y")
    )
