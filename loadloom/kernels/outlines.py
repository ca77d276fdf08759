"""Polygonization of directed edges and polygon simplification."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from loadloom.kernels.graph import component_roots, traversal_order
from loadloom.kernels.planar import build_edge_index, find_enclosing_rings
from loadloom.kernels.shapes import from_arrow, from_lists, to_arrow
from loadloom.kernels.validity import find_defects


def join_arcs(column: pa.Array) -> pa.Array:
    """Apply :func:`polygonize_edges` to lists of arcs (point sequences).

    The result is independent of how the arcs are split or ordered.
    """
    arcs = column.flatten()
    points = np.column_stack([axis.to_numpy() for axis in arcs.flatten().flatten()])
    shape_of_arc, arc_ids = (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        for lists in (column, arcs)
    )
    starts = np.flatnonzero(arc_ids[:-1] == arc_ids[1:])
    shape_ids = shape_of_arc[arc_ids[starts]]
    endpoints = [*points[starts].T, *points[starts + 1].T]
    order = np.lexsort((*endpoints[::-1], shape_ids))
    edges = pa.StructArray.from_arrays(
        [axis[order] for axis in endpoints], ["x1", "y1", "x2", "y2"]
    )
    offsets = np.searchsorted(shape_ids, np.arange(len(column) + 1)).astype(np.int32)
    return polygonize_edges(pa.ListArray.from_arrays(offsets, edges))


def polygonize_edges(column: pa.Array) -> pa.Array:
    """Build shapes from lists of directed (x1, y1, x2, y2) edges.

    Edges must not cross and must have the polygon interior on their left.
    """
    endpoints = np.column_stack(
        [values.to_numpy() for values in column.flatten().flatten()]
    )
    shape_ids = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    rings_by_shape = [[] for _ in range(len(column))]
    for ring in _trace_rings(endpoints, shape_ids):
        rings_by_shape[shape_ids[ring[0]]].append(
            [endpoints[np.append(ring, ring[0]), :2]]
        )
    rings = [ring for shape in rings_by_shape for (ring,) in shape]
    flat_shapes = from_lists(rings_by_shape)
    edges = build_edge_index(flat_shapes)
    inner, outer = find_enclosing_rings(edges.first_of_each_ring(), edges)

    # Even-odd rule: a ring at odd nesting depth is a hole in its innermost enclosing ring.
    depth = np.bincount(inner, minlength=len(rings))
    polygons = {shell: [rings[shell]] for shell in np.flatnonzero(depth % 2 == 0)}
    is_hole = (depth[inner] % 2 == 1) & (depth[outer] == depth[inner] - 1)
    for hole, shell in zip(inner[is_hole], outer[is_hole]):
        polygons[shell].append(rings[hole])
    shapes = [[] for _ in rings_by_shape]
    for shell, polygon in polygons.items():
        shapes[flat_shapes.shape_of_polygon[shell]].append(polygon)
    return to_arrow(from_lists(shapes))


def simplify_shapes(column: pa.Array, tolerance: float) -> pa.Array:
    """Simplify valid shapes with Douglas-Peucker, restoring points to preserve validity."""
    shapes = from_arrow(column)
    ring_ids = shapes.ring_of_point
    shape_ids = shapes.shape_of_ring[ring_ids]
    keep_mask = (np.diff(ring_ids, prepend=-1) != 0) | (
        np.diff(ring_ids, append=-1) != 0
    )
    _refine_to_tolerance(
        shapes.points, keep_mask, np.flatnonzero(~keep_mask), tolerance
    )
    needs_validation = np.ones(shapes.size, bool)
    while True:
        to_validate = np.flatnonzero(keep_mask & needs_validation[shape_ids])
        defects, has_conflict = find_defects(shapes.only(to_validate))
        needs_validation &= defects.astype(bool)
        dropped = np.flatnonzero(~keep_mask & needs_validation[shape_ids])
        if not len(dropped):
            return to_arrow(shapes.only(keep_mask), column.is_null())
        on_invalid_edge = has_conflict[np.searchsorted(to_validate, dropped) - 1]
        at_defect = on_invalid_edge | (
            np.bincount(ring_ids[to_validate])[ring_ids[dropped]] < 4
        )
        cause_unknown = ~np.isin(shape_ids[dropped], shape_ids[dropped[at_defect]])
        _refine_to_tolerance(
            shapes.points,
            keep_mask,
            dropped[at_defect | cause_unknown],
            tolerance,
            force=True,
        )


def _refine_to_tolerance(
    points: np.ndarray,
    keep_mask: np.ndarray,
    dropped: np.ndarray,
    tolerance: float,
    force: bool = False,
) -> None:
    """Restore each edge's farthest ``dropped`` point until the rest are within ``tolerance``."""
    while len(dropped):
        vertices = np.flatnonzero(keep_mask)
        edge_ids = np.searchsorted(vertices, dropped)
        start = points[vertices[edge_ids - 1]]
        edge_vec = points[vertices[edge_ids]] - start
        point_vec = points[dropped] - start
        squared_length = np.maximum(
            (edge_vec * edge_vec).sum(axis=1), np.finfo(float).tiny
        )
        projection = np.clip((edge_vec * point_vec).sum(axis=1) / squared_length, 0, 1)
        distance = np.hypot(*(point_vec - projection[:, None] * edge_vec).T)
        farthest = np.lexsort((-distance, edge_ids))[np.diff(edge_ids, prepend=-1) != 0]
        farthest = farthest[force | (distance[farthest] > tolerance)]
        keep_mask[dropped[farthest]] = True
        dropped = dropped[np.isin(edge_ids, edge_ids[farthest]) & ~keep_mask[dropped]]
        force = False


def _trace_rings(endpoints: np.ndarray, shape_ids: np.ndarray) -> list[np.ndarray]:
    """Return the edge indices of each ring in traversal order.

    Vectorized except at junctions, where a vertex has multiple outgoing edges.
    """
    vertex_ids = np.unique(endpoints.view(complex), return_inverse=True)[1].reshape(
        -1, 2
    )
    start, end = (vertex_ids + shape_ids[:, None] * vertex_ids.size).T
    edge_ids = np.arange(len(endpoints))
    order = np.argsort(start)
    first, last = (
        np.searchsorted(start[order], end, side) for side in ("left", "right")
    )
    junction_edges = np.flatnonzero(last - first > 1)
    successors = order[first]
    outgoing = [
        _sort_edges_by_angle(endpoints, edge, order[first[edge] : last[edge]])
        for edge in junction_edges
    ]
    # Left turns trace the boundary of one face. Right turns split it into rings at self-touches.
    successors[junction_edges] = [edges[0] for edges in outgoing]
    boundary_ids = component_roots(edge_ids, successors, len(edge_ids))
    successors[junction_edges] = [
        edges[boundary_ids[edges] == boundary_ids[edges[0]]][-1] for edges in outgoing
    ]
    ordered_edges, hops_to_end = traversal_order(successors)
    return np.split(ordered_edges, np.flatnonzero(hops_to_end == 0) + 1)[:-1]


def _sort_edges_by_angle(
    endpoints: np.ndarray, incoming: int, outgoing: np.ndarray
) -> np.ndarray:
    def pseudo_angle(point: np.ndarray) -> Fraction:
        dx, dy = (
            Fraction(coord) - Fraction(origin)
            for coord, origin in zip(point, endpoints[incoming, 2:])
        )
        normalized_dy = dy / (abs(dx) + abs(dy))
        return normalized_dy if dx >= 0 else 2 - normalized_dy

    reverse_angle = pseudo_angle(endpoints[incoming, :2])
    return np.array(
        sorted(
            outgoing,
            key=lambda edge: (reverse_angle - pseudo_angle(endpoints[edge, 2:])) % 4,
        )
    )
