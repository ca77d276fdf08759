"""OGC Simple Features validity checks, evaluated on stored coordinates with no tolerance."""

import numpy as np
import pyarrow as pa

from loadloom.kernels.graph import component_roots
from loadloom.kernels.planar import (
    EdgeIndex,
    Edges,
    build_edge_index,
    find_candidate_edge_pairs,
    find_enclosing_rings,
    orientation,
)
from loadloom.kernels.shapes import Shapes, from_arrow


def name_defects(column: pa.Array) -> pa.Array:
    """Return a description of each shape's first defect, or null if the shape is valid."""
    defects, _ = find_defects(from_arrow(column))
    defects[column.is_null().to_numpy(zero_copy_only=False)] = (
        "missing or unreadable geometry"
    )
    return pa.array(defects, pa.string())


def find_defects(shapes: Shapes) -> tuple[np.ndarray, np.ndarray]:
    """Return each shape's first defect (None if valid) and a mask over the points.

    The mask flags the start point of every edge with an invalid intersection.
    """
    edges = build_edge_index(shapes)
    ring_sizes = np.bincount(edges.ring, minlength=len(shapes.polygon_of_ring))
    intersection_errors, touching_edges, touch_points = _classify_intersections(
        edges, ring_sizes
    )
    rings_by_defect = {
        "ring has fewer than three distinct points": ring_sizes < 3,
        **{
            defect: edges.ring[is_invalid]
            for defect, is_invalid in intersection_errors.items()
        },
        **_find_nesting_errors(shapes, edges, edges.take(touching_edges), touch_points),
        "interior is split": _find_disconnecting_rings(
            shapes, edges.ring[touching_edges], touch_points
        ),
    }
    defects = np.full(shapes.size, None)
    shape_of_ring = shapes.shape_of_ring
    for defect, rings in reversed(rings_by_defect.items()):
        defects[shape_of_ring[rings]] = defect
    is_invalid = np.zeros(len(shapes.points), bool)
    is_invalid[edges.point[np.any(list(intersection_errors.values()), axis=0)]] = True
    return defects, is_invalid


def _classify_intersections(
    edges: EdgeIndex, ring_sizes: np.ndarray
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return an edge mask per intersection defect, and the edges and points where two rings touch."""
    crossing, overlapping, self_touching = np.zeros((3, len(edges.ring)), bool)
    touching_edges = [np.empty(0, int)]
    touch_points = [np.empty((0, 2))]
    for i, j in find_candidate_edge_pairs(edges):
        first, second = edges.take(i), edges.take(j)
        endpoints = a, b, c, d = first.start, first.end, second.start, second.end
        orientations = np.array(
            [
                orientation(c, d, a),
                orientation(c, d, b),
                orientation(a, b, c),
                orientation(a, b, d),
            ]
        )
        low = np.maximum(np.minimum(a, b), np.minimum(c, d))
        high = np.minimum(np.maximum(a, b), np.maximum(c, d))
        intersects = (orientations[0] * orientations[1] <= 0) & (
            orientations[2] * orientations[3] <= 0
        )
        collinear = ~orientations.any(axis=0)
        crosses = intersects & orientations.all(axis=0)
        overlaps = collinear & (low < high).any(axis=1)
        touches = intersects & ~crosses & ~overlaps
        same_ring = first.ring == second.ring
        consecutive = (j - i == 1) | (j - i == ring_sizes[first.ring] - 1)
        self_touches = touches & same_ring & ~consecutive
        for edge_mask, pair_mask in (
            (crossing, crosses),
            (overlapping, overlaps),
            (self_touching, self_touches),
        ):
            edge_mask[i[pair_mask]] = edge_mask[j[pair_mask]] = True

        pairs = np.flatnonzero(touches & ~same_ring)
        endpoint_idx = np.abs(orientations[:, pairs]).argmin(axis=0)
        endpoint_on_line = np.choose(
            endpoint_idx[:, None], [endpoint[pairs] for endpoint in endpoints]
        )
        touching_edges += [i[pairs], j[pairs]]
        touch_points += 2 * [
            np.where(collinear[pairs, None], low[pairs], endpoint_on_line)
        ]
    intersection_errors = {
        "edges cross": crossing,
        "edges overlap": overlapping,
        "ring touches itself": self_touching,
    }
    return (
        intersection_errors,
        np.concatenate(touching_edges),
        np.concatenate(touch_points),
    )


def _find_nesting_errors(
    shapes: Shapes, edges: EdgeIndex, touching_edges: Edges, touch_points: np.ndarray
) -> dict:
    """Check ring nesting by probing each ring's first edge and both sides of every touch point."""
    num_rings = len(shapes.polygon_of_ring)
    shape_of_ring = shapes.shape_of_ring
    first_edges = edges.first_of_each_ring()
    first_edges = first_edges.take(np.bincount(shape_of_ring)[first_edges.shape] > 1)
    forward_probes = touching_edges._replace(start=touch_points)
    backward_probes = touching_edges._replace(
        start=touch_points, end=touching_edges.start
    )
    probes = Edges(
        *map(np.concatenate, zip(first_edges, forward_probes, backward_probes))
    )
    probes = probes.take((probes.start != probes.end).any(axis=1))

    probe, outer = find_enclosing_rings(probes, edges)
    pair_keys, num_enclosed = np.unique(
        probes.ring[probe] * num_rings + outer, return_counts=True
    )
    inner, outer = np.divmod(pair_keys, max(num_rings, 1))
    depth = np.bincount(inner, minlength=num_rings)
    shell = np.searchsorted(shapes.polygon_of_ring, shapes.polygon_of_ring)
    is_hole = shell != np.arange(num_rings)
    in_own_shell = np.bincount(inner[outer == shell[inner]], minlength=num_rings) > 0
    return {
        "rings cross at a vertex": inner[
            num_enclosed < np.bincount(probes.ring, minlength=num_rings)[inner]
        ],
        "hole lies outside its shell": is_hole & ~in_own_shell,
        "polygons overlap": ~is_hole & (depth % 2 == 1),
        "hole lies inside another ring": is_hole & (depth != depth[shell] + 1),
    }


def _find_disconnecting_rings(
    shapes: Shapes, rings: np.ndarray, touch_points: np.ndarray
) -> np.ndarray:
    """Return the rings whose touch points form a cycle, disconnecting their polygon's interior."""
    point_keys = np.column_stack([shapes.polygon_of_ring[rings], touch_points])
    point_node = np.unique(point_keys, axis=0, return_inverse=True)[1] + len(
        shapes.polygon_of_ring
    )
    ring, point_node = np.unique(np.column_stack([rings, point_node]), axis=0).T
    roots = component_roots(ring, point_node, point_node.max(initial=0) + 1)
    edge_counts, node_counts = (
        np.bincount(labels, minlength=len(roots)) for labels in (roots[ring], roots)
    )
    return ring[(edge_counts >= node_counts)[roots[ring]]]
