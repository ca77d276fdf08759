"""Polygon overlay kernels that run independently on each vertical strip, using only its edges.

Layers are laid out side by side in ``lane`` order. ``strip_bounds`` holds the sorted boundaries at
which a new strip begins, encoded as ``lane + 1j * x`` since complex numbers sort lexicographically.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from loadloom.kernels.graph import traversal_order
from loadloom.kernels.planar import Edges, find_intersecting_boxes, orientation
from loadloom.kernels.portions import portions

_PROBE_BATCH_SIZE = 2**13


def partition_rings_by_strip(
    batches: Iterator[pa.RecordBatch], strip_bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit one row per ring and ``strip``, with the endpoints of the edges that overlap the strip."""
    for rings in (
        batch[rows] for batch in batches for rows in portions(batch["points"])
    ):
        x, y = (axis.to_numpy() for axis in rings["points"].flatten().flatten())
        ring, position = _enumerate_runs(rings["points"].value_lengths().to_numpy())
        point_strip = np.searchsorted(
            strip_bounds, rings["lane"].to_numpy()[ring] + 1j * x, "right"
        )
        edge_starts = np.flatnonzero(ring[:-1] == ring[1:])
        min_strip, max_strip = np.sort(
            [point_strip[edge_starts], point_strip[edge_starts + 1]], axis=0
        )
        edge, strip_offset = _enumerate_runs(max_strip - min_strip + 1)
        strip_point_keys = (min_strip[edge] + strip_offset) * len(ring) + edge_starts[
            edge
        ]
        strip, point = np.divmod(
            np.union1d(strip_point_keys, strip_point_keys + 1), len(ring)
        )
        starts = np.flatnonzero(np.diff(strip * len(rings) + ring[point], prepend=-1))
        partitioned = rings.drop_columns("points").take(ring[point[starts]])
        partitioned = partitioned.append_column("strip", pa.array(strip[starts]))
        offsets = np.append(starts, len(point)).astype(np.int32)
        for name, values in {
            "position": position.astype(np.int32),
            "x": x,
            "y": y,
        }.items():
            partitioned = partitioned.append_column(
                name, pa.ListArray.from_arrays(offsets, values[point])
            )
        yield partitioned


def find_snap_points(
    rings: pa.Table, strip_bounds: np.ndarray, grid_size: float
) -> pa.Table:
    """Match each vertex and rounded crossing in the strip to the edges through its grid cell.

    An edge is identified by its ring and ``position``. Sorting by ``ahead_x`` and ``ahead_y``
    orders the snap points along the edge.
    """
    edges, is_forward = _extract_edges(rings)
    vertices = [
        np.column_stack([endpoint, edges.shape])
        for endpoint in (edges.start, edges.end)
    ]
    nodes = np.concatenate(
        [
            *vertices,
            *_find_crossings(edges.take(_deduplicate_edges(edges)[0]), grid_size),
        ]
    )
    nodes = nodes[_deduplicate_rows(nodes)[0]]
    nodes = nodes[_in_strip(nodes, rings, strip_bounds)]
    snapped_edges = [np.empty(0, int)]
    snap_points = [np.empty((0, 2))]
    for i, j in _find_intersecting_unsorted_boxes((nodes.T, nodes.T), edges.boxes()):
        points = nodes[i, :2]
        not_endpoint = (points != edges.start[j]).any(axis=1) & (
            points != edges.end[j]
        ).any(axis=1)
        points, j = points[not_endpoint], j[not_endpoint]
        a, b = edges.start[j], edges.end[j]
        # Cells are half-open: they include the bottom and left sides, so only the lower-left corner.
        is_upward = b[:, 1] > a[:, 1]
        corner = np.where(is_upward[:, None], [-1, 1], [1, 1]) * grid_size / 2
        intersects = (orientation(a, b, points + corner) > 0) & (
            orientation(a, b, points - corner) < np.where(is_upward, 0, 1)
        )
        snapped_edges.append(j[intersects])
        snap_points.append(points[intersects])
    edge = np.concatenate(snapped_edges)
    points = np.concatenate(snap_points)
    direction = np.sign(edges.end[edge] - edges.start[edge]) * np.where(
        is_forward[edge, None], 1, -1
    )
    return pa.table(
        {
            name: rings[name].take(edges.ring[edge])
            for name in ("polygon_id", "nth_ring")
        }
        | {"position": edges.point[edge]}
        | dict(
            zip(("ahead_x", "ahead_y", "x", "y"), [*(points * direction).T, *points.T])
        )
    )


def find_borders(
    rings: pa.Table, strip_bounds: np.ndarray, max_arc_edges: int
) -> pa.Table:
    """Build arcs from the edges that separate two owners and have their midpoint in the strip.

    Edges must be identical or intersect only at their endpoints. Where polygons overlap, the one
    with the lowest ``priority`` value takes precedence.
    """
    edges, _ = _extract_edges(rings)
    unique_idx, segment_ids = _deduplicate_edges(edges)
    midpoints = np.column_stack([(edges.start + edges.end) / 2, edges.shape])
    is_local = _in_strip(midpoints[unique_idx], rings, strip_bounds)
    probes = unique_idx[is_local]
    probes = probes[_argsort_z_order(midpoints[probes].T)]
    shells = [np.empty((2, 0), int)]
    for offset in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = probes[offset : offset + _PROBE_BATCH_SIZE]
        pairs_by_side = _rings_on_each_side(
            midpoints[batch], segment_ids[batch], edges, segment_ids
        )
        shells.append(
            [
                _select_covering_shells(rings, *pairs, len(batch))
                for pairs in pairs_by_side
            ]
        )
    shells = np.hstack(shells)

    owner_no = np.append(
        rings["owner_no"].to_numpy() * rings["owner"].is_valid().to_numpy(), 0
    )
    is_border = owner_no[shells[0]] != owner_no[shells[1]]
    borders, shells = edges.take(probes[is_border]), shells[:, is_border]
    # Put the higher owner number on the left so that all edges of a border share one direction.
    needs_flip = owner_no[shells[0]] < owner_no[shells[1]]
    endpoints = np.array([borders.start, borders.end])
    start, end = np.where(needs_flip[:, None], endpoints[::-1], endpoints)
    borders = borders._replace(start=start, end=end)
    next_edge = _find_next_edges(
        borders, edges.take(unique_idx[~is_local]), rings, strip_bounds
    )
    points, last_edges = _build_arcs(borders, next_edge, max_arc_edges)
    left, right = (
        rings["owner"].take(pa.array(rows, mask=rows < 0))
        for rows in np.where(needs_flip, shells[::-1], shells)[:, last_edges]
    )
    layer = rings["layer"].take(borders.ring[last_edges])
    return pa.table(
        {"layer": layer, "points": points, "left_owner": left, "right_owner": right}
    )


def _find_next_edges(
    borders: Edges, other_strip_edges: Edges, rings: pa.Table, strip_bounds: np.ndarray
) -> np.ndarray:
    """Return each border edge's successor, or the edge itself if it ends at a possible junction."""
    endpoints = np.concatenate(
        [
            np.column_stack([endpoint, e.shape])
            for e in (borders, other_strip_edges)
            for endpoint in (e.start, e.end)
        ]
    )
    vertex = _deduplicate_rows(endpoints)[1]
    edge = np.arange(len(borders.ring))
    outgoing_edge = np.full(len(endpoints) + 1, -1)
    end_idx = len(edge) + edge
    outgoing_edge[vertex[edge]] = edge
    next_edge = outgoing_edge[vertex[end_idx]]
    can_merge = (np.bincount(vertex)[vertex[end_idx]] == 2) & _in_strip(
        endpoints[end_idx], rings, strip_bounds
    )
    return np.where(can_merge & (next_edge >= 0), next_edge, edge)


def _build_arcs(
    edges: Edges, next_edge: np.ndarray, max_arc_edges: int
) -> tuple[pa.Array, np.ndarray]:
    """Chain up to ``max_arc_edges`` edges per arc and return each arc's points and last edge."""
    order, remaining = traversal_order(next_edge)
    arc_ends = np.flatnonzero(remaining % max_arc_edges == 0)
    points = np.insert(
        edges.start[order], arc_ends + 1, edges.end[order[arc_ends]], axis=0
    )
    points = pa.StructArray.from_arrays(list(points.T.copy()), ["x", "y"])
    offsets = np.append(0, arc_ends + 2 + np.arange(len(arc_ends))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, points), order[arc_ends]


def _extract_edges(rings: pa.Table) -> tuple[Edges, np.ndarray]:
    """Return the normalised edges and a mask of those that match their ring's direction.

    Each edge starts at its lexicographically smaller endpoint. ``shape`` holds the layer number.
    """
    position, x, y = (
        rings[name].combine_chunks().flatten().to_numpy()
        for name in ("position", "x", "y")
    )
    ring, _ = _enumerate_runs(rings["x"].combine_chunks().value_lengths().to_numpy())
    # Adding zero normalises -0.0 to 0.0.
    points = np.column_stack([x, y]) + 0.0
    dx = np.diff(x)
    dy = np.diff(y)
    is_edge = (np.diff(ring) == 0) & (np.diff(position) == 1) & ((dx != 0) | (dy != 0))
    edge_starts = np.flatnonzero(is_edge)
    is_forward = np.where(dx != 0, dx, dy)[edge_starts] > 0
    endpoints = points[edge_starts + ~is_forward], points[edge_starts + is_forward]
    layer = rings["layer_no"].to_numpy()[ring[edge_starts]]
    return (
        Edges(*endpoints, ring[edge_starts], layer, position[edge_starts]),
        is_forward,
    )


def _in_strip(
    points: np.ndarray, rings: pa.Table, strip_bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of the (x, y, layer number) rows that belong to this strip."""
    lanes = np.zeros(len(rings) + 1)
    lanes[rings["layer_no"].to_numpy()] = rings["lane"].to_numpy()
    keys = lanes[points[:, 2].astype(int)] + 1j * points[:, 0]
    return np.searchsorted(strip_bounds, keys, "right") == rings["strip"][0].as_py()


def _find_crossings(edges: Edges, grid_size: float) -> Iterator[np.ndarray]:
    """Yield the grid point nearest to each edge crossing as (x, y, layer number) rows.

    A missing point would corrupt the outlines while an extra one is harmless, so near misses are
    included, as are both grid points when floating-point error makes the nearest one ambiguous.
    """
    length_bucket = np.ceil(np.log2(np.abs(edges.end - edges.start).max(axis=1)) / 2)
    start = edges.start / grid_size
    end = edges.end / grid_size
    for i, j in _find_intersecting_unsorted_boxes(edges.boxes()):
        a, b, c, d = start[i], end[i], start[j], end[j]
        no_shared_endpoint = np.all(
            [(p != q).any(axis=1) for p, q in product((a, b), (c, d))], axis=0
        )
        intersects = _cross(b - a, c - a) * _cross(b - a, d - a) <= 0
        intersects &= _cross(d - c, a - c) * _cross(d - c, b - c) <= 0
        pairs = np.array([i, j])[:, no_shared_endpoint & intersects]
        pairs = np.hstack([pairs, pairs[::-1]])
        # Rounding error grows with length, so avoid interpolating along a much longer edge.
        i, j = pairs[:, length_bucket[pairs[0]] <= length_bucket[pairs[1]]]
        direction, start_offset, other_direction = (
            vector.astype(int).astype(object)
            for vector in (end[i] - start[i], start[j] - start[i], end[j] - start[j])
        )
        numerator, denominator = (
            _cross(vector, other_direction).astype(float)
            for vector in (start_offset, direction)
        )
        fraction = np.divide(
            numerator, denominator, out=np.zeros(len(i)), where=denominator != 0
        ).clip(0, 1)
        displacement = fraction[:, None] * (end[i] - start[i])
        for error_factors in product((1 - 1e-15, 1 + 1e-15), repeat=2):
            nearest = (
                start[i] + np.floor(displacement * error_factors + 0.5)
            ) * grid_size
            yield np.column_stack([nearest, edges.shape[i]])


def _rings_on_each_side(
    midpoints: np.ndarray,
    probe_segment_ids: np.ndarray,
    edges: Edges,
    segment_ids: np.ndarray,
) -> list[np.ndarray]:
    """Return (probe, enclosing ring) pairs for each probe's left and right side, by ray casting."""
    starts = np.flatnonzero(np.diff(edges.ring, prepend=-1))
    low, high = edges.boxes()
    ring_boxes = np.minimum.reduceat(low, starts, 1), np.maximum.reduceat(
        high, starts, 1
    )
    edge_boxes_by_ring = edges._replace(shape=edges.ring).boxes()
    left = [np.empty((2, 0), int)]
    right = [np.empty((2, 0), int)]
    for probe, box in _find_intersecting_unsorted_boxes(
        (midpoints.T, midpoints.T), ring_boxes
    ):
        pairs = np.array([probe, edges.ring[starts[box]]])[:, np.lexsort((probe, box))]
        probe, ring = pairs
        ray_origins = np.vstack([midpoints[probe, :2].T, ring])
        num_below, num_coincident = np.zeros((2, len(probe)), int)
        for i, j in find_intersecting_boxes(
            (ray_origins - [[0], [np.inf], [0]], ray_origins), edge_boxes_by_ring
        ):
            is_coincident = probe_segment_ids[probe[i]] == segment_ids[j]
            np.add.at(num_coincident, i[is_coincident], 1)
            spans_ray = ~is_coincident & (ray_origins[0, i] < edges.end[j, 0])
            i, j = i[spans_ray], j[spans_ray]
            np.add.at(
                num_below,
                i[orientation(edges.start[j], edges.end[j], ray_origins[:2, i].T) > 0],
                1,
            )
        left.append(pairs[:, (num_below + num_coincident) % 2 == 1])
        right.append(pairs[:, num_below % 2 == 1])
    return [np.hstack(left), np.hstack(right)]


def _select_covering_shells(
    rings: pa.Table, probe: np.ndarray, ring: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return each probe's covering shell with the lowest ``priority`` value, or -1 if there is none.

    A shell does not cover a probe that lies in one of its holes.
    """
    polygon = np.unique(rings["polygon_id"].to_numpy(), return_inverse=True)[1]
    pair_keys = probe * len(rings) + polygon[ring]
    is_hole = rings["nth_ring"].to_numpy()[ring] > 0
    covers = ~np.isin(pair_keys, pair_keys[is_hole])
    priority_order = np.argsort(rings["priority"].to_numpy())
    best_rank = np.full(num_probes, len(rings))
    np.minimum.at(best_rank, probe[covers], np.argsort(priority_order)[ring[covers]])
    return np.append(priority_order, -1)[best_rank]


def _find_intersecting_unsorted_boxes(*box_sets: tuple) -> Iterator[tuple]:
    """Run :func:`find_intersecting_boxes` in Z-order and map the results to the input indices."""
    orders = [_argsort_z_order(low + high) for low, high in box_sets]
    sorted_boxes = (
        (low[:, order], high[:, order]) for (low, high), order in zip(box_sets, orders)
    )
    return (
        (orders[0][i], orders[-1][j]) for i, j in find_intersecting_boxes(*sorted_boxes)
    )


def _argsort_z_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort (x, y, layer number) columns by layer, then by Z-order."""
    offsets = points[:2] - points[:2].min(axis=1, initial=np.inf, keepdims=True)
    cells = (offsets / (offsets.max(initial=0) or 1) * (2**32 - 1)).astype(np.uint64)
    for shift in (16, 8, 4, 2, 1):
        cells = (cells | cells << shift) & (2**64 - 1) // (2**shift + 1)
    return np.lexsort((cells[0] | cells[1] << 1, points[2]))


def _deduplicate_edges(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    return _deduplicate_rows(np.column_stack([edges.start, edges.end, edges.shape]))


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, and a per-row group ID shared by duplicates."""
    order = np.lexsort(rows.T)
    is_first = (np.diff(rows[order], axis=0, prepend=np.nan) != 0).any(axis=1)
    group_ids = np.empty(len(rows), int)
    group_ids[order] = np.cumsum(is_first)
    return order[is_first], group_ids


def _enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within the run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]
