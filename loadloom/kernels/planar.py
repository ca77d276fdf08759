"""Exact planar geometry predicates, vectorized over the edges in a batch."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from loadloom.kernels.shapes import Shapes

# Shewchuk (1997) bounds the relative error of the orientation determinant by just over 3 * 2^-53.
_DETERMINANT_ERROR = 2.0**-51
_PAIR_BATCH_SIZE = 2**16
_EDGES_AT_ONCE = 2**15


class Edges(NamedTuple):
    """Directed edges with their ring, shape and start point indices."""

    start: np.ndarray
    end: np.ndarray
    ring: np.ndarray
    shape: np.ndarray
    point: np.ndarray

    def take(self, indexer: np.ndarray) -> "Edges":
        """Select edges by index array or boolean mask."""
        return Edges(*(values[indexer] for values in self))

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners of each edge's bounding box.

        The shape index is a third axis, so boxes from different shapes never intersect.
        """
        corners = np.minimum(self.start, self.end), np.maximum(self.start, self.end)
        return tuple(np.vstack([corner.T, self.shape]) for corner in corners)


class EdgeIndex(NamedTuple):
    """Edges stored as ring and start point indices. Coordinates are copied only on selection."""

    ring: np.ndarray
    point: np.ndarray
    coordinates: np.ndarray
    shape_of_ring: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Edges:
        """Select edges by index array, boolean mask or slice."""
        ring_ids = self.ring[indexer]
        starts = self.point[indexer]
        endpoints = self.coordinates[starts], self.coordinates[starts + 1]
        return Edges(*endpoints, ring_ids, self.shape_of_ring[ring_ids], starts)

    def first_of_each_ring(self) -> Edges:
        """Return the first edge of each ring."""
        sizes = np.bincount(self.ring)
        return self.take((np.cumsum(sizes) - sizes)[sizes > 0])

    def boxes(self, chunk: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`Edges.boxes` for a chunk of edges, or for all edges by default."""
        return self.take(chunk).boxes()

    def stretches(self) -> list[slice]:
        """Return slices that split the edges into contiguous chunks of bounded size."""
        return [
            slice(offset, offset + _EDGES_AT_ONCE)
            for offset in range(0, len(self.ring), _EDGES_AT_ONCE)
        ]


def build_edge_index(shapes: Shapes) -> EdgeIndex:
    """Index the edges between consecutive points in ring order, skipping zero-length edges."""
    points = shapes.points
    ring_ids = shapes.ring_of_point
    starts = np.flatnonzero(
        (ring_ids[:-1] == ring_ids[1:]) & (points[:-1] != points[1:]).any(axis=1)
    )
    return EdgeIndex(ring_ids[starts], starts, points, shapes.shape_of_ring)


def orientation(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return 1 where p is left of the line from a to b, -1 where right, 0 where collinear."""
    edge_vec, point_vec = b - a, p - a
    with np.errstate(all="ignore"):
        left = edge_vec[:, 0] * point_vec[:, 1]
        right = edge_vec[:, 1] * point_vec[:, 0]
        is_certain = np.abs(left - right) > _DETERMINANT_ERROR * (
            np.abs(left) + np.abs(right)
        )
        result = np.where(is_certain, np.sign(left - right), 0)
    trivially_collinear = ((edge_vec == 0) | (point_vec[:, ::-1] == 0)).all(axis=1) | (
        p == b
    ).all(axis=1)
    for row in np.flatnonzero(~is_certain & ~trivially_collinear):
        ax, ay, bx, by, px, py = map(Fraction, (*a[row], *b[row], *p[row]))
        exact_det = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        result[row] = (exact_det > 0) - (exact_det < 0)
    return result


def find_intersecting_boxes(
    first: tuple, second: tuple | None = None
) -> Iterator[tuple]:
    """Yield index pairs of intersecting bounding boxes, in chunks of bounded size.

    If ``second`` is omitted, find pairs within ``first``. Consecutive edges are spatially close,
    so merging adjacent boxes pairwise gives a bounding volume hierarchy that prunes distant
    sections of a boundary in bulk.
    """
    box_sets = [first] if second is None else [first, second]
    sizes = [low.shape[1] for low, _ in box_sets]
    height = max(sizes).bit_length()
    trees = [_build_box_hierarchy(*boxes, height) for boxes in box_sets]
    stack = [(height, np.zeros(1, int), np.zeros(1, int))] if min(sizes) else []
    while stack:
        level, i, j = stack.pop()
        if level == 0:
            yield (i[i < j], j[i < j]) if second is None else (i, j)
            continue
        (low, high), (other_low, other_high) = trees[0][level - 1], trees[-1][level - 1]
        i = (2 * i[:, None] + [0, 0, 1, 1]).ravel()
        j = (2 * j[:, None] + [0, 1, 0, 1]).ravel()
        if second is None:
            i, j = i[i <= j], j[i <= j]
        for axis in range(len(low)):
            overlaps = (low[axis][i] <= other_high[axis][j]) & (
                other_low[axis][j] <= high[axis][i]
            )
            i, j = i[overlaps], j[overlaps]
        for offset in range(0, len(i), _PAIR_BATCH_SIZE):
            stack.append(
                (
                    level - 1,
                    i[offset : offset + _PAIR_BATCH_SIZE],
                    j[offset : offset + _PAIR_BATCH_SIZE],
                )
            )


def find_candidate_edge_pairs(edges: EdgeIndex) -> Iterator[tuple]:
    """Run :func:`find_intersecting_boxes` on ``edges``, loading at most two chunks at a time."""
    chunks = edges.stretches()
    low, high = np.empty((2, len(chunks), 3))
    for n, chunk in enumerate(chunks):
        boxes = edges.boxes(chunk)
        low[n], high[n] = boxes[0].min(axis=1), boxes[1].max(axis=1)
        for i, j in find_intersecting_boxes(boxes):
            yield i + chunk.start, j + chunk.start
        for candidate in np.flatnonzero(
            ((low[:n] <= high[n]) & (low[n] <= high[:n])).all(axis=1)
        ):
            for i, j in find_intersecting_boxes(edges.boxes(chunks[candidate]), boxes):
                yield i + chunks[candidate].start, j + chunk.start


def find_enclosing_rings(
    probes: Edges, edges: EdgeIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each probe edge with the other rings in its shape that enclose its start.

    Casts a ray upward from a point infinitesimally far along the probe, so touching rings are
    handled correctly. Rings with an even crossing count are discarded after each chunk.
    """
    ray_origins = np.vstack([probes.start.T, probes.shape])
    num_rings = edges.ring.max(initial=0) + 1
    crossings = [np.empty(0, int)]
    for i, j in _find_edges_in_boxes(
        (ray_origins, ray_origins + [[0], [np.inf], [0]]), edges
    ):
        is_other_ring = probes.ring[i] != edges.ring[j]
        i, probe, edge = (
            i[is_other_ring],
            probes.take(i[is_other_ring]),
            edges.take(j[is_other_ring]),
        )
        x, is_leftward = probe.start[:, 0], probe.end[:, 0] < probe.start[:, 0]
        starts_right, ends_right = (
            (vertex[:, 0] > x) | ((vertex[:, 0] == x) & is_leftward)
            for vertex in (edge.start, edge.end)
        )
        turn = orientation(edge.start, edge.end, probe.start)
        turn = np.where(turn == 0, orientation(edge.start, edge.end, probe.end), turn)
        crosses_ray = (starts_right != ends_right) & ((turn < 0) == ends_right)
        crossings.append(
            _values_with_odd_count(i[crosses_ray] * num_rings + edge.ring[crosses_ray])
        )
    return np.divmod(_values_with_odd_count(np.concatenate(crossings)), num_rings)


def _find_edges_in_boxes(boxes: tuple, edges: EdgeIndex) -> Iterator[tuple]:
    for chunk in edges.stretches():
        for i, j in find_intersecting_boxes(boxes, edges.boxes(chunk)):
            yield i, j + chunk.start


def _values_with_odd_count(values: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[counts % 2 == 1]


def _build_box_hierarchy(low: np.ndarray, high: np.ndarray, height: int) -> list[tuple]:
    levels = []
    for _ in range(height):
        padding = np.full((len(low), low.shape[1] % 2), np.inf)
        low = np.hstack([low, padding])
        high = np.hstack([high, -padding])
        levels.append((low, high))
        low = np.minimum(low[:, ::2], low[:, 1::2])
        high = np.maximum(high[:, ::2], high[:, 1::2])
    return levels
