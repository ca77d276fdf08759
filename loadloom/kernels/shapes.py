"""Flat-array storage for shape batches, converted to and from Arrow and well-known binary (WKB)."""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_POLYGON, _MULTIPOLYGON = 3, 6

Polygons = list[list[np.ndarray]]


class Shapes(NamedTuple):
    """All points in a batch, with the parent index of each point, ring and polygon."""

    points: np.ndarray
    ring_of_point: np.ndarray
    polygon_of_ring: np.ndarray
    shape_of_polygon: np.ndarray
    size: int

    @property
    def shape_of_ring(self) -> np.ndarray:
        """The shape index of each ring."""
        return self.shape_of_polygon[self.polygon_of_ring]

    def only(self, indexer: np.ndarray) -> "Shapes":
        """Select points by index array or boolean mask, preserving the ring structure."""
        return self._replace(
            points=self.points[indexer], ring_of_point=self.ring_of_point[indexer]
        )


def from_arrow(column: pa.Array) -> Shapes:
    """Flatten an Arrow shape column, treating null shapes as empty."""
    size, parent_ids = len(column), []
    for _ in range(3):
        lengths = column.value_lengths().fill_null(0).to_numpy()
        parent_ids.insert(0, np.repeat(np.arange(len(column)), lengths))
        # Spark omits the offsets for an empty nesting level, so flattening it reads out of bounds.
        column = (
            column.flatten() if len(column) else pa.array([], column.type.value_type)
        )
    points = np.column_stack(
        [axis.to_numpy(zero_copy_only=False) for axis in column.flatten()]
    )
    return Shapes(points, *parent_ids, size)


def to_arrow(shapes: Shapes, null_mask: pa.Array | None = None) -> pa.Array:
    """Convert flat arrays to a nested Arrow shape column."""
    column = pa.StructArray.from_arrays(list(shapes.points.T.copy()), ["x", "y"])
    for parent_ids, num_parents, mask in (
        (shapes.ring_of_point, len(shapes.polygon_of_ring), None),
        (shapes.polygon_of_ring, len(shapes.shape_of_polygon), None),
        (shapes.shape_of_polygon, shapes.size, null_mask),
    ):
        offsets = np.searchsorted(parent_ids, np.arange(num_parents + 1)).astype(
            np.int32
        )
        column = pa.ListArray.from_arrays(offsets, column, mask=mask)
    return column


def from_lists(shapes: list[Polygons]) -> Shapes:
    """Flatten shapes given as nested lists of polygons and rings."""
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    parent_ids = [
        np.repeat(np.arange(len(items)), [len(item) for item in items])
        for items in (rings, polygons, shapes)
    ]
    return Shapes(np.concatenate([np.empty((0, 2)), *rings]), *parent_ids, len(shapes))


def decode_wkb(column: pa.Array) -> pa.Array:
    """Decode WKB into shapes.

    Anything but a complete 2-D (multi)polygon with closed rings and finite coordinates is null.
    """
    parsed = [_parse_wkb(data) for data in column.to_pylist()]
    shapes = from_lists([polygons or [] for polygons in parsed])
    null_mask = np.array([polygons is None for polygons in parsed], bool)
    not_finite = ~np.isfinite(shapes.points).all(axis=1)
    if not_finite.any():
        null_mask[shapes.shape_of_ring[shapes.ring_of_point[not_finite]]] = True
        shapes = from_lists(
            [
                [] if is_null else polygons
                for is_null, polygons in zip(null_mask, parsed)
            ]
        )
    return to_arrow(shapes, pa.array(null_mask))


def encode_wkb(column: pa.Array) -> pa.Array:
    """Encode shapes as little-endian WKB: a polygon if single-part, otherwise a multipolygon."""
    shapes = from_arrow(column)
    rings = [
        struct.pack("<I", len(points)) + points.astype("<f8").tobytes()
        for points in _group_by_parent(
            shapes.points, shapes.ring_of_point, len(shapes.polygon_of_ring)
        )
    ]
    polygons = [
        _encode_wkb_record(_POLYGON, parts)
        for parts in _group_by_parent(
            rings, shapes.polygon_of_ring, len(shapes.shape_of_polygon)
        )
    ]
    records = [
        parts[0] if len(parts) == 1 else _encode_wkb_record(_MULTIPOLYGON, parts)
        for parts in _group_by_parent(polygons, shapes.shape_of_polygon, shapes.size)
    ]
    return pa.array(
        records, pa.binary(), mask=column.is_null().to_numpy(zero_copy_only=False)
    )


def _group_by_parent(items, parent_ids: np.ndarray, num_parents: int) -> list:
    offsets = np.searchsorted(parent_ids, np.arange(num_parents + 1))
    return [items[start:end] for start, end in zip(offsets, offsets[1:])]


def _encode_wkb_record(geom_type: int, parts: list[bytes]) -> bytes:
    return struct.pack("<BII", 1, geom_type, len(parts)) + b"".join(parts)


def _parse_wkb(data: bytes | None) -> Polygons | None:
    try:
        polygons, end_offset = _read_wkb_geometry(
            data or b"", 0, (_POLYGON, _MULTIPOLYGON)
        )
    except (IndexError, ValueError, struct.error):
        return None
    return polygons if end_offset == len(data) else None


def _read_wkb_geometry(
    data: bytes, offset: int, allowed_types: tuple[int, ...]
) -> tuple[Polygons, int]:
    byte_order = "><"[data[offset]]
    geom_type, num_parts = struct.unpack_from(f"{byte_order}II", data, offset + 1)
    if geom_type not in allowed_types:
        raise ValueError("not a 2-D polygon")
    parts, offset = [], offset + 9
    for _ in range(num_parts):
        if geom_type == _MULTIPOLYGON:
            (part,), offset = _read_wkb_geometry(data, offset, (_POLYGON,))
        else:
            (num_points,) = struct.unpack_from(f"{byte_order}I", data, offset)
            part = np.frombuffer(
                data, f"{byte_order}f8", 2 * num_points, offset + 4
            ).reshape(-1, 2)
            if part[0].tolist() != part[-1].tolist():
                raise ValueError("open ring")
            offset += 4 + part.nbytes
        parts.append(part)
    return (parts if geom_type == _MULTIPOLYGON else [parts]), offset
