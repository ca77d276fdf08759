"""Split an Arrow batch into chunks with a bounded number of points.

Spark sizes batches by row count regardless of row size, and geometry kernels need on the order of
a hundred bytes of working memory per input point.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_POINTS = 2**14
_POINT_BYTES = 16
MAX_BATCH_BYTES = MAX_BATCH_POINTS * _POINT_BYTES


def portions(column: pa.Array) -> Iterator[slice]:
    """Yield row slices, each with under :data:`MAX_BATCH_POINTS` points excluding its last row."""
    point_counts = _points_per_row(column)
    chunk_ids = (np.cumsum(point_counts) - point_counts) // MAX_BATCH_POINTS
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(column)]
    return (slice(*bounds) for bounds in pairwise(offsets))


def _points_per_row(column: pa.Array) -> np.ndarray:
    # Spark omits the offsets for an empty nesting level, so it must not be flattened.
    if not len(column) or pa.types.is_struct(column.type):
        return np.ones(len(column), int)
    if not pa.types.is_nested(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy() // _POINT_BYTES
    prefix_sums = np.append(0, np.cumsum(_points_per_row(column.flatten())))
    end_offsets = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
    return np.diff(prefix_sums[end_offsets], prepend=0)
