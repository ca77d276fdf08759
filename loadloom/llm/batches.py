"""Helpers for running vectorised transforms on size-bounded chunks of a partition."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 2**20

BatchTransform = Callable[[pa.RecordBatch], dict]


def map_chunks(
    df: DataFrame, transform: BatchTransform, schema: str, size: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``transform`` to chunks of approximately ``size`` bytes.

    The transform returns a dict of columns. Any ``schema`` column it omits is taken from the input.
    """
    fields = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _apply_transform(
            transform, rechunk_batches(batches, size), fields
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    transform: BatchTransform,
    schema: str,
    order_by: Sequence[str | Column] = (),
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`map_chunks`, but keep rows with the same integer ``key`` in one sorted chunk.

    Each call to ``transform`` receives many groups, so small groups add little overhead. The caller
    must bound the group size.
    """
    fields = arrow_schema(schema)
    sorted_df = df.repartition(key).sortWithinPartitions(key, *order_by)
    return sorted_df.mapInArrow(
        lambda batches: _apply_transform(
            transform,
            _align_chunks_to_groups(rechunk_batches(batches, size), key),
            fields,
        ),
        schema,
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split and concatenate batches to approximately ``size`` bytes, never splitting a row."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for part in _split_oversized_batch(batch, size // 4):
            buffer.append(part)
            buffered_bytes += part.nbytes
            if buffered_bytes >= size:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _apply_transform(
    transform: BatchTransform, chunks: Iterable[pa.RecordBatch], fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        columns = dict(zip(chunk.schema.names, chunk.columns)) | transform(chunk)
        yield pa.record_batch(
            [pa.array(columns[f.name], f.type) for f in fields], schema=fields
        )
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def _split_oversized_batch(
    batch: pa.RecordBatch, size: int
) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > size:
        yield from _split_oversized_batch(batch[: len(batch) // 2], size)
        yield from _split_oversized_batch(batch[len(batch) // 2 :], size)
    elif len(batch):
        yield batch


def _align_chunks_to_groups(
    chunks: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_key = [], None
    for chunk in chunks:
        keys = chunk[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and keys[-1] != buffered_key):
            yield pa.concat_batches([*buffer, chunk[:last_group_start]])
            buffer = []
        buffer.append(chunk[last_group_start:])
        buffered_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
