"""Graph algorithms that run on the edges within a single partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def component_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def traversal_order(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in traversal order by path, and each node's distance to its path's end.

    A path ends at a node that is its own successor. A cycle is traversed from its smallest node.
    """
    nodes = np.arange(len(successors))
    path_ids = component_roots(nodes, successors, len(nodes))
    is_last = successors == nodes
    is_last |= (successors == path_ids) & ~np.isin(path_ids, path_ids[is_last])
    hops_to_end = (~is_last).astype(int)
    jump_to = np.where(is_last, nodes, successors)
    for _ in range(len(nodes).bit_length()):
        hops_to_end = hops_to_end + hops_to_end[jump_to]
        jump_to = jump_to[jump_to]
    order = np.lexsort((-hops_to_end, path_ids))
    return order, hops_to_end[order]


def merge_linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-priority node in its partition-local connected component."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]])
    priority = np.concatenate([edges["a_priority"], edges["b_priority"]])
    order = np.argsort(priority)
    encoded = endpoints.take(order).dictionary_encode()
    node_indices = np.empty(len(endpoints), int)
    node_indices[order] = encoded.indices
    nodes = encoded.dictionary
    roots = component_roots(*node_indices.reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
