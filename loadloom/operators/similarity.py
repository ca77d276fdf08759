"""K-nearest-neighbour search over vectors partitioned into Voronoi cells.

Vectors are clustered around up to sqrt(n) centroids. Each query first searches its own cell for an
upper bound on the neighbour distance, then probes the other cells whose boundary is close enough.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loadloom.operators.joins import lookup_join
from loadloom.sources.storage import materialize

_MAX_CENTROIDS = 2**16
_MIN_CELL_SIZE = 500
_BLOCK_ROWS = 2000
_DISTANCES_PER_BATCH = 2**22


def find_nearest_neighbours(
    vectors: DataFrame, num_neighbours: int, reach: float = 0.45
) -> DataFrame:
    """Return each ``id``'s nearest other rows by ``vector``: ``position``, ``peer``, ``distance``.

    A cell is probed if its boundary is within ``reach`` times the distance to the last neighbour
    found in the query's own cell. At 1 the result is exact. In a dozen dimensions a neighbour is
    rarely that far along any one direction, so the default gives nearly full recall while probing
    far fewer cells.
    """
    k = num_neighbours + 1
    # Duplicate vectors are queried once, and only the first k can be neighbours of any row. Spark
    # applies that limit in every task before the shuffle.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    ranked = vectors.withColumn("copy", duplicate_rank)
    candidates = materialize(ranked.filter(F.col("copy") <= k))
    centroids = vectors.sparkSession.sparkContext.broadcast(
        _compute_centroids(candidates)
    )
    indexed = materialize(
        candidates.withColumn("cell", _find_nearby_cells(centroids, F.lit(0.0))[0])
    )

    queries = indexed.filter("copy = 1").withColumn("radius", F.lit(math.inf))
    local_matches = materialize(_search_cells(queries, indexed, k))
    radii = local_matches.filter(F.col("position") == k).selectExpr(
        "id", "distance AS radius"
    )
    queries = (
        queries.drop("radius").join(radii, "id", "left").fillna(math.inf, ["radius"])
    )
    other_cells = F.array_remove(
        _find_nearby_cells(centroids, reach * F.col("radius")), F.col("cell")
    )
    probe_lists = materialize(queries.withColumn("cell", other_cells))
    probes = probe_lists.withColumn("cell", F.explode("cell"))
    matches = _keep_top_k(local_matches.union(_search_cells(probes, indexed, k)), k)

    neighbours = matches.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("distance", "peer"))).alias("peers")
    )
    neighbours_by_vector = materialize(
        neighbours.join(indexed, "id").select("vector", "peers")
    )
    neighbours_expr = (
        f"posexplode(slice(filter(peers, p -> p.peer != id), 1, {num_neighbours}))"
    )
    return (
        lookup_join(vectors, neighbours_by_vector, ["vector"])
        .selectExpr("id", neighbours_expr)
        .selectExpr("id", "pos + 1 AS position", "col.peer", "col.distance")
    )


def _compute_centroids(vectors: DataFrame) -> np.ndarray:
    """Select a bounded number of seed vectors by hash and refine them with one k-means step."""
    num_rows = vectors.count()
    num_centroids = max(
        1, min(math.isqrt(num_rows), num_rows // _MIN_CELL_SIZE, _MAX_CENTROIDS)
    )
    seeds = np.array(
        [row.vector for row in vectors.orderBy(F.xxhash64("id")).take(num_centroids)]
    )
    if num_centroids == 1:
        return seeds
    cell = _find_nearby_cells(
        vectors.sparkSession.sparkContext.broadcast(seeds), F.lit(0.0)
    )[0]
    mean = F.array(*(F.avg(F.col("vector")[axis]) for axis in range(seeds.shape[1])))
    means = vectors.withColumn("cell", cell).groupBy("cell").agg(mean).collect()
    return np.array([centroid for _, centroid in sorted(means)])


def _find_nearby_cells(centroids: Broadcast, margin: Column) -> Column:
    """Return the cells whose boundary is within ``margin`` of ``vector``, including its own."""

    @F.arrow_udf("array<bigint>")
    def find_cells(vectors: pa.Array, margins: pa.Array) -> pa.Array:
        cell_ids = _iter_nearby_cells(
            _to_matrix(vectors), margins.to_numpy(), centroids.value
        )
        return pa.array(cell_ids, pa.list_(pa.int64()))

    return find_cells("vector", margin)


def _iter_nearby_cells(
    points: np.ndarray, margins: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = _DISTANCES_PER_BATCH // len(centroids)
    for start in range(0, len(points), batch_size):
        sq_dists = _squared_distances(points[start : start + batch_size], centroids)
        centroid_dists = np.sqrt(
            _squared_distances(centroids[sq_dists.argmin(axis=1)], centroids)
        )
        boundary_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
            2 * centroid_dists + 1e-300
        )
        yield from map(
            np.flatnonzero, boundary_dists <= margins[start : start + batch_size, None]
        )


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest candidates by ``cell``, splitting large cells into blocks."""

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / _BLOCK_ROWS).alias(f"{side}_blocks")
        )

    # Safe to broadcast: one row per centroid, and the number of centroids is bounded.
    block_counts = count_blocks(queries, "seeker").join(
        count_blocks(candidates, "candidate"), "cell"
    )
    block_counts = F.broadcast(materialize(block_counts))

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(block_counts, "cell")
            .selectExpr(
                *(f"{name} AS {name}" for name in df.columns),
                f"pmod(xxhash64(id), {side}_blocks) AS {side}",
                f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}",
            )
            .groupBy("cell", "seeker", "candidate")
        )

    id_type = dict(candidates.dtypes)["id"]
    schema = f"id {id_type}, peer {id_type}, distance double"
    pairs = (
        group_by_block_pair(queries, "seeker", "candidate")
        .cogroup(group_by_block_pair(candidates, "candidate", "seeker"))
        .applyInArrow(lambda left, right: _search_block(left, right, k), schema)
    )
    return _keep_top_k(pairs, k)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_idx = candidate_idx = np.empty(0, int)
    distance = np.empty(0)
    if len(queries) and len(candidates):
        query_matrix, candidate_matrix = (
            _to_matrix(table["vector"].combine_chunks())
            for table in (queries, candidates)
        )
        sq_dists = _squared_distances(query_matrix, candidate_matrix)
        kth = min(k, len(candidate_matrix)) - 1
        query_idx, candidate_idx = np.nonzero(
            sq_dists <= np.partition(sq_dists, kth)[:, [kth]] * (1 + 1e-9)
        )
        distance = np.linalg.norm(
            query_matrix[query_idx] - candidate_matrix[candidate_idx], axis=1
        )
    pairs = {
        "id": queries["id"].take(query_idx),
        "peer": candidates["id"].take(candidate_idx),
        "distance": distance,
    }
    return pa.table(pairs).filter(distance <= queries["radius"].to_numpy()[query_idx])


def _keep_top_k(pairs: DataFrame, k: int) -> DataFrame:
    position = F.row_number().over(Window.partitionBy("id").orderBy("distance", "peer"))
    return pairs.withColumn("position", position).filter(F.col("position") <= k)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )
