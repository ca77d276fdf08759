"""Connected components and multi-source shortest paths for graphs of any size and diameter.

Both algorithms are iterative. Each iteration is checkpointed to a table, which truncates the query
plan and protects against executor loss.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.kernels.graph import merge_linked
from loadloom.operators.joins import lookup_join
from loadloom.session import get_rows_per_task
from loadloom.sources.storage import (
    literal_path,
    materialize,
    new_scratch_path,
    write_scratch_table,
    write_table,
)

_MAX_SELF_JOIN_GROUP_SIZE = 16
_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, a member node's ID.

    Edges are split into range partitions of bounded size, and each task labels its local components.
    Nodes with the same label are contracted after each iteration. Labels are chosen by a reseeded
    hash, which shrinks any graph by a constant factor per iteration (Łącki et al., 2018).
    """
    node_type = dict(edges.dtypes)["a"]
    label_history = []
    num_partitions = None
    while num_partitions != 1:
        edges = write_scratch_table(
            edges.select("a", "b").filter("a != b").distinct(), "links"
        )
        num_partitions = _estimate_num_partitions(edges)
        seed = F.lit(len(label_history))
        ranked = _range_partition_edges(edges, num_partitions).withColumns(
            {f"{endpoint}_priority": F.xxhash64(endpoint, seed) for endpoint in "ab"}
        )
        local_labels = ranked.mapInArrow(
            merge_linked, f"node {node_type}, component {node_type}"
        )
        min_hash_label = F.min(F.struct(F.xxhash64("component", seed), "component"))[
            "component"
        ]
        labels = write_scratch_table(
            local_labels.groupBy("node").agg(min_hash_label.alias("component")),
            "components",
        )
        label_history.append(labels)
        if num_partitions > 1:
            for endpoint in "ab":
                edges = lookup_join(
                    edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint]
                )
            edges = edges.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            )

    components = label_history.pop()
    for labels in reversed(label_history):
        merged = lookup_join(
            labels, components.toDF("component", "later"), ["component"], "left"
        )
        merged = merged.selectExpr("node", "coalesce(later, component) AS component")
        components = write_scratch_table(merged, "components")
    return components


def build_star_edges(
    members: DataFrame, node_col: str, group_cols: list[str]
) -> DataFrame:
    """Connect nodes with equal ``group_cols`` using one star per group instead of all pairs."""
    hubs = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    hubs = hubs.filter("a != last").drop("last")
    return lookup_join(members, hubs, group_cols).select(
        "a", F.col(node_col).alias("b")
    )


def count_neighbours(
    members: DataFrame, node_col: str, group_cols: list[str]
) -> DataFrame:
    """Count the other nodes that share a ``group_cols`` value with each node, as ``partners``.

    ``members`` must have distinct rows. Only small groups are self-joined. Nodes in the same set of
    large groups have the same neighbours there, so these are listed once per set. Each set is keyed
    by a 128-bit signature (``circle``), which avoids collecting a node's groups into a list.
    """
    members = members.select(
        F.col(node_col).alias("node"), F.struct(*group_cols).alias("group")
    )
    members = materialize(
        lookup_join(members, members.groupBy("group").count(), ["group"])
    )
    large_groups = members.filter(F.col("count") > _MAX_SELF_JOIN_GROUP_SIZE).select(
        "group", "node"
    )
    small_groups = members.filter(
        F.col("count").between(2, _MAX_SELF_JOIN_GROUP_SIZE)
    ).select("group", "node")
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in range(2))
    )
    signatures = materialize(large_groups.groupBy("node").agg(digest.alias("circle")))

    representatives = signatures.groupBy("circle").agg(F.min("node").alias("node"))
    signature_groups = lookup_join(large_groups, representatives, ["node"])
    neighbours = lookup_join(
        signature_groups, large_groups.toDF("group", "other"), ["group"]
    )
    neighbours = materialize(neighbours.select("circle", "other").distinct())
    neighbour_counts = neighbours.groupBy("circle").agg(
        (F.count("*") - 1).alias("partners")
    )
    large_group_counts = lookup_join(signatures, neighbour_counts, ["circle"]).select(
        "node", "partners"
    )

    pairs = small_groups.join(small_groups.toDF("group", "other"), "group").filter(
        "node != other"
    )
    small_group_counts = (
        lookup_join(
            pairs.select("node", "other").distinct(), signatures, ["node"], "left"
        )
        .join(neighbours, ["circle", "other"], "left_anti")
        .selectExpr("node", "1L AS partners")
    )
    counts = small_group_counts.union(large_group_counts).groupBy(
        F.col("node").alias(node_col)
    )
    return counts.agg(F.sum("partners").alias("partners"))


def find_nearest_sources(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` and nearest ``source`` for each ``node`` reachable from a seed.

    Ties go to the smallest source. Edges (``a``, ``b``) are undirected; ``seeds`` has ``node``,
    ``steps`` and ``source``. Each iteration expands the frontier of updated nodes by a few hops and
    writes only the improvements.
    """
    adjacency = "stack(4, a, b, 1, b, a, 1, a, a, 0, b, b, 0) AS (node, next, cost)"
    adjacency = write_scratch_table(edges.selectExpr(adjacency).distinct(), "links")
    scratch_dir = new_scratch_path(edges.sparkSession, "sources")
    frontier = seeds.selectExpr(
        "node", "struct(bigint(steps) AS steps, source) AS best"
    )
    for iteration in itertools.count():
        frontier = write_table(frontier, f"{scratch_dir}/{iteration}")
        visited = edges.sparkSession.read.schema(frontier.schema).parquet(
            f"{literal_path(scratch_dir)}/*"
        )
        if frontier.isEmpty():
            return (
                visited.groupBy("node")
                .agg(F.min("best").alias("best"))
                .select("node", "best.*")
            )
        for _ in range(_STEPS_PER_PASS):
            frontier = (
                adjacency.join(frontier, "node")
                .groupBy(F.col("next").alias("node"))
                .agg(
                    F.expr(
                        "min(struct(best.steps + cost AS steps, best.source)) AS best"
                    )
                )
            )
        not_improved = F.expr("node = known_node AND best >= known_best")
        frontier = frontier.join(
            visited.toDF("known_node", "known_best"), not_improved, "left_anti"
        )


def _estimate_num_partitions(edges: DataFrame) -> int:
    return max(1, math.ceil(edges.count() / get_rows_per_task(edges.sparkSession)))


def _range_partition_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition edges to co-locate nearby node IDs and split up high-degree nodes."""
    return edges.repartitionByRange(num_partitions, "a", "b")
