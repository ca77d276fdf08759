"""Near-duplicate detection using a chosen-path set similarity join (Christiani et al., 2018).

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Several independent trees start with all sets at the root. Each node selects MinHash tokens by
   hashing its path and partitions its sets by each token's value, until the nodes are small.
3. Sets in a small node are compared pairwise by size and sketch to form candidate groups. A node
   that is still large at maximum depth is a dense cluster (``is_crowd``) and becomes a group as is.
   A large node shared by most trees does so immediately, since splitting would only replicate it.
4. Groups are verified on their full sets, in tiles of bounded size. Each tile emits a spanning
   forest instead of all matching pairs, so a large group of near duplicates takes linear work.
5. A dense cluster that remains disconnected, such as pages sharing boilerplate, is first
   partitioned so that no edge crosses partitions, which avoids an all-pairs comparison.
"""

import math
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm import shingles
from loadloom.llm.batches import map_chunks, map_groups, run_bounds
from loadloom.llm.documents import (
    apply_decisions,
    fingerprint,
    stored,
    select_id_and_text,
    uniform,
)
from loadloom.operators.graph import connected_components
from loadloom.operators.joins import lookup_join, with_group_totals

_SIGNATURE_SCHEMA = "doc_id long, fingerprint long, n_shingles long, digest binary, tokens binary, sketch binary"
_MEMBER_SCHEMA = "leader long, doc_id long, n_shingles long"
_TREE_DEPTH = 4
# Approximate sets per block of a large group. Blocks hold fewer if sets exceed the typical size.
_FIRST_BLOCK_SETS = 64
_REST_BLOCK_SETS = 256
_USUAL_SHINGLES = 2048
_NUM_BRIDGES = 8
_BAND_BYTES = 4
# Tiling replicates each set once per non-core block. Above this many, prefix filtering is cheaper.
_TILED_REST_BLOCKS = 8


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    node_size: int = 64,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component), ``kept`` (whether that is its own id) and ``fingerprint``. Every match
    is verified on the full sets. Enough trees are built to find a pair at the threshold with
    probability ``recall``, or higher for more similar pairs. Nodes above ``node_size`` are split.

    Null or empty texts have no shingles and never match. A text shorter than ``shingle_words`` is
    one shingle, and long texts are not truncated. The threshold is inclusive. Duplicate rows get
    the same result, as do different texts with the same id. Rows with a null ``doc_id`` are not
    compared and are kept with a null ``component_id``. Other columns are ignored, and empty input
    returns no rows.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be from 0.5 to 1, and recall between 0 and 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs)
    signature_fn = partial(_compute_signatures, width=shingle_words)
    signatures = stored(
        map_chunks(texts.select("*", fingerprint()), signature_fn, _SIGNATURE_SCHEMA),
        "signatures",
    )
    signature_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "tokens", "sketch")
    )
    sets = signatures.filter("digest IS NOT NULL").groupBy("digest")
    sets = sets.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"), *signature_aggs
    )
    sets = stored(sets, "sets")

    members = _find_candidate_groups(sets, exact_threshold, recall, node_size)
    components = _find_verified_components(
        members, texts, shingle_words, exact_threshold
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    min_ids = stored(
        lookup_join(components, min_ids, ["component"]).drop("component"), "classes"
    )

    duplicate_sets = sets.filter("rows > 1").selectExpr("digest", "doc_id AS node")
    doc_nodes = lookup_join(
        signatures.drop("tokens", "sketch"), duplicate_sets, ["digest"], "left"
    )
    doc_nodes = doc_nodes.withColumn("node", F.coalesce("node", "doc_id"))
    return lookup_join(doc_nodes, min_ids, ["node"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, node) AS component_id",
        "doc_id <=> coalesce(smallest, node) AS kept",
        "fingerprint",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id row of each cluster, with all columns. Duplicate rows appear once."""
    return apply_decisions(
        docs, find_near_duplicates(docs, **options), F.bool_or("kept")
    )


def choose_search_parameters(threshold: float, recall: float) -> tuple[int, int]:
    """Return the tree count and minimum number of matching sketch tokens to achieve ``recall``.

    Sketch filtering gets 10% of the false-negative budget. All trees sample the same tokens, so
    their miss rate is averaged over the number of tokens shared by a pair at the threshold.
    """
    pmf = shingles.agreement_distribution(threshold)
    min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10, side="right"))
    p_extra_branch, num_branches = math.modf(1 / threshold)
    agreement_rates, p_collision = np.linspace(0, 1, len(pmf)), 1.0
    for _ in range(_TREE_DEPTH):
        p_miss = 1 - agreement_rates * p_collision
        p_collision = 1 - p_miss**num_branches * (
            1 - p_extra_branch + p_extra_branch * p_miss
        )
    num_trees = next(
        n for n in count(1) if pmf @ (1 - p_collision) ** n <= 0.9 * (1 - recall)
    )
    return num_trees, min_matches


def _find_candidate_groups(
    sets: DataFrame, threshold: Fraction, recall: float, node_size: int
) -> DataFrame:
    """Return candidate group members keyed by minimum id (``leader``), deduplicated across trees.

    Large nodes with the same minimum and maximum id in most trees hold sets too similar to split.
    They are marked as dense clusters early, which costs no recall because clusters are verified
    exactly. Members of dense clusters also get a centrality score in ``central``.
    """
    num_trees, min_matches = choose_search_parameters(float(threshold), recall)
    roots = F.explode(F.sequence(F.lit(1), F.lit(num_trees)))
    frontier = sets.drop("digest", "rows").withColumn("node", roots)
    leaves, dense_clusters = [], []
    for depth in range(_TREE_DEPTH):
        children = _expand_frontier(frontier, float(threshold))
        # The first level is a cheap map over all sets. Deeper levels are small, so materialize them.
        children = stored(children, "frontier") if depth else children
        id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        node_stats = children.groupBy("node").agg(F.count("*").alias("n"), *id_bounds)
        occurrences = F.count("*").over(Window.partitionBy("first", "last"))
        is_dense = (
            F.lit(True)
            if depth == _TREE_DEPTH - 1
            else occurrences > max(num_trees / 2, _TREE_DEPTH)
        )
        large_nodes = node_stats.filter(F.col("n") > node_size).withColumn(
            "is_crowd", is_dense
        )
        large_nodes = stored(large_nodes.drop("n", "last"), "nodes")
        children = lookup_join(
            children, large_nodes, ["node"], "left", few_per_key=True
        )
        leaves.append(
            children.filter("first IS NULL").drop("tokens", "first", "is_crowd")
        )
        dense_members = children.filter("is_crowd")
        dense_clusters.append(
            dense_members.select("first", "doc_id", "n_shingles", "is_crowd")
        )
        frontier = children.filter("NOT is_crowd").drop("first", "is_crowd")
        if large_nodes.filter("NOT is_crowd").isEmpty():
            break

    compare = partial(_compare_sketches, threshold=threshold, least=min_matches)
    groups = map_groups(
        reduce(DataFrame.union, leaves), "node", compare, _MEMBER_SCHEMA, ["doc_id"]
    )
    members = reduce(
        DataFrame.union, dense_clusters, groups.withColumn("in_crowd", F.lit(False))
    )
    members = members.groupBy(*groups.columns).agg(F.max("in_crowd").alias("in_crowd"))
    members = stored(members, "members")
    dense_docs = members.filter("in_crowd").select("doc_id")
    dense_docs = lookup_join(
        sets.select("doc_id", "sketch"), dense_docs, ["doc_id"], "left_semi"
    )
    members = lookup_join(members, _compute_centrality(dense_docs), ["doc_id"], "left")
    return stored(members.select(*groups.columns, "central"), "groups")


def _compute_centrality(sets: DataFrame) -> DataFrame:
    """Score each sketch by its total band frequency. An original scores higher than its copies."""
    offsets = range(1, shingles.SIGNATURE_LENGTH // 2, _BAND_BYTES)
    bands = (
        F.xxhash64(F.lit(pos), F.substring("sketch", pos, _BAND_BYTES))
        for pos in offsets
    )
    doc_bands = sets.select("doc_id", F.explode(F.array(*bands)).alias("band"))
    doc_bands = with_group_totals(doc_bands, ["band"], F.count("*").alias("holders"))
    return doc_bands.groupBy("doc_id").agg(F.sum("holders").alias("central"))


def _expand_frontier(frontier: DataFrame, threshold: float) -> DataFrame:
    """Split nodes on 1 / threshold tokens on average, so a matching pair shares about one child."""
    branch_ids = F.sequence(
        F.lit(1), F.floor(1 / threshold + uniform("node")).cast("int")
    )
    position = F.pmod(
        F.xxhash64("node", "pick"), F.lit(shingles.SIGNATURE_LENGTH)
    ).cast("int")
    token = F.substring(
        "tokens", position * shingles.TOKEN_BYTES + 1, shingles.TOKEN_BYTES
    )
    exploded = frontier.withColumn("pick", F.explode(branch_ids))
    return exploded.withColumn("node", F.xxhash64("node", "pick", token)).drop("pick")


def _find_verified_components(
    members: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute connected components that cover every matching pair within each candidate group.

    The first pass compares each block internally and against a few bridge members shared by all
    blocks: the group's most central member and a random sample. This connects a dense cluster of
    near duplicates. Members still outside the group's largest component are then compared with all
    their possible matches, so blocking loses no edges.
    """
    candidates = lookup_join(
        texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    shingle_fn = partial(_compute_shingle_sets, width=width)
    sets = map_chunks(candidates.distinct(), shingle_fn, "doc_id long, set binary")
    sets = stored(sets, "shingles")

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_sets = lookup_join(
            tiles.toDF("tile", "doc_id"), sets, ["doc_id"], may_broadcast=False
        )
        compare = partial(_compare_sets, threshold=threshold)
        return stored(
            map_groups(tile_sets, "tile", compare, "a long, b long", ["doc_id"]),
            "links",
        )

    group_stats = members.groupBy("leader").agg(
        F.count("*").alias("size"),
        F.max(F.struct("central", "doc_id"))["doc_id"].alias("centre"),
        _blocks(F.lit(True), _FIRST_BLOCK_SETS).alias("blocks"),
    )
    multi_block_groups = stored(group_stats.filter("blocks > 1"), "blocks")
    members = lookup_join(members, multi_block_groups, ["leader"], "left")
    member_hash = F.xxhash64("leader", "doc_id")
    is_bridge = (F.col("doc_id") == F.col("centre")) | (
        F.pmod(member_hash, "size") < _NUM_BRIDGES
    )
    block_ids = (
        F.when(F.isnull("blocks"), F.array(F.lit(0)))
        .when(is_bridge, F.sequence(F.lit(0), F.col("blocks") - 1))
        .otherwise(F.array(F.pmod(member_hash, "blocks")))
    )
    tiles = members.withColumn("block", F.explode(block_ids))
    edges = find_edges(tiles.select(F.xxhash64("leader", "block"), "doc_id"))
    components = connected_components(edges)
    if multi_block_groups.isEmpty():
        return components

    labelled = members.filter("blocks > 1").select("leader", "doc_id", "n_shingles")
    labelled = lookup_join(
        labelled, components.toDF("doc_id", "component"), ["doc_id"], "left"
    )
    unresolved = _find_unresolved_groups(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    is_fragmented = F.col("rest_blocks") > _TILED_REST_BLOCKS
    fragmented = unresolved.filter(is_fragmented).select(*labelled.columns)
    if not fragmented.isEmpty():
        member_sets = lookup_join(
            sets, fragmented.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        subgroups = lookup_join(
            fragmented, _partition_by_prefix_filter(member_sets, threshold), ["doc_id"]
        )
        subgroups = subgroups.withColumn("leader", F.xxhash64("leader", "part")).drop(
            "part"
        )
        unresolved = unresolved.filter(~is_fragmented).unionByName(
            _find_unresolved_groups(subgroups)
        )
    tiles = _tiles_for_rest(unresolved)
    return (
        components
        if tiles.isEmpty()
        else connected_components(edges.union(find_edges(tiles)))
    )


def _partition_by_prefix_filter(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``part`` to each ``doc_id`` with a possible match, so no edge crosses partitions.

    Uses prefix filtering (Xiao et al., 2008). With shingles sorted by ascending frequency, the
    overlap of two sets is bounded by each suffix length (``remains``) from their first common
    shingle. A match needs a suffix covering a fraction t of both sets and 2t / (1 + t) of the
    smaller. Boilerplate shingles sort last, so they do not connect documents.
    """
    sets = sets.withColumn("digest", F.xxhash64("set"))
    exploded = map_chunks(
        sets, _explode_shingle_sets, "doc_id long, digest long, size long, shingle long"
    )
    exploded = stored(exploded, "listed")
    doc_freqs = stored(
        exploded.groupBy("shingle").count().filter("count > 1"), "counts"
    )
    window = Window.partitionBy("doc_id", "digest").orderBy(
        F.asc_nulls_first("count"), "shingle"
    )
    size = F.col("size")
    suffix_length = F.col("remains")
    ranked = lookup_join(exploded, doc_freqs, ["shingle"], "left", few_per_key=True)
    ranked = ranked.withColumn("remains", size - F.row_number().over(window) + 1)

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return suffix_length * min_overlap.denominator >= size * min_overlap.numerator

    prefixes = stored(
        ranked.filter(F.col("count").isNotNull() & is_in_prefix(threshold)), "prefixes"
    )
    hubs = prefixes.filter(is_in_prefix(2 * threshold / (1 + threshold)))
    hubs = hubs.groupBy("shingle").agg(F.min("doc_id").alias("a"))
    edges = lookup_join(
        prefixes.selectExpr("shingle", "doc_id AS b"), hubs, ["shingle"]
    )
    return connected_components(edges).toDF("doc_id", "part")


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return groups with members outside their core (largest component), with block counts."""
    members = stored(members, "crowds")
    sizes = members.groupBy("leader", "component").count()
    cores = sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component")).alias("core")
    )
    members = lookup_join(members, stored(cores, "cores"), ["leader"])
    members = members.withColumn(
        "is_rest", F.col("component") != F.col("core.component")
    )
    is_rest = F.col("is_rest")
    block_counts = members.groupBy("leader").agg(
        _blocks(is_rest, _REST_BLOCK_SETS).alias("rest_blocks"),
        _blocks(~is_rest, _REST_BLOCK_SETS).alias("core_blocks"),
    )
    return lookup_join(
        members, stored(block_counts.filter("rest_blocks > 0"), "blocks"), ["leader"]
    )


def _tiles_for_rest(members: DataFrame) -> DataFrame:
    """Build tiles that pair each non-core member with every other member of its group."""
    is_rest = F.col("is_rest")
    # Non-core blocks are numbered first. Core blocks never need to be compared with each other.
    n_rest = F.col("rest_blocks")
    n_core = F.col("core_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_rest, F.pmod(doc_hash, n_rest)).otherwise(
        n_rest + F.pmod(doc_hash, n_core)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_rest, n_rest + n_core).otherwise(n_rest) - 1
    )
    tile_key = F.xxhash64(
        "leader", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return members.withColumn("partner", F.explode(partner_blocks)).select(
        tile_key, "doc_id"
    )


def _blocks(condition: Column, sets_per_block: int) -> Column:
    weight = F.when(
        condition, F.greatest("n_shingles", F.lit(_USUAL_SHINGLES))
    ).otherwise(0)
    return F.ceil(F.sum(weight) / (sets_per_block * _USUAL_SHINGLES))


def _compute_signatures(chunk: pa.RecordBatch, width: int) -> dict:
    sets = shingles.shingle_sets(chunk["text"], width)
    signatures = [shingles.minhash_signature(hashes) for hashes in sets]
    id_mask = chunk["doc_id"].is_valid().to_pylist()
    return {
        "n_shingles": [len(hashes) for hashes in sets],
        "digest": [
            xxhash.xxh3_128_digest(hashes) if has_id and len(hashes) else None
            for has_id, hashes in zip(id_mask, sets)
        ],
        "tokens": [tokens.tobytes() for tokens in signatures],
        "sketch": [shingles.b_bit_sketch(tokens) for tokens in signatures],
    }


def _compute_shingle_sets(chunk: pa.RecordBatch, width: int) -> dict:
    return {
        "set": [
            hashes.tobytes() for hashes in shingles.shingle_sets(chunk["text"], width)
        ]
    }


def _explode_shingle_sets(chunk: pa.RecordBatch) -> dict:
    sets = [np.frombuffer(buffer, np.int64) for buffer in chunk["set"].to_pylist()]
    sizes = np.array([len(hashes) for hashes in sets])
    row_indices = np.repeat(np.arange(len(sets)), sizes)
    key_columns = {name: chunk[name].take(row_indices) for name in ("doc_id", "digest")}
    return key_columns | {"size": sizes[row_indices], "shingle": np.concatenate(sets)}


def _compare_sketches(chunk: pa.RecordBatch, threshold: Fraction, least: int) -> dict:
    nodes, ids, sizes = (
        chunk[name].to_numpy() for name in ("node", "doc_id", "n_shingles")
    )
    sketches = b"".join(chunk["sketch"].to_numpy(zero_copy_only=False))
    sketches = np.frombuffer(sketches, np.uint64).reshape(len(ids), -1)
    roots = shingles.find_candidate_roots(nodes, sizes, sketches, threshold, least)
    in_group = np.bincount(roots)[roots] > 1
    return {
        "leader": ids[roots[in_group]],
        "doc_id": ids[in_group],
        "n_shingles": sizes[in_group],
    }


def _compare_sets(chunk: pa.RecordBatch, threshold: Fraction) -> dict:
    ids = chunk["doc_id"].to_numpy()
    sets = [np.frombuffer(buffer, np.uint64) for buffer in chunk["set"].to_pylist()]
    roots = np.concatenate(
        [
            start + shingles.find_verified_roots(sets[start:end], threshold)
            for start, end in pairwise(run_bounds(chunk["tile"].to_numpy()))
        ]
    )
    has_edge = ids[roots] != ids
    return {"a": ids[roots[has_edge]], "b": ids[has_edge]}
