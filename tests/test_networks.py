"""Check neighbours, regions, donors and name matches against pure Python implementations."""

import math
import random
import statistics
import time
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from loadloom.plans import crosswalk_repair, networks
from loadloom.schemas import HOURS
from tests import shapes
from tests.shapes import box, wkb
from tests.support import assert_same_rows, create_df, stored, table, values


@pytest.fixture(scope="module")
def outlines(odd_dir) -> dict[str, list]:
    rows = stored(odd_dir, "block_group_shapes")
    return {row["geoid"]: sum(shapes.parse(row["geometry"]) or [], []) for row in rows}


@pytest.fixture(scope="module")
def neighbours(outlines) -> dict[str, set]:
    vertices = {geoid: set().union(*rings) for geoid, rings in outlines.items()}
    return {
        a: {b for b in vertices if a != b and vertices[a] & vertices[b]}
        for a in vertices
    }


def bfs_levels(start: str, adjacency: dict, allowed: set):
    """Yield the sets of nodes 0, 1, 2, ... hops from ``start``."""
    visited, frontier = {start}, {start}
    while frontier:
        yield frontier
        frontier = (set().union(*map(adjacency.get, frontier)) & allowed) - visited
        visited |= frontier


def test_neighbours(spark, odd_dir, outlines, neighbours):
    edges = {
        g: {frozenset(e) for r in rings for e in pairwise(r) if e[0] != e[1]}
        for g, rings in outlines.items()
    }
    expected = [
        (
            a,
            b,
            len(edges[a] & edges[b]),
            sum((shapes.distance(*e) for e in edges[a] & edges[b]), 0.0),
        )
        for a, b in combinations(sorted(outlines), 2)
        if b in neighbours[a]
    ]
    assert_same_rows(
        networks.block_group_neighbours(spark, odd_dir).collect(), expected
    )


def test_hotspot_regions(spark, sample_dir, odd_dir, neighbours):
    kwh_by_scenario_year = defaultdict(Counter)
    for row in stored(sample_dir, "load_curves"):
        if row["geoid"] in neighbours and None not in (row["scenario"], row["year"]):
            kwh_by_scenario_year[row["scenario"], row["year"]][row["geoid"]] += sum(
                row[h] or 0.0 for h in HOURS
            )
    expected = []
    for scenario_year, kwh in kwh_by_scenario_year.items():
        mean = statistics.fmean(kwh.values())
        hotspots = {geoid for geoid in kwh if kwh[geoid] > mean}
        for geoid in hotspots:
            region = set().union(*bfs_levels(geoid, neighbours, hotspots))
            expected.append(
                (
                    *scenario_year,
                    geoid,
                    min(region),
                    len(region),
                    sum(map(kwh.get, region)),
                )
            )
    loads_df = spark.read.parquet(f"{sample_dir}/load_curves.parquet")
    regions_df = networks.find_hotspot_regions(
        loads_df, spark.read.parquet(f"{odd_dir}/block_group_shapes.parquet")
    )
    assert_same_rows(regions_df.collect(), expected)


def test_block_group_chain_with_shuffled_ids_and_high_vertex_polygon(
    spark, as_on_a_cluster
):
    geoids = [f"{number:012d}" for number in random.Random(4).sample(range(10**6), 26)]
    angles = [math.tau * step / 60_000 for step in [*range(60_000), 0]]
    circle = [(math.cos(angle), 5 + math.sin(angle)) for angle in angles]
    rings = [*(box(n, 0, n + 1, 1) for n in range(25)), circle]
    rows = [
        {"geoid": geoid, "geometry": wkb([[ring]])}
        for geoid, ring in zip(geoids, rings)
    ]
    block_groups_df = table(spark, "block_group_shapes", *rows)
    start = time.monotonic()
    assert (
        networks.extract_distinct_vertices(block_groups_df).count() == 25 * 4 + 60_000
    )
    assert time.monotonic() - start < 30

    crosswalk_df = table(spark, "utility_crosswalk", {"destination_bgrp": geoids[0]})
    donors_df = crosswalk_repair.find_donors(crosswalk_df, block_groups_df)
    expected = [(geoids[hops], hops, geoids[0], 1) for hops in range(1, 25)]
    assert_same_rows(donors_df.collect(), [*expected, (geoids[25], None, None, 0)])

    loads = [{"geoid": geoid, "kw": float(n != 10)} for n, geoid in enumerate(geoids)]
    regions_df = networks.find_hotspot_regions(
        table(spark, "load_curves", *loads), block_groups_df
    )
    assert values(regions_df, "geoid", "region_id", "region_size") == sorted(
        (geoid, min(region), len(region))
        for region in (geoids[:10], geoids[11:25], geoids[25:])
        for geoid in region
    )


def test_donors(spark, odd_dir, neighbours):
    row_counts = Counter(
        row["destination_bgrp"] for row in stored(odd_dir, "utility_crosswalk")
    )
    expected = []
    for geoid in neighbours.keys() - row_counts.keys():
        donors_by_hop = enumerate(
            level & row_counts.keys()
            for level in bfs_levels(geoid, neighbours, set(neighbours))
        )
        candidates = (
            (hops, min(donors), row_counts[min(donors)])
            for hops, donors in donors_by_hop
            if donors
        )
        expected.append((geoid, *next(candidates, (None, None, 0))))
    assert_same_rows(
        crosswalk_repair.extend_crosswalk(spark, odd_dir).collect(), expected
    )


def test_imputation_appends_donor_rows_and_preserves_existing_rows(spark):
    crosswalk_df = table(
        spark,
        "utility_crosswalk",
        *({"destination_bgrp": key} for key in ("a", "a", None)),
    )
    donors_df = create_df(
        spark, "geoid string, donor_geoid string", [("b", "a"), ("c", None)]
    )
    extended_df = crosswalk_repair.impute_from_donors(crosswalk_df, donors_df)
    assert values(extended_df, "destination_bgrp") == [
        (None,),
        ("a",),
        ("a",),
        ("b",),
        ("b",),
    ]
