"""Test the general-purpose operators on inputs that stress distributed execution."""

import random
import statistics
from collections import defaultdict
from functools import partial
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.operators.fuzzy import fuzzy_match_names
from loadloom.operators.graph import (
    connected_components,
    find_nearest_sources,
    count_neighbours,
)
from loadloom.operators.joins import lookup_join, cross_join_distinct
from loadloom.operators.proximity import SiteTree
from loadloom.operators.ranking import exact_median, with_running_totals
from loadloom.operators.similarity import find_nearest_neighbours
from loadloom.session import BROADCAST_BYTES_KEY, settings
from tests import shapes
from tests.support import (
    assert_same_rows,
    edit_distance,
    create_df,
    collect_as_dict,
    values,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_key_without_changing_results(spark, how):
    facts_df = spark.range(0, 9000, 1, 16).selectExpr(
        "array(7, 7, 7, NULL, id % 50)[int(id % 5)] AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("int(id % 40) AS key", "id AS label")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert values(joined_df) == values(facts_df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("kind", ["smallint", "bigint", "double", "decimal(12, 2)"])
def test_salting_matches_int_key_to_any_numeric_type_and_rejects_string(spark, kind):
    facts_df = spark.range(0, 4000, 1, 8).selectExpr("7 AS key")
    lookup_df = spark.sql(f"SELECT CAST(7 AS {kind}) AS key")
    assert lookup_join(facts_df, lookup_df, ["key"]).count() == 4000
    with pytest.raises(TypeError, match="cannot join"):
        lookup_join(facts_df, spark.sql("SELECT '07' AS key"), ["key"])


@pytest.mark.parametrize("limit", [0, 2**26])
def test_cross_join_distinct_with_and_without_broadcast(spark, limit):
    choices_df = spark.range(300_000).selectExpr("id DIV 2 AS choice")
    with settings(spark, {BROADCAST_BYTES_KEY: str(limit)}):
        joined_df = cross_join_distinct(spark.range(3), choices_df)
    assert joined_df.count() == joined_df.distinct().count() == 450_000


@pytest.mark.parametrize(
    "search", [SiteTree.nearest, partial(SiteTree.sum_within, radius_m=9000)]
)
def test_site_search_computes_each_level_once(spark, search):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    sites_df = spark.range(300).selectExpr(
        "id AS n", "sin(id) AS site_lon", "cos(id) AS site_lat"
    )
    queries_df = spark.range(50).selectExpr("id / 50 AS lon", "0.9D AS lat")
    tree = SiteTree(sites_df, [], ["n"])
    job_group = f"search-{id(search)}"
    spark.sparkContext.setJobGroup(job_group, "site search")
    assert search(tree, queries_df.mapInArrow(count_rows, queries_df.schema)).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows_processed.value == 50
    num_joins = 2 * len(tree._levels)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        <= 10 * num_joins
    )


def test_running_totals_split_large_group_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id < 5 AS key", "id % 2 AS tied", "id", "id % 7 AS n"
    )
    result_df = with_running_totals(df, ["key"], ["tied", "id"], ["n"])
    large_group = values(
        result_df.filter("NOT key"), "tied", "id", "n", "n_before", "n_total"
    )
    *prefix_sums, total = accumulate((row[2] for row in large_group), initial=0)
    assert [row[3:] for row in large_group] == [
        (prefix_sum, total) for prefix_sum in prefix_sums
    ]
    assert max_partition_fraction(result_df) < 0.6


def test_medians_are_exact(spark):
    rng = random.Random(6)
    groups = [
        [rng.random() for _ in range(size)] for size in (1, 2, 1000, 1001, 1002, 30000)
    ]
    groups += [[0.0] * 3000 + [1.0] * 3000, [0.0] * 3001 + [1.0] * 3000]
    df = create_df(
        spark,
        "key int, v double",
        [(key, v) for key, group in enumerate(groups) for v in group],
    )
    medians = collect_as_dict(exact_median(df, ["key"], "v"), "key", "median")
    assert medians == dict(enumerate(map(statistics.median, groups)))


@pytest.mark.parametrize("stem", ["", "RURAL ELECTRIC COOPERATIVE ASSOCIATION NO. 12"])
def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark, stem):
    rng = random.Random(7)

    def make_random_name() -> str:
        letters = "".join(rng.choices("ABÑ ", k=rng.randint(0, 7)))
        split_index = rng.randint(0, 2)
        return letters[:split_index] + stem + letters[split_index:]

    query_names, reference_names = (
        {make_random_name() for _ in range(80)} for _ in "ab"
    )
    matches_df = fuzzy_match_names(
        *(
            create_df(spark, "name string", list(zip(names)))
            for names in (query_names, reference_names)
        ),
        2,
    )
    pairs = (
        (a, b, edit_distance(a, b)) for a, b in product(query_names, reference_names)
    )
    assert values(matches_df) == sorted(pair for pair in pairs if pair[2] <= 2)


def test_fuzzy_match_handles_very_long_names(spark):
    long_name = "".join(random.Random(0).choices("ABC", k=50_000))
    name_dfs = (
        create_df(spark, "name string", [(name,)])
        for name in (f"X{long_name}", f"{long_name}Y")
    )
    assert values(fuzzy_match_names(*name_dfs, 2), "distance") == [(2,)]


def test_connected_components_on_long_chain_star_and_pairs(spark):
    nodes = random.Random(8).sample(range(10**6), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    pairs = list(zip(nodes[800::2], nodes[801::2]))
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star), *pairs]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    members = values(
        components_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(group for _, group in members) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_nearest_sources_across_tasks(spark):
    edges_df = create_df(
        spark, "a bigint, b bigint", [*zip(range(300), range(1, 301)), (400, 401)]
    )
    seeds_df = create_df(
        spark, "node bigint, steps int, source string", [(0, 0, "b"), (300, 0, "a")]
    )
    expected = [(node, *min((node, "b"), (300 - node, "a"))) for node in range(301)]
    assert values(find_nearest_sources(edges_df, seeds_df)) == expected


def test_neighbour_counts_with_large_groups(spark):
    rng = random.Random(9)
    groups = [rng.sample(range(300), size) for size in [120, 90, 17, 16, 1, *[3] * 60]]
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node] |= set(group) - {node}
    members_df = create_df(
        spark, "n int, g int", [(n, g) for g, group in enumerate(groups) for n in group]
    )
    actual = collect_as_dict(count_neighbours(members_df, "n", ["g"]), "n", "partners")
    assert actual == {
        node: len(others) for node, others in neighbours.items() if others
    }


def test_site_tree_handles_skewed_density_poles_and_antimeridian(spark):
    rng = random.Random(10)

    def generate_points(count: int) -> list[tuple]:
        uniform = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(count)]
        clustered = [
            ((rng.gauss(0, 0.5) % 360) - 180, rng.gauss(60, 0.5))
            for _ in range(3 * count)
        ]
        return [
            (n % 2, n, *point)
            for n, point in enumerate([*uniform, *clustered, (180.0, 90.0)])
        ]

    sites = generate_points(100)
    queries = [*generate_points(30), (5, -1, 0.0, 0.0)]
    tree = SiteTree(
        create_df(spark, "k int, site int, site_lon double, site_lat double", sites),
        ["k"],
        ["site"],
    )
    queries_df = create_df(spark, "k int, q int, lon double, lat double", queries)
    candidates_by_query = {
        q[1]: [(shapes.distance(q[2:], s[2:]), s[1]) for s in sites if s[0] == q[0]]
        for q in queries
    }
    nearest = [
        (q, *min(candidates))
        for q, candidates in candidates_by_query.items()
        if candidates
    ]
    assert_same_rows(
        tree.nearest(queries_df).select("q", "distance_m", "site").collect(),
        nearest,
        1e-7,
    )
    sites_in_radius = {
        q: [site for metres, site in candidates if metres <= 70_000]
        for q, candidates in candidates_by_query.items()
    }
    assert collect_as_dict(tree.sum_within(queries_df, 70_000), "q", "site") == {
        q: sum(s) for q, s in sites_in_radius.items() if s
    }


def test_nearest_neighbours_are_exact_at_full_reach_with_duplicate_vectors(spark):
    points = np.random.default_rng(11).random((3000, 4))
    points[:1000] = points[0]
    vectors_df = create_df(
        spark, "id bigint, vector array<double>", list(enumerate(points.tolist()))
    )
    actual = values(
        find_nearest_neighbours(vectors_df, 3, reach=1.0), "id", "position", "peer"
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(3000, np.inf)
    )
    expected = np.argsort(distances, kind="stable")[:, :3]
    assert [peer for *_, peer in actual] == expected.ravel().tolist()
