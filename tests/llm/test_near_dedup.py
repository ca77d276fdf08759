"""Tests for near-duplicate grouping against a brute-force comparison of pairs sharing a shingle."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from loadloom.llm import near_dedup
from loadloom.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    choose_search_parameters,
)
from loadloom.llm.queries import near_duplicate_report
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    load_sample_texts,
)
from tests.support import create_df, values

RESULT_COLUMNS = ("n_shingles", "component_id")


def test_sample_report_matches_brute_force(spark, sample_dir):
    expected = brute_force.find_near_duplicate_groups(
        load_sample_texts(sample_dir), 3, "0.85"
    )
    actual = collect_by_doc_id(
        near_duplicate_report(spark, sample_dir), *RESULT_COLUMNS, "kept"
    )
    assert actual == {
        doc_id: (*row, row[1] == doc_id) for doc_id, row in expected.items()
    }


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    texts = make_edge_case_texts() | {
        1: "ONE",
        2: "two WORDS",
        3: "É",
        4: "é",
        5: "again again again",
    }
    texts[6] = replace_random_words(texts[9007], 0, 100)
    source_words = generate_text(7, 400).split()
    texts |= {10 + step: " ".join(source_words[6 * step :][:100]) for step in range(40)}
    # Sharing 34 of 40 shingles gives exactly 85% similarity; 33 is below the threshold.
    for pair in range(300):
        words = [f"{pair}.{position}" for position in range(42)]
        texts |= {
            1000 + pair: " ".join(words),
            2000 + pair: " ".join(words[: 35 + pair % 2]),
        }
    actual = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts), 3, 0.85), *RESULT_COLUMNS
    )
    assert actual == brute_force.find_near_duplicate_groups(texts, 3, "0.85")
    assert [actual[doc_id][1] for doc_id in (49, 2000, 2001, 9007)] == [
        10,
        2000,
        1001,
        6,
    ]


def test_blocking_preserves_matches_in_dense_cluster_with_outliers(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_REST_BLOCK_SETS", 40)
    rng = random.Random(1)
    original = generate_text(2, 150)
    doc_ids = rng.sample(range(10**6), 500)
    texts = {
        doc_id: replace_random_words(original, doc_id, rng.choice([1, 2, 3, 3, 4]))
        for doc_id in doc_ids
    }
    actual = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts), node_size=8),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.find_near_duplicate_groups(texts, 5, "0.8")
    assert 1 < len({component for _, component in actual.values()}) < 200


def test_copies_matching_only_the_original_skip_second_pass(spark, monkeypatch):
    tile_dfs = []
    plan_tiles = near_dedup._tiles_for_rest
    monkeypatch.setattr(
        near_dedup,
        "_tiles_for_rest",
        lambda members: tile_dfs.append(plan_tiles(members)) or tile_dfs[0],
    )
    texts = {
        doc_id: replace_random_words(generate_text(4, 300), doc_id, 6)
        for doc_id in range(1000)
    }
    result_df = find_near_duplicates(
        make_documents_df(spark, texts | {500: generate_text(4, 300)})
    )
    assert values(result_df, "component_id") == [(0,)] * 1000
    assert tile_dfs[0].isEmpty()


def test_cluster_shared_by_all_trees_is_not_replicated_at_each_level(
    spark, monkeypatch
):
    frontier_counts = []
    original_stored = near_dedup.stored

    def store_and_count(df, label):
        df = original_stored(df, label)
        frontier_counts.append(df.count() if label == "frontier" else 0)
        return df

    monkeypatch.setattr(near_dedup, "stored", store_and_count)
    texts = {
        doc_id: replace_random_words(generate_text(6, 300), doc_id, 1)
        for doc_id in range(300)
    }
    actual = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == brute_force.find_near_duplicate_groups(texts, 5, "0.8")
    assert sum(frontier_counts) < 15 * len(texts)


def test_templated_texts_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    tile_dfs = []
    plan_tiles = near_dedup._tiles_for_rest
    monkeypatch.setattr(near_dedup, "_REST_BLOCK_SETS", 4)
    monkeypatch.setattr(
        near_dedup,
        "_tiles_for_rest",
        lambda members: tile_dfs.append(plan_tiles(members)) or tile_dfs[0],
    )
    # Most pairs share 96 of 122 shingles. Near-duplicates share 98 of 120, meeting the threshold.
    suffixes = {
        doc_id: [f"{doc_id}.{position}" for position in range(13)]
        for doc_id in range(600)
    }
    for original_id in range(20):
        suffixes[300 + original_id][:2] = suffixes[original_id][:2]
    texts = {
        doc_id: " ".join([generate_text(5, 100), *suffix])
        for doc_id, suffix in suffixes.items()
    }
    actual = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == brute_force.find_near_duplicate_groups(texts, 5, "0.8")
    assert len({component for _, component in actual.values()}) == 580
    compared_ids = {doc_id for (doc_id,) in values(tile_dfs[0], "doc_id")}
    assert compared_ids <= {*range(20), *range(300, 320)}


def test_prefix_filter_keeps_matching_pairs_in_same_partition(spark):
    rng, threshold = random.Random(3), Fraction(4, 5)
    shingle_sets = []
    for group in range(150):
        base_shingles = [
            *range(rng.randint(0, 20)),
            *range(100 * group + 100, 100 * group + 110),
        ]
        for _ in range(3):
            subset = rng.sample(base_shingles, len(base_shingles) - rng.randint(0, 5))
            shingle_sets.append((rng.randrange(3000), set(subset)))
    rows = [
        (doc_id, np.array(sorted(shingles), np.uint64).tobytes())
        for doc_id, shingles in shingle_sets
    ]
    partitions = near_dedup._partition_by_prefix_filter(
        create_df(spark, "doc_id long, set binary", rows), threshold
    )
    partitions = dict(values(partitions, "doc_id", "part"))
    matching_pairs = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2)
        if a != b
        and len(shingles_a & shingles_b) >= threshold * len(shingles_a | shingles_b)
    ]
    assert len(matching_pairs) > 100 and all(
        partitions[a] == partitions[b] for a, b in matching_pairs
    )
    assert len(set(partitions.values())) > 50


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(3, 200)
    docs = make_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, replace_random_words(text, 0, 1)),
            (None, text),
            (3, ""),
        ],
    )
    assert values(find_near_duplicates(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        (2, 1, False),
        (3, 3, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [(None,), (1,), (3,)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_higher_recall_needs_more_trees_and_lower_sketch_cutoff(spark):
    (base_trees, base_cutoff), (high_recall_trees, high_recall_cutoff) = (
        choose_search_parameters(0.8, 0.9),
        choose_search_parameters(0.8, 0.9999),
    )
    assert base_trees < high_recall_trees and high_recall_cutoff < base_cutoff
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(make_documents_df(spark, []), threshold=0.2)
