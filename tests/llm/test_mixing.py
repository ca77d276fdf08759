"""Tests for source mixing against hand-computed targets and cube method invariants."""

import random
from collections import Counter

import numpy as np
import pytest

from loadloom.llm.mixing import (
    cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    mix_documents,
    plan_mix,
)
from loadloom.llm.queries import mixing_report
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    make_edge_case_texts,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import create_df, collect_as_dict, values


def make_documents_with_source(spark, rows: list[tuple]):
    return add_conflicting_columns(
        create_df(spark, "doc_id bigint, source string, text string", rows)
    )


@pytest.mark.parametrize(
    "sizes", [[90, 40, 33, 20, 9, 7, 3, 0], [5] * 8, [500, *[1] * 7]]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probabilities = np.array(sizes, float), np.linspace(0.1, 0.9, 8)
    trials = np.array(
        [
            run_flight_phase(probabilities, sizes, np.random.default_rng(seed))
            for seed in range(1500)
        ]
    )
    assert trials.sum(axis=1) == pytest.approx(probabilities.sum())
    assert trials @ sizes == pytest.approx(probabilities @ sizes)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
    assert trials.min() == 0 and trials.max() == 1
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase(
        np.array([1, 0.3, 0.4, 0]), np.array([9, 100, 20, 9])
    ).tolist() == [1, 0, 1, 0]


def test_sample_report_meets_source_targets(spark, sample_dir):
    rows = mixing_report(spark, sample_dir).collect()
    texts = load_sample_texts(sample_dir)
    words_by_source = Counter()
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (doc_id, len(brute_force.words(texts[doc_id]))) for doc_id in sorted(texts)
    ]
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        words_by_source[row.source] += row.taken
    assert words_by_source == pytest.approx(
        {row.source: row.target for row in rows}, rel=0.05
    )


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"B": 600, "a": 10, "é": 120, None: 270}
    docs = make_documents_with_source(
        spark, [(size, source, "w " * size) for source, size in sizes.items()]
    )
    weights_df = cyclic_weights(docs)
    assert collect_as_dict(weights_df, "source", "weight") == {
        "B": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }
    targets = collect_as_dict(plan_mix(docs, weights_df), "source", "target")
    assert targets == {"B": 305, "a": 30, "é": 360, None: 305}


def test_block_sampling_of_skewed_source_is_balanced_and_deterministic(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    rows = [
        (n, "hot" if n % 3 else "other", "w " * rng.randrange(60)) for n in range(1500)
    ]
    docs = make_documents_with_source(spark, rows)
    weights_df = create_df(
        spark, "source string, weight double", [("hot", 1.0), ("other", 1.0)]
    )
    plan_df = plan_mix(docs, weights_df, block_rows=24)
    error_exprs = [
        "sum(taken) - target",
        "sum(copies) - count(*) * target / source_size",
    ]
    plan_df.createOrReplaceTempView("plan")
    errors = values(
        spark.sql(
            f"SELECT {', '.join(error_exprs)} FROM plan GROUP BY source_size, target"
        )
    )
    assert len(errors) == 2 and all(
        abs(word_error) <= 30 and abs(row_error) < 2 for word_error, row_error in errors
    )
    rerun_df = plan_mix(docs.repartition(5), weights_df, block_rows=24)
    assert collect_by_doc_id(rerun_df, "copies") == collect_by_doc_id(plan_df, "copies")


def test_samples_edge_case_and_duplicate_rows_as_planned(spark):
    rows = [(doc_id, None, text) for doc_id, text in make_edge_case_texts().items()]
    rows += [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "unweighted", "x y"),
    ]
    docs = make_documents_with_source(spark, [*rows, (3, "wordless", None)])
    weight_rows = [(source, 1.0) for source in ("a", None, "wordless")]
    weights_df = create_df(spark, "source string, weight double", weight_rows)
    mixed_df = mix_documents(docs, weights_df, share=3.0)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id", "source", "text")) == Counter(
        rows[:-1] * 3
    )


def test_handles_empty_input(spark):
    docs = make_documents_with_source(spark, [])
    assert mix_documents(docs, cyclic_weights(docs)).isEmpty()
