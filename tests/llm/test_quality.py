"""Tests for quality metrics against a Python reference and predictions against unseen labels."""

import random
from collections import Counter

import pytest

from loadloom.llm.quality import (
    JUNK,
    drop_low_quality,
    fit_label_model,
    score_quality,
    compute_text_metrics,
)
from loadloom.llm.queries import quality_report
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    load_sample_texts,
)
from tests.support import stored, values

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_sample_report_matches_brute_force_and_labels(spark, sample_dir):
    actual = collect_by_doc_id(
        quality_report(spark, sample_dir), *BASE_METRIC_COLUMNS, "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    labels = stored(sample_dir, "labels")
    outcomes = Counter((row["quality"], *actual[row["doc_id"]][-2:]) for row in labels)
    assert outcomes[1, False, False] <= 0.01 * outcomes[1, False, True]
    assert outcomes[0, False, True] <= 0.1 * outcomes[0, False, False]
    assert outcomes[0, True, True] == outcomes[1, True, True] == 0


def test_metrics_handle_edge_cases_and_threshold_boundaries(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "#", "é😀", " ", " ", " ", "\n", "\r\n"]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randrange(120))) for n in range(300)
    }
    texts |= {300 + n: " ".join(rng.choices("ab", k=n)) for n in range(60)}
    texts |= {
        400 + n: f"v w x y z {generate_text(n, n)} v w x y z" for n in (39, 40)
    } | make_edge_case_texts()
    actual = collect_by_doc_id(
        score_quality(make_documents_df(spark, texts)), *BASE_METRIC_COLUMNS
    )
    assert actual == {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in texts.items()
    }
    assert actual[439][-1] and not actual[440][-1]


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracies, abs=0.03)
    assert model.on_junk == pytest.approx(accuracies, abs=0.03)


def test_conflicting_rule_is_outvoted(spark):
    # Simulate an unknown language with no function words, plus deliberately corrupted junk text.
    texts = {n: generate_text(n, 80) for n in range(100)}
    texts |= {n: generate_text(n, 80).replace(" ", "x ") for n in range(100, 200)}
    texts |= {
        n: generate_text(n, 80).upper().replace(" ", "### ") for n in range(200, 240)
    }
    actual = collect_by_doc_id(
        score_quality(make_documents_df(spark, texts)), "votes", "kept"
    )
    assert all(JUNK in actual[doc_id][0] for doc_id in range(100, 240))
    assert {doc_id for doc_id, (_, is_kept) in actual.items() if is_kept} == set(
        range(200)
    )


def test_metrics_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys):
    compute_text_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "n_chars")
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    good_text = generate_text(0, 80)
    docs = make_documents_df(
        spark,
        [(1, good_text), (1, good_text), (1, "bad"), (None, good_text), (None, None)]
        * 2,
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert (
        values(filtered_df, "doc_id", "text")
        == [(None, good_text)] * 2 + [(1, good_text)] * 4
    )


def test_handles_empty_input(spark):
    assert drop_low_quality(make_documents_df(spark, [])).isEmpty()
