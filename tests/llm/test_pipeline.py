"""Tests for the corpus pipeline, validating each stage's output against its own input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, values

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def outputs(spark, docs, folder) -> list[list]:
    """Return the input rows and each stage's output rows, round-tripped through Parquet."""
    dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, dfs[-1], str(folder)).write.parquet(f"{folder}/{name}")
        dfs.append(spark.read.parquet(f"{folder}/{name}"))
    assert all(df.dtypes == docs.dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


def test_each_stage_produces_expected_output_on_sample(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    *stage_rows, packed_rows = outputs(spark, docs, tmp_path)
    raw, filtered, exact_deduped, near_deduped, _ = (
        {row.doc_id: row.text for row in rows} for rows in stage_rows
    )
    assert all(set(rows) <= set(stage_rows[0]) for rows in stage_rows)
    assert len(filtered) > 0.75 * len(raw)
    assert not any(
        brute_force.compute_quality_metrics(text)[-1] for text in filtered.values()
    )
    assert set(exact_deduped) == {
        group[0] for group in brute_force.find_exact_duplicate_groups(filtered).values()
    }
    assert set(near_deduped) == {
        root
        for _, root in brute_force.find_near_duplicate_groups(
            exact_deduped, 5, "0.8"
        ).values()
    }
    assert len(near_deduped) < len(exact_deduped) < len(filtered)

    copy_counts = Counter(row.doc_id for row in stage_rows[-1])
    assert (
        copy_counts.keys() < near_deduped.keys() and 1 < max(copy_counts.values()) <= 3
    )
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in near_deduped.items()
    }
    assert sum(map(word_counts.get, copy_counts.elements())) == pytest.approx(
        sum(word_counts.values()), rel=0.02
    )
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == copy_counts
    assert values(corpus_pipeline.run(spark, sample_dir)) == sorted(
        map(tuple, packed_rows)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    text = generate_text(0, 200)
    rows = [
        (doc_id, edge_case_text, None, None, None)
        for doc_id, edge_case_text in make_edge_case_texts().items()
    ]
    rows += [(doc_id, text, "en", None, 1) for doc_id in (None, 1, 1, 2)]
    rows += [(3, replace_random_words(text, 0, 1), "en", None, 1)]
    result_df = stage(
        spark, add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)), ""
    )
    input_counts = Counter(row[0] for row in rows)
    edge_case_ids = list(make_edge_case_texts())
    expected = {
        "quality_rules": Counter([None, 1, 1, 2, 3, 9007]),
        "exact_dedup": input_counts - Counter([1, 2, 9001, edge_case_ids[-1]]),
        "near_dedup": input_counts - Counter([1, 2, 3]),
        "mix_sources": input_counts,
        "pack_sequences": input_counts,
    }
    per_document_df = (
        result_df.filter("piece = 0") if name == "pack_sequences" else result_df
    )
    assert (
        Counter(doc_id for (doc_id,) in values(per_document_df, "doc_id"))
        == expected[name]
    )


def test_handles_empty_input(spark, tmp_path):
    assert outputs(spark, create_df(spark, DOCUMENT_SCHEMA, []), tmp_path) == [[]] * 6
