"""Tests for substring deduplication and the FM-index against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.fm_index import FMIndex, WaveletTree
from loadloom.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
)
from tests.support import values

RESULT_COLUMNS = ("n_words", "n_removed", "text")


def test_wavelet_tree_computes_lf_mapping_in_near_entropy_space():
    rng = np.random.default_rng(0)
    counts = 20_000 // np.arange(1, 141) ** 2
    sequence = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    tree = WaveletTree(sequence)
    symbols = rng.integers(len(counts), size=300)
    positions = np.stack(
        [rng.integers(len(sequence), size=300), np.full(300, len(sequence))]
    )
    expected = [
        [
            (sequence < symbol).sum() + (sequence[:pos] == symbol).sum()
            for symbol, pos in zip(symbols, row)
        ]
        for row in positions
    ]
    assert tree.last_to_first(symbols, positions).tolist() == expected
    entropy = counts @ np.log2(len(sequence) / counts)
    assert sum(8 * vector.words.nbytes for vector, *_ in tree.levels) < entropy + len(
        sequence
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=8),
    st.integers(1, 4),
)
def test_matches_cover_exactly_the_windows_seen_in_earlier_passages(
    passages, min_length
):
    word_ids = np.unique(list("".join(passages)), return_inverse=True)[1]
    lengths = np.array(list(map(len, passages)))
    doc_ids = np.arange(len(passages))
    index = FMIndex(word_ids, lengths, doc_ids)
    matched_windows = set()
    matches = index.long_matches(
        index.starts, index.starts + lengths, doc_ids, min_length
    )
    for row, start, end in matches.T:
        start, end = start - index.starts[row], end - index.starts[row]
        assert any(passages[row][start:end] in earlier for earlier in passages[:row])
        matched_windows |= {(row, pos) for pos in range(start, end - min_length + 1)}
    assert matched_windows == {
        (row, pos)
        for row, passage in enumerate(passages)
        for pos in range(len(passage) - min_length + 1)
        if any(passage[pos : pos + min_length] in earlier for earlier in passages[:row])
    }


def test_handles_edge_cases_and_passages_near_min_length(spark):
    source_words = generate_text(1, 200).split()
    texts = make_edge_case_texts() | {0: " ".join(source_words), 99_999: "again " * 20}
    texts |= {
        n: f"<{n} {'\n'.join(source_words[40:][:n])} {n}>" for n in (12, 13, 14, 60)
    }
    texts |= {
        70: f"{generate_text(2, 30)} {generate_text(2, 30)}",
        10_000: replace_random_words(texts[9007], 0, 2000),
    }
    result_df = remove_repeated_passages(make_documents_df(spark, texts))
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == brute_force.without_repeats(
        texts, 13
    )
    removed_spans = collect_by_doc_id(result_df, "removed")
    assert removed_spans[12] == removed_spans[70] == ([],) and removed_spans[60] == (
        [{"start": 1, "end": 61}],
    )


@pytest.mark.parametrize("min_words", [1, 8])
def test_deduplicates_frequent_passages_across_shards(
    spark, as_on_a_cluster, min_words
):
    rng = random.Random(min_words)
    texts = {
        doc_id: " ".join(
            [*rng.choices("abc", k=rng.randrange(40)), generate_text(doc_id % 3, 20)]
        )
        for doc_id in rng.sample(range(10**9), 200)
    }
    texts |= dict.fromkeys(range(20), "tick tock " * 60)
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), min_words, passages_per_key=6
    )
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == brute_force.without_repeats(
        texts, min_words
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(3, 40)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "too short")]
    assert values(
        remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "n_removed"
    ) == [
        (None, 0),
        *[(1, 0)] * 2,
        (2, 2),
        *[(2, 40)] * 2,
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
