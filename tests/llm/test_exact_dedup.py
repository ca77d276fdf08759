"""Test exact deduplication against a dict-based reference implementation."""

from hypothesis import given
from hypothesis import strategies as st

from loadloom.llm import exact_dedup
from loadloom.llm.exact_dedup import Trie, drop_exact_duplicates, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
)
from tests.support import values

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_trie_tracks_min_id_and_count_per_key(keys):
    trie = Trie()
    for doc_id, key in reversed(list(enumerate(keys))):
        trie.insert(key, doc_id, 1)
    actual = {
        key: (terminal.smallest, terminal.copies) for key, terminal in trie.items()
    }
    assert actual == {key: (keys.index(key), keys.count(key)) for key in keys}


def test_handles_edge_cases_whitespace_and_skew(spark, as_on_a_cluster):
    whitespace_cases = [
        "a b",
        "a  b",
        "a\t\r\nb",
        " a b",
        "\na b",
        "a b ",
        "a b",
        "A b",
        "a bc",
    ]
    skewed_texts = dict.fromkeys(range(100, 700), generate_text(1, 50))
    texts = make_edge_case_texts() | dict(enumerate(whitespace_cases)) | skewed_texts
    result = find_exact_duplicates(make_documents_df(spark, texts, partitions=7))
    assert collect_by_doc_id(
        result, *RESULT_COLUMNS
    ) == brute_force.find_exact_duplicate_groups(texts)


def test_spilling_subtrees_preserves_duplicate_groups(spark, monkeypatch):
    calls, original_stored = [], exact_dedup.stored
    monkeypatch.setattr(
        exact_dedup, "stored", lambda *args: calls.append(1) or original_stored(*args)
    )
    texts = {doc_id: generate_text(doc_id % 150, 40) for doc_id in range(400)}
    result = find_exact_duplicates(make_documents_df(spark, texts), trie_bytes=20_000)
    assert collect_by_doc_id(
        result, *RESULT_COLUMNS
    ) == brute_force.find_exact_duplicate_groups(texts)
    assert len(calls) > 1


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "a"), (2, "b")]
    )
    assert values(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        *[(1, 1, 4, True)] * 2,
        *[(2, 1, 4, False)] * 2,
        (2, 2, 1, True),
    ]
    deduped_docs = drop_exact_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert values(deduped_docs, "doc_id", "text") == [(None, "a"), (1, "a"), (2, "b")]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
