"""Tests for encoding against the reference tokenizer and packing against a sequential packer."""

import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_packing,
)
from loadloom.llm.queries import packing_report
from loadloom.llm.tokens import DEFAULT_TOKENIZER, create_encoder
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, make_edge_case_texts, load_sample_texts
from tests.support import create_df, values

EDGE_CASE_FRAGMENTS = [
    *"aJsİΣé7'.<|>= \n\x1c\x85 ̸̌😀",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def encoders(name: str = DEFAULT_TOKENIZER) -> tuple:
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(definition), create_encoder(definition)


def expected_chunks(text: str | None, capacity: int) -> list[bytes]:
    ids = [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 1]
    return [np.array(chunk, "<u4").tobytes() for chunk in batched(ids, capacity)]


def get_remaining_capacity(placements: list[tuple], capacity: int) -> list[int]:
    """Return sorted unused capacities, asserting (sequence, offset, length) rows are contiguous."""
    end_offsets = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    return sorted(capacity - end for end in end_offsets.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoders_match_reference_tokenizer(name, texts):
    tokenizer, encoder = encoders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == expected


@settings(max_examples=500)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_sequential_packing(histogram):
    placements = []
    ranks = []
    lengths = sorted(Counter(histogram).elements())
    for length, first_rank, count, first_sequence, per_sequence, offset in plan_packing(
        histogram, 30
    ):
        placements += [
            (
                first_sequence + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for n in range(count)
        ]
        ranks += [(first_rank + n, length) for n in range(count)]
    assert sorted(ranks) == list(enumerate(lengths))
    assert get_remaining_capacity(
        placements, 30
    ) == brute_force.compute_packing_padding(lengths, 30)


def test_sample_report_matches_brute_force(spark, sample_dir):
    rows = packing_report(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (doc_id, chunk_index, 4096 * chunk_index, len(ids) // 4, zlib.crc32(ids))
        for doc_id, text in load_sample_texts(sample_dir).items()
        for chunk_index, ids in enumerate(expected_chunks(text, 4096))
    )
    padding = get_remaining_capacity(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert padding == brute_force.compute_packing_padding(
        [row.length for row in rows], 4096
    )
    assert sum(padding) < 0.01 * 4096 * len(padding)


def test_edge_case_and_duplicate_rows_round_trip(spark, as_on_a_cluster):
    rows = [
        *make_edge_case_texts().items(),
        (None, "no id"),
        *[(1, "a " * 63), (2, "a " * 64)] * 150,
    ]
    unpacked = Counter()
    for row in assemble_sequences(
        pack_documents(make_documents_df(spark, rows), capacity=64)
    ).collect():
        assert len(row.ids) == 4 * sum(row.lengths) <= 4 * 64
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        ):
            unpacked[doc_id, bytes(row.ids[4 * (end - length) : 4 * end])] += 1
    assert unpacked == Counter(
        (i, ids) for i, text in rows for ids in expected_chunks(text, 64)
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = (
        "doc_id bigint, piece int, length int, offset string, rank string, count string"
    )
    packed_df = pack_pieces(
        create_df(spark, schema, [(2, 0, 4, *"xyz"), (1, 0, 4, *"abc")]), capacity=8
    )
    assert values(packed_df) == [(1, 0, 4, "b", "c", 0, 0), (2, 0, 4, "y", "z", 0, 4)]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_df(spark, schema, [(1, 0, 9, *"abc"), (2, 0, None, *"abc")]),
            capacity=8,
        )


def test_handles_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
