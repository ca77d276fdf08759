"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is partitioned by content.
Each word window is keyed by its anchor, or minimizer: the smallest hash among its shorter word
n-grams (Roberts et al., 2004). Identical windows share an anchor and land in the same shard.
Adjacent windows usually share an anchor too, and are shuffled as a single passage. A passage whose
anchor appears in no other document cannot match and is pruned before the shuffle. Hashes are used
only for partitioning; the index compares the actual words.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import (
    map_chunks,
    map_groups,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from loadloom.llm.documents import stored, select_id_and_text
from loadloom.llm.fm_index import FMIndex
from loadloom.llm.words import Words, hash_ngrams, join_words, split_words, hash_strings
from loadloom.operators.joins import lookup_join

_ANCHOR_SCHEMA = "doc_id long, number int, anchor long, is_first boolean"
_PASSAGE_SCHEMA = "doc_id long, start int, passage string, anchor long, ways int"
_MATCH_SCHEMA = "doc_id long, start int, end int, passage string, ways int"
_SPANS_SCHEMA = "removed array<struct<start: int, end: int>>"
_SHARD_BYTES = 4 * 2**20


class _Passages(NamedTuple):
    """Runs of windows sharing an anchor: source row, index within it, word offset and length."""

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, passages_per_key: int = 1024
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining
    words, joined by single spaces) and ``removed`` (word ranges, end exclusive). Windows are
    matched against the original input, and the result is exact. ``passages_per_key`` only controls
    the salting of hot keys.

    Null or empty text has no words, and nothing is removed from text shorter than ``min_words``.
    Long texts are not truncated. Repeats within a document are kept. Rows sharing a ``doc_id`` are
    treated as copies of one document: they have the same positions removed and are not matched
    against each other. Rows with a null ``doc_id`` are not compared. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    spans = find_repeated_spans(texts, min_words, passages_per_key)
    texts_with_spans = lookup_join(texts, spans, ["doc_id"], "left", few_per_key=True)
    schema = f"doc_id long, n_words long, n_removed long, text string, {_SPANS_SCHEMA}"
    return map_chunks(texts_with_spans, _remove_spans, schema)


def find_repeated_spans(
    docs: DataFrame, min_words: int = 13, passages_per_key: int = 1024
) -> DataFrame:
    """Return the merged, sorted ``removed`` word ranges for each ``doc_id`` with duplicate text.

    An anchor with more than ``passages_per_key`` passages is salted across several shards. Each
    shard marks all but its first copy of a window as duplicates. Only those first copies advance
    to the next pass, which uses fewer shards.
    """
    if min_words < 1 or passages_per_key < 2:
        raise ValueError(
            "min_words must be at least 1, and passages_per_key at least 2"
        )
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    anchors = map_chunks(
        texts, partial(_extract_anchors, width=min_words), _ANCHOR_SCHEMA
    )
    anchors = stored(anchors, "anchors")
    salt_buckets = F.ceil(F.count("*") / passages_per_key).cast("int").alias("ways")
    shared_anchors = anchors.groupBy("anchor").agg(
        F.count_if("is_first").alias("documents"), salt_buckets
    )
    shared_anchors = stored(
        shared_anchors.filter("documents > 1").drop("documents"), "shared"
    )
    join = partial(lookup_join, few_per_key=True, may_broadcast=False)
    candidates = join(anchors.drop("is_first"), shared_anchors, ["anchor"])
    passage_refs = F.collect_set(F.struct("number", "ways")).alias("wanted")
    candidates = stored(
        candidates.groupBy("doc_id").agg(passage_refs, F.count("*").alias("rows")),
        "wanted",
    )
    candidate_docs = join(texts, candidates.drop("rows"), ["doc_id"])
    if not candidates.filter("rows > size(wanted)").isEmpty():
        candidate_docs = candidate_docs.dropDuplicates(["doc_id", "text"])
    passages = map_chunks(
        candidate_docs, partial(_extract_passages, width=min_words), _PASSAGE_SCHEMA
    )
    matches, unresolved = _search_passages(passages, min_words, passages_per_key)

    if not unresolved.isEmpty():
        # Search a window once per document, then apply the result to all of its occurrences.
        windows = unresolved.groupBy("doc_id", "passage", "anchor", "ways").agg(
            F.min("start").alias("start"), F.collect_list("start").alias("starts")
        )
        windows = stored(windows, "windows")
        unresolved, match_dfs = windows.drop("starts"), []
        while not unresolved.isEmpty():
            new_matches, unresolved = _search_passages(
                unresolved, min_words, passages_per_key
            )
            match_dfs.append(new_matches)
        matched_windows = windows.join(
            reduce(DataFrame.union, match_dfs), ["doc_id", "start"], "left_semi"
        )
        matched_windows = matched_windows.select(
            "doc_id", F.explode("starts").alias("start")
        )
        matches = matches.union(
            matched_windows.withColumn("end", F.col("start") + min_words)
        )

    spans = map_groups(
        matches, "doc_id", _merge_matches, f"doc_id long, {_SPANS_SCHEMA}", ["start"]
    )
    return stored(spans, "spans")


def _search_passages(
    passages: DataFrame, width: int, passages_per_key: int
) -> tuple[DataFrame, DataFrame]:
    """Shard and search passages, returning matches and unresolved windows for the next pass."""
    shard = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), "ways"))
    sharded = passages.withColumn("shard", shard).drop("anchor")
    search = partial(_search_shard, width=width)
    results = stored(
        map_groups(sharded, "shard", search, _MATCH_SCHEMA, size=_SHARD_BYTES),
        "matches",
    )
    routing_cols = {
        "anchor": F.xxhash64("passage"),
        "ways": F.ceil(F.col("ways") / passages_per_key).cast("int"),
    }
    unresolved = (
        results.filter("passage IS NOT NULL").drop("end").withColumns(routing_cols)
    )
    return (
        results.filter("passage IS NULL").select("doc_id", "start", "end"),
        unresolved,
    )


def _build_passages(words: Words, width: int) -> _Passages:
    ngram_size = max(width // 2, 1)
    ngrams_per_window = width - ngram_size + 1
    ngram_hashes = hash_ngrams(hash_strings(words.values), ngram_size)
    minimizers = ngram_hashes[
        : max(len(ngram_hashes) - ngrams_per_window + 1, 0)
    ].copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(
            minimizers, ngram_hashes[shift : shift + len(minimizers)], out=minimizers
        )

    window_counts = np.maximum(words.counts - width + 1, 0)
    window_offsets = lengths_to_offsets(window_counts)
    anchors = minimizers[concat_ranges(words.starts, window_counts)].view(np.int64)
    is_boundary = np.zeros(len(anchors) + 1, bool)
    is_boundary[run_bounds(anchors)] = is_boundary[window_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    # Periodic text can keep one anchor indefinitely, so split runs at the normal maximum length.
    passages_per_run = -(-np.diff(bounds) // ngrams_per_window)
    first_windows = np.repeat(
        bounds[:-1], passages_per_run
    ) + ngrams_per_window * concat_ranges(0, passages_per_run)
    passages_per_row = np.diff(np.searchsorted(first_windows, window_offsets))
    rows = np.repeat(np.arange(len(window_counts)), passages_per_row)
    lengths = np.diff(first_windows, append=len(anchors)) + width - 1
    starts = first_windows - window_offsets[rows]
    return _Passages(
        rows,
        concat_ranges(0, passages_per_row),
        starts,
        lengths,
        anchors[first_windows],
    )


def _extract_anchors(chunk: pa.RecordBatch, width: int) -> dict:
    passages = _build_passages(split_words(chunk["text"]), width)
    order = np.argsort(passages.anchors, kind="stable")
    is_first = np.ones(len(order), bool)
    is_first[order[1:]] = (
        np.diff(passages.anchors[order]) | np.diff(passages.rows[order])
    ) != 0
    return {
        "doc_id": chunk["doc_id"].take(passages.rows),
        "number": passages.numbers,
        "anchor": passages.anchors,
        "is_first": is_first,
    }


def _extract_passages(chunk: pa.RecordBatch, width: int) -> dict:
    words = split_words(chunk["text"])
    passages = _build_passages(words, width)
    passage_offsets = np.searchsorted(passages.rows, np.arange(len(chunk) + 1))
    rows, passage_numbers, salt_buckets = _flatten_struct_lists(chunk["wanted"])
    in_bounds = passage_offsets[rows] + passage_numbers < passage_offsets[rows + 1]
    rows = rows[in_bounds]
    salt_buckets = salt_buckets[in_bounds]
    selected = passage_offsets[rows] + passage_numbers[in_bounds]
    starts = passages.starts[selected]
    lengths = passages.lengths[selected]
    values = words.values.take(concat_ranges(words.starts[rows] + starts, lengths))
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "start": starts,
        "passage": join_words(values, lengths),
        "anchor": passages.anchors[selected],
        "ways": salt_buckets,
    }


def _search_shard(shard: pa.RecordBatch, width: int) -> dict:
    """Index each distinct passage under its earliest document, then query with every passage.

    Returns matches (with a null ``passage``), followed by windows that may match in another shard.
    """
    doc_ids, offsets, salt_buckets = (
        shard[name].to_numpy() for name in ("doc_id", "start", "ways")
    )
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    encoded = shard["passage"].dictionary_encode()
    words = split_words(encoded.dictionary)
    passage_ids = encoded.indices.to_numpy()
    min_doc_ranks = np.full(len(words.counts), len(doc_ranks), np.int32)
    np.minimum.at(min_doc_ranks, passage_ids, doc_ranks)
    index = FMIndex(
        words.values.dictionary_encode().indices.to_numpy(), words.counts, min_doc_ranks
    )

    query_starts = index.starts[passage_ids]
    lengths = words.counts[passage_ids]
    matched_rows, starts, ends = index.long_matches(
        query_starts, query_starts + lengths, doc_ranks, width
    )
    starts = starts - query_starts[matched_rows]
    ends = ends - query_starts[matched_rows]

    window_counts = lengths - width + 1
    is_unresolved = np.repeat(salt_buckets > 1, window_counts)
    is_unresolved[
        concat_ranges(
            lengths_to_offsets(window_counts)[matched_rows] + starts,
            ends - starts - width + 1,
        )
    ] = False
    unresolved_rows = np.repeat(np.arange(len(shard)), window_counts)[is_unresolved]
    unresolved_starts = concat_ranges(0, window_counts)[is_unresolved]
    widths = np.full(len(unresolved_rows), width)
    values = words.values.take(
        concat_ranges(
            words.starts[passage_ids[unresolved_rows]] + unresolved_starts, widths
        )
    )

    rows = np.concatenate([matched_rows, unresolved_rows])
    return {
        "doc_id": doc_ids[rows],
        "start": offsets[rows] + np.concatenate([starts, unresolved_starts]),
        "end": offsets[rows] + np.concatenate([ends, unresolved_starts + width]),
        "passage": pa.concat_arrays(
            [pa.nulls(len(matched_rows), values.type), join_words(values, widths)]
        ),
        "ways": salt_buckets[rows],
    }


def _merge_matches(chunk: pa.RecordBatch) -> dict:
    doc_ids, starts, ends = (
        chunk[name].to_numpy() for name in ("doc_id", "start", "end")
    )
    bounds = run_bounds(doc_ids)
    # Offset each document past the previous one so a single cumulative maximum covers them all.
    doc_offsets = np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds))
    max_ends = np.maximum.accumulate(ends + doc_offsets)
    first_rows = np.flatnonzero(
        np.concatenate([[True], (starts + doc_offsets)[1:] > max_ends[:-1]])
    )
    last_rows = np.append(first_rows[1:], len(doc_ids)) - 1
    columns = [starts[first_rows], (max_ends - doc_offsets)[last_rows].astype(np.int32)]
    spans = pa.StructArray.from_arrays(columns, ["start", "end"])
    offsets = np.searchsorted(first_rows, bounds).astype(np.int32)
    return {
        "doc_id": doc_ids[bounds[:-1]],
        "removed": pa.ListArray.from_arrays(offsets, spans),
    }


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    words = split_words(chunk["text"])
    removed = chunk["removed"].fill_null([])
    rows, starts, ends = _flatten_struct_lists(removed)
    lengths = np.maximum(np.minimum(ends, words.counts[rows]) - starts, 0)
    keep_mask = np.ones(len(words.values), bool)
    keep_mask[concat_ranges(words.starts[rows] + starts, lengths)] = False
    n_removed = np.bincount(rows, lengths, len(chunk)).astype(np.int64)
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "text": join_words(words.values.filter(keep_mask), words.counts - n_removed),
        "removed": removed,
    }


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices followed by one array per field."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return [rows, *(column.to_numpy() for column in lists.flatten().flatten())]
