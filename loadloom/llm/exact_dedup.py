"""Exact deduplication using Patricia tries.

Texts are partitioned by length and content hash, and each partition inserts their full bytes into
a compressed radix trie. Hashes only determine the partition: texts are equal when they end at the
same node. Before the shuffle, a small trie combines the duplicates in each chunk into the row with
the smallest ID, the head. Even a very common text is thus shuffled once per chunk, not per row.
"""

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import CHUNK_BYTES, arrow_schema, rechunk_batches, map_chunks
from loadloom.llm.documents import (
    apply_decisions,
    fingerprint,
    stored,
    select_id_and_text,
)
from loadloom.llm.words import WHITESPACE_CHARS
from loadloom.operators.joins import lookup_join
from loadloom.session import get_shuffle_partitions

_ENTRY_SCHEMA = (
    "doc_id long, fingerprint long, text_sha256 string, is_head boolean, "
    "keep_id long, group_size long, content binary"
)
_LOCAL_DEDUP_BYTES = 8 * 2**20
_NUM_SUBTREES = 64
_ENTRY_BYTES = 700
# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = 128 * 2**20) -> DataFrame:
    """Group texts that are identical after collapsing each run of whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size``,
    ``kept``, ``text_sha256`` of the normalised text, and ``fingerprint``. A partition that exceeds
    ``trie_bytes`` spills its largest subtrees to shared storage, to be repartitioned in a new pass.

    Null text is treated as empty, and empty texts form a regular group. Texts are compared in full
    regardless of length. Duplicate rows each count towards ``group_size`` and get the same result.
    A row with a null ``doc_id`` is not compared: it is kept in a group of one with a null
    ``keep_id``. Other columns are ignored, and empty input produces no rows.
    """
    content = (
        F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
        .cast("binary")
        .alias("content")
    )
    contents = select_id_and_text(docs).select("doc_id", fingerprint(), content)
    # Sort deterministically so that a retried task picks the same heads as the original attempt.
    contents = contents.sortWithinPartitions("doc_id", "fingerprint")
    pending = map_chunks(
        contents, _deduplicate_chunk, _ENTRY_SCHEMA, _LOCAL_DEDUP_BYTES
    )

    deduplicate = partial(
        _deduplicate_partition,
        fields=arrow_schema(_ENTRY_SCHEMA),
        trie_bytes=trie_bytes,
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    pass_results = []
    while num_partitions:
        # Non-head rows have no content. They pass through unchanged, partitioned by their own ID.
        partition_key = F.coalesce(
            "content", F.concat_ws(":", "doc_id", "fingerprint").cast("binary")
        )
        hashed = pending.withColumn(
            "route", F.xxhash64(F.lit(len(pass_results)), partition_key)
        )
        partitioned = hashed.repartition(num_partitions, F.length("content"), "route")
        processed = stored(partitioned.mapInArrow(deduplicate, _ENTRY_SCHEMA), "tries")
        pass_results.append(processed.filter("content IS NULL").drop("content"))
        pending = processed.filter("content IS NOT NULL")
        spill_stats = pending.agg(
            F.count("*"), F.sum(F.length("content") + _ENTRY_BYTES)
        ).first()
        num_partitions = min(
            spill_stats[0], math.ceil(2 * (spill_stats[1] or 0) / trie_bytes)
        )

    entries = reduce(DataFrame.union, pass_results)
    heads = entries.filter("is_head")
    duplicate_groups = heads.filter("group_size > 1").selectExpr(
        "doc_id AS head_id", "text_sha256", "keep_id", "group_size"
    )
    local_duplicates = entries.filter("NOT is_head").selectExpr(
        "doc_id", "fingerprint", "text_sha256", "is_head", "keep_id AS head_id"
    )
    local_duplicates = lookup_join(
        local_duplicates, duplicate_groups.distinct(), ["head_id", "text_sha256"]
    )
    return heads.unionByName(local_duplicates.drop("head_id")).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
        "fingerprint",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, preserving all columns. A repeated row is returned once."""
    return apply_decisions(docs, find_exact_duplicates(docs), F.bool_or("kept"))


@dataclass(slots=True)
class TrieEntry:
    """Aggregate state for one distinct text: its smallest ID, row count and source rows."""

    smallest: int
    copies: int = 0
    senders: list = field(default_factory=list)


@dataclass(slots=True)
class Trie:
    """A node of a compressed radix trie. ``label`` holds the bytes on its incoming edge."""

    label: bytes = b""
    children: dict = field(default_factory=dict)
    terminal: TrieEntry | None = None

    def insert(self, key: bytes, doc_id: int, copies: int) -> TrieEntry:
        """Add ``copies`` occurrences of ``key`` with smallest ID ``doc_id`` and return its entry."""
        node, depth = self, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Trie(key[depth:])
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                split_node = Trie(
                    child.label[:prefix_len], {child.label[prefix_len]: child}
                )
                child.label = child.label[prefix_len:]
                child = node.children[key[depth]] = split_node
            node, depth = child, depth + len(child.label)
        terminal = node.terminal = node.terminal or TrieEntry(doc_id)
        terminal.smallest = min(terminal.smallest, doc_id)
        terminal.copies += copies
        return terminal

    def items(self) -> Iterator[tuple[bytes, TrieEntry]]:
        """Yield every key with its terminal entry."""
        stack = [(b"", self)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.terminal:
                yield key, node.terminal
            stack.extend((key, child) for child in node.children.values())


def _common_prefix_length(label: bytes, key_slice: bytes) -> int:
    differs = np.frombuffer(label, np.uint8, len(key_slice)) != np.frombuffer(
        key_slice, np.uint8
    )
    return int(differs.argmax()) if differs.any() else len(key_slice)


def _deduplicate_chunk(chunk: pa.RecordBatch) -> dict:
    ids = chunk["doc_id"].to_pylist()
    contents = chunk["content"].to_pylist()
    digests = [hashlib.sha256(content).hexdigest() for content in contents]
    trie = Trie()
    for row, (doc_id, content) in enumerate(zip(ids, contents)):
        if doc_id is not None:
            trie.insert(content, doc_id, 1).senders.append(row)

    is_head = [doc_id is None for doc_id in ids]
    keep_ids = [None] * len(ids)
    group_sizes = [1] * len(ids)
    head_contents = [None] * len(ids)
    for _, terminal in trie.items():
        head = min(terminal.senders, key=ids.__getitem__)
        is_head[head], group_sizes[head], head_contents[head] = (
            True,
            terminal.copies,
            contents[head],
        )
        for row in terminal.senders:
            keep_ids[row] = terminal.smallest
    return {
        "text_sha256": digests,
        "is_head": is_head,
        "keep_id": keep_ids,
        "group_size": group_sizes,
        "content": head_contents,
    }


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], fields: pa.Schema, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resolve each head's duplicate group, or emit it with its content if its subtree was spilled.

    The root branches on the hash, so subtrees stay balanced even when texts share a prefix. At
    least one subtree remains in memory, so every pass makes progress.
    """
    subtrees = defaultdict(Trie)
    subtree_bytes = Counter()
    spilled_buckets = set()
    for chunk in rechunk_batches(batches, CHUNK_BYTES):
        passthrough = []
        for entry in chunk.to_pylist():
            bucket = entry.pop("route") % _NUM_SUBTREES
            if entry["content"] is None or bucket in spilled_buckets:
                passthrough.append(entry)
                continue
            content = entry.pop("content")
            terminal = subtrees[bucket].insert(
                content, entry["doc_id"], entry["group_size"]
            )
            subtree_bytes[bucket] += _ENTRY_BYTES + (
                0 if terminal.senders else len(content)
            )
            terminal.senders.append(entry)
        while len(subtrees) > 1 and subtree_bytes.total() > trie_bytes:
            bucket = max(subtree_bytes, key=subtree_bytes.get)
            spilled_buckets.add(bucket)
            del subtree_bytes[bucket]
            for content, terminal in subtrees.pop(bucket).items():
                passthrough += [
                    entry | {"content": content} for entry in terminal.senders
                ]
        yield pa.RecordBatch.from_pylist(passthrough, fields)
    for subtree in subtrees.values():
        resolved = [
            entry | {"keep_id": terminal.smallest, "group_size": terminal.copies}
            for _, terminal in subtree.items()
            for entry in terminal.senders
        ]
        yield pa.RecordBatch.from_pylist(resolved, fields)
