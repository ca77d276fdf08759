"""Pack documents into as few training sequences as possible, without splitting any that fit.

Pieces longer than a third of the capacity fit at most two per sequence and are paired by greedy
matching. Smaller pieces are then placed with best-fit decreasing. Pieces of equal length are
interchangeable, so the packing is planned on the length histogram, whose size is bounded by the
capacity. Each piece then looks up its placement by its rank when sorted by length.
The result is identical to packing the whole corpus on a single machine.
"""

import bisect
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.documents import stored
from loadloom.llm.tokens import tokenize_into_pieces
from loadloom.operators.joins import lookup_join
from loadloom.operators.ranking import with_running_totals


class Placement(NamedTuple):
    """An assignment of ``count`` equal-length pieces to sequences, ``per_sequence`` in each.

    Covers consecutive ranks starting at ``first_rank``, with all pieces sorted by length.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


def pack_documents(
    docs: DataFrame, capacity: int = 4096, **tokenize_kwargs
) -> DataFrame:
    """Tokenize documents with :func:`tokenize_into_pieces` and pack with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_into_pieces(docs, capacity, **tokenize_kwargs), capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each row of ``pieces`` a zero-based ``sequence_id`` and an ``offset`` within it.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; a null or
    out-of-range length raises ``ValueError``. Offsets leave no gaps. Ties on length are broken by
    ``doc_id`` (nulls first) and ``piece``, and duplicate rows are placed separately. Other columns
    are preserved, but an existing ``sequence_id`` or ``offset`` is overwritten. Empty input
    returns no rows.
    """
    sort_cols = ["length", "doc_id", "piece", "number"]
    numbered = pieces.drop("sequence_id", "offset").select(
        *sort_cols[:-1],
        F.monotonically_increasing_id().alias("number"),
        F.struct("*").alias("row"),
    )
    pieces = stored(numbered, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )
    # With as many rank buckets as placements, each piece joins to two placements on average.
    bucket_width = sum(histogram.values()) // max(len(plan), 1) + 1
    buckets_expr = f"sequence(first_rank DIV {bucket_width}, (first_rank + count - 1) DIV {bucket_width})"
    placements = placements.withColumn("bucket", F.explode(F.expr(buckets_expr)))

    ranked = with_running_totals(
        pieces.select(*sort_cols, F.lit(1).alias("rank")), [], sort_cols, ["rank"]
    )
    ranked = ranked.withColumn("bucket", F.expr(f"rank_before DIV {bucket_width}"))
    candidates = lookup_join(
        ranked, placements, ["length", "bucket"], lookup_bytes=4 * plan.nbytes
    )
    assignments = (
        candidates.withColumn("turn", F.col("rank_before") - F.col("first_rank"))
        .filter("turn >= 0 AND turn < count")
        .selectExpr(
            "number",
            "first_sequence + turn DIV per_sequence AS sequence_id",
            "first_offset + turn % per_sequence * length AS offset",
        )
    )
    # This is the only join that shuffles the token ids. The join key is unique on both sides.
    joined = pieces.select("number", "row").join(assignments.hint("merge"), "number")
    return joined.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``lengths``.

    A sequence has no more pieces than tokens, so each collected list is bounded by the capacity.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Each length opens or splits at most a few runs of sequences, and filling a run more than halves
    its remaining capacity, so the plan has O(capacity log capacity) rows regardless of the counts.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = Counter(histogram)
        lengths = sorted(histogram)
        self.end_ranks = dict(zip(lengths, accumulate(map(histogram.get, lengths))))
        self.placements: list[Placement] = []
        self.runs: list[_SequenceRun] = []
        self.opened = 0

    def match_large(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest that fits with it, if any."""
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (self.left[longest] == 1)
            n_fitting = bisect.bisect_right(
                lengths, self.capacity - longest, hi=n_candidates
            )
            pair_counts = Counter(
                [longest, *lengths[max(n_fitting - 1, 0) : n_fitting]]
            )
            run = self.open(
                min(self.left[length] // count for length, count in pair_counts.items())
            )
            for length, count in pair_counts.items():
                run = self.fill(run, length, count)
                if not self.left[length]:
                    lengths.remove(length)
            bisect.insort(self.runs, run)

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of ``length`` using best fit.

        The tightest gap remains the tightest as it shrinks, so it is filled until no more fit.
        """
        while remaining := self.left[length]:
            best_idx = bisect.bisect_left(self.runs, (length,))
            if best_idx < len(self.runs):
                run = self.runs.pop(best_idx)
            else:
                run = self.open(-(-remaining // (self.capacity // length)))
            per_sequence = min(run.gap // length, remaining)
            n_used = min(run.sequences, remaining // per_sequence)
            bisect.insort(
                self.runs,
                self.fill(run._replace(sequences=n_used), length, per_sequence),
            )
            if n_used < run.sequences:
                bisect.insort(
                    self.runs,
                    _SequenceRun(run.gap, run.first + n_used, run.sequences - n_used),
                )

    def open(self, n_sequences: int) -> _SequenceRun:
        self.opened += n_sequences
        return _SequenceRun(self.capacity, self.opened - n_sequences, n_sequences)

    def fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self.end_ranks[length] - self.left[length]
        count = per_sequence * run.sequences
        offset = self.capacity - run.gap
        self.placements.append(
            Placement(length, rank, count, run.first, per_sequence, offset)
        )
        self.left[length] -= count
        return run._replace(gap=run.gap - per_sequence * length)
