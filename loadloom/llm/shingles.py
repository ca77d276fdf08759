"""Task-local shingling, MinHash signatures, and pairwise comparison of a bounded number of sets."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.kernels.graph import component_roots
from loadloom.llm.batches import run_bounds
from loadloom.llm.words import hash_ngrams, split_words, hash_strings

SIGNATURE_LENGTH = 128
TOKEN_BYTES = 4

_MULTIPLIERS = (
    hash_ngrams(np.arange(SIGNATURE_LENGTH, dtype=np.uint64), 1) | 1
).astype(np.uint32)
_SHINGLE_BATCH_SIZE = 1024
_LOWEST_BIT_OF_EACH_NIBBLE = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.values)
    ngram_hashes = hash_ngrams(word_hashes, width)
    sets = []
    for start, count in zip(words.starts.tolist(), words.counts.tolist()):
        if count >= width:
            shingles = np.sort(ngram_hashes[start : start + count - width + 1])
            sets.append(shingles[run_bounds(shingles)[:-1]])
        else:
            sets.append(hash_ngrams(word_hashes[start : start + count], max(count, 1)))
    return sets


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    """
    signature = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        np.minimum(
            signature, (_MULTIPLIERS[:, None] * batch).min(axis=1), out=signature
        )
    return signature


def b_bit_sketch(signature: np.ndarray) -> bytes:
    """Pack the low 4 bits of each MinHash value (Li and König, 2010), enough to prune most pairs."""
    nibbles = (signature & 15).astype(np.uint8)
    return (nibbles[::2] << 4 | nibbles[1::2]).tobytes()


def agreement_distribution(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching signature positions at this similarity."""
    return np.array(
        [
            math.comb(SIGNATURE_LENGTH, k)
            * similarity**k
            * (1 - similarity) ** (SIGNATURE_LENGTH - k)
            for k in range(SIGNATURE_LENGTH + 1)
        ]
    )


def find_candidate_roots(
    nodes: np.ndarray,
    sizes: np.ndarray,
    sketches: np.ndarray,
    threshold: Fraction,
    least: int,
) -> np.ndarray:
    """Link candidate pairs within each node and map each row to the first row of its component.

    A pair is a candidate if its set sizes allow a similarity of ``threshold`` and its sketches
    match in ``least`` or more positions.
    """
    src_rows, dst_rows = [], []
    rows = np.arange(len(nodes))
    for offset in itertools.count(1):
        rows = rows[rows + offset < len(nodes)]
        rows = rows[nodes[rows] == nodes[rows + offset]]
        min_sizes, max_sizes = np.sort([sizes[rows], sizes[rows + offset]], axis=0)
        candidates = rows[
            min_sizes * threshold.denominator >= max_sizes * threshold.numerator
        ]
        diff_bits = sketches[candidates] ^ sketches[candidates + offset]
        diff_bits |= diff_bits >> 2
        diff_bits = (diff_bits | diff_bits >> 1) & _LOWEST_BIT_OF_EACH_NIBBLE
        candidates = candidates[
            np.bitwise_count(diff_bits).sum(axis=1) <= SIGNATURE_LENGTH - least
        ]
        src_rows.append(candidates)
        dst_rows.append(candidates + offset)
        if not len(rows):
            break
    return component_roots(
        np.concatenate(src_rows), np.concatenate(dst_rows), len(nodes)
    )


def find_verified_roots(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Link ``sets`` by exact Jaccard similarity and map each to the first set of its component."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_bounds(shingles[order]))
    # Only shingles shared by at least two sets get a column in the incidence matrix.
    rows = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for first_col in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [first_col, first_col + _SHINGLE_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sets), min(len(doc_freqs) - first_col, _SHINGLE_BATCH_SIZE)),
            np.float32,
        )
        incidence[rows[start:end], columns[start:end] - first_col] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    adjacency = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return component_roots(*np.nonzero(np.triu(adjacency, 1)), len(sets))
