"""Word utilities for Spark columns and Arrow arrays. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.llm.batches import lengths_to_offsets

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)


def extract_words(text: Column) -> Column:
    """Split a text column into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


class Words(NamedTuple):
    """A flat array of words from multiple texts, with each text's start offset and word count."""

    values: pa.Array
    starts: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split a batch of ``texts`` into words. Null text yields no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    values = token_lists.flatten()
    is_word = pc.binary_length(values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    values = values if is_word.all() else values.filter(is_word)
    return Words(values, offsets[:-1], np.diff(offsets))


def join_words(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join ``values`` into space-separated texts, where text ``i`` has ``counts[i]`` words."""
    word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(counts), values)
    return pc.binary_join(word_lists, pa.scalar(" ", values.type))


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = values.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive ``hashes``, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = np.full(count, width, np.uint64)
    for shift in range(width):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += hashes[shift : shift + count]
    ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 30)) * _FIRST_MIX
    ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 27)) * _SECOND_MIX
    return ngram_hashes ^ (ngram_hashes >> 31)
