"""Compression-based language identification.

A sample of each language serves as a raw-content zstandard dictionary. A text is compressed with
each dictionary and assigned the language with the smallest output (Benedetto et al., 2002).
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import map_chunks
from loadloom.llm.documents import select_id_and_text, uniform
from loadloom.sources.tables import conform_to_schema

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_MODEL_BYTES = 16 * 2**20
_EXCERPT_CHARS = 1000
# Compress blocks independently, or back-references within a long text would outweigh the dictionary.
_BLOCK_BYTES = 4096
# This strategy leaves literals uncompressed. With entropy coding, short matches can cost more than
# literals, which would favor the wrong dictionary.
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 17,
    "window_log": 19,
    "chain_log": 16,
    "search_log": 1,
}
_IGNORED_BYTES = bytes(
    b for b in range(128) if not (chr(b).isalpha() or chr(b).isspace())
)


def fit_dictionaries(
    labelled: DataFrame, dictionary_bytes: int = 256 * 2**10
) -> dict[str, bytes]:
    """Build a compression dictionary per ``lang`` in ``labelled``, most frequent language first.

    Collects a bounded sample, selected by text hash: about twice ``dictionary_bytes`` per language,
    or less if the dictionaries would exceed 16 MiB in total. Rows with a null ``lang`` or no
    letters are skipped, and texts are deduplicated. Raises ``ValueError`` for over 1,000 labels.
    """
    examples = conform_to_schema(
        labelled, {"text": "string", "lang": "string"}, "labelled texts"
    )
    examples = examples.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = examples.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")
    )
    counts = dict(counts.orderBy(F.desc("texts"), "lang").take(_MAX_LANGUAGES + 1))
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not counts:
        return {}

    max_bytes = min(dictionary_bytes, _MODEL_BYTES // len(counts))
    samples_per_lang = 2 * math.ceil(max_bytes / _EXCERPT_CHARS)
    text_count = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))[
        F.col("lang")
    ]
    # Approximate rank of the text within its language, ordered by hash.
    rank = uniform("text") * text_count
    sample = (
        examples.select(
            rank.alias("rank"), "lang", F.left("text", F.lit(_EXCERPT_CHARS))
        )
        .filter(F.col("rank") < samples_per_lang)
        .distinct()
        .orderBy("rank", "lang")
        .take(2 * samples_per_lang * len(counts))
    )
    excerpts = defaultdict(list)
    for _, lang, excerpt in sample:
        excerpts[lang].append(_normalize_text(excerpt))
    return {lang: b" ".join(excerpts[lang])[:max_bytes] for lang in counts}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify each document's language from its full text, without a shuffle.

    Returns one row per input row: ``doc_id``, ``closest`` (the language that compresses best),
    ``score`` (0 to 1), ``margin`` (relative size reduction over the runner-up) and ``lang`` (the
    closest language, or ``und`` if the margin is below ``min_margin``).

    Texts that are null, empty or have no letters get ``und`` in both columns and a score of 0, as
    do all texts if there are no dictionaries. On a tie, ``closest`` is the earlier dictionary and
    ``lang`` is ``und``. Rows are classified independently, so duplicates and null ids pass through.
    Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, closest string, score double, margin double"
    scored = map_chunks(
        select_id_and_text(docs), _LanguageClassifier(dictionaries), schema
    )
    confident_lang = F.when(F.col("margin") >= min_margin, F.col("closest"))
    return scored.withColumn("lang", confident_lang.otherwise(UNDETERMINED))


@dataclass
class _LanguageClassifier:
    dictionaries: dict[str, bytes]

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
        compressors = []
        for content in self.dictionaries.values():
            raw_dict = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            raw_dict.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=raw_dict, compression_params=params
            )
            compressors.append(compressor)
        return compressors

    def __call__(self, chunk: pa.RecordBatch) -> dict:
        closest, scores, margins = zip(*map(self.classify, chunk["text"].to_pylist()))
        return {"closest": closest, "score": scores, "margin": margins}

    def classify(self, text: str) -> tuple[str, float, float]:
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        content = _normalize_text(text)
        blocks = [
            content[i : i + _BLOCK_BYTES] for i in range(0, len(content), _BLOCK_BYTES)
        ]
        sizes = [
            sum(len(cctx.compress(block)) for block in blocks)
            for cctx in self.compressors
        ]
        best, runner_up, *_ = sorted([*sizes, math.inf])
        # Each additional compressed byte halves a language's relative likelihood.
        score = 1 / np.exp2(best - np.array(sizes)).sum()
        return (
            list(self.dictionaries)[sizes.index(best)],
            float(score),
            1 - best / runner_up,
        )


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(None, _IGNORED_BYTES)
