"""PII detection using regex patterns for standard formats and a trained tagger for the rest.

The tagger scans every character of every text. It adds values that no pattern covers, such as
national phone numbers, obfuscated email addresses and mistyped card numbers, and never removes
a pattern match.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import map_chunks
from loadloom.llm.documents import deterministic_sample, select_id_and_text, uniform
from loadloom.llm.pii_examples import SPANS_TYPE, generate_labelled_examples
from loadloom.llm.pii_patterns import (
    PII_KINDS,
    Span,
    extract_digits,
    sort_spans,
    find_pattern_spans,
)
from loadloom.llm.tagger import MARGIN, Tagger, encode_symbols, train
from loadloom.sources.tables import conform_to_schema

_MIN_DIGITS = {"ip": 4, "card": 13, "phone": 9}
_MIN_CHARS = 7
_AT_SIGN_PATTERN = re.compile(r"\w ?(@|[\[(]at[\])]) ?\w", re.IGNORECASE)


def train_tagger(
    labelled: DataFrame,
    sample_size: int = 2000,
    sample_chars: int = 4000,
    steps: int = 400,
    seed: int = 0,
) -> Tagger:
    """Train a PII tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Training uses a bounded, hash-based sample: the first ``sample_chars`` characters of each of
    ``sample_size`` rows. Rows with null text or spans, spans with a null field, and spans of
    unknown kinds are skipped. A tagger trained without any spans detects nothing.
    """
    valid_df = conform_to_schema(
        labelled, {"text": "string", "spans": SPANS_TYPE}, "labelled texts"
    ).dropna()
    sample = valid_df.select(
        uniform(F.lit(seed), "text", "spans").alias("draw"),
        F.left("text", F.lit(sample_chars)),
        F.filter(
            "spans",
            lambda span: span["start"].between(0, sample_chars) & (span["end"] > 0),
        ),
    )
    symbols = [np.empty(0, np.uint8)]
    tags = [np.empty(0, np.uint8)]
    for _, text, spans in deterministic_sample(
        sample.toDF("draw", "text", "spans"), sample_size
    ).collect():
        char_tags = np.zeros(len(text), np.uint8)
        for kind, start, end in spans:
            if kind in PII_KINDS:
                char_tags[start:end] = PII_KINDS.index(kind) + 1
        symbols.append(np.pad(encode_symbols(text), (0, MARGIN)))
        tags.append(np.pad(char_tags, (0, MARGIN)))
    return train(
        np.concatenate(symbols), np.concatenate(tags), len(PII_KINDS) + 1, steps, seed
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None = None, redact: bool = False
) -> DataFrame:
    """Detect emails, IP addresses, and card and phone numbers in each full text, with no shuffle.

    Returns one row per input row: ``doc_id``, ``base_spans`` (pattern matches) and ``spans``
    (pattern matches plus tagger spans), with spans sorted by start and then ``PII_KINDS`` order.
    If ``redact`` is set, also returns ``text`` with each span replaced by ``[kind]``. If no
    ``tagger`` is given, one is trained on :func:`generate_labelled_examples` applied to ``docs``.

    Null or empty text has no spans. Pattern matches of different kinds may overlap; a tagger span
    that overlaps any of them is dropped. Rows are processed independently, so duplicate rows and
    null ids pass through. Other columns are ignored, and empty input returns no rows.
    """
    tagger = tagger or train_tagger(generate_labelled_examples(docs))
    schema = (
        f"doc_id long, base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
        + ", text string" * redact
    )
    return map_chunks(
        select_id_and_text(docs),
        partial(_detect_pii_in_chunk, tagger=tagger, redact=redact),
        schema,
    )


def _detect_pii_in_chunk(chunk: pa.RecordBatch, tagger: Tagger, redact: bool) -> dict:
    texts = chunk["text"].to_pylist()
    tagger_spans = [[] for _ in texts]
    for row_idx, tag, start, end in tagger.spans(texts).tolist():
        tagger_spans[row_idx].append(Span(PII_KINDS[tag - 1], start, end))
    base_spans = [find_pattern_spans(text) for text in texts]
    spans = list(map(_reconcile_spans, texts, base_spans, tagger_spans))
    result = {"base_spans": base_spans, "spans": spans}
    return (
        result | {"text": list(map(_redact_spans, texts, spans))} if redact else result
    )


def _reconcile_spans(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return base
    adjacent_groups = [[tagged[0]]]
    for span in tagged[1:]:
        if span.start == adjacent_groups[-1][-1].end:
            adjacent_groups[-1].append(span)
        else:
            adjacent_groups.append([span])
    base_mask = np.zeros(len(text), bool)
    for span in base:
        base_mask[span.start : span.end] = True
    candidates = [_merge_adjacent_spans(group, text) for group in adjacent_groups]
    candidates = [
        span for span in candidates if not base_mask[span.start : span.end].any()
    ]
    return sort_spans(
        base + [span for span in candidates if _is_plausible_pii(span, text)]
    )


def _merge_adjacent_spans(spans: list[Span], text: str) -> Span:
    """Merge adjacent spans, using the longest span's kind and trimming surrounding whitespace."""
    kind = max(spans, key=lambda span: span.end - span.start).kind
    start, end = spans[0].start, spans[-1].end
    value = text[start:end]
    return Span(kind, end - len(value.lstrip()), start + len(value.rstrip()))


def _is_plausible_pii(span: Span, text: str) -> bool:
    """Reject word fragments and values too short or malformed for their kind to identify anyone."""
    value = text[span.start : span.end]
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    if len(value) < _MIN_CHARS or any(
        c.isascii() and c.isalnum() for c in adjacent_chars
    ):
        return False
    if span.kind == "email":
        return bool(_AT_SIGN_PATTERN.search(value))
    if span.kind == "ip" and value.count(".") + value.count(":") < 3:
        return False
    return len(extract_digits(value)) >= _MIN_DIGITS[span.kind]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
