"""License detection using conditional compression.

Each text block around a license keyword (a cue) is compressed once per template, with the template
as a raw zstandard dictionary. More overlap gives better compression, regardless of offset or line
wrapping. Compression cannot distinguish "version 2" from "version 3", so the top candidates are
then diffed word by word and accepted only if no difference changes the meaning.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import map_chunks
from loadloom.llm.documents import select_id_and_text
from loadloom.llm.license_templates import LicenseTemplate, standard_templates

CUE_PATTERN = (
    r"licen[cs]|copyright|permission|redistribut|reserved|domain|commons|cc[ -]by"
)

_FINDINGS_TYPE = (
    "array<struct<license: string, start: int, end: int, saving: double, "
    "differences: array<string>>>"
)
_TERM_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
# Negations, and terms that distinguish one license or its conditions from another.
_NEGATIONS = frozenset("not no non never neither nor".split())
_SIGNIFICANT_TERMS = _NEGATIONS | frozenset(
    "only except without later commercial noncommercial sharealike noderivatives sell modify "
    "mit apache bsd isc mpl mozilla unlicense gnu gpl lgpl agpl lesser affero cc by nc nd sa "
    "rights reserved".split()
)
# Negative zstandard levels leave literals uncompressed, so only matches affect the output size.
_ZSTD_LEVEL = -1
_PADDING = b"." * 32
_MAX_CANDIDATES = 6
_MIN_CONTEXT = 12
_NEGATION_WINDOW = 4


class LicenseMatch(NamedTuple):
    """A verified match, with code point offsets, normalized compression saving and differences."""

    license: str
    start: int
    end: int
    saving: float
    differences: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cues: str = CUE_PATTERN,
    max_difference: float = 0.25,
) -> DataFrame:
    """Find license statements in each document's full text, without a shuffle.

    Returns one row per input row: ``doc_id``, ``findings`` sorted by start offset, and their
    distinct ``licenses``. Differences are formatted as ``template words>text words``.
    ``max_difference`` is the fraction of a template's words that may differ; versions, names and
    negations must match. Each template must match ``cues``, a case-insensitive regular expression.

    Null or empty texts have no findings, and long texts are scanned in blocks without truncation.
    Ties go to the earlier template. Rows are scanned independently, so duplicates and null ids
    pass through. Other columns are ignored, and empty input returns no rows.
    """
    templates = standard_templates() if templates is None else list(templates)
    for template in templates:
        if not re.search(cues, template.text, re.IGNORECASE):
            raise ValueError(f"no cue leads to a template of {template.license}")
    scanner = _LicenseScanner(templates, cues, max_difference)
    scanned = map_chunks(
        select_id_and_text(docs), scanner, f"doc_id long, findings {_FINDINGS_TYPE}"
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct("findings.license"))
    )


class _CompiledTemplate:
    """A template preprocessed for dictionary compression and term-level diffing."""

    def __init__(self, template: LicenseTemplate, baseline: zstandard.ZstdCompressor):
        self.license = template.license
        self.terms = _normalize_terms(_TERM_PATTERN.findall(template.text))
        content = f" {' '.join(self.terms)} ".encode()
        dictionary = zstandard.ZstdCompressionDict(
            content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(_ZSTD_LEVEL, dictionary)
        data = _encode_block(self.terms)
        self.most_saved = max(
            len(baseline.compress(data)) - len(self.compressor.compress(data)), 1
        )

    def compare(
        self, block: list[str]
    ) -> tuple[int, int, list[tuple[list[str], list[str]]]]:
        """Return the template's span in ``block`` and the (expected, actual) terms that differ."""
        anchor = SequenceMatcher(
            None, self.terms, block, autojunk=False
        ).find_longest_match()
        margin = len(self.terms) // 4 + 1
        offset = max(anchor.b - anchor.a - margin, 0)
        window = block[offset : anchor.b - anchor.a + len(self.terms) + margin]
        opcodes = SequenceMatcher(
            None, self.terms, window, autojunk=False
        ).get_opcodes()
        equal_ops = [op for op in opcodes if op[0] == "equal"] or opcodes
        start, end = equal_ops[0][3], equal_ops[-1][4]
        edits = [
            (self.terms[i1:i2], window[max(j1, start) : min(j2, end)])
            for tag, i1, i2, j1, j2 in opcodes
            if tag != "equal"
        ]
        return offset + start, offset + end, [edit for edit in edits if any(edit)]


@dataclass
class _LicenseScanner:
    templates: list[LicenseTemplate]
    cues: str
    max_difference: float

    @cached_property
    def plain(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(_ZSTD_LEVEL)

    @cached_property
    def wordings(self) -> list[_CompiledTemplate]:
        return [_CompiledTemplate(template, self.plain) for template in self.templates]

    @cached_property
    def reach(self) -> int:
        """Context radius in terms, covering the longest run without a cue in any template."""
        splits = (
            re.split(f"(?i:{self.cues})", template.text) for template in self.templates
        )
        gap_lengths = (
            len(_TERM_PATTERN.findall(gap or "")) for gaps in splits for gap in gaps
        )
        return max([_MIN_CONTEXT, *gap_lengths])

    def __call__(self, chunk: pa.RecordBatch) -> dict:
        cue_mask = pc.match_substring_regex(
            chunk["text"], self.cues, ignore_case=True
        ).to_pylist()
        rows = zip(chunk["text"], cue_mask)
        return {
            "findings": [
                self.scan(text.as_py()) if has_cue else [] for text, has_cue in rows
            ]
        }

    def scan(self, text: str) -> list[LicenseMatch]:
        term_matches = list(_TERM_PATTERN.finditer(text))
        terms = _normalize_terms(term_match[0] for term_match in term_matches)
        findings, matched_positions = [], set()
        pending = list(self.blocks(terms))[::-1]
        while pending:
            block_start, block_end = pending.pop()
            if not (best_match := self.best_wording(terms[block_start:block_end])):
                continue
            start = block_start + best_match.start
            end = block_start + best_match.end
            # The text on either side of the match may contain another license.
            pending += [(end, block_end), (block_start, start)]
            char_start = term_matches[start].start()
            char_end = term_matches[end - 1].end()
            prefix = text[
                term_matches[max(start - _NEGATION_WINDOW, 0)].start() : char_start
            ]
            if matched_positions.isdisjoint(range(start, end)) and not _has_negation(
                prefix
            ):
                matched_positions.update(range(start, end))
                findings.append(best_match._replace(start=char_start, end=char_end))
        return sorted(findings, key=lambda finding: finding.start)

    def blocks(self, terms: list[str]) -> Iterator[tuple[int, int]]:
        """Yield term ranges around cues, splitting long ones with overlap to keep matches whole."""
        joined = " ".join(terms)
        spans = []
        term_index = 0
        offset = 0
        for cue in re.finditer(self.cues, joined, re.IGNORECASE):
            term_index = term_index + joined.count(" ", offset, cue.start())
            offset = cue.start()
            if not spans or term_index - self.reach > spans[-1][1]:
                spans.append([max(term_index - self.reach, 0), 0])
            spans[-1][1] = min(term_index + self.reach + 1, len(terms))
        overlap = 2 * max(
            [_MIN_CONTEXT, *(len(template.terms) for template in self.wordings)]
        )
        for span_start, span_end in spans:
            for start, end in pairwise(
                [*range(span_start, span_end, 2 * overlap), span_end]
            ):
                yield start, min(end + overlap, span_end)

    def best_wording(self, block: list[str]) -> LicenseMatch | None:
        """Shortlist templates by compression saving and return the best verified match, if any."""
        content = _encode_block(block)
        if not re.search(self.cues, content.decode(), re.IGNORECASE):
            return None
        baseline_size = len(self.plain.compress(content))
        savings = [
            (baseline_size - len(template.compressor.compress(content)))
            / template.most_saved
            for template in self.wordings
        ]
        cutoff = min(sorted(savings, reverse=True)[:_MAX_CANDIDATES], default=0)
        best_match, best_score = None, 0
        for template, saving in zip(self.wordings, savings):
            if saving < cutoff or saving <= 0:
                continue
            start, end, edits = template.compare(block)
            num_changed = sum(max(map(len, edit)) for edit in edits)
            exceeds_tolerance = num_changed > self.max_difference * len(template.terms)
            if exceeds_tolerance or any(
                _is_significant_difference(*edit) for edit in edits
            ):
                continue
            if (score := len(template.terms) - 2 * num_changed) > best_score:
                diffs = [">".join(map(" ".join, edit)) for edit in edits]
                best_match = LicenseMatch(
                    template.license, start, end, min(saving, 1.0), diffs
                )
                best_score = score
        return best_match


def _normalize_terms(words) -> list[str]:
    return [_CANONICAL_SPELLINGS.get(word, word) for word in map(str.lower, words)]


def _encode_block(terms: list[str]) -> bytes:
    """Encode and pad terms, as zstandard stores tiny inputs raw and skips the last few bytes."""
    return f" {' '.join(terms)} ".encode() + _PADDING


def _is_significant_difference(expected: list[str], actual: list[str]) -> bool:
    """Check for a changed number or significant term. Inserted numbers pass as clause numbering."""
    has_number = any(term[0].isdigit() for term in expected + actual)
    return bool(expected and has_number) or not _SIGNIFICANT_TERMS.isdisjoint(
        expected + actual
    )


def _has_negation(prefix: str) -> bool:
    last_sentence = re.split(r"[.;!?]", prefix)[-1]
    return not _NEGATIONS.isdisjoint(
        _normalize_terms(_TERM_PATTERN.findall(last_sentence))
    )
