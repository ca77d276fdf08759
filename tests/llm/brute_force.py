"""Brute-force reference implementations of the operators over ``{doc_id: text}`` dicts."""

import bisect
import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction

PII_TYPES = ["email", "ip", "card", "phone"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return list(zip(*(tokens[offset:] for offset in range(width))))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_exact_duplicate_groups(texts: dict) -> dict[int, tuple[int, int, bool, str]]:
    normalized = {
        i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in texts.items()
    }
    groups = defaultdict(list)
    for doc_id in sorted(normalized):
        groups[normalized[doc_id]].append(doc_id)
    return {
        doc_id: (ids[0], len(ids), doc_id == ids[0], sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    }


def find_near_duplicate_groups(
    texts: dict, width: int, threshold: str
) -> dict[int, tuple[int, int]]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    parent = {}
    min_jaccard = Fraction(threshold)

    def find_root(doc_id: int) -> int:
        while parent.get(doc_id, doc_id) != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, text in texts.items():
        tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
        shingles = shingle_sets[doc_id] = set(ngrams(tokens, min(width, len(tokens))))
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if overlap * min_jaccard.denominator >= min_jaccard.numerator * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                low, high = sorted([find_root(doc_id), find_root(other_id)])
                parent[high] = low
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: (len(shingle_sets[doc_id]), find_root(doc_id)) for doc_id in texts}


def without_repeats(texts: dict, width: int) -> dict[int, tuple[int, int, str]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        doc_ngrams = ngrams(tokens, width)
        removed_positions = {
            pos + i
            for pos, ngram in enumerate(doc_ngrams)
            if ngram in seen
            for i in range(width)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        )
        result[doc_id] = (len(tokens), len(removed_positions), deduped_text)
        seen.update(doc_ngrams)
    return result


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    doc_ngrams = ngrams(tokens, 5)
    counts = Counter(doc_ngrams)
    repeat_starts = [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
    num_repeated = len({pos + i for pos in repeat_starts for i in range(5)})
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
        len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens),
    )


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_luhn_valid(digits: str) -> bool:
        doubled = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        return sum(map(int, doubled)) % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for pii_type, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 14 <= len(digits) <= 19
                    and is_luhn_valid(digits)
                )
                or (pii_type == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def compute_packing_padding(lengths: list[int], capacity: int) -> list[int]:
    """Return each sequence's padding after pairing large items and best-fit packing the rest."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    paddings = []
    while large_lengths:
        remaining = capacity - large_lengths.pop()
        if num_candidates := bisect.bisect_right(large_lengths, remaining):
            remaining -= large_lengths.pop(num_candidates - 1)
        bisect.insort(paddings, remaining)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        best_fit_idx = bisect.bisect_left(paddings, length)
        bisect.insort(
            paddings,
            (paddings.pop(best_fit_idx) if best_fit_idx < len(paddings) else capacity)
            - length,
        )
    return paddings
