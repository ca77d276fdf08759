"""Regex-based detection and validation of PII in standard formats."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns consume their prefix even if the rest does not match, which avoids
# rescanning a long run from every character. A match only counts if its capture group matched.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points. The end is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by ``PII_KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in ``value`` as integers."""
    return [int(digit) for digit in _DIGIT_PATTERN.findall(value)]


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation. Invalid matches are not retried."""
    has_digit = _DIGIT_PATTERN.search(text)
    return sort_spans(
        [
            Span(kind, *match.span())
            for kind, pattern in _PATTERNS.items()
            if ("@" in text if kind == "email" else has_digit)
            for match in pattern.finditer(text)
            if match[1] and _is_valid(kind, match[0])
        ]
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    if kind == "card":
        digits = extract_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "phone":
        return 10 <= len(extract_digits(value)) <= 15
    return True
