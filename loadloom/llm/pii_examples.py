"""Generate labelled spans from an unlabelled corpus, so the tagger can train on in-domain text.

Excerpts are labelled with the regex patterns. Those without a match get synthetic values inserted
between words: PII in formats the patterns miss, and hard negatives such as dates and hashes that
must not be flagged.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import map_chunks
from loadloom.llm.documents import (
    deterministic_sample,
    stored,
    select_id_and_text,
    uniform,
)
from loadloom.llm.pii_patterns import Span, sort_spans, find_pattern_spans

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Templates for each PII kind, with non-PII values under None. Placeholders: D = digit, H = hex
# digit, B = integer from 0 to 255, W = word from the excerpt, T = top-level domain.
_VALUE_FORMATS = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "WDD@W.W.T",
        "W.DD@WD.W.T",
        "W_W@W-W.T",
        "W[at]W.T",
        "W(at)W.T",
        "W [at] W [dot] T",
        "W (at) W (dot) T",
    ],
    "ip": ["B.B.B.B", "B.B.B.B", "B[.]B[.]B[.]B", "HHHH:HHH:HHHH:H:HHHH:HHHH:HHH:HHHH"],
    "card": [
        "DDDDDDDDDDDDDDDD",
        "DDDD DDDD DDDD DDDD",
        "DDDD-DDDD-DDDD-DDDD",
        "DDDD DDDDDD DDDDD",
    ],
    "phone": [
        "+D (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DDDDDDDDDDD",
        "(DDD) DDD-DDDD",
        "(DDD) DDD DDDD",
        "DDD-DDD-DDDD",
        "D-DDD-DDD-DDDD",
        "0D DD DD DD DD",
    ],
    None: [
        "D",
        "DD",
        "DDD",
        "19DD",
        "20DD",
        "DDDDD",
        "DDDDDD",
        "D.D",
        "D.D.DD",
        "DD.DD",
        "D,DDD,DDD",
        "$DDD.DD",
        "DD%",
        "20DD-0D-DD",
        "DD/DD/20DD",
        "DD.0D.20DD",
        "DD:DD:DD",
        "19DD-20DD",
        "(20DD)",
        "DDD-DDD",
        "@W",
        "W.T",
        "W-D.D",
        "#DDDD",
        "[W]",
        "(W)",
        "HHHHHHHH",
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
        'W = "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"',
    ],
}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "co.uk")
_EXCERPT_CHARS = 600
_WORDS_BETWEEN = 14


def generate_labelled_examples(
    docs: DataFrame, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` from a hash-based sample of ``sample_size`` excerpts.

    A smaller corpus is oversampled to keep the training set size constant.
    """
    excerpts = select_id_and_text(docs).select(
        uniform(F.lit(seed), "doc_id", "text").alias("draw"),
        F.left("text", F.lit(_EXCERPT_CHARS)).alias("text"),
    )

    def label_chunk(chunk) -> dict:
        texts = chunk["text"].to_pylist()
        rng = random.Random(seed)
        examples = [
            _generate_example(texts[i % len(texts)], rng) for i in range(sample_size)
        ]
        return dict(zip(("text", "spans"), zip(*examples)))

    sample = deterministic_sample(excerpts, sample_size)
    max_sample_bytes = 8 * _EXCERPT_CHARS * sample_size
    return stored(
        map_chunks(
            sample, label_chunk, f"text string, spans {SPANS_TYPE}", max_sample_bytes
        ),
        "labels",
    )


def _generate_example(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    vocabulary = re.findall("[A-Za-z]{2,10}", excerpt) or ["name"]
    generators = {
        "D": lambda: rng.choice(string.digits),
        "H": lambda: f"{rng.randrange(16):x}",
        "B": lambda: str(rng.randrange(256)),
        "W": lambda: rng.choice(vocabulary),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    if pattern_spans := find_pattern_spans(excerpt):
        return excerpt, pattern_spans
    words = excerpt.split(" ")
    insert_positions = set(
        rng.sample(range(len(words)), len(words) // _WORDS_BETWEEN + 1)
    )
    text, spans = "", []
    for position, word in enumerate(words):
        if position in insert_positions:
            kind = rng.choice([*_VALUE_FORMATS, None, None])
            value = re.sub(
                "[DHBWT]",
                lambda match: generators[match[0]](),
                rng.choice(_VALUE_FORMATS[kind]),
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
        text += word + " "
    return text[:-1], sort_spans(spans)
