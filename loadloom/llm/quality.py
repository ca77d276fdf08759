"""Quality filtering with weak supervision, using only native Spark expressions.

Each rule votes good or junk, or abstains. No labels are required: expectation-maximisation
estimates each rule's accuracy from the agreement between rules (Dawid and Skene, 1979), and each
document is scored by its posterior probability of being good. A single outlier metric therefore
does not reject a document, as it would if all rules had to pass.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.documents import (
    apply_decisions,
    fingerprint,
    stored,
    select_id_and_text,
)
from loadloom.llm.words import WHITESPACE_CHARS, WORD_PATTERN, extract_words

GOOD, ABSTAIN, JUNK = 1, 0, -1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# The most common function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in a is that it for der die und den von zu das mit "
    "de la le et les des en un du que el y los se del las"
).split()

# Fitting collects one row per distinct vote pattern, so at most 3 ** _MAX_RULES rows.
_MAX_RULES = 12
# Priors for the fit: a pseudo-count of documents per class, and the rule accuracy on each class.
# They prevent label switching and regularise rules that rarely vote.
_PRIOR_DOCUMENTS = 10
_PRIOR_ON_GOOD, _PRIOR_ON_JUNK = 0.95, 0.4
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Rule:
    """A labelling rule defined by two SQL predicates on :func:`compute_text_metrics` columns.

    The rule abstains if neither predicate is true.
    """

    name: str
    good_if: str
    junk_if: str

    def vote(self) -> Column:
        """Return the rule's vote as a column expression."""
        is_junk = F.expr(self.junk_if)
        is_good = F.expr(self.good_if)
        return F.when(is_junk, JUNK).when(is_good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols < 0.05 * n_words", "n_symbols > 0.25 * n_words"),
    Rule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.3 * word_chars",
    ),
    Rule("real_words", "n_non_words < 0.1 * n_words", "n_non_words > 0.3 * n_words"),
    Rule("capitals", "n_shouted < 0.1 * n_words", "n_shouted > 0.4 * n_words"),
    Rule(
        "exclamations",
        "n_exclamations < 0.1 * n_words",
        "n_exclamations > 0.4 * n_words",
    ),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 8",
        "try_divide(word_chars, n_words) NOT BETWEEN 2 AND 14",
    ),
    Rule(
        "function_words",
        "n_function_words > 0.06 * n_words",
        "n_words >= 30 AND n_function_words < 0.02 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct > 2.5 * sqrt(n_words)",
        "n_distinct < 1.5 * sqrt(n_words)",
    ),
    Rule("stutter", "n_stutters < 0.1 * n_words", "n_stutters > 0.3 * n_words"),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and junk documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_junk: tuple[float, ...]

    def evidence(self, rule_idx: int, vote: int) -> float:
        """Return a vote's contribution to the log-odds that the document is good."""
        if vote == GOOD:
            return math.log(self.on_good[rule_idx] / (1 - self.on_junk[rule_idx]))
        if vote == JUNK:
            return math.log((1 - self.on_good[rule_idx]) / self.on_junk[rule_idx])
        return 0.0

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        junk_evidence = -sum(
            self.evidence(rule_idx, vote) for rule_idx, vote in enumerate(votes)
        )
        return self.good_share / (
            self.good_share + (1 - self.good_share) * math.exp(junk_evidence)
        )

    def probability_column(self, votes: Column) -> Column:
        """Return :meth:`probability` as an expression over an array column of votes."""
        junk_evidence = -sum(
            F.when(votes[rule_idx] == vote, self.evidence(rule_idx, vote)).otherwise(
                0.0
            )
            for rule_idx in range(len(self.on_good))
            for vote in (GOOD, JUNK)
        )
        return self.good_share / (
            self.good_share + (1 - self.good_share) * F.exp(junk_evidence)
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Score each document, using rule accuracies fitted on the votes of the whole corpus.

    Returns one row per input row: the :func:`compute_text_metrics` columns, ``votes`` in the order
    of ``rules``, ``quality`` (the posterior), ``base_failed`` and ``kept``. A text with fewer than
    10 words, or over 20% of its words in repeated phrases, is marked ``base_failed`` and is not
    kept regardless of the votes.

    Null or empty text has no words and fails. Long texts are not truncated. The ``min_probability``
    threshold is inclusive. Duplicate rows each count in the fit and get the same result, and a
    null ``doc_id`` is preserved. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"give between 1 and {_MAX_RULES} rules")
    metrics_df = stored(compute_text_metrics(docs), "measures")
    votes_df = metrics_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        votes_df.withColumn("quality", model.probability_column(F.col("votes")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        )
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Drop low-quality rows, preserving all columns. Duplicates are kept or dropped together."""
    return apply_decisions(docs, score_quality(docs), F.count_if("kept"))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute metrics over each full text, with no shuffle and in O(n log n) time for n words.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated 5-grams.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    parsed = select_id_and_text(docs).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct": F.size(F.array_distinct(words)),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_non_words": F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_non_letters": F.regexp_count(
            text, F.lit(rf"[^a-z{WHITESPACE_CHARS}\p{{L}}\p{{M}}]")
        ),
        "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
    }
    return parsed.select(
        "doc_id",
        fingerprint(),
        *(expr.cast("long").alias(name) for name, expr in metrics.items()),
    )


def fit_label_model(
    pattern_counts: dict[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    sorted_counts = sorted(pattern_counts.items())
    model = LabelModel(0.5, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_JUNK,) * n_rules)
    for _ in range(_MAX_ITERATIONS):
        good_counts = {
            votes: count * model.probability(votes) for votes, count in sorted_counts
        }
        junk_counts = {
            votes: count - good_counts[votes] for votes, count in sorted_counts
        }
        sensitivities = [
            _smoothed_accuracy(good_counts, i, GOOD, _PRIOR_ON_GOOD)
            for i in range(n_rules)
        ]
        specificities = [
            _smoothed_accuracy(junk_counts, i, JUNK, _PRIOR_ON_JUNK)
            for i in range(n_rules)
        ]
        # A rule may be uninformative, but a junk vote must never raise a document's score.
        specificities = [
            max(tnr, 1 - tpr) for tnr, tpr in zip(specificities, sensitivities)
        ]
        smoothed_total = sum(pattern_counts.values()) + 2 * _PRIOR_DOCUMENTS
        good_share = (sum(good_counts.values()) + _PRIOR_DOCUMENTS) / smoothed_total
        prev_params = (model.good_share, *model.on_good, *model.on_junk)
        model = LabelModel(good_share, tuple(sensitivities), tuple(specificities))
        if math.dist(prev_params, (good_share, *sensitivities, *specificities)) < 1e-7:
            break
    return model


def _smoothed_accuracy(
    counts: dict[tuple[int, ...], float], rule_idx: int, label: int, prior: float
) -> float:
    n_correct = sum(
        count for votes, count in counts.items() if votes[rule_idx] == label
    )
    n_votes = sum(
        count for votes, count in counts.items() if votes[rule_idx] != ABSTAIN
    )
    return (n_correct + _PRIOR_DOCUMENTS * prior) / (n_votes + _PRIOR_DOCUMENTS)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Coverage is computed from the gaps between their offsets.
    """

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = (F.get(entries, i + offset)["window"] for offset in (-1, 1))
            return entry["window"].isin(*neighbours)

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    # Most texts have no repeats, which distinct hashes confirm without building any n-gram strings.
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    )
    may_repeat = F.when(F.size(words) > REPEAT_WINDOW, F.size(hashes) < F.size(starts))
    ngrams = F.transform(starts, lambda start: F.concat_ws(" ", *get_ngram(start)))
    sorted_ngrams = F.sort_array(
        F.arrays_zip(ngrams.alias("window"), starts.alias("start"))
    )
    return F.when(
        may_repeat,
        _bind_once(_bind_once(sorted_ngrams, find_duplicate_starts), count_covered),
    ).otherwise(0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), func)[0]
