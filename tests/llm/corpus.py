"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, stored

SYLLABLES = "ba be bi do du fa ge hi ka ko la li mo nu pe ra ri sa ti vo".split()
COMMON_WORDS = "the of and to in a is".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "fingerprint key row rows copies kept size count node tokens words lines spans start length "
    "offset piece content payload shard block weight target score removed wanted col _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate language-like text that shares no long passage with text from other seeds."""
    rng = random.Random(seed)
    words = (
        rng.choice(COMMON_WORDS) if rng.random() < 0.25 else generate_word(rng)
        for _ in range(num_words)
    )
    return " ".join(words)


def generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = generate_word(rng)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: dict | list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that test for name collisions."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return add_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("unrelated")))


def make_edge_case_texts() -> dict[int, str | None]:
    """Build null, empty, blank, tiny, non-ASCII, repetitive and long texts, with boundary IDs."""
    texts = [None, "", " \t\r\n", "one", "Two\x0bwords", "naïve café 😀 \x1f ÉCOLE x"]
    texts += ["again " * 3000, generate_text(900, 30_000), "x" * 200_000, None]
    return dict(zip([-(2**63), *range(9001, 9009), 2**63 - 1], texts))


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` into a dict keyed by ``doc_id``, which must be unique."""
    table = df.select("doc_id", *columns).toArrow()
    rows_by_id = {
        row[0]: row[1:] for row in zip(*map(pa.ChunkedArray.to_pylist, table.columns))
    }
    assert len(rows_by_id) == len(table)
    return rows_by_id
