"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` with every column unchanged, regardless of its name. Text is
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.documents import stored
from loadloom.llm.exact_dedup import drop_exact_duplicates
from loadloom.llm.mixing import cyclic_weights, mix_documents
from loadloom.llm.near_dedup import drop_near_duplicates
from loadloom.llm.packing import pack_documents
from loadloom.llm.quality import drop_low_quality
from loadloom.sources.tables import get_table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, null and empty text. Duplicate rows pass or fail together."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id.

    Null text is treated as empty. Rows with a null id are excluded from the comparison.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Rows with no words or a null id are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the cyclic source weights 1, 2, 3, 1, ...

    Each row is sampled up to three times and keeps its id. A null source sorts last, null text
    counts as zero words, and duplicate rows are counted separately.
    """
    return mix_documents(
        docs, cyclic_weights(docs, (1, 2, 3)), share=1.0, max_repeats=3
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ``ids`` of every row into sequences of at most 4,096 tokens.

    Duplicate rows are included. Null or empty text yields only the end token. Ties in length are
    broken by id, nulls first.
    """
    return pack_documents(docs, capacity=4096).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
