"""Reports that run each operator on a full table in ``data_dir`` and return one row per item.

Reports contain digests in place of the texts, spans and token ids that the operators return, so
runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.exact_dedup import find_exact_duplicates
from loadloom.llm.language import fit_dictionaries, identify_languages
from loadloom.llm.licenses import scan_licenses
from loadloom.llm.mixing import cyclic_weights, plan_mix
from loadloom.llm.near_dedup import find_near_duplicates
from loadloom.llm.packing import pack_pieces
from loadloom.llm.pii import find_personal_data
from loadloom.llm.pii_patterns import PII_KINDS
from loadloom.llm.quality import score_quality
from loadloom.llm.substring_dedup import remove_repeated_passages
from loadloom.llm.tokens import tokenize_into_pieces
from loadloom.llm.warc import read_warc, write_warc
from loadloom.sources.storage import new_scratch_path
from loadloom.sources.tables import get_table_path


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match count per PII kind, and all ``spans`` as a string."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(_format_spans("base_spans", "kind"), 256).alias("base_sha256"),
        _format_spans("spans", "kind").alias("spans"),
        (F.size("spans") - F.size("base_spans")).cast("long").alias("n_added"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their spans, and differences from the reference text."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("findings").cast("long").alias("n_findings"),
        F.array_join("licenses", ",").alias("licenses"),
        _format_spans("findings", "license").alias("spans"),
        F.array_max("findings.saving").alias("best_saving"),
        F.array_join(F.flatten("findings.differences"), ",").alias("differences"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (3-word shingles, 85% Jaccard threshold)."""
    docs = _read_documents(spark, data_dir)
    return find_near_duplicates(docs, shingle_words=3, threshold=0.85).drop(
        "fingerprint"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing 13-grams seen in an earlier document."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=13
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's placement in a sequence of at most 4,096 tokens."""
    pieces = tokenize_into_pieces(_read_documents(spark, data_dir), capacity=4096)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096
    )


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix with source weights cycling 1, 2, 3."""
    docs = _read_documents(spark, data_dir)
    plan = plan_mix(docs, cyclic_weights(docs, (1, 2, 3)), share=1.0, max_repeats=3)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics, filter decision, and probability of being good."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(_read_documents(spark, data_dir))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with identical text after whitespace normalisation."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("fingerprint")


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's record after a round trip through WARC files in shared storage."""
    path = new_scratch_path(spark, "warc")
    write_warc(
        spark.read.parquet(get_table_path(data_dir, "pages")),
        path,
        min_revisit_bytes=1000,
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_warc(spark, path).select(*columns)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, training on two thirds of the labels.

    ``held_out`` marks the remaining third, and ``rejected`` marks low-confidence predictions.
    """
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_languages(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        "score",
        "margin",
        (F.col("lang") != F.col("closest")).alias("rejected"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def _format_spans(spans_col: str, label_field: str) -> Column:
    parts = F.transform(
        spans_col,
        lambda span: F.concat_ws(":", span[label_field], span.start, span.end),
    )
    return F.array_join(parts, ",")
