"""Helpers for selecting operator input columns and applying operator decisions to full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.operators.joins import lookup_join
from loadloom.session import settings
from loadloom.sources.storage import write_scratch_table
from loadloom.sources.tables import conform_to_schema

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes empty."""
    return conform_to_schema(
        docs, {"doc_id": "bigint", "text": "string"}, "documents"
    ).fillna({"text": ""})


def fingerprint(columns: Sequence[str] = ("text",)) -> Column:
    """Hash ``columns`` so that decisions can be joined to rows with a null or duplicate ``doc_id``."""
    values = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    return F.xxhash64(*values).alias("fingerprint")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**53)) / 2**53


def deterministic_sample(rows: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the lowest :func:`uniform` ``draw``.

    Rows are prefiltered, or every task would send ``sample_size`` rows to the final top-k task.
    """
    candidates = rows.filter(F.col("draw") * rows.count() < 2 * sample_size)
    return candidates.distinct().orderBy("draw").limit(sample_size)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` to shared scratch storage and let Spark clean up upstream shuffle files.

    Arrow batches are kept small because they are allocated outside the executor's heap.
    """
    with settings(rows.sparkSession, _STEP_SETTINGS):
        return write_scratch_table(rows, label)


def apply_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    copies_expr: Column,
    fingerprint_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Drop or replicate rows of ``docs`` according to ``decisions``, preserving all columns.

    ``decisions`` holds each row's ``doc_id`` and the ``fingerprint`` of its ``fingerprint_cols``.
    ``copies_expr`` aggregates the decisions for each such key into the number of rows to return.
    Only decisions that change the row count are joined, which often avoids shuffling the text.
    """
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), fingerprint(fingerprint_cols)
    )
    totals = decisions.groupBy(F.struct("doc_id", "fingerprint").alias("key")).agg(
        F.count("*").alias("rows"), copies_expr.cast("int").alias("copies")
    )
    changes = stored(totals.filter("copies != rows"), "decisions")
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    joined = lookup_join(keyed_docs, changes, ["key"], "left", few_per_key=True)
    if not changes.filter("rows > 1").isEmpty():
        deduplicated = joined.filter("rows > 1").dropDuplicates(["key"])
        joined = joined.filter("rows IS NULL OR rows = 1").unionByName(deduplicated)
    explode_copies = F.explode(
        F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)))
    )
    return joined.select("row", explode_copies).select("row.*")
