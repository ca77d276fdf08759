"""Fuzzy name matching by Levenshtein distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.operators.joins import lookup_join
from loadloom.sources.storage import materialize

_SIGNATURE_CHARS = 48


def fuzzy_match_names(
    queries: DataFrame, references: DataFrame, max_edits: int
) -> DataFrame:
    """Return all matches (``wanted``, ``known``, ``distance``) within ``max_edits`` edits.

    Each input has one string column. Matching names become equal after at most ``max_edits``
    deletions from each, so candidates come from an equi-join on deletion variants (symmetric
    delete). Unlike blocking on words or n-grams, this avoids pairing all names that merely share a
    suffix such as "ELECTRIC COOPERATIVE". The property also holds for equal-length prefixes, so
    using only the first 48 characters bounds the number of variants without missing any matches.
    """
    signatures = _hash_deletion_variants(
        references.toDF("known"), max_edits
    ), _hash_deletion_variants(queries.toDF("wanted"), max_edits)
    # Materialize the distinct pairs to avoid recomputing the distance for every shared variant.
    candidates = materialize(
        lookup_join(*signatures, ["signature"]).select("wanted", "known").distinct()
    )
    scored = candidates.withColumn(
        "distance", F.levenshtein("wanted", "known", max_edits)
    )
    return scored.filter("distance >= 0")


def _hash_deletion_variants(names: DataFrame, max_deletions: int) -> DataFrame:
    """Hash every variant of each name's prefix with up to ``max_deletions`` characters deleted."""
    (name_col,) = names.columns
    parallelism = names.sparkSession.sparkContext.defaultParallelism
    prefix_expr = f"left({name_col}, {_SIGNATURE_CHARS}) AS form"
    variants = (
        names.distinct()
        .repartition(parallelism)
        .selectExpr(name_col, prefix_expr, "1 AS position")
    )
    for _ in range(max_deletions):
        # Delete left to right to visit each combination once; a position past the end is a no-op.
        variants = variants.selectExpr(
            name_col,
            "form",
            "explode(sequence(position, length(form) + 1)) AS position",
        ).withColumn("form", F.expr("overlay(form PLACING '' FROM position FOR 1)"))
    return variants.select(name_col, F.xxhash64("form").alias("signature"))
