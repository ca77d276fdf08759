"""Skew-resistant joins between a large fact table and a lookup table."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from loadloom.session import (
    get_broadcast_threshold,
    get_rows_per_task,
    get_shuffle_partitions,
)
from loadloom.sources.storage import materialize

_SAMPLES_PER_TASK = 100
_HOT_KEYS_PER_PARTITION = 10
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Deduplicate|Window|MapInArrow)\b", re.M
)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column estimating the in-memory size of each row, in bytes."""
    return F.expr(
        " + ".join(
            ["16", *(_byte_size_expr(f"`{f.name}`", f.dataType) for f in df.schema)]
        )
    )


def validate_join_key_types(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> None:
    """Reject incompatible join key types, as Spark would implicitly cast string codes to numbers."""
    left_field, right_field = (
        {field.name.lower(): field for field in df.schema}[key.lower()]
        for df, key in ((left, left_key), (right, right_key))
    )
    key_types = {
        "number" if isinstance(data_type, NumericType) else data_type.typeName()
        for data_type in (left_field.dataType, right_field.dataType)
    }
    if len(key_types - {"void"}) > 1:
        raise TypeError(
            f"cannot join {left_field.simpleString()} to {right_field.simpleString()}: "
            "store both as the same type, and codes as text"
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    few_per_key: bool = False,
    may_broadcast: bool = True,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles key skew in ``facts``.

    The lookup's size is estimated unless ``lookup_bytes`` is given. A small lookup is broadcast to
    avoid shuffling the facts. Otherwise both sides are shuffled, and keys with too many fact rows
    for one task are salted, with their lookup rows replicated for each salt value.

    A lookup with ``few_per_key`` rows partitions evenly, so if its partitions are small, a shuffle
    hash join is used to avoid sorting the facts. Expensive inputs are materialized before they are
    profiled, so each join in a chain is computed only once.

    Disable ``may_broadcast`` for a lookup that grows in proportion to the facts and so is never
    small relative to them. ``dealt_by`` names a subset of the join keys to partition the shuffle by.
    Rows with equal values in those keys stay co-located, provided that the result is computed under
    :func:`~loadloom.session.preserve_partitioning`.
    """
    for key in on:
        validate_join_key_types(facts, key, lookup, key)
    if lookup_bytes is None:
        lookup = _materialize_if_expensive(lookup)
        lookup_bytes = _estimate_total_bytes(lookup)
    broadcast_threshold = get_broadcast_threshold(facts.sparkSession)
    if may_broadcast and lookup_bytes <= broadcast_threshold:
        return facts.join(F.broadcast(lookup), list(on), how)

    num_partitions = get_shuffle_partitions(facts.sparkSession)
    strategy = (
        "shuffle_hash"
        if few_per_key and lookup_bytes <= num_partitions * broadcast_threshold
        else "merge"
    )
    facts = _materialize_if_expensive(facts)
    hot_keys = _find_hot_keys(facts, dealt_by or on)

    def shuffle_join(left: DataFrame, right: DataFrame, *salt_cols: str) -> DataFrame:
        if dealt_by:
            left, right = (
                df.repartition(*dealt_by, *salt_cols) for df in (left, right)
            )
        return left.join(right.hint(strategy), [*on, *salt_cols], how)

    if hot_keys is None:
        return shuffle_join(facts, lookup)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        condition = reduce(
            and_,
            (F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in dealt_by or on),
        )
        joined = df.join(F.broadcast(hot_keys), condition, "left")
        return joined.withColumn("_salt", salt).drop(*hot_keys.columns)

    num_salts = F.coalesce("_ways", F.lit(1))
    # Salt by input partition ID: unlike a random number, it is stable across task retries.
    salted_facts = add_salt(facts, F.spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return shuffle_join(salted_facts, replicated_lookup, "_salt").drop("_salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and join the results back to each row, dropping rows with null keys.

    This avoids a window function, which would move each entire group into a single task.
    """
    df = materialize(df)
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``, using null-safe equality."""
    right = right.selectExpr(*(f"`{key}` AS `wanted_{key}`" for key in keys)).distinct()
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"wanted_{key}")) for key in keys)
    )
    return left.join(right, condition, "left_semi")


def cross_join_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join ``left`` with the distinct rows of ``right``, such as scenarios and years.

    If its estimated size is small, ``right`` is broadcast for a map-side join. Otherwise ``left``
    is salted and ``right`` is replicated for each salt value.
    """
    spark = left.sparkSession
    right = materialize(right.distinct())
    can_broadcast = _estimate_total_bytes(right) <= get_broadcast_threshold(spark)
    num_salts = 1 if can_broadcast else get_shuffle_partitions(spark)
    salted = left.withColumn("_lane", F.spark_partition_id() % num_salts)
    replicated = right.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(
        replicated.hint("broadcast" if can_broadcast else "merge"), "_lane"
    ).drop("_lane")


def _materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its plan is expensive. Column pruning makes scans cheap to repeat."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return materialize(df) if _EXPENSIVE_OPERATOR_PATTERN.search(plan) else df


def _estimate_total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and their salt counts (``_ways``), or None. Affects only partitioning.

    A key smaller than a tenth of the mean partition size cannot cause skew. This bounds the result
    at ten hot keys per partition for any input, so it is safe to broadcast.
    """
    spark = facts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_TASK / get_rows_per_task(spark))
    keys = facts.select(*(F.col(key).alias(f"_hot_{key}") for key in on))
    counts = materialize(keys.sample(fraction, seed=0).groupBy(*keys.columns).count())
    total_count, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    skew_threshold = max(
        fraction * get_rows_per_task(spark),
        (total_count or 0) / (_HOT_KEYS_PER_PARTITION * num_partitions),
    )
    if (max_count or 0) <= skew_threshold:
        return None
    num_salts = F.least(
        F.ceil(F.col("count") / skew_threshold), F.lit(num_partitions)
    ).cast("int")
    return counts.filter(F.col("count") > skew_threshold).select(
        *keys.columns, num_salts.alias("_ways")
    )


def _byte_size_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0) + 12L"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(_byte_size_expr(f"{expr}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_expr("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (bytes, item) -> bytes + {element_size}), 8)"
    if isinstance(data_type, MapType):
        return _byte_size_expr(f"to_json({expr})", StringType())
    return "8"
