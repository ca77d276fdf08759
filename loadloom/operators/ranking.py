"""Running totals and exact medians over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.operators.joins import lookup_join
from loadloom.sources.storage import materialize

_SKETCH_ACCURACY = 1000


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum over a group's preceding rows, and ``<column>_total``.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned,
    each partition is summed independently, and only the subtotals are combined. Keys and values
    must not be null, and ``order_by`` should be nearly unique within a group.
    """
    # Range bounds are sampled, so materialize the partition assignment before using it twice.
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges = materialize(ranges)

    def sum_preceding(
        column: str, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ):
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        prefix_sum = F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(prefix_sum, F.lit(0))

    subtotals = ranges.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = subtotals.select(
        *keys,
        "_range",
        *(
            sum_preceding(name, keys, ["_range"]).alias(f"{name}_before")
            for name in columns
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in columns
        ),
    )
    range_keys = [*keys, "_range"]
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + sum_preceding(name, range_keys, order_by)
        for name in columns
    }
    return ranges.join(offsets, range_keys).withColumns(running_totals).drop("_range")


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null ``column`` per group.

    For even counts, this is the mean of the two middle values. A quantile sketch gives lower and
    upper bounds on each median. Clamping values to those bounds preserves the median and lets
    partial aggregation combine them before the shuffle, so only about 1% of the values are sorted.
    ``df`` is scanned twice.
    """
    margin = 4 / _SKETCH_ACCURACY
    quantiles = F.percentile_approx(
        column, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    bounds = df.groupBy(*keys).agg(
        F.when(F.count("*") > _SKETCH_ACCURACY, quantiles).alias("_ends")
    )
    value_counts = (
        lookup_join(df.select(*keys, column), materialize(bounds), keys)
        .groupBy(
            *keys, F.expr(f"least(greatest({column}, _ends[0]), _ends[1]) AS _value")
        )
        .agg(F.count("*").alias("n"))
    )
    middle_values = with_running_totals(value_counts, keys, ["_value"], ["n"]).filter(
        "2 * n_before <= n_total AND 2 * (n_before + n) >= n_total"
    )
    return middle_values.groupBy(*keys).agg(F.avg("_value").alias("median"))
