"""Peak charging load reports per utility: timing, drivers and peak reduction potential.

A utility's curve is the hourly sum over all its block groups and charge categories, so its peak is
the coincident peak on the grid. Functions that take ``curves`` expect the result of
:func:`loadloom.operators.allocation.utility_curves`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.curves import (
    hours_to_curve,
    curve_energy_kwh,
    peak_hour,
    safe_ratio,
    sum_hourly_curve,
    sum_columns_or_zero,
)
from loadloom.operators.allocation import utility_curves, weighted_loads
from loadloom.schemas import HOURS, UTILITY_CURVE_KEYS
from loadloom.sources.storage import new_scratch_path, write_table
from loadloom.sources.tables import read_tables

HOME_CATEGORIES = ("home_l1", "home_l2")


def summarize_peaks(curves: DataFrame) -> DataFrame:
    """Return the daily energy, peak load, earliest peak hour and load factor of each curve."""
    return curves.select(
        *UTILITY_CURVE_KEYS,
        curve_energy_kwh("curve").alias("energy_kwh"),
        F.array_max("curve").alias("peak_kw"),
        peak_hour("curve").alias("peak_hour"),
    ).withColumn("load_factor", safe_ratio("energy_kwh", 24 * F.col("peak_kw")))


def compute_category_peak_shares(loads: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute each category's load at the utility peak, its peak share and coincidence factor."""
    category_loads = (
        weighted_loads(loads, crosswalk, ["utility_name"])
        .groupBy(*UTILITY_CURVE_KEYS, "charge_category")
        .agg(*sum_columns_or_zero(HOURS))
    )
    # After aggregation, each window partition has one row per category regardless of utility size.
    window_sql = f"PARTITION BY {', '.join(UTILITY_CURVE_KEYS)}"
    total_curve = F.expr(
        "array(" + ", ".join(f"sum({hour}) OVER ({window_sql})" for hour in HOURS) + ")"
    )
    curves = category_loads.select(
        *UTILITY_CURVE_KEYS,
        "charge_category",
        hours_to_curve().alias("own"),
        total_curve.alias("whole"),
    )
    kw_at_peak = F.get("own", peak_hour("whole"))
    return curves.select(
        *UTILITY_CURVE_KEYS,
        "charge_category",
        peak_hour("whole").alias("peak_hour"),
        kw_at_peak.alias("kw_at_peak"),
        F.array_max("own").alias("own_peak_kw"),
        safe_ratio(kw_at_peak, F.array_max("whole")).alias("peak_share"),
        safe_ratio(kw_at_peak, F.array_max("own")).alias("coincidence"),
    )


def compute_block_group_diversity(loads: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compare each utility's coincident peak with the sum and maximum of its block group peaks."""
    block_group_loads = (
        weighted_loads(loads, crosswalk, ["utility_name"])
        .groupBy(*UTILITY_CURVE_KEYS, "geoid")
        .agg(*sum_columns_or_zero(HOURS))
        .withColumn("local_peak", F.greatest(*HOURS))
    )
    utility_peaks = block_group_loads.groupBy(*UTILITY_CURVE_KEYS).agg(
        F.count("*").alias("block_groups"),
        F.array_max(sum_hourly_curve()).alias("peak_kw"),
        F.sum("local_peak").alias("sum_of_peaks_kw"),
        F.min(F.struct(-F.col("local_peak"), "geoid"))["geoid"].alias("top_geoid"),
        F.max("local_peak").alias("top_peak_kw"),
    )
    return utility_peaks.select(
        *UTILITY_CURVE_KEYS,
        "block_groups",
        "peak_kw",
        "sum_of_peaks_kw",
        safe_ratio("sum_of_peaks_kw", "peak_kw").alias("diversity_factor"),
        "top_geoid",
        "top_peak_kw",
    )


def explode_to_hourly_rows(curves: DataFrame) -> DataFrame:
    """Explode each curve into one row per hour, with cumulative energy and load-duration rank."""
    hourly_loads = curves.select(
        *UTILITY_CURVE_KEYS, F.posexplode("curve").alias("hour", "load_kw")
    )
    curve_window = Window.partitionBy(*UTILITY_CURVE_KEYS)
    return hourly_loads.withColumns(
        {
            "cumulative_kwh": F.sum("load_kw").over(curve_window.orderBy("hour")),
            "duration_rank": F.row_number().over(
                curve_window.orderBy(F.desc("load_kw"), "hour")
            ),
        }
    )


def write_hourly_rows(curves: DataFrame, outputs_path: str) -> DataFrame:
    """Write the result of :func:`explode_to_hourly_rows`, overwriting any existing table."""
    return write_table(
        explode_to_hourly_rows(curves), f"{outputs_path}/hourly_load.parquet"
    )


def find_peak_window_and_ramp(curves: DataFrame, window_hours: int = 4) -> DataFrame:
    """Find the highest-energy rolling window and largest hourly ramp-up, wrapping at midnight."""
    rolling_sum_sql = " + ".join(
        f"curve[(hour + {offset}) % 24]" for offset in range(window_hours)
    )
    hourly_metrics = curves.selectExpr(
        "*",
        f"transform(curve, (kw, hour) -> {rolling_sum_sql}) AS stretches",
        "transform(curve, (kw, hour) -> kw - curve[(hour + 23) % 24]) AS rises",
    )
    return hourly_metrics.select(
        *UTILITY_CURVE_KEYS,
        peak_hour("stretches").alias("window_start"),
        F.array_max("stretches").alias("window_kwh"),
        safe_ratio(F.array_max("stretches"), curve_energy_kwh("curve")).alias(
            "window_share"
        ),
        peak_hour("rises").alias("ramp_hour"),
        F.array_max("rises").alias("ramp_kw"),
    )


def valley_fill(
    loads: DataFrame,
    crosswalk: DataFrame,
    flexible_categories: tuple[str, ...] = HOME_CATEGORIES,
) -> DataFrame:
    """Compute the lowest peak achievable by shifting ``flexible_categories`` to off-peak hours.

    Distributing the flexible energy over the k lowest-load hours gives a fill level of
    (their fixed load + flexible energy) / k. The actual fill level is the minimum over k = 1..24.
    """
    allocated_loads = weighted_loads(loads, crosswalk, ["utility_name"])
    loads_by_flexibility = allocated_loads.groupBy(
        *UTILITY_CURVE_KEYS,
        F.col("charge_category").isin(*flexible_categories).alias("movable"),
    ).agg(*sum_columns_or_zero(HOURS))

    def sum_curve_if(condition: str, alias: str) -> Column:
        hourly_sums_sql = ", ".join(
            f"sum(IF({condition}, {hour}, 0D))" for hour in HOURS
        )
        return F.expr(f"array({hourly_sums_sql}) AS {alias}")

    curves = loads_by_flexibility.groupBy(*UTILITY_CURVE_KEYS).agg(
        sum_curve_if("movable", "moving"), sum_curve_if("NOT movable", "fixed")
    )
    daily_metrics = curves.select(
        *UTILITY_CURVE_KEYS,
        F.expr("array_max(zip_with(moving, fixed, (a, b) -> a + b)) AS peak_kw"),
        F.greatest(curve_energy_kwh("moving"), F.lit(0.0)).alias("flexible_kwh"),
        F.sort_array("fixed").alias("quietest_first"),
    )
    fill_level_sql = """array_min(transform(sequence(1, 24), k ->
        aggregate(slice(quietest_first, 1, k), flexible_kwh, (kwh, kw) -> kwh + kw) / k))"""
    return (
        daily_metrics.withColumn("fill_level_kw", F.expr(fill_level_sql))
        .withColumn(
            "managed_peak_kw", F.expr("greatest(fill_level_kw, quietest_first[23])")
        )
        .drop("quietest_first")
    )


def read_utility_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the load curves and the utility crosswalk."""
    return read_tables(spark, data_dir, "load_curves", "utility_crosswalk")


def utility_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each utility's daily energy, coincident peak, peak hour and load factor."""
    return summarize_peaks(utility_curves(*read_utility_loads(spark, data_dir)))


def peak_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each charge category's contribution to the utility peak."""
    return compute_category_peak_shares(*read_utility_loads(spark, data_dir))


def load_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each utility's load diversity from block groups peaking at different times."""
    return compute_block_group_diversity(*read_utility_loads(spark, data_dir))


def hourly_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write utility curves in long format for dashboards and grid tools."""
    curves = utility_curves(*read_utility_loads(spark, data_dir))
    return write_hourly_rows(curves, new_scratch_path(spark, "hourly-load"))


def peak_window_and_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each utility's four-hour peak window and largest ramp-up for time-of-use rates."""
    return find_peak_window_and_ramp(
        utility_curves(*read_utility_loads(spark, data_dir))
    )


def flatten_home_charging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each utility's lowest achievable peak under managed home charging."""
    return valley_fill(*read_utility_loads(spark, data_dir))
