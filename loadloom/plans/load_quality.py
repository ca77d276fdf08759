"""Data quality checks and profiling for delivered load rows, run before aggregating by area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.curves import all_not_null, row_energy_kwh, row_sum
from loadloom.functions.text import is_block_group_id, restored_block_group_id
from loadloom.operators.joins import lookup_join, cross_join_distinct
from loadloom.operators.ranking import exact_median
from loadloom.schemas import SCENARIO_YEAR_KEYS, HOURS, SERIES_KEYS
from loadloom.sources.deliveries import scan_deliveries
from loadloom.sources.storage import (
    literal_path,
    materialize,
    new_scratch_path,
    write_scratch_table,
    write_table,
)
from loadloom.sources.tables import read_table

_CATEGORY_KEYS = ["charge_category", *SCENARIO_YEAR_KEYS]


def with_validation_outcome(loads: DataFrame) -> DataFrame:
    """Add ``restored_geoid`` and ``outcome``, which names the row's first failed check, if any."""
    outcome = (
        F.when(~is_block_group_id("restored_geoid"), "bad_geoid")
        .when(~all_not_null(_CATEGORY_KEYS), "missing_key")
        .when(F.expr("ports IS NULL OR ports < 0"), "bad_ports")
        .when(~all_not_null(HOURS), "missing_hours")
        .when(F.least(*HOURS) < 0, "negative_load")
        .when(F.col("restored_geoid") != F.col("geoid"), "restored")
        .otherwise("clean")
    )
    with_restored_geoid = loads.withColumn(
        "restored_geoid", restored_block_group_id("geoid")
    )
    return with_restored_geoid.withColumn("outcome", outcome)


def write_validated(loads: DataFrame, outputs_path: str) -> DataFrame:
    """Write ``validated_loads``, with the parts ``verdict=clean`` and ``verdict=quarantine``.

    Clean rows get their restored geoid; quarantined rows stay as delivered. Returns all of them.
    """
    path = f"{outputs_path}/validated_loads"
    validated_loads = with_validation_outcome(loads)
    is_valid = F.col("outcome").isin("clean", "restored")
    output_df = validated_loads.withColumns(
        {
            "geoid": F.when(is_valid, F.col("restored_geoid")).otherwise(
                F.col("geoid")
            ),
            "verdict": F.when(is_valid, "clean").otherwise("quarantine"),
        }
    ).drop("restored_geoid")
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path, partitionBy="verdict")
    return loads.sparkSession.read.schema(output_df.schema).parquet(literal_path(path))


def split_clean_and_quarantine(loads: DataFrame, outputs_path: str) -> DataFrame:
    """Run :func:`write_validated`; report rows, block groups and energy per folder and outcome."""
    validated_loads = write_validated(loads, outputs_path)
    return validated_loads.groupBy("folder", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(restored_block_group_id("geoid")).alias("block_groups"),
        F.sum(row_energy_kwh()).alias("energy_kwh"),
    )


def audit_deliveries(
    spark: SparkSession, inputs_path: str, outputs_path: str
) -> DataFrame:
    """Report each folder's schema check status and the row count and energy of its valid files.

    Each rejected file is listed with its missing columns in ``rejected_files.parquet``.
    """
    scan = scan_deliveries(spark, inputs_path)
    write_table(scan.rejected, f"{outputs_path}/rejected_files.parquet")
    folders = scan.files.groupBy("folder").agg(
        F.expr("min(nullif(array_join(missing_columns, ', '), '')) AS missing_column")
    )
    accepted_totals = scan.loads.groupBy("folder").agg(
        F.count("*").alias("row_count"), F.sum(row_energy_kwh()).alias("energy_kwh")
    )
    return folders.join(accepted_totals, "folder", "left").selectExpr(
        "folder",
        "IF(missing_column IS NULL, 'accepted', 'rejected') AS status",
        "missing_column",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(energy_kwh, 0) AS energy_kwh",
    )


def find_missing_scenario_years(loads: DataFrame) -> DataFrame:
    """Find scenario-year pairs present in the data but missing for a block group and category."""
    key_cols = [*SERIES_KEYS, *SCENARIO_YEAR_KEYS]
    delivered_keys = materialize(
        loads.filter(all_not_null(key_cols)).select(*key_cols).distinct()
    )
    series_counts = delivered_keys.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("cases_delivered")
    )
    expected_keys = cross_join_distinct(
        series_counts, delivered_keys.select(*SCENARIO_YEAR_KEYS)
    )
    return expected_keys.join(delivered_keys, key_cols, "left_anti").select(
        *key_cols, "cases_delivered"
    )


def find_energy_outliers(loads: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find rows whose kWh per port is an outlier for their category, scenario and year.

    Uses the modified z-score of Iglewicz and Hoaglin. It is based on the median absolute deviation
    (MAD), so outliers are not masked by their own effect on the spread.
    """
    rates = loads.filter(
        all_not_null([*_CATEGORY_KEYS, *HOURS]) & (F.col("ports") > 0)
    ).select(
        "geoid",
        *_CATEGORY_KEYS,
        "folder",
        "ports",
        (row_sum(HOURS) / F.col("ports")).alias("kwh_per_port"),
    )
    rates = write_scratch_table(rates, "kwh-per-port")

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = exact_median(df, _CATEGORY_KEYS, value_col).withColumnRenamed(
            "median", output_col
        )
        return lookup_join(df, materialize(medians), _CATEGORY_KEYS)

    with_peer_median = with_median(rates, "kwh_per_port", "peer_median")
    deviations = with_peer_median.withColumn(
        "deviation", F.expr("abs(kwh_per_port - peer_median)")
    )
    z_score_sql = "try_divide(0.6745D * (kwh_per_port - peer_median), spread) AS score"
    with_mad = with_median(deviations, "deviation", "spread")
    return with_mad.selectExpr(*rates.columns, "peer_median", z_score_sql).filter(
        F.abs("score") > threshold
    )


def estimate_port_peak_quantiles(
    loads: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of peak kW per port with mergeable sketches."""
    peaks = loads.filter(all_not_null(_CATEGORY_KEYS) & (F.col("ports") > 0)).select(
        *_CATEGORY_KEYS, (F.greatest(*HOURS) / F.col("ports")).alias("kw")
    )
    quantiles = F.percentile_approx("kw", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        peaks.groupBy(*_CATEGORY_KEYS)
        .agg(F.count("kw").alias("row_count"), quantiles.alias("kw"))
        .filter("row_count > 0")
        .selectExpr(
            *_CATEGORY_KEYS, "row_count", "kw[0] AS p50", "kw[1] AS p90", "kw[2] AS p99"
        )
    )


def build_coverage_sketches(loads: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of geoids per folder, scenario and year (32 kB, ~0.6% error)."""
    # HLL sketches ignore empty strings, so hash the geoid first to count them too.
    sketch = F.hll_sketch_agg(F.xxhash64("geoid"), 15)
    return (
        loads.filter(all_not_null(["geoid", *SCENARIO_YEAR_KEYS]))
        .groupBy("folder", *SCENARIO_YEAR_KEYS)
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def write_coverage_sketches(loads: DataFrame, outputs_path: str) -> DataFrame:
    """Write the output of :func:`build_coverage_sketches`, overwriting any existing sketches."""
    return write_table(
        build_coverage_sketches(loads), f"{outputs_path}/coverage_summaries.parquet"
    )


def estimate_cumulative_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate per-folder and cumulative distinct block group counts.

    Requires only the output of :func:`build_coverage_sketches`.
    """
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(*SCENARIO_YEAR_KEYS).orderBy("folder")
    )
    return sketches.select(
        "folder",
        *SCENARIO_YEAR_KEYS,
        "row_count",
        F.hll_sketch_estimate("sketch").alias("block_groups"),
        F.hll_sketch_estimate(cumulative_sketch).alias("block_groups_so_far"),
    )


def validate_load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split load rows into clean and quarantine partitions and return a validation summary."""
    loads = read_table(spark, data_dir, "load_curves")
    return split_clean_and_quarantine(loads, new_scratch_path(spark, "validated-loads"))


def missing_load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scenario-year pairs missing from the deliveries, which would understate area totals."""
    return find_missing_scenario_years(read_table(spark, data_dir, "load_curves"))


def outlier_load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered load curves with implausible energy per port."""
    return find_energy_outliers(read_table(spark, data_dir, "load_curves"))


def peak_per_port_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of peak demand per port, for sizing grid connections."""
    return estimate_port_peak_quantiles(read_table(spark, data_dir, "load_curves"))


def delivery_coverage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct block groups covered by the deliveries."""
    loads = read_table(spark, data_dir, "load_curves")
    return estimate_cumulative_coverage(
        write_coverage_sketches(loads, new_scratch_path(spark, "coverage-summaries"))
    )
