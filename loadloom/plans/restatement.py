"""Recompute the utility allocation from cleaned inputs and compare it with published results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.curves import hours_to_curve, curve_energy_kwh
from loadloom.operators.allocation import allocate, allocation_keys
from loadloom.operators.joins import lookup_join
from loadloom.plans.allocation import write_allocation
from loadloom.plans.crosswalk_audits import suggest_territory_names
from loadloom.plans.crosswalk_repair import find_donors, impute_from_donors
from loadloom.plans.load_quality import write_validated
from loadloom.schemas import HOURS
from loadloom.session import preserve_partitioning
from loadloom.sources.boundaries import read_boundary_table
from loadloom.sources.deliveries import FROM_FILE_HOURS, filter_production_deliveries
from loadloom.sources.storage import materialize, new_scratch_path, write_table
from loadloom.sources.tables import read_tables

RESULT_NAME = "restated_results.parquet"
CROSSWALK_NAME = "mended_crosswalk.parquet"
CHANGES_NAME = "restated_changes.parquet"
TOLERANCE = 1e-6

_AREA_COLUMNS = ["utility_name"]


def repair_crosswalk(
    crosswalk: DataFrame, block_groups: DataFrame, territories: DataFrame
) -> DataFrame:
    """Impute rows for unmapped block groups and replace misspelt names with territory names."""
    imputed = impute_from_donors(
        crosswalk, materialize(find_donors(crosswalk, block_groups))
    )
    name_matches = (
        suggest_territory_names(crosswalk, territories).drop("distance").dropna()
    )
    corrected = lookup_join(imputed, name_matches, ["utility_name"], "left")
    corrected = corrected.withColumn(
        "utility_name", F.coalesce("matched_name", "utility_name")
    )
    return corrected.select(*crosswalk.columns)


def compare_allocations(
    before: DataFrame, after: DataFrame, area_columns: list[str]
) -> DataFrame:
    """Return the energy, peak and ports before and after for each key, with a change ``status``.

    Null hourly loads and ports are treated as 0, and the join is null-safe.
    """
    join_keys = allocation_keys(area_columns)
    zero_filled_columns = {
        name: F.coalesce(name, F.lit(0.0)) for name in [*HOURS, "ports"]
    }
    metrics = F.struct(hours_to_curve().alias("curve"), "ports")
    before_keyed, after_keyed = (
        df.withColumns(zero_filled_columns).select(
            F.struct(*join_keys).alias("key"), metrics.alias(side)
        )
        for side, df in (("before", before), ("after", after))
    )
    hourly_diff_sql = "zip_with(before.curve, after.curve, (a, b) -> abs(a - b))"
    status_sql = f"""CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
        WHEN greatest(array_max({hourly_diff_sql}), abs(before.ports - after.ports)) > {TOLERANCE}
        THEN 'changed' ELSE 'unchanged' END"""
    sides = ("before", "after")
    return before_keyed.join(after_keyed, "key", "full").select(
        "key.*",
        F.expr(status_sql).alias("status"),
        *(curve_energy_kwh(f"{side}.curve").alias(f"{side}_kwh") for side in sides),
        *(F.array_max(f"{side}.curve").alias(f"{side}_peak_kw") for side in sides),
        *(F.col(f"{side}.ports").alias(f"{side}_ports") for side in sides),
    )


def run_restatement(spark: SparkSession, data_dir: str, outputs_path: str) -> DataFrame:
    """Allocate cleaned loads to utilities using the repaired crosswalk and write the changes.

    Redelivered curves are deduplicated, and rows that fail validation are quarantined.
    The restated allocation is written to a separate path so the published one is not overwritten.
    """
    loads, crosswalk, territories = read_tables(
        spark, data_dir, "load_curves", "utility_crosswalk", "service_territories"
    )
    block_groups = read_boundary_table(spark, data_dir, "block_group_shapes")
    loads = filter_production_deliveries(loads)
    validated = write_validated(loads.drop("landed_at").distinct(), outputs_path)
    repaired_crosswalk = repair_crosswalk(crosswalk, block_groups, territories)
    repaired_crosswalk = write_table(
        repaired_crosswalk, f"{outputs_path}/{CROSSWALK_NAME}"
    )

    after = allocate(
        validated.filter("verdict = 'clean'"),
        repaired_crosswalk,
        _AREA_COLUMNS,
        by_district=True,
    )
    before = allocate(loads, crosswalk, _AREA_COLUMNS, by_district=True)
    with preserve_partitioning(spark):
        after = write_allocation(after, _AREA_COLUMNS, f"{outputs_path}/{RESULT_NAME}")
        changes = compare_allocations(
            before, after.withColumnsRenamed(FROM_FILE_HOURS), _AREA_COLUMNS
        )
        return write_table(changes, f"{outputs_path}/{CHANGES_NAME}")


def restate_utility_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to the published utility allocation after cleaning loads and the crosswalk."""
    return run_restatement(spark, data_dir, new_scratch_path(spark, "restatement"))
