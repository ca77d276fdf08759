"""Impute missing block groups in the utility crosswalk and calibrate its weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.census import rename_estimate_columns
from loadloom.operators.graph import find_nearest_sources
from loadloom.operators.joins import lookup_join, estimate_row_bytes
from loadloom.plans.networks import extract_distinct_vertices
from loadloom.sources.boundaries import read_boundary_table
from loadloom.sources.storage import (
    materialize,
    new_scratch_path,
    write_scratch_table,
    write_table,
)
from loadloom.sources.tables import read_table, read_tables


def find_donors(crosswalk: DataFrame, block_groups: DataFrame) -> DataFrame:
    """Find the nearest mapped block group, by ``hops``, for each one missing from the crosswalk.

    The search runs on a bipartite graph of block groups and their vertices, with two edges per
    hop. This avoids generating every pair of block groups that share a vertex.
    """
    mapped_counts = crosswalk.groupBy(F.col("destination_bgrp").alias("geoid")).count()
    vertices = materialize(
        extract_distinct_vertices(block_groups)
        .join(mapped_counts, "geoid", "left")
        .selectExpr("geoid", "count IS NOT NULL AS is_mapped", "x", "y")
    )
    block_group_node = "concat('block group ', geoid)"
    vertex_node = "concat_ws(' ', 'vertex', x + 0D, y + 0D)"
    unmapped = vertices.filter("NOT is_mapped")
    seeds = (
        vertices.filter("is_mapped")
        .join(unmapped, ["x", "y"], "left_semi")
        .groupBy(F.expr(f"{vertex_node} AS node"))
        .agg(F.lit(1).alias("steps"), F.min("geoid").alias("source"))
    )
    nearest = find_nearest_sources(
        unmapped.selectExpr(f"{block_group_node} AS a", f"{vertex_node} AS b"), seeds
    )
    return (
        block_groups.join(mapped_counts, "geoid", "left_anti")
        .selectExpr("geoid", f"{block_group_node} AS node")
        .join(
            nearest.join(mapped_counts.toDF("source", "rows_added"), "source"),
            "node",
            "left",
        )
        .selectExpr(
            "geoid",
            "int(steps DIV 2) AS hops",
            "source AS donor_geoid",
            "coalesce(rows_added, 0) AS rows_added",
        )
    )


def impute_from_donors(crosswalk: DataFrame, donors: DataFrame) -> DataFrame:
    """Append copies of each donor's rows to the crosswalk, keyed by the recipient block group."""
    recipients = donors.selectExpr(
        "donor_geoid AS destination_bgrp", "geoid AS _borrower"
    ).dropna()
    imputed = lookup_join(recipients, crosswalk, ["destination_bgrp"])
    imputed = imputed.withColumn("destination_bgrp", F.col("_borrower")).drop(
        "_borrower"
    )
    return crosswalk.unionByName(imputed)


def write_extended_crosswalk(
    crosswalk: DataFrame, block_groups: DataFrame, outputs_path: str
) -> DataFrame:
    """Write ``extended_crosswalk.parquet`` in place of an earlier one, and return the donors."""
    donors = materialize(find_donors(crosswalk, block_groups))
    write_table(
        impute_from_donors(crosswalk, donors),
        f"{outputs_path}/extended_crosswalk.parquet",
    )
    return donors


def calibrate_weights(
    crosswalk: DataFrame,
    estimates: DataFrame,
    territories: DataFrame,
    charger_type: str = "home_l2",
    iterations: int = 10,
) -> DataFrame:
    """Calibrate weights so each utility's allocated population approaches its customer count.

    Uses iterative proportional fitting: scale each utility to its target, then each block group
    back to its population. The second step only normalises, so the only state an iteration needs
    to persist is one scaling factor per utility.
    """
    group_keys = ["destination_bgrp", "utility_name"]
    populations = rename_estimate_columns(estimates).selectExpr(
        "geoid AS destination_bgrp", "total_pop"
    )
    targets = (
        territories.filter("customers > 0")
        .groupBy(F.col("name").alias("utility_name"))
        .agg(F.sum("customers").alias("target"))
    )
    initial_weights = (
        crosswalk.filter(
            (F.col("charger_type") == charger_type) & (F.col("weight") > 0)
        )
        .groupBy(*group_keys)
        .agg(F.sum("weight").alias("given_weight"))
        .join(populations.filter("total_pop > 0"), "destination_bgrp")
    )
    seed_table = write_scratch_table(
        lookup_join(initial_weights, targets, ["utility_name"]), "calibration"
    )
    # Neither lookup below can exceed the seed table's size, so estimate it once for all iterations.
    seed_bytes = seed_table.agg(F.sum(estimate_row_bytes(seed_table))).first()[0] or 0

    weights = seed_table.withColumn("weight", F.col("given_weight")).withColumn(
        "factor", F.lit(1.0)
    )
    for _ in range(iterations):
        factors = weights.groupBy("utility_name").agg(
            F.expr("max(factor) * max(target) / sum(weight * total_pop) AS factor")
        )
        scaled = lookup_join(
            seed_table,
            write_scratch_table(factors, "factors"),
            ["utility_name"],
            lookup_bytes=seed_bytes,
        )
        totals = scaled.groupBy("destination_bgrp").agg(
            F.expr("sum(given_weight * factor) AS total")
        )
        weights = lookup_join(
            scaled, totals, ["destination_bgrp"], lookup_bytes=seed_bytes
        )
        weights = weights.withColumn("weight", F.expr("given_weight * factor / total"))
    return weights.select(*group_keys, "given_weight", "weight")


def extend_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a crosswalk with imputed weights for unmapped block groups and return their donors."""
    crosswalk = read_table(spark, data_dir, "utility_crosswalk")
    block_groups = read_boundary_table(spark, data_dir, "block_group_shapes")
    return write_extended_crosswalk(
        crosswalk, block_groups, new_scratch_path(spark, "extended-crosswalk")
    )


def calibrate_utility_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate home-charging weights to each utility's reported customer count."""
    return calibrate_weights(
        *read_tables(
            spark,
            data_dir,
            "utility_crosswalk",
            "acs_block_groups",
            "service_territories",
        )
    )
