"""Graph analysis of block groups and utilities: adjacency and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.functions.curves import all_not_null, row_energy_kwh
from loadloom.functions.sphere import great_circle_m
from loadloom.operators.boundaries import NAD83, decode, ring_edges
from loadloom.operators.graph import (
    connected_components,
    build_star_edges,
    count_neighbours,
)
from loadloom.operators.joins import lookup_join, with_group_totals
from loadloom.operators.spatial_join import EDGE
from loadloom.schemas import SCENARIO_YEAR_KEYS
from loadloom.sources.boundaries import read_boundary_table
from loadloom.sources.storage import materialize
from loadloom.sources.tables import read_table

MIN_LINK_WEIGHT = 0.25


def extract_distinct_vertices(block_groups: DataFrame) -> DataFrame:
    """Return each decodable shape's distinct vertices (``x``, ``y``), used to detect adjacency."""
    points_expr = f"inline({geometry.points('shape')})"
    return decode(block_groups, NAD83).selectExpr("geoid", points_expr).distinct()


def find_shared_borders(block_groups: DataFrame) -> DataFrame:
    """Return block group pairs that share a vertex, with their shared edge count and length.

    Adjacent block groups have identical vertices along their border, so this is an equi-join on
    coordinates. Each vertex is included as a zero-length edge.
    """
    shapes = materialize(decode(block_groups, NAD83).select("geoid", "shape"))
    vertices = shapes.selectExpr("geoid", f"inline({geometry.points('shape')})")
    edges = (
        ring_edges(shapes, "geoid").drop("top").union(vertices.select("*", "x", "y"))
    )
    edges = materialize(edges.distinct())
    join_sides = (edges.withColumnRenamed("geoid", f"geoid_{side}") for side in "ab")
    return (
        lookup_join(*join_sides, EDGE)
        .filter("geoid_a < geoid_b")
        .groupBy("geoid_a", "geoid_b")
        .agg(
            F.expr("count_if(x1 != x2 OR y1 != y2) AS shared_edges"),
            F.expr(f"sum({great_circle_m(*EDGE)}) AS border_m"),
        )
    )


def find_hotspot_regions(loads: DataFrame, block_groups: DataFrame) -> DataFrame:
    """Group adjacent block groups with above-average energy into connected regions."""
    energy_totals = (
        loads.filter(all_not_null(SCENARIO_YEAR_KEYS))
        .groupBy(*SCENARIO_YEAR_KEYS, "geoid")
        .agg(F.sum(row_energy_kwh()).alias("kwh"))
        .join(block_groups.select("geoid"), "geoid", "left_semi")
    )
    hotspots = with_group_totals(
        energy_totals, SCENARIO_YEAR_KEYS, F.avg("kwh").alias("mean")
    ).filter("kwh > mean")
    # Assign node IDs in geoid order to colocate a county's block groups in downstream tasks.
    hotspots = materialize(
        hotspots.orderBy(*SCENARIO_YEAR_KEYS, "geoid").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    hotspot_vertices = materialize(
        extract_distinct_vertices(block_groups)
        .join(hotspots, "geoid")
        .select("node", *SCENARIO_YEAR_KEYS, "x", "y")
    )
    components = connected_components(
        build_star_edges(hotspot_vertices, "node", [*SCENARIO_YEAR_KEYS, "x", "y"])
    )
    members = hotspots.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return with_group_totals(
        members,
        ["component"],
        F.min("geoid").alias("region_id"),
        F.count("*").alias("region_size"),
        F.sum("kwh").alias("region_kwh"),
    ).select(*SCENARIO_YEAR_KEYS, "geoid", "region_id", "region_size", "region_kwh")


def find_planning_groups(
    crosswalk: DataFrame, min_weight: float = MIN_LINK_WEIGHT
) -> DataFrame:
    """Group utilities linked by block groups where each has a weight of at least ``min_weight``."""
    link_keys = ["destination_bgrp", "charger_type"]
    members = materialize(
        crosswalk.filter(
            all_not_null(["utility_name", *link_keys]) & (F.col("weight") >= min_weight)
        )
        .select(F.col("utility_name").alias("node"), *link_keys)
        .distinct()
    )
    utilities = (
        crosswalk.select(F.col("utility_name").alias("node"))
        .dropna()
        .distinct()
        .join(
            connected_components(build_star_edges(members, "node", link_keys)),
            "node",
            "left",
        )
        .join(count_neighbours(members, "node", link_keys), "node", "left")
        .selectExpr(
            "node AS utility_name",
            "coalesce(component, node) AS component",
            "coalesce(partners, 0) AS direct_links",
        )
    )
    group_aggs = [
        F.min("utility_name").alias("group_id"),
        F.count("*").alias("group_size"),
    ]
    return with_group_totals(utilities, ["component"], *group_aggs).select(
        "utility_name", "group_id", "group_size", "direct_links"
    )


def block_group_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent block groups with the length of their shared border."""
    return find_shared_borders(
        read_boundary_table(spark, data_dir, "block_group_shapes")
    )


def load_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions of high charging load that need coordinated grid reinforcement."""
    block_groups = read_boundary_table(spark, data_dir, "block_group_shapes")
    return find_hotspot_regions(
        read_table(spark, data_dir, "load_curves"), block_groups
    )


def utility_planning_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group utilities that share block groups, directly or transitively, for joint planning."""
    return find_planning_groups(read_table(spark, data_dir, "utility_crosswalk"))
