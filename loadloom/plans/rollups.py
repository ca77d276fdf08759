"""Load rollups by census hierarchy, by place, and by place and utility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.curves import (
    all_not_null,
    energy_and_peak,
    row_energy_kwh,
    safe_ratio,
    sum_columns,
    sum_columns_or_zero,
    ceil_ports,
)
from loadloom.functions.text import is_block_group_id
from loadloom.operators.allocation import ADDITIVE_MEASURES, Weights, weighted_loads
from loadloom.operators.joins import lookup_join, with_group_totals
from loadloom.operators.ranking import with_running_totals
from loadloom.schemas import SCENARIO_YEAR_KEYS, HOURS, PLACE_KEYS, SERIES_KEYS
from loadloom.session import preserve_partitioning
from loadloom.sources.storage import materialize
from loadloom.sources.tables import read_table, read_tables

_CATEGORY_KEYS = ["charge_category", *SCENARIO_YEAR_KEYS]


def aggregate_by_census_level(loads: DataFrame) -> DataFrame:
    """Aggregate block group counts, ports and hourly load by tract, county, state and nation.

    Tracts nest within the coarser levels, so those are rolled up from tract totals and the load
    rows are shuffled once rather than once per level.
    """
    measures = ["ports", *HOURS]
    tracts = (
        loads.filter(is_block_group_id("geoid"))
        .groupBy("geoid", *_CATEGORY_KEYS)
        .agg(*sum_columns_or_zero(measures))
        .groupBy(F.substring("geoid", 1, 11).alias("tract"), *_CATEGORY_KEYS)
        .agg(F.count("*").alias("block_groups"), *sum_columns(measures))
    )
    levels_expr = """stack(4, 'tract', tract, 'county', left(tract, 5), 'state', left(tract, 2),
        'nation', 'all') AS (level, area_code)"""
    return (
        tracts.selectExpr("*", levels_expr)
        .groupBy("level", "area_code", *_CATEGORY_KEYS)
        .agg(*sum_columns(["block_groups", *measures]))
    )


def compute_place_subtotals(loads: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute ports, energy and peak by category, place and state, plus a grand total.

    Rounded ports and peaks are not additive, so each level derives them from unrounded sums.
    """
    hierarchy = ["place_state", "place_name", "charge_category"]
    weighted = Weights.of(crosswalk, PLACE_KEYS).apply(
        loads, SCENARIO_YEAR_KEYS, [*HOURS, "ports"]
    )
    category_totals = weighted.groupBy(*hierarchy, *SCENARIO_YEAR_KEYS).agg(
        *sum_columns_or_zero(ADDITIVE_MEASURES)
    )
    level_expr = """CASE WHEN grouping(place_state) = 1 THEN 'total'
        WHEN grouping(place_name) = 1 THEN 'state'
        WHEN grouping(charge_category) = 1 THEN 'place' ELSE 'category' END AS level"""
    grouping_sets = [
        [*hierarchy[:depth], *SCENARIO_YEAR_KEYS] for depth in range(len(hierarchy) + 1)
    ]
    subtotals = category_totals.groupingSets(
        grouping_sets, *hierarchy, *SCENARIO_YEAR_KEYS
    ).agg(F.expr(level_expr), *sum_columns(ADDITIVE_MEASURES))
    ports = ceil_ports().cast("bigint").alias("ports")
    return subtotals.select(
        "level", *hierarchy, *SCENARIO_YEAR_KEYS, ports, *energy_and_peak()
    )


def find_top_places_by_peak(
    loads: DataFrame, crosswalk: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top ``places`` by peak per state, scenario and year, with their energy share."""
    state_keys = ["place_state", *SCENARIO_YEAR_KEYS]
    weighted = weighted_loads(loads, crosswalk, PLACE_KEYS, by_district=True)
    curves = weighted.groupBy(*PLACE_KEYS, *SCENARIO_YEAR_KEYS).agg(
        *sum_columns_or_zero(HOURS)
    )
    with preserve_partitioning(loads.sparkSession):
        summary = materialize(
            curves.select(*PLACE_KEYS, *SCENARIO_YEAR_KEYS, *energy_and_peak())
        )
    state_energy = summary.groupBy(*state_keys).agg(
        F.sum("energy_kwh").alias("state_kwh")
    )
    # Spark pushes the rank limit down to each task before the shuffle.
    rank_window = Window.partitionBy(*state_keys).orderBy(
        F.desc("peak_kw"), "place_name"
    )
    ranked = summary.withColumn("position", F.row_number().over(rank_window))
    return (
        ranked.filter(F.col("position") <= places)
        .join(state_energy, state_keys)
        .withColumn("energy_share", safe_ratio("energy_kwh", "state_kwh"))
        .select(
            *state_keys,
            "position",
            "place_name",
            "peak_kw",
            "energy_kwh",
            "energy_share"
        )
    )


def allocate_by_place_and_utility(
    loads: DataFrame, place_crosswalk: DataFrame, utility_crosswalk: DataFrame
) -> DataFrame:
    """Allocate each place's load to its utilities using the product of both crosswalk weights."""
    join_keys = ["destination_bgrp", "charger_type"]
    area_keys = [*PLACE_KEYS, "utility_name"]

    def sum_weights(
        crosswalk: DataFrame, area_columns: list[str], weight_alias: str
    ) -> DataFrame:
        non_null = crosswalk.filter(all_not_null([*join_keys, *area_columns]))
        return non_null.groupBy(*join_keys, *area_columns).agg(
            F.sum("weight").alias(weight_alias)
        )

    combined_crosswalk = lookup_join(
        sum_weights(place_crosswalk, PLACE_KEYS, "place_weight"),
        sum_weights(utility_crosswalk, ["utility_name"], "utility_weight"),
        join_keys,
    )
    combined_crosswalk = materialize(
        combined_crosswalk.selectExpr(
            *join_keys, *area_keys, "place_weight * utility_weight AS weight"
        )
    )
    weighted = weighted_loads(loads, combined_crosswalk, area_keys, by_district=True)
    curves = weighted.groupBy(*area_keys, *SCENARIO_YEAR_KEYS).agg(
        *sum_columns_or_zero(HOURS)
    )
    with preserve_partitioning(loads.sparkSession):
        summary = with_group_totals(
            curves.select(*area_keys, *SCENARIO_YEAR_KEYS, *energy_and_peak()),
            [*PLACE_KEYS, *SCENARIO_YEAR_KEYS],
            F.sum("energy_kwh").alias("place_kwh"),
        )
    place_share = safe_ratio("energy_kwh", "place_kwh").alias("place_share")
    return summary.select(
        *area_keys, *SCENARIO_YEAR_KEYS, "energy_kwh", "peak_kw", place_share
    )


def compute_concentration(loads: DataFrame) -> DataFrame:
    """Compute concentration metrics per charge category over block groups with positive energy.

    The Gini coefficient is defined over all pairs of block groups but can be computed from ranks:
    each energy value is added once per lower-ranked block group and subtracted once per
    higher-ranked one. Block groups with equal energy are aggregated into a single tier.
    """
    tiers = (
        loads.filter(all_not_null([*SERIES_KEYS, *SCENARIO_YEAR_KEYS]))
        .groupBy("geoid", *_CATEGORY_KEYS)
        .agg(F.sum(row_energy_kwh()).alias("each_kwh"))
        .filter("each_kwh > 0")
        .groupBy(*_CATEGORY_KEYS, "each_kwh")
        .agg(F.count("*").alias("n"), F.sum("each_kwh").alias("kwh"))
        .withColumn("largest_first", -F.col("each_kwh"))
    )
    ranked = with_running_totals(
        tiers, _CATEGORY_KEYS, ["largest_first"], ["n", "kwh"]
    ).selectExpr(
        "*",
        "n_total - 2 * n_before - n AS below_less_above",
        "greatest(0, least(n, (n_total + 9) DIV 10 - n_before)) AS in_top_tenth",
        "greatest(0, ceil(least(n, (kwh_total / 2 - kwh_before) / each_kwh))) AS in_first_half",
    )
    return ranked.groupBy(*_CATEGORY_KEYS).agg(
        F.expr("sum(n) AS block_groups"),
        F.expr("sum(kwh) AS energy_kwh"),
        F.expr("sum(kwh * below_less_above) / (sum(n) * sum(kwh)) AS gini"),
        F.expr("sum(each_kwh * in_top_tenth) / sum(kwh) AS top_tenth_share"),
        F.expr("sum(in_first_half) AS groups_for_half"),
    )


def census_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly curves and ports for every tract, county and state, and for the nation."""
    return aggregate_by_census_level(read_table(spark, data_dir, "load_curves"))


def place_allocation_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated ports, energy and peak by category, place and state, plus a grand total."""
    return compute_place_subtotals(
        *read_tables(spark, data_dir, "load_curves", "place_crosswalk")
    )


def top_places_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten places with the highest charging peak per state, scenario and year."""
    return find_top_places_by_peak(
        *read_tables(spark, data_dir, "load_curves", "place_crosswalk")
    )


def place_utility_load_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's charging load, allocated to the utilities that serve it."""
    return allocate_by_place_and_utility(
        *read_tables(
            spark, data_dir, "load_curves", "place_crosswalk", "utility_crosswalk"
        )
    )


def load_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gini coefficient and top shares of block group energy per charge category."""
    return compute_concentration(read_table(spark, data_dir, "load_curves"))
