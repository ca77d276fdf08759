"""Public fast-charging access metrics per block group, scenario and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.curves import all_not_null
from loadloom.operators.census import rename_estimate_columns
from loadloom.operators.joins import lookup_join, cross_join_distinct
from loadloom.operators.proximity import SiteTree
from loadloom.schemas import SCENARIO_YEAR_KEYS
from loadloom.session import get_rows_per_task
from loadloom.sources.boundaries import read_boundary_table
from loadloom.sources.storage import materialize
from loadloom.sources.tables import read_table, read_tables

FAST_CHARGING_CATEGORY = "public_dcfc"
CATCHMENT_RADIUS_M = 10_000

_CASES_PER_SEARCH = 16


def get_fast_charging_sites(loads: DataFrame, block_groups: DataFrame) -> DataFrame:
    """Return the internal points of block groups with public fast ``ports``, per scenario-year."""
    return (
        loads.filter(
            (F.col("charge_category") == FAST_CHARGING_CATEGORY)
            & all_not_null(SCENARIO_YEAR_KEYS)
        )
        .groupBy("geoid", *SCENARIO_YEAR_KEYS)
        .agg(F.sum("ports").alias("ports"))
        .filter("ports > 0")
        .join(
            block_groups.selectExpr("geoid", "lon AS site_lon", "lat AS site_lat"),
            "geoid",
        )
    )


def find_nearest_sites(loads: DataFrame, block_groups: DataFrame) -> DataFrame:
    """Find each block group's nearest site at any distance; null if the scenario-year has none."""
    sites = (
        get_fast_charging_sites(loads, block_groups)
        .groupBy(*SCENARIO_YEAR_KEYS, "site_lon", "site_lat")
        .agg(
            F.min("geoid").alias("nearest_geoid"),
            F.min_by("ports", "geoid").alias("nearest_ports"),
        )
        .select(
            *SCENARIO_YEAR_KEYS,
            "nearest_geoid",
            "nearest_ports",
            "site_lon",
            "site_lat",
        )
    )
    queries = _cross_join_scenario_years(block_groups, loads)
    nearest_sites = SiteTree(sites, SCENARIO_YEAR_KEYS).nearest(queries)
    return queries.join(nearest_sites, ["geoid", *SCENARIO_YEAR_KEYS], "left").select(
        "geoid", *SCENARIO_YEAR_KEYS, "nearest_geoid", "distance_m", "nearest_ports"
    )


def compute_access_scores(
    loads: DataFrame,
    block_groups: DataFrame,
    acs_estimates: DataFrame,
    radius_m: float = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """Compute ports within ``radius_m`` and ports per thousand people, adjusted for shared demand.

    This is the two-step floating catchment method (Luo and Wang, 2003): divide each site's ports by
    its catchment population, then sum those ratios over the sites in each block group's catchment.
    Distances do not vary by scenario or year, so each search batches several scenario-years, with
    one slot for each.
    """
    population = (
        rename_estimate_columns(acs_estimates)
        .filter("total_pop > 0")
        .join(block_groups, "geoid")
        .selectExpr("lon AS site_lon", "lat AS site_lat", "total_pop")
    )
    sites = materialize(get_fast_charging_sites(loads, block_groups))
    locations = sites.selectExpr(
        "geoid", "site_lon AS lon", "site_lat AS lat"
    ).distinct()
    catchments = SiteTree(population, [], ["total_pop"]).sum_within(locations, radius_m)
    supply = sites.join(catchments, "geoid", "left").selectExpr(
        *(*SCENARIO_YEAR_KEYS, "site_lon", "site_lat"),
        "ports AS ports_in_reach",
        "coalesce(1000 * ports / total_pop, 0) AS ports_per_1000",
    )
    scores = ["ports_in_reach", "ports_per_1000"]
    scenario_years, num_slots = _assign_search_slots(loads)
    slot_columns = {
        score: [f"{score}_{slot}" for slot in range(num_slots)] for score in scores
    }
    slot_aggs = {
        name: F.expr(f"sum(IF(slot = {slot}, {score}, NULL)) AS {name}")
        for score in scores
        for slot, name in enumerate(slot_columns[score])
    }
    supply = lookup_join(supply, scenario_years, SCENARIO_YEAR_KEYS).groupBy(
        "search", "site_lon", "site_lat"
    )
    tree = SiteTree(supply.agg(*slot_aggs.values()), ["search"], list(slot_aggs))
    queries = cross_join_distinct(
        block_groups.select("geoid", "lon", "lat"), scenario_years.select("search")
    )
    totals = queries.join(
        tree.sum_within(queries, radius_m), ["geoid", "search"], "left"
    )
    score_exprs = (
        f"coalesce(array({', '.join(slot_columns[s])})[slot], 0) AS {s}" for s in scores
    )
    return lookup_join(totals, scenario_years, ["search"]).selectExpr(
        "geoid", *SCENARIO_YEAR_KEYS, *score_exprs
    )


def nearest_fast_charging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each block group's distance to public fast charging, to identify charging deserts."""
    block_groups = read_boundary_table(spark, data_dir, "block_group_shapes")
    return find_nearest_sites(read_table(spark, data_dir, "load_curves"), block_groups)


def fast_charging_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each block group's access to public fast-charging ports within ten kilometres."""
    loads, acs_estimates = read_tables(
        spark, data_dir, "load_curves", "acs_block_groups"
    )
    return compute_access_scores(
        loads, read_boundary_table(spark, data_dir, "block_group_shapes"), acs_estimates
    )


def _cross_join_scenario_years(block_groups: DataFrame, loads: DataFrame) -> DataFrame:
    return cross_join_distinct(
        block_groups.select("geoid", "lon", "lat"),
        loads.select(*SCENARIO_YEAR_KEYS).dropna(),
    )


def _assign_search_slots(loads: DataFrame) -> tuple[DataFrame, int]:
    """Return each scenario-year's ``search`` batch and ``slot``, and the number of slots in use."""
    scenario_years = materialize(loads.select(*SCENARIO_YEAR_KEYS).dropna().distinct())
    count = scenario_years.count()
    num_slots = max(1, min(count, _CASES_PER_SEARCH))
    numbered = scenario_years.coalesce(
        count // get_rows_per_task(loads.sparkSession) + 1
    ).withColumn("number", F.monotonically_increasing_id())
    slot_exprs = (
        f"number DIV {num_slots} AS search",
        f"int(number % {num_slots}) AS slot",
    )
    return materialize(numbered.selectExpr(*SCENARIO_YEAR_KEYS, *slot_exprs)), num_slots
