"""DuckDB reference queries for the allocation jobs."""

from loadloom.plans.common_sql import WEIGHTED_HOURS, crosswalk_join_sql


def allocation_sql(
    crosswalk: str, area_keys: str, extra_aggs: str = "", condition: str = "true"
) -> str:
    """Build a query that aggregates delivered load by ``area_keys``, plus any ``extra_aggs``."""
    return f"""
    SELECT {area_keys}, charge_category, scenario, year, {WEIGHTED_HOURS},
           ceil(sum(weight * ports)) AS ports, {extra_aggs}
    FROM {crosswalk_join_sql(crosswalk)}
    WHERE starts_with(folder, 'evolved_') AND {condition}
    GROUP BY ALL
    """


ALLOCATE_LOAD_TO_PLACES = allocation_sql("place", "place_name")
ALLOCATE_LOAD_TO_PLACES_BY_STATE = allocation_sql("place", "place_name, place_state")
ALLOCATE_LOAD_TO_UTILITIES = allocation_sql("utility", "utility_name")

MERGE_NEW_DELIVERIES = allocation_sql(
    "utility",
    "utility_name",
    "count(DISTINCT folder) AS deliveries",
    "folder > (SELECT min(folder) FROM load_curves WHERE starts_with(folder, 'evolved_'))",
)

PUBLISH_JOINED_LOADS = f"SELECT * FROM {crosswalk_join_sql('place')}"
