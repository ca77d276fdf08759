"""DuckDB reference queries for the crosswalk audits."""

from loadloom.plans.common_sql import ENERGY, PLACE_LOAD_JOIN, safe_divide_sql


def _weight_audit_sql(crosswalk: str, area_columns: str, min_weight_sum: str) -> str:
    return f"""
    SELECT '{crosswalk}' AS crosswalk, destination_bgrp, charger_type, count(*) AS row_count,
           coalesce(sum(weight), 0) AS weight_sum,
           count(*) FILTER (weight IS NULL OR weight < 0 OR weight > 1) AS bad_weights,
           count(*) - count(DISTINCT [{area_columns}]) AS extra_rows
    FROM {crosswalk}_crosswalk
    GROUP BY destination_bgrp, charger_type
    HAVING destination_bgrp IS NULL OR charger_type IS NULL OR bad_weights + extra_rows > 0
        OR weight_sum NOT BETWEEN {min_weight_sum} AND 1.000001
    """


def _unmatched_loads_sql(crosswalk: str) -> str:
    return f"""
    SELECT '{crosswalk}' AS crosswalk, geoid, charge_category,
           CASE WHEN geoid IS NULL OR charge_category IS NULL THEN 'null_key'
                WHEN geoid IN (SELECT destination_bgrp FROM {crosswalk}_crosswalk)
                THEN 'unknown_charger_type' ELSE 'unknown_block_group' END AS reason,
           count(*) AS row_count, coalesce(sum(ports), 0)::BIGINT AS ports,
           sum({ENERGY}) AS energy_kwh
    FROM load_curves ANTI JOIN {crosswalk}_crosswalk
        ON geoid = destination_bgrp AND charge_category = charger_type
    GROUP BY geoid, charge_category
    """


AUDIT_CROSSWALK_WEIGHTS = f"""
{_weight_audit_sql("place", "place_name, place_state", "'-inf'::DOUBLE")}
UNION ALL {_weight_audit_sql("utility", "utility_name", "0.999999")}
"""

UNMATCHED_LOADS = (
    f"{_unmatched_loads_sql('place')} UNION ALL {_unmatched_loads_sql('utility')}"
)

RECONCILE_ALLOCATED_ENERGY = f"""
WITH covered AS (
    SELECT charge_category, scenario, year, {ENERGY} AS kwh,
           (SELECT sum(coalesce(weight, 0)) FROM utility_crosswalk
            WHERE destination_bgrp = geoid AND charger_type = charge_category) AS coverage
    FROM load_curves
)
SELECT charge_category, scenario, year, sum(kwh) AS input_kwh,
       coalesce(sum(kwh) FILTER (coverage IS NULL), 0) AS unmatched_kwh,
       sum(kwh * greatest(1 - coverage, 0)) AS lost_kwh,
       sum(kwh * greatest(coverage - 1, 0)) AS excess_kwh,
       coalesce(sum(kwh * coverage), 0) AS allocated_kwh
FROM covered
GROUP BY ALL
"""

MERGED_PLACE_NAMES = f"""
WITH by_state AS (
    SELECT place_name, place_state, scenario, year,
           coalesce(sum(weight * {ENERGY}), 0) AS energy_kwh
    FROM {PLACE_LOAD_JOIN} GROUP BY ALL
)
SELECT place_name, place_state, scenario, year, count(*) OVER name AS states, energy_kwh,
       sum(energy_kwh) OVER name AS merged_kwh, {safe_divide_sql("energy_kwh", "merged_kwh")} AS share
FROM by_state
WINDOW name AS (PARTITION BY place_name, scenario, year)
QUALIFY states > 1
"""
