"""DuckDB reference queries for the rollup plans."""

from loadloom.plans.common_sql import (
    CURVE,
    ENERGY,
    PLACE_LOAD_JOIN,
    ROUNDED_UP_PORTS,
    per_hour_sql,
    not_null_sql,
    crosswalk_join_sql,
    safe_divide_sql,
)

CENSUS_LEVEL_ROLLUP = f"""
SELECT level, area_code, charge_category, scenario, year, count(DISTINCT geoid) AS block_groups,
       coalesce(sum(ports), 0)::BIGINT AS ports, {per_hour_sql("coalesce(sum({h}), 0) AS {h}")}
FROM (
    SELECT *, unnest(['tract', 'county', 'state', 'nation']) AS level,
           unnest([geoid[:11], geoid[:5], geoid[:2], 'all']) AS area_code
    FROM load_curves WHERE regexp_full_match(geoid, '[0-9]{{12}}')
)
GROUP BY ALL
"""

PLACE_ALLOCATION_SUBTOTALS = f"""
SELECT CASE grouping(place_state, place_name, charge_category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'place' WHEN 3 THEN 'state' ELSE 'total' END AS level,
       place_state, place_name, charge_category, scenario, year, {ROUNDED_UP_PORTS} AS ports,
       list_sum({CURVE}) AS energy_kwh, list_max({CURVE}) AS peak_kw
FROM {crosswalk_join_sql("place")}
GROUP BY scenario, year, ROLLUP (place_state, place_name, charge_category)
"""

TOP_PLACES_PER_STATE = f"""
WITH places AS (
    SELECT place_state, scenario, year, place_name, list_max({CURVE}) AS peak_kw,
           list_sum({CURVE}) AS energy_kwh
    FROM {PLACE_LOAD_JOIN} GROUP BY ALL
)
SELECT place_state, scenario, year,
       row_number() OVER (state ORDER BY peak_kw DESC, place_name)::INT AS position,
       place_name, peak_kw, energy_kwh,
       {safe_divide_sql("energy_kwh", "sum(energy_kwh) OVER state")} AS energy_share
FROM places
WINDOW state AS (PARTITION BY place_state, scenario, year)
QUALIFY position <= 10
"""

PLACE_UTILITY_LOAD_MATRIX = f"""
WITH combined_crosswalk AS (
    SELECT destination_bgrp, charger_type, place_name, place_state, utility_name,
           p.weight * u.weight AS weight
    FROM place_crosswalk p JOIN utility_crosswalk u USING (destination_bgrp, charger_type)
), cells AS (
    SELECT place_name, place_state, utility_name, scenario, year,
           list_sum({CURVE}) AS energy_kwh, list_max({CURVE}) AS peak_kw
    FROM {crosswalk_join_sql("combined")}
    WHERE {not_null_sql("place_name", "place_state", "utility_name", "scenario", "year")}
    GROUP BY ALL
)
SELECT *, {safe_divide_sql("energy_kwh", "sum(energy_kwh) OVER place")} AS place_share
FROM cells
WINDOW place AS (PARTITION BY place_name, place_state, scenario, year)
"""

LOAD_CONCENTRATION = f"""
WITH energies AS (
    SELECT charge_category, scenario, year, geoid, sum({ENERGY}) AS kwh
    FROM load_curves WHERE {not_null_sql("geoid", "charge_category", "scenario", "year")}
    GROUP BY ALL HAVING kwh > 0
), ranked AS (
    SELECT *, count(*) OVER kind AS n, sum(kwh) OVER kind AS total,
           count(*) OVER (kind ORDER BY kwh DESC, geoid) AS position,
           sum(kwh) OVER (kind ORDER BY kwh DESC, geoid) AS so_far
    FROM energies
    WINDOW kind AS (PARTITION BY charge_category, scenario, year)
)
SELECT charge_category, scenario, year, n AS block_groups, total AS energy_kwh,
       sum(so_far - position * kwh) / (n * total) AS gini,
       sum(kwh) FILTER (position <= ceil(n / 10)) / total AS top_tenth_share,
       min(position) FILTER (so_far >= total / 2) AS groups_for_half
FROM ranked
GROUP BY charge_category, scenario, year, n, total
"""
