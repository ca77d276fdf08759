"""DuckDB reference queries for the load quality checks that produce exact results."""

from loadloom.plans.common_sql import ENERGY, per_hour_sql, not_null_sql
from loadloom.schemas import HOURS

VALIDATE_LOAD_CURVES = f"""
WITH restored AS (
    SELECT *, regexp_replace(trim(geoid, ' '), '[.]0$', '') AS bare,
           IF(regexp_full_match(bare, '[0-9]{{11}}'), '0' || bare, bare) AS id
    FROM load_curves
)
SELECT folder,
       CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9]{{12}}') THEN 'bad_geoid'
            WHEN NOT ({not_null_sql("charge_category", "scenario", "year")}) THEN 'missing_key'
            WHEN ports IS NULL OR ports < 0 THEN 'bad_ports'
            WHEN NOT ({not_null_sql(*HOURS)}) THEN 'missing_hours'
            WHEN {per_hour_sql("{h} < 0", " OR ")} THEN 'negative_load'
            WHEN id != geoid THEN 'restored' ELSE 'clean' END AS outcome,
       count(*) AS row_count, count(DISTINCT id) AS block_groups, sum({ENERGY}) AS energy_kwh
FROM restored
GROUP BY ALL
"""

MISSING_LOAD_CELLS = f"""
WITH cells AS (
    SELECT DISTINCT geoid, charge_category, scenario, year
    FROM load_curves WHERE {not_null_sql("geoid", "charge_category", "scenario", "year")}
), series AS (
    SELECT geoid, charge_category, count(*) AS cases_delivered FROM cells GROUP BY ALL
), expected AS (
    SELECT geoid, charge_category,
           unnest((SELECT list(DISTINCT struct_pack(scenario, year)) FROM cells),
                  recursive := true),
           cases_delivered
    FROM series
)
SELECT * FROM expected ANTI JOIN cells USING (geoid, charge_category, scenario, year)
"""

OUTLIER_LOAD_CURVES = f"""
WITH rates AS (
    SELECT geoid, charge_category, scenario, year, folder, ports, {ENERGY} / ports AS kwh_per_port,
           median(kwh_per_port) OVER (PARTITION BY charge_category, scenario, year) AS peer_median
    FROM load_curves WHERE ports > 0 AND {not_null_sql("charge_category", "scenario", "year", *HOURS)}
)
SELECT *, 0.6745 * (kwh_per_port - peer_median) / nullif(median(abs(kwh_per_port - peer_median))
           OVER (PARTITION BY charge_category, scenario, year), 0) AS score
FROM rates
QUALIFY abs(score) > 3.5
"""
