"""DuckDB reference queries for the access reports, using a brute-force search over all sites."""

from loadloom.plans.common_sql import not_null_sql


def _haversine_sql(a: str, b: str) -> str:
    return f"""2 * 6370997 * asin(sqrt(sin(radians({b}.lat - {a}.lat) / 2) ** 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * sin(radians({b}.lon - {a}.lon) / 2) ** 2))"""


_INPUT_CTES = f"""
WITH sites AS (
    SELECT geoid, lon, lat, scenario, year, sum(ports)::BIGINT AS ports
    FROM load_curves JOIN block_group_shapes USING (geoid)
    WHERE charge_category = 'public_dcfc'
    GROUP BY ALL HAVING sum(ports) > 0
), points AS (
    SELECT geoid, lon, lat, unnest((
        SELECT list(DISTINCT struct_pack(scenario, year))
        FROM load_curves WHERE {not_null_sql("scenario", "year")}
    ), recursive := true)
    FROM block_group_shapes
)"""

NEAREST_FAST_CHARGING = f"""{_INPUT_CTES}
SELECT DISTINCT ON (p.geoid, scenario, year)
       p.geoid, scenario, year, s.geoid AS nearest_geoid, {_haversine_sql("p", "s")} AS distance_m,
       ports AS nearest_ports
FROM points p LEFT JOIN sites s USING (scenario, year)
ORDER BY distance_m, nearest_geoid
"""

FAST_CHARGING_ACCESS = f"""{_INPUT_CTES}, supplied AS (
    SELECT *, ports / (
        SELECT sum(b01003_001e) FROM block_group_shapes b JOIN acs_block_groups USING (geoid)
        WHERE b01003_001e > 0 AND {_haversine_sql("s", "b")} <= 10000
    ) AS supply
    FROM sites s
)
SELECT p.geoid, p.scenario, p.year, coalesce(sum(ports), 0)::BIGINT AS ports_in_reach,
       coalesce(1000 * sum(supply), 0) AS ports_per_1000
FROM points p LEFT JOIN supplied s
    ON p.scenario = s.scenario AND p.year = s.year AND {_haversine_sql("p", "s")} <= 10000
GROUP BY ALL
"""
