"""DuckDB reference queries for the non-spatial census place reports."""

from loadloom.plans.common_sql import number
from loadloom.schemas import ESTIMATE_NAMES, MEASURES

DUPLICATE_PLACE_NAMES = rf"""
WITH names AS (
    SELECT state, count(*) AS n,
           split_part(regexp_replace(name, '[\s\v\x85\pZ]+(city|CDP)', '', 'g'), ',', 1) AS short
    FROM acs_places WHERE {number("b01003_001e")} > 10000
    GROUP BY ALL
)
SELECT state_fips, state_abbr, coalesce(sum(n), 0)::BIGINT AS places,
       count(*) FILTER (n > 1) AS repeated_names, repeated_names > 0 AS has_duplicates
FROM state_codes LEFT JOIN names ON state = state_fips
GROUP BY state_fips, state_abbr
"""

CENSUS_COERCION_REPORT = f"""
WITH cells AS (
    SELECT state, unnest({MEASURES}) AS measure, unnest([{", ".join(ESTIMATE_NAMES)}]) AS sent
    FROM acs_places
)
SELECT state, measure, count(*) FILTER (sent IS NULL OR trim(sent, ' ') = '') AS blank,
       count(*) - count(parsed) - blank AS malformed, count(*) FILTER (parsed < 0) AS negative,
       count(*) FILTER (parsed >= 0) AS usable, sum(greatest(parsed, 0)) AS usable_sum
FROM (SELECT *, {number("sent")} AS parsed FROM cells)
GROUP BY state, measure
"""
