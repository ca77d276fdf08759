"""DuckDB reference queries for the demographic jobs."""

from loadloom.plans.common_sql import NAMED_BLOCK_GROUPS, not_null_sql, safe_divide_sql
from loadloom.plans.demographics import BRACKET_LOWER_BOUNDS
from loadloom.schemas import INCOME_BRACKETS, MEASURES


def _rate_sql(numerator_cols: list[str], denominator_cols: list[str]) -> str:
    is_complete = not_null_sql(*numerator_cols, *denominator_cols)
    return safe_divide_sql(
        *(
            f"sum({' + '.join(cols)}) FILTER ({is_complete})"
            for cols in (numerator_cols, denominator_cols)
        )
    )


PREPARE_BLOCK_GROUP_DEMOGRAPHICS = f"""
SELECT geoid, name, {", ".join(MEASURES)}, state_abbr
FROM {NAMED_BLOCK_GROUPS} JOIN state_codes ON geoid[:2] = state_fips
"""

TRACT_INDICATORS = f"""
SELECT geoid[:11] AS tract, count(*) AS block_groups, sum(total_pop) AS total_pop,
       IF(bool_or(total_pop IS NOT NULL AND margin IS NULL), NULL,
          sqrt(sum(margin ** 2) FILTER (total_pop IS NOT NULL))) AS total_pop_margin,
       {_rate_sql(["unemployed"], ["civilian_labor"])} AS unemployment_rate,
       {_rate_sql(["bachelors", "masters", "doctorate"], ["pop_above_25"])} AS degree_share,
       {_rate_sql(INCOME_BRACKETS[:6], INCOME_BRACKETS)} AS low_income_share
FROM {NAMED_BLOCK_GROUPS}
GROUP BY tract
"""

COUNTY_MEDIAN_INCOME = f"""
WITH brackets AS (
    SELECT county, bracket, sum(n) AS n
    FROM (
        SELECT geoid[:5] AS county, unnest(range(1, 17))::INT AS bracket,
               unnest([{", ".join(INCOME_BRACKETS)}]) AS n
        FROM {NAMED_BLOCK_GROUPS} WHERE {" AND ".join(f"{bracket} >= 0" for bracket in INCOME_BRACKETS)}
    )
    GROUP BY ALL
), running AS (
    SELECT *, sum(n) OVER (PARTITION BY county) AS households,
           sum(n) OVER (PARTITION BY county ORDER BY bracket) AS so_far,
           households > 0 AND so_far >= households / 2 AS reached,
           1000 * {BRACKET_LOWER_BOUNDS}[bracket] AS low,
           coalesce(1000 * {BRACKET_LOWER_BOUNDS}[bracket + 1], low) AS high
    FROM brackets
)
SELECT county, households, min(bracket) FILTER (reached) AS median_bracket,
       arg_min(low + (high - low) * (households / 2 - so_far + n) / n, bracket)
           FILTER (reached) AS median_income
FROM running
GROUP BY ALL
"""

UTILITY_DEMOGRAPHICS = f"""
SELECT utility_name, charger_type, count(DISTINCT geoid) AS block_groups,
       {", ".join(f"sum(weight * {measure}) AS {measure}" for measure in MEASURES)}
FROM {NAMED_BLOCK_GROUPS} JOIN utility_crosswalk ON geoid = destination_bgrp
WHERE {not_null_sql("utility_name", "charger_type")}
GROUP BY ALL
"""

PORTS_BY_INCOME_QUINTILE = f"""
WITH rated AS (
    SELECT geoid, total_pop, {" + ".join(INCOME_BRACKETS)} AS households,
           ({" + ".join(INCOME_BRACKETS[-4:])}) / households AS affluence
    FROM {NAMED_BLOCK_GROUPS} WHERE total_pop > 0 AND households > 0
), placed AS (
    SELECT *, 1 + floor(5 * (sum(total_pop) OVER (ORDER BY affluence, geoid) - total_pop)
                        / sum(total_pop) OVER ())::INT AS quintile
    FROM rated
)
SELECT quintile, charge_category, scenario, year, population,
       coalesce(sum(ports), 0)::BIGINT AS ports,
       1000 * coalesce(sum(ports), 0) / population AS ports_per_1000
FROM (SELECT *, sum(total_pop) OVER (PARTITION BY quintile) AS population FROM placed)
JOIN load_curves USING (geoid)
WHERE {not_null_sql("charge_category", "scenario", "year")}
GROUP BY quintile, charge_category, scenario, year, population
"""
