"""DuckDB reference SQL for the planning reports."""

from loadloom.plans.common_sql import (
    HEADROOM,
    UTILITY_CURVES,
    UTILITY_LOAD_JOIN,
    ROUNDED_UP_PORTS,
    safe_divide_sql,
)
from loadloom.schemas import HOURS

COMPARE_SCENARIOS = f"""
WITH curves AS {UTILITY_CURVES}, compared AS (
    SELECT *, [abs(curve[hour] - base[hour]) FOR hour IN range(1, 25)] AS widths
    FROM curves LEFT JOIN (
        SELECT utility_name, year, curve AS base FROM curves WHERE scenario = 'base'
    ) USING (utility_name, year)
    WHERE scenario != 'base'
)
SELECT utility_name, scenario, year, list_max(curve) AS peak_kw, list_max(base) AS base_peak_kw,
       {safe_divide_sql("peak_kw", "base_peak_kw")} AS peak_ratio,
       list_sum(curve) - list_sum(base) AS energy_change_kwh,
       IF(base IS NULL, NULL, list_position(widths, list_max(widths)) - 1) AS widest_gap_hour,
       curve[widest_gap_hour + 1] - base[widest_gap_hour + 1] AS widest_gap_kw
FROM compared
"""

PORT_BUILDOUT = f"""
WITH needed AS (
    SELECT utility_name, charge_category, scenario, year, {ROUNDED_UP_PORTS} AS ports
    FROM {UTILITY_LOAD_JOIN} GROUP BY ALL
)
SELECT *, greatest(ports - greatest(max(ports) OVER earlier, 0), 0) AS new_ports,
       max(year) OVER earlier AS previous_year,
       IF(ports > 0 AND last(ports) OVER earlier > 0,
          pow(ports / last(ports) OVER earlier, 1 / (year - previous_year)) - 1,
          NULL) AS annual_growth
FROM needed
WINDOW earlier AS (
    PARTITION BY utility_name, charge_category, scenario ORDER BY year
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

INTERPOLATE_ANNUAL_LOAD = f"""
WITH curves AS {UTILITY_CURVES}, years AS (
    SELECT utility_name, scenario, unnest(generate_series(min(year), max(year))) AS wanted
    FROM curves GROUP BY utility_name, scenario
), bracketed AS (
    SELECT utility_name, scenario, wanted,
           max(year) FILTER (year <= wanted) AS y0, min(year) FILTER (year >= wanted) AS y1,
           arg_max(curve, year) FILTER (year <= wanted) AS c0,
           arg_min(curve, year) FILTER (year >= wanted) AS c1
    FROM years JOIN curves USING (utility_name, scenario) GROUP BY ALL
), blended AS (
    SELECT *, [c0[h] + (c1[h] - c0[h]) * (wanted - y0) / greatest(y1 - y0, 1)
               FOR h IN range(1, 25)] AS curve
    FROM bracketed
)
SELECT utility_name, scenario, wanted AS year, y0 = y1 AS is_modeled,
       {", ".join(f"curve[{n}] AS {hour}" for n, hour in enumerate(HOURS, 1))},
       list_max(curve) AS peak_kw
FROM blended
"""

FIRST_YEAR_OVER_CAPACITY = f"""
SELECT utility_name, scenario, headroom_kw, min(year) FILTER (hours > 0) AS first_year,
       arg_min(list_max(curve) - headroom_kw, year) FILTER (hours > 0) AS shortfall_kw,
       arg_min(hours, year) FILTER (hours > 0) AS hours_over
FROM (
    SELECT *, len([kw FOR kw IN curve IF kw > headroom_kw])::INT AS hours
    FROM {UTILITY_CURVES} JOIN {HEADROOM} USING (utility_name)
)
GROUP BY ALL
"""

EXTRAPOLATE_PEAK_TREND = f"""
SELECT utility_name, scenario, count(*) AS points, exp(regr_slope(y, year)) AS annual_factor,
       max(year) + 5 AS target_year,
       exp(regr_intercept(y, year) + regr_slope(y, year) * target_year) AS forecast_peak_kw
FROM (SELECT *, ln(list_max(curve)) AS y FROM {UTILITY_CURVES} WHERE list_max(curve) > 0)
GROUP BY utility_name, scenario
HAVING points >= 2
"""
