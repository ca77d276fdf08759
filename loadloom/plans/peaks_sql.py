"""DuckDB reference SQL for the peak load reports."""

from loadloom.plans.common_sql import (
    CURVE,
    ENERGY,
    UTILITY_CURVES,
    UTILITY_LOAD_JOIN,
    per_hour_sql,
    safe_divide_sql,
)

_HOURLY = f"""(
    SELECT *, unnest(range(24))::INT AS hour, unnest(curve) AS load_kw FROM {UTILITY_CURVES}
)"""

UTILITY_PEAK_LOAD = f"""
SELECT utility_name, scenario, year, sum(load_kw) AS energy_kwh, max(load_kw) AS peak_kw,
       first(hour ORDER BY load_kw DESC, hour) AS peak_hour,
       {safe_divide_sql("energy_kwh", "24 * peak_kw")} AS load_factor
FROM {_HOURLY}
GROUP BY utility_name, scenario, year
"""

PEAK_SHARE_BY_CATEGORY = f"""
WITH categories AS (
    SELECT utility_name, scenario, year, charge_category, {CURVE} AS curve
    FROM {UTILITY_LOAD_JOIN} GROUP BY ALL
)
SELECT utility_name, scenario, year, charge_category, peak_hour,
       curve[peak_hour + 1] AS kw_at_peak, list_max(curve) AS own_peak_kw,
       {safe_divide_sql("kw_at_peak", "peak_kw")} AS peak_share,
       {safe_divide_sql("kw_at_peak", "own_peak_kw")} AS coincidence
FROM categories JOIN ({UTILITY_PEAK_LOAD}) USING (utility_name, scenario, year)
"""

LOAD_DIVERSITY = f"""
WITH block_groups AS (
    SELECT utility_name, scenario, year, geoid, list_max({CURVE}) AS own_peak
    FROM {UTILITY_LOAD_JOIN} GROUP BY ALL
)
SELECT utility_name, scenario, year, count(*) AS block_groups, peak_kw,
       sum(own_peak) AS sum_of_peaks_kw, {safe_divide_sql("sum_of_peaks_kw", "peak_kw")} AS diversity_factor,
       first(geoid ORDER BY own_peak DESC, geoid) AS top_geoid, max(own_peak) AS top_peak_kw
FROM block_groups JOIN ({UTILITY_PEAK_LOAD}) USING (utility_name, scenario, year)
GROUP BY utility_name, scenario, year, peak_kw
"""

HOURLY_LOAD_TABLE = f"""
SELECT utility_name, scenario, year, hour, load_kw, list_sum(curve[:hour + 1]) AS cumulative_kwh,
       row_number() OVER (
           PARTITION BY utility_name, scenario, year ORDER BY load_kw DESC, hour
       )::INT AS duration_rank
FROM {_HOURLY}
"""

PEAK_WINDOW_AND_RAMP = f"""
WITH hours AS (
    SELECT *, list_sum((curve || curve)[hour + 1:hour + 4]) AS stretch,
           load_kw - (curve || curve)[hour + 24] AS rise
    FROM {_HOURLY}
)
SELECT utility_name, scenario, year, first(hour ORDER BY stretch DESC, hour) AS window_start,
       max(stretch) AS window_kwh, {safe_divide_sql("window_kwh", "sum(load_kw)")} AS window_share,
       first(hour ORDER BY rise DESC, hour) AS ramp_hour, max(rise) AS ramp_kw
FROM hours
GROUP BY utility_name, scenario, year
"""

FLATTEN_HOME_CHARGING = f"""
WITH days AS (
    SELECT utility_name, scenario, year, list_max({CURVE}) AS peak_kw,
           greatest(sum(weight * {ENERGY}) FILTER (home), 0) AS flexible_kwh,
           [{per_hour_sql("coalesce(sum(weight * {h}) FILTER (NOT home), 0)")}] AS fixed
    FROM (SELECT *, charge_category IN ('home_l1', 'home_l2') AS home FROM {UTILITY_LOAD_JOIN})
    GROUP BY ALL
), reached AS (
    SELECT *, list_sum([greatest(mark - kw, 0) FOR kw IN fixed]) AS used,
           len([kw FOR kw IN fixed IF kw <= mark]) AS hours
    FROM (SELECT *, unnest(fixed) AS mark FROM days)
)
SELECT utility_name, scenario, year, peak_kw, flexible_kwh,
       arg_max(mark + (flexible_kwh - used) / hours, mark) AS fill_level_kw,
       greatest(fill_level_kw, max(list_max(fixed))) AS managed_peak_kw
FROM reached
WHERE used <= flexible_kwh
GROUP BY utility_name, scenario, year, peak_kw, flexible_kwh
"""
