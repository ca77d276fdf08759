"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from loadloom.plans.allocation_sql import allocation_sql
from loadloom.plans.common_sql import (
    ENERGY,
    HEADROOM,
    UTILITY_LOAD_JOIN,
    per_hour_sql,
    not_null_sql,
)

STREAM_PLACE_ALLOCATION = allocation_sql(
    "place", "place_name", "max(landed_at) AS last_landed_at"
)

STREAM_DROP_REDELIVERED = "SELECT DISTINCT * EXCLUDE (landed_at) FROM load_curves"

STREAM_DELIVERY_WINDOWS = f"""
SELECT to_timestamp(floor(epoch(modeled_at) / 21600) * 21600) AS window_start, scenario,
       count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       coalesce(sum({ENERGY}) FILTER (NOT late), 0) AS on_time_kwh,
       coalesce(sum({ENERGY}) FILTER (late), 0) AS late_kwh
FROM (SELECT *, epoch(landed_at) - epoch(modeled_at) > 86400 AS late FROM load_curves)
WHERE modeled_at IS NOT NULL
GROUP BY ALL
"""

STREAM_MODEL_RUNS = f"""
WITH spaced AS (
    SELECT geoid[:5] AS county, scenario, modeled_at, landed_at, epoch(modeled_at)
           - lag(epoch(modeled_at)) OVER (PARTITION BY county, scenario ORDER BY modeled_at) AS gap
    FROM load_curves
    WHERE regexp_full_match(geoid, '[0-9]{{12}}') AND {not_null_sql("scenario", "modeled_at")}
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800)
               OVER (PARTITION BY county, scenario ORDER BY modeled_at) AS run
    FROM spaced
)
SELECT county, scenario, min(modeled_at) AS started_at, max(modeled_at) AS ended_at,
       count(*) AS row_count, max(landed_at) AS last_landed_at
FROM numbered
GROUP BY county, scenario, run
"""

STREAM_CAPACITY_ALERTS = f"""
WITH running AS (
    SELECT utility_name, scenario, year, landed_at,
           greatest({per_hour_sql("sum(coalesce(weight * {h}, 0)) OVER so_far")}) AS peak
    FROM {UTILITY_LOAD_JOIN}
    WINDOW so_far AS (PARTITION BY utility_name, scenario, year ORDER BY landed_at)
)
SELECT utility_name, scenario, year, min(landed_at) AS alert_at,
       arg_min(peak, landed_at) AS peak_kw, headroom_kw
FROM running JOIN {HEADROOM} USING (utility_name)
WHERE peak > headroom_kw
GROUP BY ALL
"""
