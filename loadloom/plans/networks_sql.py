"""DuckDB reference SQL for the utility planning groups."""

UTILITY_PLANNING_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.utility_name AS here, b.utility_name AS there
    FROM utility_crosswalk a JOIN utility_crosswalk b USING (destination_bgrp, charger_type)
    WHERE a.weight >= 0.25 AND b.weight >= 0.25 AND a.utility_name != b.utility_name
), reached(utility_name, member) AS (
    SELECT DISTINCT utility_name, utility_name FROM utility_crosswalk WHERE utility_name IS NOT NULL
    UNION
    SELECT utility_name, there FROM reached JOIN links ON member = here
)
SELECT utility_name, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE here = utility_name) AS direct_links
FROM reached
GROUP BY utility_name
"""
