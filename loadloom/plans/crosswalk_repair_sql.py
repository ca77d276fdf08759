"""DuckDB reference query for the crosswalk weight calibration."""

CALIBRATE_UTILITY_WEIGHTS = """
WITH RECURSIVE targets AS (
    SELECT name, sum(customers) AS target FROM service_territories WHERE customers > 0 GROUP BY name
), cells AS (
    SELECT destination_bgrp, utility_name, b01003_001e AS people, target,
           sum(weight) AS given_weight
    FROM utility_crosswalk JOIN acs_block_groups ON geoid = destination_bgrp
    JOIN targets ON targets.name = utility_name
    WHERE charger_type = 'home_l2' AND weight > 0 AND b01003_001e > 0
    GROUP BY ALL
), scaled AS (
    SELECT *, 0 AS step, given_weight * people AS amount FROM cells
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, amount * IF(step % 2 = 0,
        target / sum(amount) OVER (PARTITION BY utility_name),
        people / sum(amount) OVER (PARTITION BY destination_bgrp)) AS amount)
    FROM scaled WHERE step < 20
)
SELECT destination_bgrp, utility_name, given_weight, amount / people AS weight
FROM scaled WHERE step = 20
"""
