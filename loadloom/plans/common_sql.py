"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

Those modules state, as plainly as SQL allows, what the job of the same name returns. The tests
compare the two.
"""

from loadloom.schemas import ESTIMATE_NAMES, HOURS


def per_hour_sql(template: str, separator: str = ", ") -> str:
    """``template`` once for every hour column, which it calls ``{h}``."""
    return separator.join(template.format(h=hour) for hour in HOURS)


def crosswalk_join_sql(crosswalk: str) -> str:
    """The load rows joined to the ``place`` or ``utility`` crosswalk."""
    return f"""load_curves JOIN {crosswalk}_crosswalk
        ON geoid = destination_bgrp AND charge_category = charger_type"""


def not_null_sql(*columns: str) -> str:
    """The condition that none of ``columns`` is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def number(text: str) -> str:
    """Decimal text as a double, and null for other text."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return (
        f"IF(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DOUBLE), NULL)"
    )


def safe_divide_sql(part: str, whole: str) -> str:
    """``part / whole``, or null unless ``whole`` is positive."""
    return f"IF({whole} > 0, {part} / ({whole}), NULL)"


ENERGY = f"({per_hour_sql('coalesce({h}, 0)', ' + ')})"
CURVE = f"[{per_hour_sql('coalesce(sum(weight * {h}), 0)')}]"
WEIGHTED_HOURS = per_hour_sql("sum(weight * {h}) AS {h}")
ROUNDED_UP_PORTS = "ceil(coalesce(sum(weight * ports), 0))::BIGINT"

UTILITY_LOAD_JOIN = f"{crosswalk_join_sql('utility')} WHERE {not_null_sql('utility_name', 'scenario', 'year')}"
PLACE_LOAD_JOIN = f"{crosswalk_join_sql('place')} WHERE {not_null_sql('place_name', 'place_state', 'scenario', 'year')}"

UTILITY_CURVES = f"""(
    SELECT utility_name, scenario, year, {CURVE} AS curve
    FROM {UTILITY_LOAD_JOIN} GROUP BY utility_name, scenario, year
)"""

HEADROOM = """(
    SELECT name AS utility_name, 1000 * sum(capacity_mw - peak_mw) AS headroom_kw
    FROM service_territories WHERE capacity_mw >= 0 AND peak_mw >= 0 GROUP BY name
)"""

NAMED_BLOCK_GROUPS = f"""(
    SELECT geoid, name, {", ".join(f"{code} AS {name}" for code, name in ESTIMATE_NAMES.items())},
           b01003_001m AS margin
    FROM acs_block_groups
)"""
