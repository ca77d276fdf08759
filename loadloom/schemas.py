"""Column names and schemas of the input tables."""

HOURS = [f"h{hour}" for hour in range(24)]

SCENARIO_YEAR_KEYS = ["scenario", "year"]
SERIES_KEYS = ["geoid", "charge_category"]
PLACE_KEYS = ["place_name", "place_state"]
UTILITY_CURVE_KEYS = ["utility_name", *SCENARIO_YEAR_KEYS]

# American Community Survey (ACS) variable codes mapped to output column names. Extracts suffix
# each code with "e" for the estimate and "m" for its margin of error.
ACS_MEASURES = {
    "b01003_001": "total_pop",
    "b23025_005": "unemployed",
    "b23025_003": "civilian_labor",
    "b19001_002": "income_less_10k",
    "b19001_003": "income_10k_15k",
    "b19001_004": "income_15k_20k",
    "b19001_005": "income_20k_25k",
    "b19001_006": "income_25k_30k",
    "b19001_007": "income_30k_35k",
    "b19001_008": "income_35k_40k",
    "b19001_009": "income_40k_45k",
    "b19001_010": "income_45k_50k",
    "b19001_011": "income_50k_60k",
    "b19001_012": "income_60k_75k",
    "b19001_013": "income_75k_100k",
    "b19001_014": "income_100k_125k",
    "b19001_015": "income_125k_150k",
    "b19001_016": "income_150k_200k",
    "b19001_017": "income_more_200k",
    "b15003_022": "bachelors",
    "b15003_023": "masters",
    "b15003_025": "doctorate",
    "b15003_001": "pop_above_25",
}
ESTIMATE_NAMES = {f"{code}e": name for code, name in ACS_MEASURES.items()}
MEASURES = list(ACS_MEASURES.values())
INCOME_BRACKETS = [name for name in MEASURES if name.startswith("income_")]

_CROSSWALK_KEY = {"destination_bgrp": "string", "charger_type": "string"}

TABLE_SCHEMAS = {
    "load_curves": {
        "geoid": "string",
        "charge_category": "string",
        "scenario": "string",
        "year": "bigint",
        "ports": "bigint",
        **dict.fromkeys(HOURS, "double"),
        "folder": "string",
        "modeled_at": "timestamp",
        "landed_at": "timestamp",
    },
    "place_crosswalk": {
        **_CROSSWALK_KEY,
        "place_name": "string",
        "place_state": "string",
        "weight": "double",
    },
    "utility_crosswalk": {
        **_CROSSWALK_KEY,
        "utility_name": "string",
        "weight": "double",
    },
    "service_territories": {
        "feature_id": "bigint",
        "name": "string",
        "state": "string",
        "owner_type": "string",
        "customers": "bigint",
        "peak_mw": "double",
        "capacity_mw": "double",
        "geometry": "binary",
    },
    "place_boundaries": {
        "geoid": "string",
        "name": "string",
        "stusps": "string",
        "lsad": "string",
        "aland": "bigint",
        "geometry": "binary",
    },
    "block_group_shapes": {
        "geoid": "string",
        "lon": "double",
        "lat": "double",
        "geometry": "binary",
    },
    "acs_places": dict.fromkeys(["state", "place", "name", *ESTIMATE_NAMES], "string"),
    "acs_block_groups": {
        "geoid": "string",
        "name": "string",
        **{code + suffix: "double" for code in ACS_MEASURES for suffix in "em"},
    },
    "state_codes": dict.fromkeys(["state_fips", "state_name", "state_abbr"], "string"),
}


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
