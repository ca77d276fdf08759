"""Cleaning steps for American Community Survey (ACS) data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.text import short_place_name, to_number
from loadloom.schemas import ESTIMATE_NAMES

MIN_POPULATION = 10_000


def rename_estimate_columns(acs_df: DataFrame) -> DataFrame:
    """Rename estimate columns from ACS variable codes to readable names."""
    return acs_df.withColumnsRenamed(ESTIMATE_NAMES)


def drop_margin_of_error_columns(acs_df: DataFrame) -> DataFrame:
    """Drop the margin-of-error columns, identified by names ending in m or M."""
    return acs_df.drop(*(name for name in acs_df.columns if name.lower().endswith("m")))


def join_state_abbr(df: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Look up ``state_abbr`` by ``state_fips``. Inner joins drop unmatched rows, e.g. territories."""
    return df.join(states.select("state_fips", "state_abbr"), "state_fips", how)


def parse_places(acs_df: DataFrame) -> DataFrame:
    """Parse places into a ``geoid``, short name and numeric estimates; invalid numbers become null.

    The state code is renamed to ``state_fips``, which leaves ``state`` free for the abbreviation.
    """
    return acs_df.select(
        F.concat("state", "place").alias("geoid"),
        short_place_name("name").alias("name"),
        *(to_number(code).alias(name) for code, name in ESTIMATE_NAMES.items()),
        F.col("state").alias("state_fips"),
        "place",
    )


def filter_places_by_population(
    acs_df: DataFrame, states: DataFrame, min_population: float = MIN_POPULATION
) -> DataFrame:
    """Apply :func:`parse_places` and keep places in ``states`` that exceed ``min_population``."""
    places = parse_places(acs_df).filter(F.col("total_pop") > min_population)
    return join_state_abbr(places, states)
