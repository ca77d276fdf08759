"""Expressions that clean census codes, numbers and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding spaces.
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Place types that crosswalks omit from names, including the preceding whitespace.
_PLACE_TYPE_WORDS = r"(?U)\s+(city|CDP)"


def to_number(text: str) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast accepts NaN and 12d."""
    return F.expr(
        f"IF({text} RLIKE r'{_DECIMAL_NUMBER}', try_cast({text} AS double), NULL)"
    )


def short_place_name(name: str) -> Column:
    """A census place name as crosswalks spell it: "Kansas City city, Missouri" is "Kansas City"."""
    return F.substring_index(F.regexp_replace(name, _PLACE_TYPE_WORDS, ""), ",", 1)


def is_block_group_id(geoid: str) -> Column:
    """Check whether a GEOID is exactly twelve digits, returning false for null."""
    return F.coalesce(F.col(geoid).rlike(r"\A[0-9]{12}\z"), F.lit(False))


def restored_block_group_id(geoid: str) -> Column:
    """Repair a GEOID from a spreadsheet: trim, strip a trailing ".0" and restore a leading zero."""
    stripped_id = F.regexp_replace(F.trim(geoid), r"\.0\z", "")
    return F.regexp_replace(stripped_id, r"\A([0-9]{11})\z", "0$1")


def comparable_name(name: str) -> Column:
    """Uppercase a name, replace each run of non-alphanumeric characters with a space, and trim."""
    return F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", " "))


def is_held_out(geoid: str) -> Column:
    """Check whether a block group is in the 20% of tracts held out as the model test set."""
    return F.substring(geoid, 11, 1).isin("0", "5")
