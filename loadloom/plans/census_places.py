"""Filter census places, join their demographics and boundaries, and report excluded records."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.functions.curves import (
    PORT_PARTS,
    row_energy_kwh,
    sum_columns_or_zero,
    ceil_ports,
)
from loadloom.functions.text import to_number
from loadloom.operators.allocation import weighted_loads
from loadloom.operators.boundaries import (
    MIN_AREA_M2,
    NAD83,
    WGS84,
    decode_and_validate,
    find_invalid_groups,
    materialize_shapes,
    to_crs,
    drop_groups,
)
from loadloom.operators.census import (
    MIN_POPULATION,
    join_state_abbr,
    filter_places_by_population,
    parse_places,
    rename_estimate_columns,
)
from loadloom.operators.joins import with_group_totals
from loadloom.schemas import SCENARIO_YEAR_KEYS, MEASURES, PLACE_KEYS
from loadloom.sources.boundaries import read_boundaries, read_boundary_table
from loadloom.sources.extracts import read_place_estimates
from loadloom.sources.geoparquet import write_geoparquet
from loadloom.sources.states import read_states
from loadloom.sources.storage import new_scratch_path, write_table
from loadloom.sources.tables import read_table, read_tables, get_table_path

RESULT_NAME = "filtered_census_places.parquet"
SKIPPED_NAME = "skipped_states.parquet"
DUPLICATES_NAME = "duplicate_place_names.parquet"

# Legal/statistical area description (LSAD) codes of the place types to include.
PLACE_TYPES = ("06", "25", "28", "43", "48", "57", "70")


class PlaceFilterRules(NamedTuple):
    """Exclusive lower bounds on population and land area, and the allowed place types."""

    min_population: float = MIN_POPULATION
    min_land_m2: float = MIN_AREA_M2
    place_types: tuple[str, ...] = PLACE_TYPES


class PreparedPlaces(NamedTuple):
    """The filtered ``places`` and the states ``skipped`` for invalid geometry."""

    places: DataFrame
    skipped: DataFrame


def filter_and_validate_places(
    estimates: DataFrame,
    boundaries: DataFrame,
    states: DataFrame,
    rules: PlaceFilterRules = PlaceFilterRules(),
) -> DataFrame:
    """Filter places by ``rules``, validate each geometry as a whole and reproject to WGS 84."""
    eligible = boundaries.filter(
        F.col("lsad").isin(*rules.place_types) & (F.col("aland") > rules.min_land_m2)
    ).select("geoid", F.col("stusps").alias("state"), "lsad", "aland", "geometry")
    matched = eligible.join(
        filter_places_by_population(estimates, states, rules.min_population), "geoid"
    )
    return to_crs(decode_and_validate(matched, NAD83), WGS84).withMetadata(
        "geometry", {"epsg": WGS84}
    )


def prepare_places(
    estimates: DataFrame,
    boundaries: DataFrame,
    states: DataFrame,
    rules: PlaceFilterRules = PlaceFilterRules(),
) -> PreparedPlaces:
    """Apply :func:`filter_and_validate_places` and drop states with any invalid filtered place.

    Boundaries are returned as both WKB and WKT.
    """
    validated = materialize_shapes(
        filter_and_validate_places(estimates, boundaries, states, rules)
    )
    skipped_states = find_invalid_groups(validated, "state_abbr")
    places = drop_groups(validated, skipped_states, "state_abbr").selectExpr(
        *(
            "geoid",
            "state",
            "lsad",
            "aland",
            "geometry",
            "name",
            *MEASURES,
            "state_fips",
            "place",
        ),
        f"{geometry.to_wkt('shape', geometry.is_multipolygon('geometry'))} AS boundary_wkt",
        "is_valid",
    )
    return PreparedPlaces(places, skipped_states)


def run_census_places(
    spark: SparkSession,
    figures_path: str,
    boundaries_path: str,
    outputs_path: str,
    states_path: str | None = None,
    figures_format: str = "parquet",
    rules: PlaceFilterRules = PlaceFilterRules(),
    write: Callable[[DataFrame, str], DataFrame] = write_table,
) -> DataFrame:
    """Write the prepared places along with the skipped-state and duplicate-name reports.

    Returns the places DataFrame produced by ``write``.
    """
    estimates = read_place_estimates(spark, figures_path, figures_format)
    boundaries = read_boundaries(
        spark, boundaries_path, NAD83, ["geoid", "stusps", "lsad", "aland"]
    )
    states = read_states(spark, states_path)
    places, skipped_states = prepare_places(estimates, boundaries, states, rules)
    duplicate_counts = count_duplicate_names(estimates, states, rules.min_population)
    write_table(duplicate_counts, f"{outputs_path}/{DUPLICATES_NAME}")
    write_table(skipped_states, f"{outputs_path}/{SKIPPED_NAME}")
    return write(places, f"{outputs_path}/{RESULT_NAME}")


def run_places_geoparquet(
    spark: SparkSession,
    figures_path: str,
    boundaries_path: str,
    outputs_path: str,
    **options,
) -> DataFrame:
    """Write the prepared places as GeoParquet for GIS tools.

    Accepts the options of :func:`run_census_places` and returns the rows and metadata read back
    from the written files.
    """
    paths = figures_path, boundaries_path, outputs_path
    return run_census_places(spark, *paths, write=write_geoparquet, **options)


def count_duplicate_names(
    estimates: DataFrame, states: DataFrame, min_population: float = MIN_POPULATION
) -> DataFrame:
    """Count places above ``min_population`` and their duplicate short names per listed state."""
    state_counts = (
        filter_places_by_population(estimates, states, min_population)
        .groupBy("state_fips", "name")
        .agg(F.count("*").alias("places"))
        .groupBy("state_fips")
        .agg(
            F.sum("places").alias("places"),
            F.expr("count_if(places > 1) AS repeated_names"),
        )
    )
    return (
        states.select("state_fips", "state_abbr")
        .join(state_counts, "state_fips", "left")
        .fillna(0)
        .withColumn("has_duplicates", F.col("repeated_names") > 0)
    )


def classify_filter_outcomes(
    estimates: DataFrame,
    boundaries: DataFrame,
    states: DataFrame,
    rules: PlaceFilterRules = PlaceFilterRules(),
) -> DataFrame:
    """Label each place with the first reason :func:`prepare_places` excludes it, or ``kept``."""
    populations = parse_places(estimates).selectExpr(
        "geoid", "total_pop", "true AS has_figures"
    )
    geometries = boundaries.selectExpr(
        "geoid", "lsad", "aland", "geometry", "true AS has_boundary"
    )
    places = populations.join(geometries, "geoid", "full").withColumn(
        "state_fips", F.substring("geoid", 1, 2)
    )
    exclusion_reason = (
        F.when(F.col("state_abbr").isNull(), "unlisted_state")
        .when(F.col("has_figures").isNull(), "no_figures")
        .when(F.col("total_pop").isNull(), "bad_population")
        .when(F.col("total_pop") <= rules.min_population, "small_population")
        .when(F.col("has_boundary").isNull(), "no_boundary")
        .when(~F.col("lsad").isin(*rules.place_types), "other_type")
        .when(F.col("aland") <= rules.min_land_m2, "small_area")
    )
    eligible_geometry = F.when(F.col("outcome").isNull(), F.col("geometry"))
    is_invalid = geometry.invalid_reason(
        geometry.from_wkb(eligible_geometry)
    ).isNotNull()
    outcomes = (
        join_state_abbr(places, states, "left")
        .withColumn("outcome", exclusion_reason)
        .withColumn(
            "outcome", F.coalesce("outcome", F.when(is_invalid, "invalid_geometry"))
        )
        .select("geoid", "state_fips", "outcome")
    )
    is_skipped = F.expr("bool_or(outcome = 'invalid_geometry') AS is_skipped")
    return with_group_totals(outcomes, ["state_fips"], is_skipped).selectExpr(
        "geoid", "coalesce(outcome, IF(is_skipped, 'state_skipped', 'kept')) AS outcome"
    )


def classify_estimates(estimates: DataFrame) -> DataFrame:
    """Unpivot estimates to one row per place and measure, and classify each value.

    Each row has the raw ``value``, the parsed ``number`` and the classification in ``kind``.
    """
    unpivoted = rename_estimate_columns(estimates).unpivot(
        ["state", "place"], MEASURES, "measure", "value"
    )
    kind_sql = """CASE WHEN coalesce(trim(value), '') = '' THEN 'blank'
        WHEN number IS NULL THEN 'malformed' WHEN number < 0 THEN 'negative' ELSE 'usable' END"""
    return unpivoted.withColumn("number", to_number("value")).withColumn(
        "kind", F.expr(kind_sql)
    )


def audit_estimates(estimates: DataFrame, outputs_path: str) -> DataFrame:
    """Write out the malformed values, and count each kind of value per state and measure."""
    classified = classify_estimates(estimates)
    malformed = classified.filter("kind = 'malformed'").drop("number", "kind")
    write_table(malformed, f"{outputs_path}/malformed_estimates.parquet")
    kinds = ["blank", "malformed", "negative", "usable"]
    return classified.groupBy("state", "measure").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds),
        F.expr("sum(IF(kind = 'usable', number, 0)) AS usable_sum"),
    )


def compute_load_per_capita(
    loads: DataFrame, crosswalk: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute energy per resident and ports per 1,000 residents.

    Places with the same name and state are merged, as in the crosswalk.
    """
    populations = places.groupBy(
        F.col("name").alias("place_name"), F.col("state").alias("place_state")
    ).agg(F.sum("total_pop").alias("total_pop"))
    daily_loads = loads.withColumn("energy_kwh", row_energy_kwh())
    allocated = (
        weighted_loads(daily_loads, crosswalk, PLACE_KEYS, ["energy_kwh", "ports"])
        .groupBy(*PLACE_KEYS, *SCENARIO_YEAR_KEYS)
        .agg(*sum_columns_or_zero(["energy_kwh", *PORT_PARTS]))
        .withColumn("ports", ceil_ports().cast("bigint"))
    )
    return allocated.join(populations, PLACE_KEYS).selectExpr(
        *(*PLACE_KEYS, *SCENARIO_YEAR_KEYS, "total_pop", "energy_kwh", "ports"),
        "energy_kwh / total_pop AS kwh_per_resident",
        "1000 * ports / total_pop AS ports_per_1000",
    )


def read_place_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ACS estimates, place boundaries and state codes from ``data_dir``."""
    estimates, states = read_tables(spark, data_dir, "acs_places", "state_codes")
    return [estimates, read_boundary_table(spark, data_dir, "place_boundaries"), states]


def prepare_census_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter places by population, land area and type, skipping states with invalid geometry."""
    return run_census_places(
        spark,
        get_table_path(data_dir, "acs_places"),
        get_table_path(data_dir, "place_boundaries"),
        new_scratch_path(spark, "census-places"),
        get_table_path(data_dir, "state_codes"),
    )


def publish_places_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared places as GeoParquet and read them back with file footer metadata."""
    published = run_places_geoparquet(
        spark,
        get_table_path(data_dir, "acs_places"),
        get_table_path(data_dir, "place_boundaries"),
        new_scratch_path(spark, "census-places"),
        states_path=get_table_path(data_dir, "state_codes"),
    )
    metadata_columns = [
        "primary_column",
        "encoding",
        "crs",
        "file_name",
        "geo_metadata",
    ]
    return published.select("geoid", "state", "name", "geometry", *metadata_columns)


def duplicate_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states with duplicate names among places above the population threshold.

    Allocating by name would merge those places.
    """
    return count_duplicate_names(
        *read_tables(spark, data_dir, "acs_places", "state_codes")
    )


def place_filter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each place is included in the prepared census places and, if not, why."""
    return classify_filter_outcomes(
        *read_tables(spark, data_dir, "acs_places", "place_boundaries", "state_codes")
    )


def census_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report estimates that are coerced to null or pass through as negative sentinel values."""
    estimates = read_table(spark, data_dir, "acs_places")
    return audit_estimates(estimates, new_scratch_path(spark, "malformed-estimates"))


def place_load_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-capita charging energy and ports for each prepared place."""
    loads, crosswalk = read_tables(spark, data_dir, "load_curves", "place_crosswalk")
    places = prepare_places(*read_place_inputs(spark, data_dir)).places
    return compute_load_per_capita(loads, crosswalk, places)
