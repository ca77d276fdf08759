"""Block-group demographics: per-state outputs, aggregations, and joins with charging data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.curves import (
    all_not_null,
    positive_sum,
    row_sum,
    safe_ratio,
    sum_columns,
    sum_columns_or_zero,
)
from loadloom.operators.census import (
    join_state_abbr,
    rename_estimate_columns,
    drop_margin_of_error_columns,
)
from loadloom.operators.joins import lookup_join
from loadloom.operators.ranking import with_running_totals
from loadloom.schemas import SCENARIO_YEAR_KEYS, INCOME_BRACKETS, MEASURES
from loadloom.sources.extracts import read_block_group_estimates
from loadloom.sources.states import read_states
from loadloom.sources.storage import literal_path, materialize, new_scratch_path
from loadloom.sources.tables import read_table, read_tables, get_table_path

RESULT_NAME = "block_groups"

# Lower bounds of the 16 household income brackets, in thousands of dollars per year.
BRACKET_LOWER_BOUNDS = [
    0,
    10,
    15,
    20,
    25,
    30,
    35,
    40,
    45,
    50,
    60,
    75,
    100,
    125,
    150,
    200,
]
LOW_INCOME_BRACKETS = INCOME_BRACKETS[: BRACKET_LOWER_BOUNDS.index(35)]
HIGH_INCOME_BRACKETS = INCOME_BRACKETS[BRACKET_LOWER_BOUNDS.index(100) :]


def build_block_group_demographics(acs_df: DataFrame, states: DataFrame) -> DataFrame:
    """Rename estimates, drop margins of error, and add ``state_abbr``, keeping only ``states``."""
    estimates = drop_margin_of_error_columns(rename_estimate_columns(acs_df))
    with_state_fips = estimates.withColumn("state_fips", F.substring("geoid", 1, 2))
    return join_state_abbr(with_state_fips, states).drop("state_fips")


def run_block_group_demographics(
    spark: SparkSession,
    figures_path: str,
    outputs_path: str,
    states_path: str | None = None,
) -> DataFrame:
    """Write ``block_groups/state_abbr=<XX>`` for each state in the extract; return the full table.

    Uses dynamic partition overwrite, so a rerun replaces only the states present in its input.
    """
    demographics = build_block_group_demographics(
        read_block_group_estimates(spark, figures_path), read_states(spark, states_path)
    )
    path = f"{outputs_path}/{RESULT_NAME}"
    # Rebalancing coalesces a small state into one file and splits a large one across tasks.
    writer = demographics.hint("rebalance", "state_abbr").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="state_abbr")
    return spark.read.schema(demographics.schema).parquet(literal_path(path))


def compute_tract_rates(acs_df: DataFrame) -> DataFrame:
    """Compute population, its margin of error, and three socioeconomic rates per tract.

    Each rate excludes block groups with a null input, so missing values do not bias it.
    """

    def rate_expr(numerator_cols: list[str], denominator_cols: list[str]) -> Column:
        is_complete = all_not_null([*numerator_cols, *denominator_cols])
        return safe_ratio(
            *(
                F.sum(F.when(is_complete, row_sum(cols)))
                for cols in (numerator_cols, denominator_cols)
            )
        )

    margin_sql = """IF(count(total_pop, b01003_001m) = count(total_pop),
        sqrt(sum(b01003_001m * b01003_001m) FILTER (WHERE total_pop IS NOT NULL)), NULL)"""
    return (
        rename_estimate_columns(acs_df)
        .groupBy(F.substring("geoid", 1, 11).alias("tract"))
        .agg(
            F.count("*").alias("block_groups"),
            F.sum("total_pop").alias("total_pop"),
            F.expr(margin_sql).alias("total_pop_margin"),
            rate_expr(["unemployed"], ["civilian_labor"]).alias("unemployment_rate"),
            rate_expr(["bachelors", "masters", "doctorate"], ["pop_above_25"]).alias(
                "degree_share"
            ),
            rate_expr(LOW_INCOME_BRACKETS, INCOME_BRACKETS).alias("low_income_share"),
        )
    )


def filter_valid_income_brackets(acs_df: DataFrame) -> DataFrame:
    """Keep block groups whose 16 income bracket counts are all non-null and non-negative."""
    predicate = " AND ".join(f"{bracket} >= 0" for bracket in INCOME_BRACKETS)
    return rename_estimate_columns(acs_df).filter(predicate)


def estimate_median_incomes(acs_df: DataFrame) -> DataFrame:
    """Estimate each county's median household income by interpolating within the median bracket.

    The top bracket has no upper bound, so a median in that bracket is reported as its lower bound.
    """
    counties = (
        filter_valid_income_brackets(acs_df)
        .groupBy(F.substring("geoid", 1, 5).alias("county"))
        .agg(*sum_columns(INCOME_BRACKETS))
        .select(
            "county",
            row_sum(INCOME_BRACKETS).alias("households"),
            F.array(*INCOME_BRACKETS).alias("counts"),
        )
    )
    running_totals_sql = "transform(counts, (n, i) -> aggregate(slice(counts, 1, i), n, (a, b) -> a + b))"
    median_index_sql = (
        "IF(households > 0, size(filter(running, n -> n < households / 2)), NULL)"
    )
    with_median_index = counties.withColumn(
        "running", F.expr(running_totals_sql)
    ).withColumns(
        {
            "i": F.expr(median_index_sql),
            "starts": F.lit(
                [
                    1000 * bound
                    for bound in [*BRACKET_LOWER_BOUNDS, BRACKET_LOWER_BOUNDS[-1]]
                ]
            ),
        }
    )
    return with_median_index.selectExpr(
        "county",
        "households",
        "i + 1 AS median_bracket",
        """CASE WHEN households > 0 THEN starts[i] + (starts[i + 1] - starts[i])
            * (households / 2 - (running[i] - counts[i])) / counts[i] END AS median_income""",
    )


def apportion_demographics(acs_df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sum each measure by utility and charger type, using the load allocation weights."""
    group_keys = ["utility_name", "charger_type"]
    weights = (
        crosswalk.filter(all_not_null(group_keys))
        .groupBy(F.col("destination_bgrp").alias("geoid"), *group_keys)
        .agg(F.sum("weight").alias("weight"))
    )
    estimates = rename_estimate_columns(acs_df).select("geoid", *MEASURES)
    return (
        lookup_join(weights, estimates, ["geoid"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("block_groups"),
            *(F.expr(f"sum(weight * {measure}) AS {measure}") for measure in MEASURES),
        )
    )


def assign_income_quintiles(acs_df: DataFrame) -> DataFrame:
    """Assign block groups to population-weighted quintiles by share of high-income households."""
    income_shares = (
        rename_estimate_columns(acs_df)
        .filter("total_pop > 0")
        .withColumn("households", positive_sum(INCOME_BRACKETS))
        .withColumn("affluence", row_sum(HIGH_INCOME_BRACKETS) / F.col("households"))
        .select("geoid", "total_pop", "affluence")
    )
    return with_running_totals(
        income_shares, [], ["affluence", "geoid"], ["total_pop"]
    ).selectExpr(
        "geoid",
        "total_pop",
        "int(floor(5 * total_pop_before / total_pop_total)) + 1 AS quintile",
    )


def aggregate_ports_by_quintile(loads: DataFrame, acs_df: DataFrame) -> DataFrame:
    """Compute ports and ports per 1,000 people by income quintile, category, scenario and year."""
    category_keys = ["charge_category", *SCENARIO_YEAR_KEYS]
    quintiles = materialize(assign_income_quintiles(acs_df))
    population = quintiles.groupBy("quintile").agg(
        F.sum("total_pop").alias("population")
    )
    valid_loads = loads.filter(all_not_null(category_keys)).select(
        "geoid", *category_keys, "ports"
    )
    ports = (
        lookup_join(valid_loads, quintiles.select("geoid", "quintile"), ["geoid"])
        .groupBy("quintile", *category_keys)
        .agg(*sum_columns_or_zero(["ports"]))
    )
    return ports.join(population, "quintile").selectExpr(
        "quintile",
        *category_keys,
        "population",
        "ports",
        "1000 * ports / population AS ports_per_1000",
    )


def prepare_block_group_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 23 estimates for every block group, partitioned by state."""
    return run_block_group_demographics(
        spark,
        get_table_path(data_dir, "acs_block_groups"),
        new_scratch_path(spark, "demographics"),
        get_table_path(data_dir, "state_codes"),
    )


def tract_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tract's population and its unemployment, degree and low-income rates."""
    return compute_tract_rates(read_table(spark, data_dir, "acs_block_groups"))


def county_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's median household income from the income brackets."""
    return estimate_median_incomes(read_table(spark, data_dir, "acs_block_groups"))


def utility_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion block-group demographics by utility service area and charger type."""
    return apportion_demographics(
        *read_tables(spark, data_dir, "acs_block_groups", "utility_crosswalk")
    )


def ports_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ports across income quintiles (1 = lowest, 5 = highest)."""
    return aggregate_ports_by_quintile(
        *read_tables(spark, data_dir, "load_curves", "acs_block_groups")
    )
