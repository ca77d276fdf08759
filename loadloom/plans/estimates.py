"""Estimate charging demand from demographics for block groups with no delivered load data."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.curves import positive_sum
from loadloom.functions.text import is_held_out
from loadloom.operators.census import rename_estimate_columns
from loadloom.operators.joins import lookup_join, cross_join_distinct
from loadloom.operators.similarity import find_nearest_neighbours
from loadloom.plans.demographics import filter_valid_income_brackets
from loadloom.schemas import SCENARIO_YEAR_KEYS, INCOME_BRACKETS, MEASURES
from loadloom.sources.storage import materialize, new_scratch_path, write_table
from loadloom.sources.tables import read_table, read_tables

# Approximate people per household, worker and adult, used to impute a missing population.
_POPULATION_MULTIPLIERS = {
    "households": 2.5,
    "civilian_labor": 2.0,
    "pop_above_25": 1.45,
}


def find_income_peers(
    acs_df: DataFrame, num_peers: int = 5, exact: bool = False
) -> DataFrame:
    """Find each block group's nearest neighbours by Euclidean distance on income bracket shares."""
    income_vectors = (
        filter_valid_income_brackets(acs_df)
        .select(
            "geoid",
            F.array(*INCOME_BRACKETS).alias("counts"),
            positive_sum(INCOME_BRACKETS).alias("households"),
        )
        .selectExpr("geoid AS id", "transform(counts, n -> n / households) AS vector")
    )
    neighbours = (
        find_nearest_neighbours(income_vectors, num_peers, 1.0)
        if exact
        else find_nearest_neighbours(income_vectors, num_peers)
    )
    return neighbours.toDF("geoid", "position", "peer_geoid", "distance")


def with_demographic_features(df: DataFrame) -> DataFrame:
    """Add the home-port model's features, derived only from the 23 measures, scenario and year."""

    def share_sql(numerator: str, denominator: str) -> str:
        return f"IF({numerator} >= 0 AND {denominator} > 0, least({numerator} / {denominator}, 1), 0)"

    brackets_sql = f"array({', '.join(INCOME_BRACKETS)})"
    population_proxies_sql = ", ".join(
        f"IF({name} > 0, {name} * {factor}D, NULL)"
        for name, factor in _POPULATION_MULTIPLIERS.items()
    )
    scalar_features = [
        "log1p(coalesce(people, 0))",
        "double(people IS NULL)",
        "double(households = 0)",
        "double(bachelors + pop_above_25 IS NULL)",
        share_sql("unemployed", "civilian_labor"),
        *(
            share_sql(degree, "pop_above_25")
            for degree in ("bachelors", "masters", "doctorate")
        ),
    ]
    income_shares_sql = (
        f"transform({brackets_sql}, n -> {share_sql('n', 'households')})"
    )
    features = F.expr(
        f"concat(array({', '.join(scalar_features)}), {income_shares_sql})"
    )
    return (
        df.selectExpr(
            "*",
            f"aggregate({brackets_sql}, 0D, (a, n) -> a + greatest(n, 0)) AS households",
        )
        .selectExpr(
            "*",
            f"coalesce(IF(total_pop >= 0, total_pop, NULL), {population_proxies_sql}) AS people",
        )
        .withColumn("demographics", array_to_vector(features))
        .withColumn("outlook", F.concat_ws(" ", *SCENARIO_YEAR_KEYS))
    )


def fit_home_port_model(train_df: DataFrame) -> PipelineModel:
    """Fit a regression of ``actual_ports`` on the output of :func:`with_demographic_features`.

    The model adds ``predicted_ports``. Demand is roughly population times a rate that depends on
    income, education and scenario, so the model is linear in log space. The log transform also
    keeps a few high-demand block groups from dominating the fit.
    """
    inverse_transform_sql = "SELECT *, expm1(least(greatest(prediction, 0), 30)) AS predicted_ports FROM __THIS__"
    stages = [
        StringIndexer(inputCol="outlook", outputCol="outlook_no", handleInvalid="keep"),
        OneHotEncoder(inputCol="outlook_no", outputCol="outlook_flags"),
        VectorAssembler(
            inputCols=["demographics", "outlook_flags"], outputCol="features"
        ),
        LinearRegression(solver="normal", regParam=1e-4),
        SQLTransformer(statement=inverse_transform_sql),
    ]
    label = F.expr("log1p(greatest(actual_ports, 0))")
    return Pipeline(stages=stages).fit(train_df.withColumn("label", label))


def estimate_home_ports(
    loads: DataFrame, acs_df: DataFrame, outputs_path: str
) -> DataFrame:
    """Predict home Level 2 ports for every block group, scenario and year.

    Saves the model and writes its error on held-out tracts, along with that of a mean baseline.
    """
    actuals = (
        loads.filter("charge_category = 'home_l2'")
        .groupBy("geoid", *SCENARIO_YEAR_KEYS)
        .agg(F.sum("ports").alias("actual_ports"))
    )
    estimates = rename_estimate_columns(acs_df).select("geoid", *MEASURES)
    is_unlabelled = F.col("actual_ports").isNull()
    split = (
        F.when(is_unlabelled, "unlabelled")
        .when(is_held_out("geoid"), "test")
        .otherwise("train")
    )
    dataset = materialize(
        cross_join_distinct(estimates, loads.select(*SCENARIO_YEAR_KEYS).dropna())
        .join(actuals.hint("merge"), ["geoid", *SCENARIO_YEAR_KEYS], "left")
        .withColumn("split", split)
    )
    dataset = with_demographic_features(dataset)
    train_df = dataset.filter("split = 'train'")
    if train_df.isEmpty():
        predictions = dataset.withColumn("predicted_ports", F.lit(0.0))
    else:
        model = fit_home_port_model(train_df)
        model.write().overwrite().save(f"{outputs_path}/home_port_model")
        predictions = model.transform(dataset)
    predictions = materialize(
        predictions.select(
            "geoid", *SCENARIO_YEAR_KEYS, "split", "actual_ports", "predicted_ports"
        )
    )
    write_table(
        compute_prediction_errors(predictions), f"{outputs_path}/test_error.parquet"
    )
    return predictions


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute test MAE for the model and a baseline (the training mean per scenario and year)."""
    train_means = (
        predictions.filter("split = 'train'")
        .groupBy(*SCENARIO_YEAR_KEYS)
        .agg(F.avg("actual_ports").alias("mean"))
    )
    return lookup_join(
        predictions.filter("split = 'test'"), train_means, SCENARIO_YEAR_KEYS, "left"
    ).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted_ports - actual_ports)) AS model_error",
        "avg(abs(coalesce(mean, 0) - actual_ports)) AS baseline_error",
    )


def similar_block_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers with a similar income distribution for each block group."""
    return find_income_peers(read_table(spark, data_dir, "acs_block_groups"))


def predict_home_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home charging ports from demographics, including block groups with no load data."""
    loads, acs_df = read_tables(spark, data_dir, "load_curves", "acs_block_groups")
    return estimate_home_ports(loads, acs_df, new_scratch_path(spark, "home-ports"))
