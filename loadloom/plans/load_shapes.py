"""Clustering, PCA and charge category classification of normalized daily load shapes."""

import json

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, IndexToString, SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.curves import (
    all_not_null,
    hours_to_curve,
    positive_sum,
    row_sum,
    sum_columns_or_zero,
)
from loadloom.functions.text import is_held_out
from loadloom.schemas import SCENARIO_YEAR_KEYS, HOURS, SERIES_KEYS
from loadloom.sources.storage import (
    create_empty_df,
    materialize,
    new_scratch_path,
    write_table,
)
from loadloom.sources.tables import read_table, ensure_min_parallelism

_COMPONENT_SCHEMA = (
    "component int, hour int, loading double, mean_share double, variance_share double"
)


def compute_daily_shapes(loads: DataFrame) -> DataFrame:
    """Compute ``energy_kwh`` and its hourly fractions (``shares``) per block group and category."""
    curves = (
        loads.filter(all_not_null(SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(*sum_columns_or_zero(HOURS))
    )
    valid_curves = curves.withColumn("energy_kwh", row_sum(HOURS)).filter(
        F.least(*HOURS) >= 0
    )
    shares_sql = (
        "array(" + ", ".join(f"{hour} / energy_kwh" for hour in HOURS) + ") AS shares"
    )
    return valid_curves.filter("energy_kwh > 0").selectExpr(
        *SERIES_KEYS, "energy_kwh", shares_sql
    )


def cluster_shapes(
    loads: DataFrame, outputs_path: str, num_clusters: int = 8
) -> DataFrame:
    """Fit k-means, write the centroids, and return each shape's cluster and centroid distance."""
    shapes = materialize(compute_daily_shapes(loads)).withColumn(
        "features", array_to_vector("shares")
    )
    centroids = [
        row.shares for row in shapes.select("shares").distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        model = KMeans(k=num_clusters, seed=0, maxIter=15, tol=1e-3).fit(shapes)
        fitted_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        # Sampled initialization can yield fewer than k centroids when nearly all shapes are duplicates.
        centroids = [
            *fitted_centroids,
            *(shape for shape in centroids if shape not in fitted_centroids),
        ][:num_clusters]
    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    single_row_df = loads.sparkSession.range(1, numPartitions=1)
    centroids_df = single_row_df.select(
        F.posexplode(centroid_array).alias("cluster", "shares")
    )
    write_table(centroids_df, f"{outputs_path}/shape_centres.parquet")

    squared_distance_sql = "aggregate(zip_with(shares, centre, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
    nearest_centroid_sql = f"array_min(transform(centres, (centre, n) -> struct({squared_distance_sql} AS squared, n AS n)))"
    return (
        shapes.withColumn("centres", centroid_array)
        .selectExpr(*SERIES_KEYS, "energy_kwh", f"{nearest_centroid_sql} AS nearest")
        .selectExpr(
            *SERIES_KEYS,
            "energy_kwh",
            "nearest.n AS cluster",
            "sqrt(nearest.squared) AS distance",
        )
    )


def compute_principal_components(
    loads: DataFrame, num_components: int = 3
) -> DataFrame:
    """Run PCA on the shapes, orienting each component so its largest-magnitude loading is positive."""
    spark = loads.sparkSession
    shapes = materialize(
        compute_daily_shapes(loads).select(array_to_vector("shares").alias("features"))
    )
    if shapes.isEmpty():
        return create_empty_df(spark, _COMPONENT_SCHEMA)
    statistics = Summarizer.metrics("mean", "min", "max").summary(shapes.features)
    (summary,) = shapes.select(statistics).first()
    if summary.min == summary.max:
        return create_empty_df(spark, _COMPONENT_SCHEMA)

    model = PCA(k=num_components, inputCol="features").fit(shapes)
    loadings = model.pc.toArray().T
    loadings = loadings * np.sign(
        [[vector[np.abs(vector).argmax()]] for vector in loadings]
    )
    component_idx, hour_idx = np.indices(loadings.shape).reshape(2, -1)
    columns = {
        "component": component_idx + 1,
        "hour": hour_idx,
        "loading": loadings.ravel(),
        "mean_share": summary.mean.toArray()[hour_idx],
        "variance_share": model.explainedVariance.toArray()[component_idx],
    }
    return spark.createDataFrame(pa.table(columns), _COMPONENT_SCHEMA)


def with_curve_features(df: DataFrame) -> DataFrame:
    """Add the category model's features, derived only from each row's hourly load and ports.

    The daily load shape distinguishes home, work, depot and public charging, and energy per port
    distinguishes slow chargers from fast ones.
    """
    magnitude_sql = "aggregate(curve, 0D, (total, kw) -> total + abs(kw)) AS magnitude"
    shape_sql = "transform(curve, kw -> sqrt(greatest(kw, 0) / magnitude))"
    log_energy_per_port = F.expr("IF(ports > 0, ln(magnitude / ports), 0)")
    return (
        df.withColumn("curve", hours_to_curve())
        .selectExpr("*", magnitude_sql)
        .selectExpr("*", f"array_append({shape_sql}, ln(magnitude)) AS traits")
        .withColumn("by_curve_features", array_to_vector("traits"))
        .withColumn(
            "by_ports_features",
            array_to_vector(F.array_append("traits", log_energy_per_port)),
        )
    )


def fit_category_model(
    train_df: DataFrame, most_labels: int = 10_000
) -> PipelineModel | None:
    """Fit a classifier for ``actual`` on the output of :func:`with_curve_features`.

    Returns a model that adds ``predicted``, or None if the training set is empty. Rows without
    ports use a separate classifier. Both are Gaussian naive Bayes, which trains on all rows in a
    single aggregation without caching. The model has one row per label and is sent to every task,
    so more than ``most_labels`` distinct labels raises ``ValueError``.
    """
    labels = sorted(
        row.actual for row in train_df.select("actual").distinct().take(most_labels + 1)
    )
    if len(labels) > most_labels:
        raise ValueError(f"there are more than {most_labels} categories to learn")
    if not labels:
        return None

    def build_classifier(prediction_col: str) -> NaiveBayes:
        estimator = NaiveBayes(
            modelType="gaussian", probabilityCol="", rawPredictionCol=""
        )
        return estimator.setFeaturesCol(f"{prediction_col}_features").setPredictionCol(
            prediction_col
        )

    select_prediction_sql = (
        "SELECT *, IF(ports > 0, by_ports, by_curve) AS prediction FROM __THIS__"
    )
    stages = [
        build_classifier("by_ports").setWeightCol("port_weight"),
        build_classifier("by_curve"),
        SQLTransformer(statement=select_prediction_sql),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    training_cols = {
        "label": F.array_position(F.lit(labels), F.col("actual")) - 1.0,
        # Use a tiny non-zero weight so a category that never has ports keeps its label index.
        "port_weight": F.expr("IF(ports > 0, 1, 1E-9)"),
    }
    return Pipeline(stages=stages).fit(train_df.withColumns(training_cols))


def impute_categories(loads: DataFrame, outputs_path: str) -> DataFrame:
    """Predict the category of each complete row; save the model and write the imputed rows.

    Entire tracts are held out as the ``test`` split, so the result also supports model evaluation.
    """
    actual = F.lower("charge_category")
    split = (
        F.when(actual.isNull(), "unlabelled")
        .when(is_held_out("geoid"), "test")
        .otherwise("train")
    )
    dataset = loads.withColumns(
        {"split": split, "actual": actual, "energy_kwh": positive_sum(HOURS)}
    )
    dataset = with_curve_features(dataset)
    model = fit_category_model(dataset.filter("split = 'train'"))
    if model is not None:
        model.write().overwrite().save(f"{outputs_path}/category_model")

    def predict(df: DataFrame) -> DataFrame:
        null_category = F.lit(None).cast("string")
        return (
            model.transform(df) if model else df.withColumn("predicted", null_category)
        )

    imputed_loads = predict(dataset.filter("charge_category IS NULL"))
    imputed_loads = imputed_loads.withColumn(
        "charge_category", F.col("predicted")
    ).select(*loads.columns)
    write_table(imputed_loads, f"{outputs_path}/recovered_loads.parquet")
    return predict(dataset).select(
        "geoid", *SCENARIO_YEAR_KEYS, "energy_kwh", "split", "actual", "predicted"
    )


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each block group and category to one of eight daily load shape clusters."""
    return cluster_shapes(
        read_table(spark, data_dir, "load_curves"),
        new_scratch_path(spark, "shape-centres"),
    )


def load_shape_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the daily load shapes."""
    return compute_principal_components(read_table(spark, data_dir, "load_curves"))


def classify_charge_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the charge category from the load curve to recover rows that allocation would drop."""
    loads = ensure_min_parallelism(read_table(spark, data_dir, "load_curves"))
    return impute_categories(loads, new_scratch_path(spark, "categories"))
