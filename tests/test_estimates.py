"""Test sketch error bounds and model accuracy on held-out data."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from loadloom.plans import estimates, load_quality, load_shapes
from loadloom.schemas import (
    SCENARIO_YEAR_KEYS,
    ESTIMATE_NAMES,
    HOURS,
    INCOME_BRACKETS,
    SERIES_KEYS,
)
from loadloom.sources.deliveries import read_deliveries, write_deliveries
from loadloom.sources.tables import read_table
from tests.support import table, values


@pytest.fixture(scope="module")
def loads(odd_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{odd_dir}/load_curves.parquet")


@pytest.fixture(scope="module")
def daily_shapes(loads) -> pd.DataFrame:
    curves = loads.groupby(SERIES_KEYS)[HOURS].sum()
    curves = curves[(curves >= 0).all(axis=1) & (curves.sum(axis=1) > 0)]
    return curves.div(curves.sum(axis=1), axis=0)


def test_quantiles(spark, odd_dir, loads):
    peaks = loads.assign(kw=loads[HOURS].max(axis=1) / loads.ports)[loads.ports > 0]
    groups = dict(
        iter(
            peaks.dropna(subset="kw")
            .groupby(["charge_category", *SCENARIO_YEAR_KEYS])
            .kw
        )
    )
    result = load_quality.peak_per_port_quantiles(spark, odd_dir).collect()
    assert {row[:3]: row.row_count for row in result} == {
        key: len(kw) for key, kw in groups.items()
    }
    for row in result:
        kw = groups[row[:3]].to_numpy()
        for q, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in kw
            assert (kw < estimate).sum() <= (q + 0.002) * len(kw) + 1
            assert (kw <= estimate).sum() >= (q - 0.002) * len(kw) - 1


def test_delivery_coverage_estimate(spark, odd_dir, loads):
    valid_loads = loads.dropna(subset=["geoid", *SCENARIO_YEAR_KEYS])
    result = load_quality.delivery_coverage_estimate(spark, odd_dir).collect()
    row_counts = valid_loads.groupby(["folder", *SCENARIO_YEAR_KEYS]).size().to_dict()
    assert {row[:3]: row.row_count for row in result} == row_counts
    for row in result:
        group = valid_loads[
            (valid_loads.scenario == row.scenario) & (valid_loads.year == row.year)
        ]
        exact_counts = [
            group.geoid[mask].nunique()
            for mask in (group.folder == row.folder, group.folder <= row.folder)
        ]
        assert row[4:] == pytest.approx(exact_counts, rel=0.02, abs=2)


def test_clean_and_quarantined_rows(spark, tmp_path):
    # Synthetic geoids, deliberately malformed for this test.
    rows = [
        {},
        {"geoid": "10010001001.0 "},
        {"geoid": " 10010001001", "h3": -1.0},
        {"geoid": "x"},
    ]
    load_quality.split_clean_and_quarantine(
        table(spark, "load_curves", *rows), str(tmp_path)
    )
    output_df = spark.read.parquet(str(tmp_path / "validated_loads"))
    assert values(output_df, "verdict", "outcome", "geoid") == [
        ("clean", "clean", "010010001001"),
        ("clean", "restored", "010010001001"),
        ("quarantine", "bad_geoid", "x"),
        ("quarantine", "negative_load", " 10010001001"),
    ]


def test_income_peers_maintain_recall_at_scale(spark):
    # Synthetic data: each block group samples 400 households from its own income distribution.
    rng, num_rows = np.random.default_rng(5), 120_000
    centres = rng.uniform(2, 13, (num_rows, 1))
    weights = np.exp(-((np.arange(16) - centres) ** 2) / 30) * rng.gamma(
        4, size=(num_rows, 16)
    )
    counts = rng.multinomial(400, weights / weights.sum(axis=1, keepdims=True)).astype(
        float
    )
    acs_pdf = pd.DataFrame(counts, columns=INCOME_BRACKETS).assign(
        geoid=np.arange(num_rows)
    )
    result = estimates.find_income_peers(
        spark.createDataFrame(pa.Table.from_pandas(acs_pdf))
    )
    result = result.toArrow().to_pandas()
    assert len(result) == 5 * num_rows
    in_exact_top_k = [
        peers.distance
        <= np.sort(np.linalg.norm(counts - counts[geoid], axis=1))[5] / 400 + 1e-12
        for geoid, peers in result[result.geoid % 400 == 0].groupby("geoid")
    ]
    assert np.mean(in_exact_top_k) >= 0.9


def test_income_peers(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    acs_pdf = pd.read_parquet(f"{data_dir}/acs_block_groups.parquet").rename(
        columns=ESTIMATE_NAMES
    )
    counts = acs_pdf.set_index("geoid").sort_index()[INCOME_BRACKETS]
    counts = counts[(counts >= 0).all(axis=1) & (counts.sum(axis=1) > 0)]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    points = profiles.to_numpy()
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points
    ]

    result = estimates.similar_block_groups(spark, data_dir).toPandas()
    result = result.sort_values(["geoid", "distance", "peer_geoid"]).drop_duplicates(
        ["geoid", "peer_geoid"]
    )
    assert result.position.tolist() == [1, 2, 3, 4, 5] * len(profiles)
    assert (result.geoid != result.peer_geoid).all()
    offsets = (
        profiles.loc[result.geoid].to_numpy()
        - profiles.loc[result.peer_geoid].to_numpy()
    )
    np.testing.assert_allclose(result.distance, np.linalg.norm(offsets, axis=1))
    assert (result.distance <= np.repeat(kth_distances, 5) + 1e-12).mean() >= 0.95


def test_clusters(spark, odd_dir, daily_shapes, tmp_path):
    result = load_shapes.cluster_shapes(
        read_table(spark, odd_dir, "load_curves"), str(tmp_path)
    )
    result = result.toPandas().set_index(SERIES_KEYS).sort_index()
    assert result.index.equals(daily_shapes.index)
    centroids = np.stack(
        pd.read_parquet(tmp_path / "shape_centres.parquet")
        .sort_values("cluster")
        .shares
    )
    distances = np.linalg.norm(daily_shapes.to_numpy()[:, None] - centroids, axis=2)
    assert len(centroids) == 8 and (result.cluster == distances.argmin(axis=1)).all()
    np.testing.assert_allclose(result.distance, distances.min(axis=1))

    def compute_inertia(labels) -> float:
        return (
            ((daily_shapes - daily_shapes.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(result.cluster) <= 0.8 * compute_inertia("charge_category")


def test_principal_components(spark, odd_dir, daily_shapes):
    variances, eigenvectors = np.linalg.eigh(daily_shapes.cov())
    result = (
        load_shapes.load_shape_components(spark, odd_dir).toPandas().sort_values("hour")
    )
    assert len(result) == 72
    for component, rows in result.groupby("component"):
        vector = eigenvectors[:, -component]
        np.testing.assert_allclose(
            rows.loading, vector * np.sign(max(vector, key=abs)), atol=1e-9
        )
        np.testing.assert_allclose(rows.mean_share, daily_shapes.mean())
        np.testing.assert_allclose(
            rows.variance_share, variances[-component] / variances.sum()
        )


def test_zero_variance_load_shapes(spark, tmp_path):
    flat_df = table(
        spark, "load_curves", {"geoid": "a"}, {"geoid": "b", "kw": 2.0}, {"kw": -1.0}
    )
    assert load_shapes.compute_principal_components(flat_df).isEmpty()
    clustered_df = load_shapes.cluster_shapes(flat_df, str(tmp_path))
    assert values(clustered_df, "cluster") == [(0,), (0,)]
    classified_df = load_shapes.impute_categories(flat_df, str(tmp_path))
    assert values(classified_df, "predicted") == [("home_l2",)] * 2


def test_imputes_missing_categories(spark, odd_dir, loads, tmp_path):
    loads_df = read_table(spark, odd_dir, "load_curves")
    result = load_shapes.impute_categories(loads_df, str(tmp_path)).toPandas()
    assert len(result) == (loads[HOURS].sum(axis=1, skipna=False) > 0).sum()
    test_pdf = result[result.split == "test"]
    assert len(test_pdf) >= 500 and set(test_pdf.geoid.str[10]) == {"0", "5"}
    assert (test_pdf.predicted == test_pdf.actual).mean() >= 0.98
    imputed_df = spark.read.parquet(f"{tmp_path}/recovered_loads.parquet")
    model = PipelineModel.load(f"{tmp_path}/category_model")
    scored_df = model.transform(load_shapes.with_curve_features(imputed_df))
    assert (
        scored_df.where("predicted = charge_category").count()
        == result.actual.isna().sum()
        > 0
    )


def test_imputes_categories_from_delivery_files(spark, tmp_path):
    rows = [{"kw": 1.0 + n} for n in range(3)]
    rows += [
        {"kw": 1.0 + n, "h12": 90.0, "charge_category": "work_l2"} for n in range(3)
    ]
    rows += [{"kw": 2.0, "h12": 80.0, "charge_category": None, "ports": None}]
    training_tract_rows = ({**row, "geoid": "010010001011"} for row in rows)
    write_deliveries(table(spark, "load_curves", *training_tract_rows), str(tmp_path))
    result = load_shapes.impute_categories(
        read_deliveries(spark, str(tmp_path)), str(tmp_path)
    )
    assert values(result.where("actual IS NULL"), "predicted") == [("work_l2",)]


def test_rejects_too_many_categories(spark):
    train_df = spark.range(4).selectExpr("string(id) AS actual")
    with pytest.raises(ValueError, match="more than 3 categories"):
        load_shapes.fit_category_model(train_df, most_labels=3)


def test_home_ports_model_outperforms_mean_baseline(
    spark, sample_dir, odd_dir, tmp_path
):
    loads_df = read_table(spark, sample_dir, "load_curves")
    acs_df = read_table(spark, odd_dir, "acs_block_groups")
    result = estimates.estimate_home_ports(loads_df, acs_df, str(tmp_path)).toPandas()
    assert len(result) == 12 * acs_df.count()
    assert result.predicted_ports.between(0, 1e6).all()
    means = (
        result[result.split == "train"].groupby(SCENARIO_YEAR_KEYS).actual_ports.mean()
    )
    test_pdf = result[result.split == "test"].join(
        means.rename("baseline"), on=SCENARIO_YEAR_KEYS
    )
    mae_values = [
        (test_pdf[column] - test_pdf.actual_ports).abs().mean()
        for column in ("predicted_ports", "baseline")
    ]
    assert mae_values[0] <= 0.7 * mae_values[1]
    reported_metrics = pd.read_parquet(tmp_path / "test_error.parquet").iloc[0].tolist()
    assert reported_metrics == pytest.approx([len(test_pdf), *mae_values])
