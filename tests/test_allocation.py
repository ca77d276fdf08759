"""Tests for allocation arithmetic, file I/O and incremental updates."""

import math
import random
from collections import defaultdict
from itertools import permutations, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadloom.cli import main
from loadloom.operators.allocation import allocate, utility_curves
from loadloom.plans.allocation import (
    aggregate_published_view,
    publish_joined_view_from_files,
    publish_joined_view,
    run_allocation,
)
from loadloom.plans.allocation_sql import (
    ALLOCATE_LOAD_TO_PLACES,
    ALLOCATE_LOAD_TO_UTILITIES,
)
from loadloom.plans.demographics_sql import PREPARE_BLOCK_GROUP_DEMOGRAPHICS
from loadloom.plans.incremental import StoredAllocation
from loadloom.plans.load_quality import audit_deliveries, find_energy_outliers
from loadloom.plans.peaks import summarize_peaks
from loadloom.plans.refresh import refresh_all_outputs
from loadloom.plans.rollups import compute_concentration
from loadloom.plans.utility_polygons import prepare_utility_polygons
from loadloom.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, settings
from loadloom.sources import upserts
from loadloom.sources.deliveries import read_deliveries, write_deliveries
from loadloom.sources.tables import MissingColumnsError, read_tables
from loadloom.streaming.live_load import AllocationStream
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    run_sql,
    table,
    values,
)


def allocated(
    spark, loads: list[dict], crosswalk: list[dict], area_columns=("place_name",)
):
    return allocate(
        table(spark, "load_curves", *loads),
        table(spark, "place_crosswalk", *crosswalk),
        area_columns,
    )


def write_load_file(
    input_dir: Path,
    relative_path: str,
    geoids="A",
    kw=1.0,
    without: str = "",
    step: int = 1,
    **extra,
):
    """Write a load file with one row per item in ``geoids``, with 1 port and ``kw`` each hour."""
    row = {
        "charge_category": "L1",
        "scenario": "base",
        "year": 2025,
        "ports": 1,
        **extra,
    }
    row |= {str(hour): kw for hour in range(24) if str(hour) != without}
    arrow_table = pa.Table.from_pylist([{"geoid": geoid, **row} for geoid in geoids])
    path = input_dir / "block_group_load_curves" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table.select(arrow_table.column_names[::step]), path)


@pytest.fixture
def crosswalk_path(tmp_path) -> str:
    place_by_geoid = {"A": "b", "B": None, "C": "B"}
    rows = [
        {"destination_bgrp": k, "charger_type": "L1", "place_name": v, "weight": 0.25}
        for k, v in place_by_geoid.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "crosswalk.parquet")
    return str(tmp_path / "crosswalk.parquet")


def test_splits_load_by_weight_and_counts_duplicate_crosswalk_rows(spark):
    crosswalk = [
        {"weight": 0.25},
        {"weight": 0.25},
        {"place_name": "Birch", "weight": 0.75},
    ]
    crosswalk += [{"destination_bgrp": None}, {"charger_type": None}]
    unmatched_loads = [
        {"charge_category": "HOME_L2"},
        {"geoid": None},
        {"charge_category": None},
    ]
    result = allocated(spark, [{"kw": 8.0}, *unmatched_loads], crosswalk)
    assert values(result, "place_name", "h23", "ports") == [
        ("Alder", 4, 1),
        ("Birch", 6, 1),
    ]


def test_null_products_are_skipped_and_nan_propagates(spark):
    loads = [
        {"h0": None, "h1": None, "ports": None},
        {"h0": 4.0, "h1": None, "ports": None},
    ]
    result = allocated(spark, loads, [{"weight": 0.5}])
    assert values(result, "h0", "h1", "ports") == [(2, None, None)]
    row = allocated(spark, [{}], [{"weight": math.nan}]).first()
    assert math.isnan(row.h0) and math.isnan(row.ports)


def test_rounded_ports_do_not_depend_on_row_order(spark):
    orders = permutations([0.1, 0.2, 0.3, 0.4])
    crosswalk = [
        {"place_name": str(order), "weight": weight}
        for order in orders
        for weight in order
    ]
    assert values(allocated(spark, [{}], crosswalk), "ports") == [(1,)] * 24
    assert values(allocated(spark, [{"ports": 100}], [{"weight": 0.07}]), "ports") == [
        (8,)
    ]


@pytest.mark.parametrize("fan_out", [16, 17])
def test_ports_do_not_depend_on_rows_outside_their_group(spark, tmp_path, fan_out):
    # In double precision, 0.2 + 0.2 * 14 is just above 3, while 0.2 * 15 is not.
    loads = table(spark, "load_curves", {"ports": 1}, {"ports": 14})
    unrelated_rows = [{"destination_bgrp": "other"}] * fan_out
    crosswalk = table(spark, "place_crosswalk", {"weight": 0.2}, *unrelated_rows)
    stored_allocation = StoredAllocation(
        f"{tmp_path}/stored", crosswalk, ["place_name"]
    )
    stored_allocation.merge(str(tmp_path), write_deliveries(loads, str(tmp_path)))
    publish_joined_view(loads, crosswalk, table="pairs")
    results = [
        allocate(loads, crosswalk, ["place_name"]),
        stored_allocation.read(),
        AllocationStream(f"{tmp_path}/stream", crosswalk, ["place_name"]).replay(loads),
        aggregate_published_view(spark, "pairs", "place_name"),
    ]
    assert [values(result, "ports") for result in results] == [[(4,)]] * 4


def test_preaggregated_ports_match_row_level_calculation(spark):
    rng = random.Random(0)
    loads = [
        {"year": n % 40, "ports": rng.choice([5, 10, 15, None])} for n in range(200)
    ]
    crosswalk = [
        {"place_name": str(n % 12), "weight": rng.choice([0.1, 0.2, 0.6, 0.8, None])}
        for n in range(40)
    ]
    products = defaultdict(list)
    for load, row in product(loads, crosswalk):
        if load["ports"] and row["weight"]:
            products[row["place_name"], load["year"]].append(
                row["weight"] * load["ports"]
            )
    actual = values(
        allocated(spark, loads, crosswalk).dropna(), "place_name", "year", "ports"
    )
    assert actual == sorted(
        (*key, math.ceil(math.fsum(terms))) for key, terms in products.items()
    )


def test_same_name_places_merge_unless_grouped_by_state(spark):
    crosswalk = [{"place_state": "IL"}, {"place_state": "MO"}]
    assert allocated(spark, [{}], crosswalk).count() == 1
    assert (
        allocated(
            spark, [{}], crosswalk, ["place_name", "place_state", "folder"]
        ).count()
        == 2
    )
    with pytest.raises(MissingColumnsError, match="county"):
        allocated(spark, [{}], crosswalk, ["place_name", "county"])


def test_hot_key_on_both_sides_is_aggregated_before_join(spark):
    range_df = spark.range(300_000)
    loads, crosswalk = (
        range_df.selectExpr(
            *(
                f"CAST('{df.first()[name]}' AS {dtype}) AS {name}"
                for name, dtype in df.dtypes
            )
        )
        for df in (table(spark, "load_curves", {}), table(spark, "place_crosswalk", {}))
    )
    assert values(allocate(loads, crosswalk, ["place_name"]), "h0", "ports") == [
        (9e10, 9e10)
    ]


def test_plan_shuffles_only_partial_sums_and_has_no_python_udfs(
    spark, sample_dir, capsys
):
    inputs = read_tables(spark, sample_dir, "load_curves", "place_crosswalk")
    allocate(*inputs, ["place_name"]).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    assert not any(token in plan for token in ("Python", "place_state", "landed_at"))


def test_large_crosswalk_uses_salted_shuffled_hash_join(spark, odd_dir, capsys):
    inputs = read_tables(spark, odd_dir, "load_curves", "utility_crosswalk")
    with settings(spark, {BROADCAST_BYTES_KEY: "100000", ROWS_PER_TASK_KEY: "500"}):
        shuffled_df = allocate(*inputs, ["utility_name"])
    shuffled_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "_salt" in plan
    assert not any(
        token in plan for token in ("BroadcastHashJoin Inner", "Sort", "landed_at")
    )
    assert values(shuffled_df) == values(allocate(*inputs, ["utility_name"]))


def test_joined_view_keeps_all_columns_and_is_replaced_on_republish(spark):
    loads = create_df(
        spark, "block string, charge_category string, year int", [("A", "L1", 2025)] * 2
    )
    crosswalk = create_df(
        spark, "zone string, charger_type string, YEAR int", [("A", "L1", 2020)] * 3
    )
    joined_df = publish_joined_view(loads, crosswalk, "block", "zone", "pairs")
    assert joined_df.columns == [
        "block",
        "charge_category",
        "year",
        "zone",
        "charger_type",
        "YEAR_1",
    ]
    assert joined_df.count() == 6
    publish_joined_view(loads.limit(1), crosswalk, "block", "zone", "pairs")
    assert spark.table("pairs").count() == 3
    with pytest.raises(TypeError):
        publish_joined_view(loads, crosswalk, "year", "zone")


def test_cli_writes_output_sorted_with_nulls_last(spark, tmp_path, crosswalk_path):
    write_load_file(tmp_path, "evolved_a/x.parquet", "ABC", kw=2.0)
    write_load_file(tmp_path, "evolved_b/y.parquet", "A", kw=6, step=-1)
    for ignored in (
        "other/z.parquet",
        "evolved_a/sub/w.parquet",
        "evolved_a/v.parquet/w.parquet",
    ):
        write_load_file(tmp_path, ignored, kw=100.0)
    options = {
        "inputs-path": tmp_path,
        "outputs-path": tmp_path,
        "crosswalk-path": crosswalk_path,
    }
    for _ in range(2):
        main(
            [
                "allocate",
                "--area-columns=place_name",
                *(f"--{k}={v}" for k, v in options.items()),
            ]
        )
    output = pq.read_table(tmp_path / "full_results.parquet").select(
        ["place_name", "23"]
    )
    assert output.to_pydict() == {"place_name": ["B", "b", None], "23": [0.5, 2.0, 0.5]}


def test_join_keys_must_be_all_strings_or_all_numeric(
    spark, tmp_path, crosswalk_path, as_on_a_cluster
):
    numeric_crosswalk_path = str(tmp_path / "numbered.parquet")
    row = {
        "destination_bgrp": 60010001001,
        "charger_type": "L1",
        "place_name": "b",
        "weight": 1.0,
    }
    pq.write_table(pa.Table.from_pylist([row]), numeric_crosswalk_path)
    write_load_file(tmp_path / "text", "evolved_a/x.parquet", ["060010001001"])
    for stem in "wxyz":
        write_load_file(
            tmp_path / "numbers", f"evolved_a/{stem}.parquet", [60010001001] * 1000
        )

    def run_job(input_dir: str, crosswalk: str):
        paths = f"{tmp_path}/{input_dir}", f"{tmp_path}/out", crosswalk
        return run_allocation(spark, *paths, "place_name")

    for input_dir, crosswalk in (
        ("text", numeric_crosswalk_path),
        ("numbers", crosswalk_path),
    ):
        with pytest.raises(TypeError, match="cannot join"):
            run_job(input_dir, crosswalk)
    assert not (tmp_path / "out").exists()
    assert values(run_job("numbers", numeric_crosswalk_path), "ports") == [(4000,)]
    write_load_file(tmp_path / "text", "evolved_b/x.parquet", [60010001001])
    with pytest.raises(TypeError):
        run_job("text", crosswalk_path)


def test_supports_custom_join_keys_and_extra_load_columns(
    spark, tmp_path, crosswalk_path
):
    write_load_file(
        tmp_path, "evolved_a/x.parquet", "X", kw=4.0, zone="A", county="north"
    )
    write_load_file(tmp_path, "evolved_b/x.parquet", "Y", kw=8.0, zone="A", county=7)
    write_load_file(tmp_path, "evolved_b/y.parquet", "Z", kw=12.0, zone="C")
    renamed_path = f"{tmp_path}/renamed"
    crosswalk = spark.read.parquet(crosswalk_path)
    crosswalk.withColumnRenamed("destination_bgrp", "ref").write.parquet(renamed_path)
    area_columns = ["county", "place_name", "geoid", "ref"]
    expected = [
        ("7", "b", "Y", "A", 2),
        ("north", "b", "X", "A", 1),
        (None, "B", "Z", "C", 3),
    ]

    output_df = run_allocation(
        spark, str(tmp_path), str(tmp_path), renamed_path, area_columns, "zone", "ref"
    )
    assert_same_rows(output_df.select(*area_columns, "0").collect(), expected)
    load_glob = f"{tmp_path}/block_group_load_curves/*/*.parquet"
    joined_df = publish_joined_view_from_files(
        spark, load_glob, renamed_path, "zone", "ref", "pairs"
    )
    assert {"0", "zone", "weight", *area_columns} < set(joined_df.columns)
    assert (
        aggregate_published_view(spark, "pairs", area_columns)
        .select(*area_columns, "h0")
        .collect()
        == expected
    )
    with pytest.raises(MissingColumnsError, match="tract"):
        aggregate_published_view(spark, "pairs", "county, tract")
    for join_keys in (("tract", "ref"), ("zone", "tract")):
        with pytest.raises(MissingColumnsError, match="tract"):
            publish_joined_view_from_files(spark, load_glob, renamed_path, *join_keys)


def test_reports_accept_raw_delivery_files(spark, tmp_path, crosswalk_path):
    write_load_file(tmp_path, "evolved_a/x.parquet", "AA", kw=2)
    loads = read_deliveries(spark, str(tmp_path))
    crosswalk = spark.read.parquet(crosswalk_path).withColumnRenamed(
        "place_name", "utility_name"
    )
    assert values(summarize_peaks(utility_curves(loads, crosswalk))) == [
        ("b", "base", 2025, 24, 1, 0, 1)
    ]
    assert find_energy_outliers(loads).isEmpty()
    assert values(compute_concentration(loads), "energy_kwh", "gini") == [(96, 0)]


def test_file_with_missing_columns_fails_job_before_write(
    spark, tmp_path, crosswalk_path
):
    write_load_file(tmp_path, "evolved_a b+%/x.parquet")
    previous_df = run_allocation(
        spark, str(tmp_path), str(tmp_path), crosswalk_path, "place_name"
    )
    write_load_file(tmp_path, "evolved_b/y.parquet", without="5")
    with pytest.raises(MissingColumnsError, match="y.parquet lacks the columns 5"):
        run_allocation(
            spark, str(tmp_path), str(tmp_path), crosswalk_path, "place_name"
        )
    assert previous_df.count() == 1
    assert values(audit_deliveries(spark, str(tmp_path), str(tmp_path))) == [
        ("evolved_a b+%", "accepted", None, 1, 24),
        ("evolved_b", "rejected", "5", 0, 0),
    ]
    rejected_files = pq.read_table(tmp_path / "rejected_files.parquet")
    assert rejected_files["missing_columns"].to_pylist() == [["5"]]


def test_stored_allocation_applies_corrections_and_recovers_from_crash(
    spark, tmp_path, crosswalk_path, monkeypatch
):
    monkeypatch.setattr(upserts, "SNAPSHOT_EVERY", 2)
    stored_allocation = StoredAllocation(
        str(tmp_path / "stored"), spark.read.parquet(crosswalk_path), ["place_name"]
    )

    def read_current_rows() -> list[tuple]:
        return values(
            stored_allocation.read(), "place_name", "h0", "ports", "deliveries"
        )

    write_load_file(tmp_path, "evolved_1/x.parquet", "AB", kw=4.0)
    write_load_file(tmp_path, "evolved_2/x.parquet", "BC", kw=4.0)
    stored_allocation.merge(str(tmp_path), ["evolved_1", "evolved_2"])
    initial_rows = [(None, 2, 1, 2), ("B", 1, 1, 1), ("b", 1, 1, 1)]
    assert read_current_rows() == initial_rows

    # Remove the _SUCCESS marker to simulate a crash during the withdrawal's final write.
    stored_allocation.withdraw(["evolved_1"])
    (tmp_path / "stored/result/version=1/_SUCCESS").unlink()
    assert read_current_rows() == initial_rows

    # The first delivery's file is now invalid, which must not affect a merge of the second.
    write_load_file(tmp_path, "evolved_1/x.parquet", without="5")
    write_load_file(tmp_path, "evolved_2/x.parquet", "B", kw=8.0)
    stored_allocation.merge(str(tmp_path), ["evolved_2"])
    assert read_current_rows() == [(None, 3, 1, 2), ("b", 1, 1, 1)]
    stored_allocation.withdraw(["evolved_1"])
    assert read_current_rows() == [(None, 2, 1, 1)]
    with pytest.raises(FileNotFoundError):
        stored_allocation.merge(str(tmp_path), ["evolved_3"])


def test_resumed_refresh_runs_only_unfinished_jobs(spark, sample_dir):
    run_log = refresh_all_outputs(spark, sample_dir)
    assert collect_as_dict(run_log, "position", "attempt") == {
        1: 1,
        2: 1,
        3: 2,
        4: 2,
        5: 2,
    }
    row_counts = collect_as_dict(run_log, "position", "row_count")
    reference_sql = {
        1: PREPARE_BLOCK_GROUP_DEMOGRAPHICS,
        4: ALLOCATE_LOAD_TO_PLACES,
        5: ALLOCATE_LOAD_TO_UTILITIES,
    }
    assert all(
        row_counts[position] == len(run_sql(sample_dir, sql))
        for position, sql in reference_sql.items()
    )
    assert row_counts[3] == prepare_utility_polygons(spark, sample_dir).count()
