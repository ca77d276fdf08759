"""Shuffle size and memory usage stay proportional to the input. All rows built here are synthetic."""

import json
import math
import random
import tracemalloc
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.kernels.portions import MAX_BATCH_POINTS, portions
from loadloom.kernels.shapes import decode_wkb, from_arrow
from loadloom.kernels.validity import name_defects
from loadloom.operators.allocation import Weights
from loadloom.operators.boundaries import decode, encode
from loadloom.operators.overlay import (
    polygonize_by_owner,
    build_owner_faces,
    build_boundary_arcs,
    polygons,
)
from loadloom.operators.proximity import SiteTree
from loadloom.plans import access, coverage, map_cleanup, utility_polygons
from loadloom.plans.incremental import merge_new_deliveries
from loadloom.plans.refresh import refresh_all_outputs
from loadloom.plans.restatement import restate_utility_allocation
from loadloom.plans.rollups import place_utility_load_matrix, top_places_per_state
from loadloom.schemas import HOURS, TABLE_SCHEMAS
from loadloom.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    preserve_partitioning,
    settings,
)
from loadloom.sources.storage import materialize
from tests.shapes import box, to_lon_lat, wkb
from tests.support import create_df, table, values


def measure_shuffle_bytes(
    spark, job: Callable[[], DataFrame], broadcast_threshold: int = 0
) -> int:
    """Run ``job`` and return the size in bytes of the shuffle files it leaves on local disk."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    with settings(spark, {BROADCAST_BYTES_KEY: str(broadcast_threshold)}):
        assert len(job().toArrow())
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


DISC_POINTS = 8 * 1000


def make_circular_territories(spark, num_names: int) -> DataFrame:
    """Build eight overlapping circular territories in a line, with 1,000 vertices each."""
    features = []
    for n in range(8):
        angles = [step * math.tau / 1000 for step in [*range(1000), 0]]
        ring = [
            (3 * n + 2 * math.cos(angle), n / 7 + 2 * math.sin(angle))
            for angle in angles
        ]
        shape = wkb(to_lon_lat([[ring]]))
        features.append(
            {"feature_id": n, "name": f"U{n % num_names}", "geometry": shape}
        )
    return table(spark, "service_territories", *features)


def test_utility_weights_shuffle_bytes_per_point_are_bounded(spark):
    block_groups_df = table(
        spark, "block_group_shapes", {"geometry": wkb(to_lon_lat([[box(0, 0, 9, 1)]]))}
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: coverage.compute_utility_weights(
            block_groups_df, make_circular_territories(spark, 8)
        ),
    )
    assert shuffle_bytes < 500 * DISC_POINTS


@pytest.mark.parametrize("grid", [1.0, 2.0**-20])
def test_boundary_arcs_are_independent_of_strip_partitioning(spark, grid):
    rng, rows = random.Random(5), []
    for owner in range(30):
        vertices = [(rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(8)]
        rings = [[*part, part[0]] for part in (vertices[:5], vertices[5:])]
        rows.append((owner % 6, owner, owner % 4, wkb([rings])))
    features_df = decode(
        create_df(spark, "layer int, owner int, rank int, geometry binary", rows), 4326
    )
    with settings(spark, {ROWS_PER_TASK_KEY: "4"}):
        narrow_strip_arcs = values(build_boundary_arcs(features_df, grid))
    assert len(narrow_strip_arcs) > 200 and narrow_strip_arcs == values(
        build_boundary_arcs(features_df, grid)
    )


def test_overlap_resolution_shuffle_bytes_per_point_are_bounded(spark):
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: map_cleanup.build_non_overlapping_territories(
            make_circular_territories(spark, 8)
        ),
    )
    assert shuffle_bytes < 900 * DISC_POINTS


def test_faces_are_built_without_shuffling_their_points(spark):
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: map_cleanup.build_non_overlapping_territories(
            make_circular_territories(spark, 8)
        ),
    )
    assert shuffle_bytes < 220 * DISC_POINTS


@pytest.mark.parametrize(
    ("grid", "strip_points", "arc_edges"), [(1.0, 40, 3), (2.0**-20, 999, 99)]
)
def test_arcs_produce_same_geometries_as_single_edges(
    spark, grid, strip_points, arc_edges
):
    rng = random.Random(6)
    nested = [
        [box(n, n, 40 - n, 40 - n), box(n + 2, n + 2, 38 - n, 38 - n)]
        for n in (0, 6, 12)
    ]
    rows = [
        (9, 30, 0, wkb(nested)),
        (9, 31, 0, wkb([[box(16, 16, 20, 20)], [box(2, 2, 4, 4)]])),
    ]
    for owner in range(30):
        vertices = [(rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(8)]
        rings = [[*part, part[0]] for part in (vertices[:5], vertices[5:])]
        rows.append((owner % 9, owner, owner % 4, wkb([rings])))
    features_df = decode(
        create_df(spark, "layer int, owner int, rank int, geometry binary", rows), 4326
    )
    edges_df = materialize(build_boundary_arcs(features_df, grid))
    with settings(spark, {ROWS_PER_TASK_KEY: str(strip_points)}):
        arcs_df = materialize(build_boundary_arcs(features_df, grid, arc_edges))

    def collect_geometries(boundaries_df: DataFrame) -> list[list[tuple]]:
        faces = build_owner_faces(boundaries_df, grid, heir=lambda _: F.lit(-1))
        return [
            values(encode(df))
            for df in (polygonize_by_owner(boundaries_df), polygons(faces))
        ]

    edge_counts = [len(row.points) - 1 for row in arcs_df.collect()]
    assert 1 < max(edge_counts) <= arc_edges and sum(edge_counts) == edges_df.count()
    assert collect_geometries(arcs_df) == collect_geometries(edges_df)


def test_batches_are_split_by_point_count_and_cover_every_row():
    large_wkb = wkb(
        [[[vertex for vertex in box(0, 0, 1, 1) for _ in range(MAX_BATCH_POINTS)]]]
    )
    wkb_array = pa.array(
        [None, wkb([]), large_wkb, large_wkb, b"\x01", wkb([[box(0, 0, 1, 1)]])]
    )
    for column in (wkb_array, decode_wkb(wkb_array)):
        assert list(portions(column)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
        assert list(portions(column[:0])) == [slice(0, 0)]


@pytest.fixture
def dense_dir(sample_dir, tmp_path, monkeypatch) -> str:
    """Copy the sample with high-vertex territories and patch kernels to reject oversized batches."""
    for name in TABLE_SCHEMAS:
        arrow_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name == "service_territories":
            squares = (
                to_lon_lat([[box(n, 0, n + 2, 2)]])[0][0]
                for n in range(len(arrow_table))
            )
            shapes = [
                wkb([[[p for p in square for _ in range(500)]]]) for square in squares
            ]
            arrow_table = arrow_table.drop_columns("geometry").append_column(
                "geometry", pa.array(shapes)
            )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")

    def check_batch_size(shapes: pa.Array) -> pa.Array:
        if len(shapes) > 1 and len(from_arrow(shapes[:-1]).points) >= MAX_BATCH_POINTS:
            raise MemoryError("too many points at once")
        return shapes

    monkeypatch.setattr(
        geometry,
        "decode_wkb",
        lambda wkb_array: check_batch_size(decode_wkb(wkb_array)),
    )
    monkeypatch.setattr(
        geometry, "name_defects", lambda shapes: name_defects(check_batch_size(shapes))
    )
    return str(tmp_path)


def test_locate_block_groups_reads_shapes_in_batches(spark, dense_dir):
    assert len(coverage.locate_block_groups(spark, dense_dir).toArrow())


def test_overlapping_territories_reads_shapes_in_batches(spark, dense_dir):
    assert len(coverage.overlapping_territories(spark, dense_dir).toArrow())


def test_prepare_utility_polygons_reads_shapes_in_batches(spark, dense_dir):
    assert len(utility_polygons.prepare_utility_polygons(spark, dense_dir).toArrow())


def test_utility_map_layer_reads_shapes_in_batches(spark, dense_dir):
    assert len(utility_polygons.utility_map_layer(spark, dense_dir).toArrow())


def test_utilities_without_polygons_reads_shapes_in_batches(spark, dense_dir):
    assert len(utility_polygons.utilities_without_polygons(spark, dense_dir).toArrow())


def test_repair_territories_reads_shapes_in_batches(spark, dense_dir):
    assert map_cleanup.repair_territories(spark, dense_dir).isEmpty()


def test_dissolve_shuffle_bytes_per_point_are_bounded(spark):
    assert (
        measure_shuffle_bytes(
            spark, lambda: map_cleanup.dissolve(make_circular_territories(spark, 1))
        )
        < 300 * DISC_POINTS
    )


def test_dissolve_does_not_shuffle_single_feature_territories(spark):
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: map_cleanup.dissolve(make_circular_territories(spark, 8)),
            2**20,
        )
        < DISC_POINTS
    )


_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def test_district_is_joined_in_one_partition_unless_skewed(spark):
    ids_df = spark.range(0, 4000, 1, 8).selectExpr(
        "string(100000 + id % 4 * 10000 + id) AS id"
    )
    loads_df = ids_df.selectExpr(
        "id AS geoid", "'home_l2' AS charge_category", "2D AS h0"
    )
    crosswalk_df = ids_df.selectExpr(
        "id AS destination_bgrp",
        "'home_l2' AS charger_type",
        "left(id, 2) AS area",
        "1D AS weight",
    )
    loads_df = materialize(loads_df)
    crosswalk_df = materialize(crosswalk_df)
    partial_sums = []
    for rows_per_task in ("10000", "100"):
        with preserve_partitioning(spark), settings(
            spark, {ROWS_PER_TASK_KEY: rows_per_task, _COALESCE_PARTITIONS_KEY: "false"}
        ):
            joined_df = Weights.of(crosswalk_df, ["area"], by_district=True).apply(
                loads_df, [], ["h0"]
            )
            sums_df = joined_df.groupBy("area", F.spark_partition_id()).sum("h0")
            partial_sums.append([kw for _, _, kw in values(sums_df)])
    colocated_sums, split_sums = partial_sums
    assert (
        colocated_sums == [2000] * 4
        and sum(split_sums) == 8000
        and max(split_sums) < 2000
    )


@pytest.fixture
def layouts(spark, monkeypatch) -> list[bool]:
    """Record whether each written or checkpointed crosswalk join stays partitioned by district."""
    partitioning_preserved = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_partitioning(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan().toString()
        if "hashpartitioning(_district" in plan:
            partitioning_preserved.append(
                "ShuffledHashJoin" in plan and "hashpartitioning(geoid" not in plan
            )
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_partitioning(df)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_partitioning(df))
    )
    return partitioning_preserved


def test_restate_utility_allocation_preserves_district_partitioning(
    spark, sample_dir, layouts
):
    assert restate_utility_allocation(spark, sample_dir).count()
    assert layouts == [True] * 2


def test_refresh_all_outputs_preserves_district_partitioning(
    spark, sample_dir, layouts
):
    assert refresh_all_outputs(spark, sample_dir).count()
    assert layouts == [True] * 2


def test_place_utility_load_matrix_preserves_district_partitioning(
    spark, sample_dir, layouts
):
    assert place_utility_load_matrix(spark, sample_dir).count()
    assert layouts == [True] * 1


def test_access_scores_share_searches_across_scenarios_and_years(spark, monkeypatch):
    query_counts = []
    original_sum_within = SiteTree.sum_within

    def spy_sum_within(
        tree: SiteTree, queries: DataFrame, radius_m: float
    ) -> DataFrame:
        query_counts.append(queries.count())
        return original_sum_within(tree, queries, radius_m)

    monkeypatch.setattr(SiteTree, "sum_within", spy_sum_within)
    latitudes = {"site": 40.0, "near": 40.05, "far": 41.0}
    points = (
        {"geoid": name, "lon": -100.0, "lat": lat} for name, lat in latitudes.items()
    )
    site = {"geoid": "site", "charge_category": access.FAST_CHARGING_CATEGORY}
    scores_df = access.compute_access_scores(
        table(
            spark, "load_curves", *({**site, "year": n, "ports": n} for n in range(40))
        ),
        table(spark, "block_group_shapes", *points),
        table(spark, "acs_block_groups", {"geoid": "near", "b01003_001e": 500.0}),
    )
    assert values(scores_df, "geoid", "year", "ports_in_reach", "ports_per_1000") == [
        (name, n, n * (name != "far"), 2 * n * (name != "far"))
        for name in sorted(latitudes)
        for n in range(40)
    ]
    assert max(query_counts) == 3 * len(latitudes)


def test_top_places_per_state_preserves_district_partitioning(
    spark, sample_dir, layouts
):
    assert top_places_per_state(spark, sample_dir).count()
    assert layouts == [True] * 1


def test_hourly_columns_are_shuffled_only_for_cells_shared_by_block_groups(spark):
    rng = random.Random(2)
    large_block_group = {
        "lon": -99.8,
        "lat": 40.2,
        "geometry": wkb([[box(-100, 40, -99.6, 40.4)]]),
    }
    block_groups_df = table(
        spark,
        "block_group_shapes",
        large_block_group,
        {**large_block_group, "geoid": "dot", "geometry": None},
    )
    curves = [{"year": n, **{hour: rng.random() for hour in HOURS}} for n in range(30)]
    loads_df = table(spark, "load_curves", *curves, {"geoid": "dot", "year": 0})
    rows = values(
        coverage.aggregate_load_by_hexagon(loads_df, block_groups_df),
        "energy_kwh",
        "peak_kw",
    )
    hourly_kw = [1 + curves[0][hour] / (len(rows) / 30) for hour in HOURS]
    assert (
        rows[-1] == pytest.approx((sum(hourly_kw), max(hourly_kw)), rel=1e-12)
        and rows[-2][0] < 1
    )
    assert measure_shuffle_bytes(
        spark, lambda: coverage.aggregate_load_by_hexagon(loads_df, block_groups_df)
    ) < 10 * len(rows)


def test_merge_new_deliveries_preserves_district_partitioning(
    spark, sample_dir, layouts
):
    assert merge_new_deliveries(spark, sample_dir).count()
    assert layouts == [True] * 3


def test_boundary_hex_cover_reads_shapes_in_batches(spark, dense_dir):
    assert len(coverage.boundary_hex_cover(spark, dense_dir).toArrow())


@pytest.fixture
def python_steps(spark, monkeypatch) -> list[int]:
    """Record nonzero ArrowEvalPython counts per checkpoint; make UDFs reject oversized WKB batches."""
    udf_node_counts = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        if (
            node_count := df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ArrowEvalPython")
        ):
            udf_node_counts.append(node_count)
        return original_checkpoint(df)

    def require_single_wkb_batch(column: pa.Array) -> list[slice]:
        slices = list(portions(column))
        if pa.types.is_binary(column.type) and len(slices) > 1:
            raise MemoryError("too large a batch")
        return slices

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(geometry, "portions", require_single_wkb_batch)
    return udf_node_counts


def test_overlapping_territories_limits_udf_nodes_and_batch_size(
    spark, dense_dir, python_steps
):
    assert len(coverage.overlapping_territories(spark, dense_dir).toArrow())
    assert python_steps == [1]


def test_prepare_utility_polygons_limits_udf_nodes_and_batch_size(
    spark, dense_dir, python_steps
):
    assert len(utility_polygons.prepare_utility_polygons(spark, dense_dir).toArrow())
    assert python_steps == [1]


def test_utility_map_layer_limits_udf_nodes_and_batch_size(
    spark, dense_dir, python_steps
):
    assert len(utility_polygons.utility_map_layer(spark, dense_dir).toArrow())
    assert python_steps == [1]


def test_utility_map_layer_validates_large_ring_within_memory_limit(
    spark, tmp_path, monkeypatch
):
    num_points = 200_000
    original_check_parts = geometry._check_parts

    def check_parts_with_memory_limit(wkb_array: pa.Array) -> pa.Array:
        tracemalloc.start()
        result, (_, peak_bytes) = (
            original_check_parts(wkb_array),
            tracemalloc.get_traced_memory(),
        )
        tracemalloc.stop()
        if peak_bytes > 200 * num_points:
            raise MemoryError(f"{peak_bytes // num_points} bytes per point")
        return result

    angles = [step * math.tau / num_points for step in [*range(num_points), 0]]
    circle = [(math.cos(angle) - 100, math.sin(angle) + 40) for angle in angles]
    self_intersecting = [
        *circle[: num_points // 2],
        (-98, 40.1),
        *circle[num_points // 2 :],
    ]
    rings_by_name = {"round": circle, "pierced": self_intersecting}
    features = [
        {"name": name, "geometry": wkb([[ring]])}
        for name, ring in rings_by_name.items()
    ]
    tables = {
        "service_territories": features,
        "load_curves": [{}],
        "utility_crosswalk": [{}],
    }
    for name, rows in tables.items():
        table(spark, name, *rows).write.parquet(f"{tmp_path}/{name}.parquet")

    monkeypatch.setattr(geometry, "_check_parts", check_parts_with_memory_limit)
    (row,) = utility_polygons.utility_map_layer(spark, str(tmp_path)).collect()
    ((shell,),) = json.loads(row.feature_json)["geometry"]["coordinates"]
    assert (row.utility_name, len(shell)) == ("round", len(circle))


def test_utilities_without_polygons_limits_udf_nodes_and_batch_size(
    spark, dense_dir, python_steps
):
    assert len(utility_polygons.utilities_without_polygons(spark, dense_dir).toArrow())
    assert python_steps == [1]


def test_repair_territories_limits_udf_nodes_and_batch_size(
    spark, dense_dir, python_steps
):
    assert map_cleanup.repair_territories(spark, dense_dir).isEmpty()
    assert python_steps == [1, 1, 1]


def test_boundary_hex_cover_limits_udf_nodes_and_batch_size(
    spark, dense_dir, python_steps
):
    assert len(coverage.boundary_hex_cover(spark, dense_dir).toArrow())
    assert python_steps == [1, 1, 1]
