"""The main job: allocate charging curves and ports from block groups to places or utilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.allocation import (
    aggregate_pairs,
    allocate,
    allocation_keys,
    join_crosswalk,
)
from loadloom.schemas import PLACE_KEYS
from loadloom.session import preserve_partitioning
from loadloom.sources.deliveries import (
    FROM_FILE_HOURS,
    TO_FILE_HOURS,
    read_deliveries,
    read_load_files,
    write_deliveries,
)
from loadloom.sources.storage import new_scratch_path, write_table
from loadloom.sources.tables import read_table, read_tables, get_table_path

RESULT_NAME = "full_results.parquet"


def run_allocation(
    spark: SparkSession,
    inputs_path: str,
    outputs_path: str,
    crosswalk_path: str,
    area_columns: str | Sequence[str],
    load_id: str = "geoid",
    crosswalk_id: str = "destination_bgrp",
) -> DataFrame:
    """Allocate the delivered files under ``inputs_path`` and write ``full_results.parquet``.

    ``area_columns`` is a list or comma-separated text, of columns of the crosswalk or of the load
    files. No column is added silently: with ``place_name`` alone, places of one name in different
    states merge. All inputs are checked before an earlier result is replaced. Rows ascend by their
    keys, nulls last, across the files taken in name order. Returns the written result, whose hours
    are named ``0`` to ``23``.
    """
    area_keys = _parse_column_list(area_columns)
    loads = read_deliveries(spark, inputs_path, load_id=load_id)
    crosswalk = spark.read.parquet(crosswalk_path)
    allocation = allocate(
        loads, crosswalk, area_keys, load_id, crosswalk_id, by_district=True
    )
    with preserve_partitioning(spark):
        return write_allocation(allocation, area_keys, f"{outputs_path}/{RESULT_NAME}")


def write_allocation(
    allocation: DataFrame, area_keys: Sequence[str], path: str
) -> DataFrame:
    """Write an allocation sorted by its keys, using the hour column names of the load files."""
    return write_table(
        _sort_by_allocation_keys(allocation, area_keys).withColumnsRenamed(
            TO_FILE_HOURS
        ),
        path,
    )


def publish_joined_view(
    loads: DataFrame,
    crosswalk: DataFrame,
    load_id: str = "geoid",
    crosswalk_id: str = "destination_bgrp",
    table: str = "joined_table",
) -> DataFrame:
    """Create or replace the temporary view ``table`` with the loads joined to the crosswalk.

    Because it is a view, queries read only the columns and rows that they need.
    """
    join_crosswalk(loads, crosswalk, load_id, crosswalk_id).createOrReplaceTempView(
        table
    )
    return loads.sparkSession.table(table)


def publish_joined_view_from_files(
    spark: SparkSession,
    loads_path: str,
    crosswalk_path: str,
    load_id: str = "geoid",
    crosswalk_id: str = "destination_bgrp",
    table: str = "joined_table",
) -> DataFrame:
    """Run :func:`publish_joined_view` on files, keeping all columns under their stored names."""
    loads = read_load_files(spark, loads_path, load_id).withColumnsRenamed(
        TO_FILE_HOURS
    )
    return publish_joined_view(
        loads, spark.read.parquet(crosswalk_path), load_id, crosswalk_id, table
    )


def aggregate_published_view(
    spark: SparkSession, table: str, area_columns: str | Sequence[str]
) -> DataFrame:
    """Allocate from a joined view by columns of either side, sorted by key in ascending order."""
    area_keys = _parse_column_list(area_columns)
    joined = spark.table(table).withColumnsRenamed(FROM_FILE_HOURS)
    return _sort_by_allocation_keys(aggregate_pairs(joined, area_keys), area_keys)


def allocate_load_to_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate hourly load and ports from delivered files by place name, with sorted output."""
    return _allocate_from_files(spark, data_dir, "place_crosswalk", ["place_name"])


def allocate_load_to_places_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate hourly load and ports by place, separating same-named places in different states."""
    return _allocate_from_files(spark, data_dir, "place_crosswalk", PLACE_KEYS)


def allocate_load_to_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate hourly load and ports from delivered files by utility, with sorted output."""
    return _allocate_from_files(spark, data_dir, "utility_crosswalk", ["utility_name"])


def publish_joined_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the loads to the place crosswalk and publish the result as ``joined_table``."""
    return publish_joined_view(
        *read_tables(spark, data_dir, "load_curves", "place_crosswalk")
    )


def _parse_column_list(columns: str | Sequence[str]) -> list[str]:
    return (
        [name.strip() for name in columns.split(",")]
        if isinstance(columns, str)
        else [*columns]
    )


def _sort_by_allocation_keys(
    allocation: DataFrame, area_keys: Sequence[str]
) -> DataFrame:
    return allocation.orderBy(
        *(F.asc_nulls_last(f"`{key}`") for key in allocation_keys(area_keys))
    )


def _allocate_from_files(
    spark: SparkSession, data_dir: str, crosswalk_table: str, area_keys: Sequence[str]
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "allocation")
    inputs_path = f"{scratch_dir}/inputs"
    outputs_path = f"{scratch_dir}/outputs"
    write_deliveries(read_table(spark, data_dir, "load_curves"), inputs_path)
    result = run_allocation(
        spark,
        inputs_path,
        outputs_path,
        get_table_path(data_dir, crosswalk_table),
        area_keys,
    )
    return result.withColumnsRenamed(FROM_FILE_HOURS)
