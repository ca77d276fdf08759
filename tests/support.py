"""Helpers for building small inputs and comparing results. All rows built here are synthetic."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.schemas import HOURS, TABLE_SCHEMAS, to_ddl

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)

_DEFAULTS = {
    "geoid": "010010001001",
    "destination_bgrp": "010010001001",
    "charge_category": "home_l2",
    "charger_type": "home_l2",
    "scenario": "base",
    "year": 2025,
    "ports": 1,
    "folder": "evolved_w01",
    "modeled_at": NOON,
    "landed_at": NOON,
    "place_name": "Alder",
    "place_state": "AA",
    "utility_name": "North",
    "weight": 1.0,
}
_NON_NULLABLE_COLUMNS = {
    "load_curves": {"folder", "landed_at"},
    "service_territories": {"feature_id"},
    "place_boundaries": {"geoid", "name", "stusps", "lsad", "aland", "awater"},
    "block_group_shapes": {"geoid", "lon", "lat"},
    "acs_places": {"name", "state", "place"},
    "acs_block_groups": {"geoid", "name"},
    "state_codes": set(TABLE_SCHEMAS["state_codes"]),
}


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame through Arrow, so reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build an input table from rows that override the defaults; ``kw`` sets all hourly columns."""
    records = [
        {**_DEFAULTS, **dict.fromkeys(HOURS, row.get("kw", 1.0)), **row} for row in rows
    ]
    return create_df(
        spark,
        to_ddl(TABLE_SCHEMAS[name]),
        [tuple(map(row.get, TABLE_SCHEMAS[name])) for row in records],
    )


def stored(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between ``a`` and ``b``."""
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(costs[j] + 1, previous[j + 1] + 1, previous[j] + (char_a != char_b))
            )
    return costs[-1]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert is_equal, (actual_row, expected_row)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    tables = result_df.toArrow(), run_sql(data_dir, sql)
    actual, expected = (
        [(field.name, field.type) for field in tbl.schema] for tbl in tables
    )
    assert actual == expected
    assert_same_rows(*(zip(*tbl.to_pydict().values()) for tbl in tables))


def write_edge_case_tables(source: str, target: Path) -> str:
    """Copy and shuffle the tables, adding key skew, nulls and duplicates within their contracts."""
    rng = np.random.default_rng(7)
    for name in TABLE_SCHEMAS:
        tbl = pq.read_table(f"{source}/{name}.parquet")
        columns = dict(zip(tbl.column_names, tbl.columns))
        if name == "load_curves":
            hot_key = min(
                row["destination_bgrp"] or "~"
                for row in stored(source, "utility_crosswalk")
            )
            columns["geoid"] = pc.if_else(
                rng.random(len(tbl)) < 1 / 3, hot_key, columns["geoid"]
            )
        for column in columns.keys() - _NON_NULLABLE_COLUMNS.get(name, set()):
            null_rate = 0.002 if column in HOURS else 0.02
            null_mask = (
                np.random.default_rng(list(column.encode())).random(len(tbl))
                < null_rate
            )
            columns[column] = pc.if_else(null_mask, None, columns[column])
        tbl = pa.table(columns)
        if name == "load_curves" or name.endswith("crosswalk"):
            tbl = pa.concat_tables([tbl, tbl.filter(rng.random(len(tbl)) < 0.05)])
        pq.write_table(tbl.take(rng.permutation(len(tbl))), target / f"{name}.parquet")
    return str(target)


def _sort_rows(rows) -> list[tuple]:
    """Sort by the non-float columns first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (value is not None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return exact, [
            (value is not None, round(value or 0, 6))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    rows = list(map(tuple, rows))
    float_mask = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    return sorted(rows, key=sort_key)
