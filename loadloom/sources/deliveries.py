"""Read and write load deliveries: ``<inputs>/block_group_load_curves/<folder>/*.parquet``.

Hour columns are named ``0`` to ``23`` in the files and ``h0`` to ``h23`` in the library. Extra
columns pass through and are null for files that lack them.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loadloom.operators.joins import validate_join_key_types
from loadloom.schemas import HOURS, to_ddl
from loadloom.sources.layouts import list_files, read_parquet_footers
from loadloom.sources.storage import (
    create_empty_df,
    literal_path,
    glob_paths,
    materialize,
    write_partition_dirs,
)
from loadloom.sources.tables import MissingColumnsError, conform_to_schema

LOADS_FOLDER = "block_group_load_curves"
DELIVERY_PREFIX = "evolved_"

TO_FILE_HOURS = {name: str(hour) for hour, name in enumerate(HOURS)}
FROM_FILE_HOURS = {file_column: name for name, file_column in TO_FILE_HOURS.items()}

# Ports are read as doubles because some models deliver fractional port counts.
FILE_COLUMNS = {
    "geoid": "string",
    "charge_category": "string",
    "scenario": "string",
    "year": "bigint",
    "ports": "double",
    **dict.fromkeys(FROM_FILE_HOURS, "double"),
}


@dataclass(frozen=True)
class DeliveryScan:
    """Result of scanning delivery files.

    ``files`` lists each file's path, folder and missing_columns. ``loads`` holds the rows from
    files that have all required columns.
    """

    files: DataFrame
    loads: DataFrame
    has_rejects: bool

    @property
    def rejected(self) -> DataFrame:
        """Files excluded from ``loads`` because they are missing a required column."""
        return self.files.filter(F.size("missing_columns") > 0)


def filter_production_deliveries(loads: DataFrame) -> DataFrame:
    """Filter to production deliveries, excluding pilots and other non-production folders."""
    return loads.filter(F.col("folder").startswith(DELIVERY_PREFIX))


def write_deliveries(loads: DataFrame, inputs_path: str) -> list[str]:
    """Write a load table as delivery files partitioned by ``folder`` and return the folders."""
    renamed = loads.withColumnsRenamed(TO_FILE_HOURS)
    return write_partition_dirs(renamed, "folder", f"{inputs_path}/{LOADS_FOLDER}")


def scan_deliveries(
    spark: SparkSession,
    inputs_path: str,
    folders: list[str] | None = None,
    load_id: str = "geoid",
) -> DeliveryScan:
    """Read the files in ``folders`` (default: all deliveries) and union them by column name.

    A single scan would fill a missing hour column with nulls, understating the load, and would
    fail on mismatched numeric types. Executors therefore check every footer first, and each
    distinct schema is scanned separately. ``load_id`` must be a string in all files or numeric
    in all files.
    """
    root = f"{inputs_path}/{LOADS_FOLDER}"
    for path in [root, *(f"{root}/{name}" for name in folders or [])]:
        if not glob_paths(spark, path):
            raise FileNotFoundError(path)
    folder_glob = (
        f"{DELIVERY_PREFIX}*" if folders is None else _build_glob_alternation(folders)
    )
    return _scan_files(
        spark, f"{literal_path(root)}/{folder_glob}/*.parquet", load_id, by_folder=True
    )


def read_deliveries(
    spark: SparkSession,
    inputs_path: str,
    folders: list[str] | None = None,
    load_id: str = "geoid",
) -> DataFrame:
    """Read loads with :func:`scan_deliveries`, raising if any file lacks a required column."""
    return _require_complete_loads(
        scan_deliveries(spark, inputs_path, folders, load_id)
    )


def read_load_files(
    spark: SparkSession, pattern: str, load_id: str = "geoid"
) -> DataFrame:
    """Read any file, directory or glob like :func:`read_deliveries`, without adding ``folder``."""
    scan = _scan_files(spark, pattern, load_id, by_folder=False)
    if scan.files.isEmpty():
        raise FileNotFoundError(pattern)
    return _require_complete_loads(scan)


def _require_complete_loads(scan: DeliveryScan) -> DataFrame:
    if scan.has_rejects:
        first_rejected = scan.rejected.orderBy("path").first()
        raise MissingColumnsError(
            f"{scan.rejected.count()} load file(s) are incomplete: "
            f"{first_rejected.path} lacks the columns {', '.join(first_rejected.missing_columns)}"
        )
    return scan.loads


def _build_glob_alternation(names: list[str]) -> str:
    return (
        "{" + ",".join(literal_path(name).replace(",", "\\,") for name in names) + "}"
    )


def _scan_files(
    spark: SparkSession, pattern: str, load_id: str, by_folder: bool
) -> DeliveryScan:
    required_columns = {
        load_id if name == "geoid" else name: dtype
        for name, dtype in FILE_COLUMNS.items()
    }
    # The glob also matches subdirectories named *.parquet, but their files are not direct
    # children of the delivery folder.
    is_direct_expr = (
        f"split_part(path, '/', -3) = '{LOADS_FOLDER}'" if by_folder else "true"
    )
    files = read_parquet_footers(list_files(spark, pattern)).select(
        "path",
        F.expr("split_part(path, '/', -2) AS folder"),
        F.expr(f"{is_direct_expr} AS direct"),
        F.array_except(
            F.lit([name.lower() for name in required_columns]),
            F.transform("columns", F.lower),
        ).alias("missing_columns"),
        F.expr("to_json(array_sort(arrays_zip(columns, types))) AS layout"),
    )
    files = materialize(files)
    schema_groups = files.selectExpr(
        "layout", "direct", "size(missing_columns) = 0 AS complete"
    )
    schema_groups = sorted(schema_groups.distinct().collect())

    paths_by_schema = (
        {schema_groups[0].layout: [pattern]}
        if len(schema_groups) == 1
        else _group_paths_by_schema(files, by_folder)
    )
    dfs = [
        _read_and_conform(
            spark, paths_by_schema[group.layout], required_columns, by_folder
        )
        for group in schema_groups
        if group.direct and group.complete
    ]
    empty_df = create_empty_df(spark, to_ddl({**required_columns, "folder": "string"}))
    return DeliveryScan(
        files=files.filter("direct").select("path", "folder", "missing_columns"),
        loads=_union_by_name(dfs or [empty_df], load_id).withColumnsRenamed(
            FROM_FILE_HOURS
        ),
        has_rejects=any(group.direct and not group.complete for group in schema_groups),
    )


def _group_paths_by_schema(files: DataFrame, by_folder: bool) -> dict[str, list[str]]:
    """Group file paths by schema, collapsing single-schema deliveries to a glob where possible."""
    with_parent = files.withColumn("parent", F.regexp_replace("path", "/[^/]*$", ""))
    parents = with_parent.groupBy("parent").agg(
        F.expr("min(layout) = max(layout) AS is_uniform")
    )
    use_glob = F.col("is_uniform") & F.lit(
        by_folder and files.filter("NOT direct").isEmpty()
    )
    scan_targets = with_parent.filter("direct").join(parents, "parent")
    scan_targets = scan_targets.select(
        "layout", "parent", F.when(~use_glob, F.col("path"))
    )
    paths_by_schema = defaultdict(list)
    for schema, parent, path in scan_targets.distinct().collect():
        paths_by_schema[schema].append(
            literal_path(path) if path else f"{literal_path(parent)}/*.parquet"
        )
    return paths_by_schema


def _read_and_conform(
    spark: SparkSession,
    paths: list[str],
    required_columns: dict[str, str],
    by_folder: bool,
) -> DataFrame:
    df = spark.read.parquet(*paths)
    if by_folder:
        folder_expr = (
            "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
        )
        df = df.withColumn("folder", F.expr(folder_expr))
    load_id, *_ = required_columns
    source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    # Keep the ID's source type: a numeric ID has lost its leading zeros, so it must not be cast
    # to string.
    columns = required_columns | {load_id: source_columns[load_id.lower()][1]}
    extra_columns = dict(
        source_columns[name]
        for name in source_columns
        if name not in map(str.lower, required_columns)
    )
    return conform_to_schema(df, columns | extra_columns, paths[0])


def _union_by_name(dfs: list[DataFrame], load_id: str) -> DataFrame:
    """Union DataFrames by column name, casting extra columns with conflicting types to string."""
    types_by_column = defaultdict(set)
    for df in dfs:
        validate_join_key_types(dfs[0], load_id, df, load_id)
        for field in df.schema:
            is_numeric = isinstance(field.dataType, NumericType)
            types_by_column[field.name.lower()].add(
                "number" if is_numeric else field.dataType.simpleString()
            )

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        conflicting = [
            name for name in df.columns if len(types_by_column[name.lower()]) > 1
        ]
        return df.withColumns(
            {name: F.col(f"`{name}`").cast("string") for name in conflicting}
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(cast_conflicting_columns, dfs),
    )
