"""Read and write ACS extracts, stored as Parquet or per-state CSV files with varying schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.schemas import ESTIMATE_NAMES, TABLE_SCHEMAS, to_ddl
from loadloom.sources.layouts import read_csv_headers, list_files
from loadloom.sources.storage import create_empty_df, literal_path
from loadloom.sources.tables import conform_to_schema

# RFC 4180 CSV, preserving leading and trailing whitespace in values.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_place_estimates(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read place-level ACS estimates as string columns from ``parquet`` or ``csv`` extracts."""
    if file_format == "csv":
        return conform_to_schema(
            read_csv_extracts(spark, path), TABLE_SCHEMAS["acs_places"], path
        )
    return conform_to_schema(
        spark.read.format(file_format).load(path), TABLE_SCHEMAS["acs_places"], path
    )


def read_block_group_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Read the estimates from a wide block group extract, skipping the margins of error."""
    columns = {
        "geoid": "string",
        "name": "string",
        **dict.fromkeys(ESTIMATE_NAMES, "double"),
    }
    return conform_to_schema(spark.read.parquet(path), columns, path)


def write_csv_extracts(estimates: DataFrame, root: str) -> None:
    """Write one CSV extract per ``state``, overwriting only those states' partitions."""
    (
        estimates.selectExpr("*", "concat('state_', state) AS extract")
        .hint("rebalance", "extract")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **_CSV_DIALECT)
        .partitionBy("extract")
        .csv(root)
    )


def read_csv_extracts(
    spark: SparkSession, root: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read all CSV files under ``root`` as string columns and union them by column name.

    Spark's CSV reader matches columns by position, so files are grouped by header and each group
    is scanned once. Empty strings and missing columns become null. ``columns`` come first in the
    result, even if no file contains them.
    """
    files = list_files(
        spark,
        literal_path(root),
        recursiveFileLookup="true",
        pathGlobFilter="*.{csv,csv.gz}",
    )
    paths_by_header = (
        read_csv_headers(files).groupBy("columns").agg(F.collect_list("path"))
    )

    combined = create_empty_df(
        spark, to_ddl(dict.fromkeys(columns, "string")) or "struct<>"
    )
    for header, file_paths in sorted(paths_by_header.collect()):
        schema = to_ddl(dict.fromkeys(header, "string"))
        escaped_paths = sorted(map(literal_path, file_paths))
        extract = (
            spark.read.schema(schema)
            .options(multiLine="true", **_CSV_DIALECT)
            .csv(escaped_paths)
        )
        combined = combined.unionByName(extract, allowMissingColumns=True)
    return combined.selectExpr(
        *(f"nullif(`{name}`, '') AS `{name}`" for name in combined.columns)
    )
