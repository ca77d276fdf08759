"""Readers for boundary files: Parquet or GeoParquet with WKB geometry."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators.boundaries import WGS84, CoordinateSystemError, declare_crs
from loadloom.sources.layouts import list_files, read_parquet_footers
from loadloom.sources.storage import new_scratch_path
from loadloom.sources.tables import (
    MissingColumnsError,
    read_table,
    ensure_min_parallelism,
)


def read_boundaries(
    spark: SparkSession, path: str, epsg: int, required_columns: Iterable[str]
) -> DataFrame:
    """Read boundaries with coordinates in ``epsg``, raising if any file declares a different CRS.

    Every file must have ``geometry`` and ``required_columns``, whose names are lowercased in the
    result. Other columns pass through. When names differ only in case, such as ``NAME`` and
    ``Name``, the uppercase column is kept.
    """
    required_columns = ["geometry", *required_columns]
    footers = (
        read_parquet_footers(list_files(spark, path))
        .select("columns", "crs")
        .distinct()
        .collect()
    )
    accepted_crs = {None, f"EPSG:{epsg}", "OGC:CRS84" if epsg == WGS84 else None}
    for footer in footers:
        if footer.crs not in accepted_crs:
            raise CoordinateSystemError(
                f"{path} is declared as {footer.crs}, not EPSG:{epsg}"
            )
        if missing := [
            name
            for name in required_columns
            if name not in map(str.lower, footer.columns)
        ]:
            raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")

    names = {name for footer in footers for name in footer.columns}
    case_duplicates = [
        name for name in names if name != name.upper() and name.upper() in names
    ]
    df = spark.read.parquet(
        _copy_without_columns(spark, path, case_duplicates) if case_duplicates else path
    )
    df = df.toDF(
        *(
            name.lower() if name.lower() in required_columns else name
            for name in df.columns
        )
    )
    return declare_crs(ensure_min_parallelism(df), epsg)


def read_boundary_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a boundary table from ``data_dir`` with enough partitions to use all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, table))


def _copy_without_columns(spark: SparkSession, path: str, columns: list[str]) -> str:
    """Write a scratch copy of the data without ``columns`` and return its path.

    Uses a separate session because column names that differ only in case can only be read with
    case sensitivity enabled.
    """
    case_sensitive_session = spark.newSession()
    case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
    copy_path = new_scratch_path(spark, "boundaries")
    df = case_sensitive_session.read.parquet(path)
    df.select(
        *(f"`{name}`" for name in df.columns if name not in columns)
    ).write.parquet(copy_path)
    return copy_path
