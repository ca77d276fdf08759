"""Read file schemas from Parquet footers and CSV headers on executors, without scanning rows."""

import csv
import io
import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadloom.sources.storage import create_empty_df, locate


def list_files(spark: SparkSession, pattern: str, **options: str) -> DataFrame:
    """List the ``path`` of each data file that a Spark reader would find under ``pattern``."""
    try:
        return (
            spark.read.format("binaryFile")
            .options(**options)
            .load(pattern)
            .select("path")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, "path string")


def read_parquet_footers(files: DataFrame) -> DataFrame:
    """Add each file's ``columns`` and ``types``, plus GeoParquet ``geo`` metadata and ``crs``."""
    schema = "path string, columns array<string>, types array<string>, geo string, crs string"
    return files.mapInArrow(_read_footers, schema)


def read_csv_headers(files: DataFrame) -> DataFrame:
    """Add the ``columns`` parsed from each CSV file's header row."""
    return files.mapInArrow(_read_headers, "path string, columns array<string>")


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_list_type = pa.list_(pa.string())
    for batch in batches:
        locations = map(locate, batch["path"].to_pylist())
        schemas = [
            pq.read_schema(path, filesystem=filesystem)
            for filesystem, path in locations
        ]
        geo_entries = [(schema.metadata or {}).get(b"geo") for schema in schemas]
        yield pa.record_batch(
            {
                "path": batch["path"],
                "columns": pa.array(
                    [schema.names for schema in schemas], string_list_type
                ),
                "types": pa.array(
                    [list(map(str, schema.types)) for schema in schemas],
                    string_list_type,
                ),
                "geo": pa.array(geo_entries, pa.string()),
                "crs": pa.array(map(_parse_crs, geo_entries), pa.string()),
            }
        )


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = []
        for filesystem, path in map(locate, batch["path"].to_pylist()):
            with io.TextIOWrapper(
                filesystem.open_input_stream(path), "utf-8-sig", newline=""
            ) as stream:
                headers.append(next(csv.reader(stream), []))
        yield batch.append_column("columns", pa.array(headers, pa.list_(pa.string())))


def _parse_crs(entry: bytes | None) -> str | None:
    geo = json.loads(entry or "{}")
    crs = (
        geo.get("columns", {}).get(geo.get("primary_column", "geometry"), {}).get("crs")
    )
    if not isinstance(crs, dict):
        return crs
    return (
        "{authority}:{code}".format(**crs["id"])
        if "id" in crs
        else crs.get("name", "unnamed")
    )
