"""Read and write GeoParquet 1.1, whose footer metadata declares the geometry column and its CRS.

Spark's writer cannot add footer metadata, so each task streams its rows to one file with PyArrow.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadloom.functions import geometry
from loadloom.operators.boundaries import (
    WGS84,
    CoordinateSystemError,
    declare_crs,
    decode,
)
from loadloom.operators.joins import lookup_join
from loadloom.sources.layouts import list_files, read_parquet_footers
from loadloom.sources.storage import (
    literal_path,
    locate,
    make_directory,
    glob_paths,
    materialize,
    move,
    qualify_path,
)

# EPSG:4326 in PROJJSON.
WGS84_PROJJSON = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": name,
                "abbreviation": abbreviation,
                "direction": direction,
                "unit": "degree",
            }
            for name, abbreviation, direction in [
                ("Geodetic latitude", "Lat", "north"),
                ("Geodetic longitude", "Lon", "east"),
            ]
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}


def write_geoparquet(boundaries: DataFrame, path: str) -> DataFrame:
    """Write WGS 84 boundaries to ``path`` and read them back with :func:`read_geoparquet`.

    Files are written to a sibling staging directory, which is moved to ``path`` once all are
    complete. Existing output is moved to a sibling ``_replaced`` directory rather than deleted.
    """
    spark = boundaries.sparkSession
    parent, _, name = qualify_path(spark, path).rpartition("/")
    versioned_name = f"{name}-{uuid.uuid4().hex}"
    packed = boundaries.select("geometry", F.struct("*").alias("row"))
    with_geo_stats = decode(packed, WGS84).selectExpr(
        "row",
        f"{geometry.bounds('shape')} AS box",
        f"IF(shape IS NULL, NULL, {geometry.is_multipolygon('geometry')}) AS is_multi",
    )
    # Materialize so each partition has the same rows on task retry. Empty input writes one file.
    with_geo_stats = materialize(with_geo_stats.hint("rebalance"))
    with_geo_stats = (
        with_geo_stats.coalesce(1) if with_geo_stats.isEmpty() else with_geo_stats
    )

    staging_dir = f"{parent}/_{versioned_name}"
    make_directory(spark, staging_dir)
    write_partition = partial(
        _write_file, folder=staging_dir, fields=to_arrow_schema(boundaries.schema)
    )
    with_geo_stats.mapInArrow(write_partition, "rows long").write.format("noop").mode(
        "append"
    ).save()
    if glob_paths(spark, path):
        move(spark, path, f"{parent}/_replaced/{versioned_name}")
    move(spark, staging_dir, path)
    return read_geoparquet(spark, path)


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoParquet, resolving the ``geometry`` column and its CRS from footer metadata.

    Adds each row's ``file_name`` and that file's ``geo_metadata``, plus the metadata's
    ``primary_column``, ``encoding`` and ``crs``, which must match across all files.
    """
    primary_column = F.get_json_object("geo", "$.primary_column")
    column_metadata = F.from_json(
        "geo", "columns map<string, struct<encoding: string>>"
    )["columns"]
    footers = read_parquet_footers(list_files(spark, literal_path(path))).select(
        F.expr("split_part(path, '/', -1) AS file_name"),
        F.col("geo").alias("geo_metadata"),
        primary_column.alias("primary_column"),
        column_metadata[primary_column]["encoding"].alias("encoding"),
        F.coalesce("crs", F.lit("OGC:CRS84")).alias("crs"),
    )
    footers = materialize(footers)
    geometry_specs = (
        footers.select("primary_column", "encoding", "crs").distinct().take(2)
    )
    if len(geometry_specs) != 1 or geometry_specs[0].encoding != "WKB":
        raise ValueError(
            f"the files of {path} do not all declare one WKB geometry column"
        )
    geometry_column, _, crs = geometry_specs[0]
    authority, _, code = crs.replace("OGC:CRS84", f"EPSG:{WGS84}").partition(":")
    if authority != "EPSG":
        raise CoordinateSystemError(
            f"{path} is declared as {crs}, which has no EPSG code"
        )

    file_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    df = spark.read.parquet(literal_path(path)).withColumn("file_name", file_name)
    df = declare_crs(df.withColumnRenamed(geometry_column, "geometry"), int(code))
    return lookup_join(df, footers, ["file_name"])


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, root = locate(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    multipolygon_flags = set()
    bboxes = []
    row_count = 0
    with pq.ParquetWriter(temp_path, fields, filesystem, store_schema=False) as writer:
        for batch in batches:
            writer.write_batch(pa.record_batch(batch["row"].flatten(), schema=fields))
            multipolygon_flags.update(
                batch["is_multi"].drop_null().unique().to_pylist()
            )
            bbox_aggs = zip((pc.min, pc.min, pc.max, pc.max), batch["box"].flatten())
            bboxes.append([agg_fn(coords).as_py() for agg_fn, coords in bbox_aggs])
            row_count += len(batch)
        writer.add_key_value_metadata(
            {"geo": _build_geo_metadata(multipolygon_flags, bboxes)}
        )
    filesystem.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"rows": [row_count]})


def _build_geo_metadata(
    multipolygon_flags: set[bool], bboxes: list[list[float | None]]
) -> str:
    geometry_types = [
        "MultiPolygon" if is_multi else "Polygon"
        for is_multi in sorted(multipolygon_flags)
    ]
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": geometry_types,
        "crs": WGS84_PROJJSON,
    }
    if bbox_coords := list(zip(*(bbox for bbox in bboxes if None not in bbox))):
        column_metadata["bbox"] = [
            agg_fn(coords) for agg_fn, coords in zip((min, min, max, max), bbox_coords)
        ]
    geo_metadata = {
        "version": "1.1.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_metadata},
    }
    return json.dumps(geo_metadata)
