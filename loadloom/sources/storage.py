"""Helpers for scratch directories, checkpoints and Parquet output on any Hadoop file system."""

import atexit
import re
import shutil
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_RENAMES = 16


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="loadloom-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/loadloom/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and return a DataFrame that reads it back."""
    (
        rows.write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table has accurate size statistics and supports column pruning, which
    suits iterative algorithms and results that are scanned many times.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return spark.createDataFrame([], schema).limit(0)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and authority resolved by the session, for use in tasks."""
    hadoop_path = _to_hadoop_path(spark, path)
    return _get_file_system(spark, hadoop_path).makeQualified(hadoop_path).toString()


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and a path within it, for use in tasks."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def glob_paths(spark: SparkSession, folder: str, pattern: str = "") -> list[str]:
    """List paths under ``folder`` matching ``pattern``; an empty pattern matches ``folder``."""
    hadoop_path = _to_hadoop_path(spark, f"{literal_path(folder)}/{pattern}")
    statuses = _get_file_system(spark, hadoop_path).globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses)


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    hadoop_path = _to_hadoop_path(spark, folder)
    return (
        _get_file_system(spark, hadoop_path).getContentSummary(hadoop_path).getLength()
    )


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    hadoop_path = _to_hadoop_path(spark, path)
    _get_file_system(spark, hadoop_path).mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
    destination = _to_hadoop_path(spark, target)
    file_system = _get_file_system(spark, destination)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_to_hadoop_path(spark, source), destination):
        raise OSError(f"could not move {source} to {target}")


def write_partition_dirs(rows: DataFrame, partition_col: str, root: str) -> list[str]:
    """Write partitioned Parquet to a new ``root``, naming each directory by its value alone.

    Returns the sorted directory names. There is no shuffle, so a large partition gets many files.
    """
    spark = rows.sparkSession
    rows.write.partitionBy(partition_col).parquet(root)

    def rename_partition(partition_dir: str) -> str:
        name = unquote(partition_dir.rpartition(f"/{partition_col}=")[2])
        move(spark, partition_dir, f"{root}/{name}")
        return name

    # Object stores implement a rename as a copy, so run the renames concurrently.
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        return sorted(
            pool.map(rename_partition, glob_paths(spark, root, f"{partition_col}=*"))
        )


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, hadoop_path):
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
