"""Spark session setup and performance tuning settings."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.loadloom.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.loadloom.rowsPerTask"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    options = {**_SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("loadloom").config(map=options).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def preserve_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins in this context skip the shuffle if co-partitioned on a subset of the join keys."""
    return settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return how many rows of one key, or edges of one graph, a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
