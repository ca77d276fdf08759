"""Streaming source for the landing directory and the base class for jobs that consume it."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadloom.schemas import TABLE_SCHEMAS, to_ddl
from loadloom.session import settings
from loadloom.sources.storage import (
    literal_path,
    move,
    new_scratch_path,
    write_partition_dirs,
)


def read_landing_stream(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream load rows from Parquet files under ``landing_path``, including subdirectories."""
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS["load_curves"]))
        .option("recursiveFileLookup", "true")
        .parquet(literal_path(landing_path))
    )


class LandingStreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under ``path``.

    A new job on the same path resumes from the checkpoint without losing or duplicating rows.
    No job uses a watermark, because files may arrive arbitrarily late and must still be processed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.query_settings: dict[str, str] = {}

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that transforms incoming rows and persists the result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""

    def start(
        self,
        landing_path: str,
        trigger_interval: str | None = None,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Poll for files every ``trigger_interval``, or if unset, process available files and stop.

        The first start fixes ``num_partitions``, the shuffle and state partition count. Each
        partition writes its state in every micro-batch, so the default is one per core.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(read_landing_stream(self.spark, landing_path)).trigger(
            **trigger
        )
        num_partitions = num_partitions or self.spark.sparkContext.defaultParallelism
        shuffle_conf = {"spark.sql.shuffle.partitions": str(num_partitions)}
        with settings(self.spark, shuffle_conf | self.query_settings):
            return writer.option("checkpointLocation", f"{self.path}/progress").start()

    def replay(self, loads: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay historical loads through the job in ``landed_at`` order and return the result.

        The job stops after each batch and resumes from its checkpoint. Rows with the same
        ``landed_at`` go into the same batch.
        """
        landed_micros = F.unix_micros("landed_at")
        quantiles = F.lit([i / num_batches for i in range(1, num_batches)]).cast(
            "array<double>"
        )
        bounds = (
            loads.agg(F.percentile_approx(landed_micros, quantiles, 100)).first()[0]
            or []
        )
        batch_id = sum(
            ((landed_micros > bound).cast("int") for bound in bounds), F.lit(0)
        )
        scratch_dir = new_scratch_path(self.spark, "arrivals")
        batch_names = write_partition_dirs(
            loads.withColumn("batch", batch_id), "batch", f"{scratch_dir}/waiting"
        )
        for name in sorted(batch_names, key=int):
            move(
                self.spark,
                f"{scratch_dir}/waiting/{name}",
                f"{scratch_dir}/landed/{name}",
            )
            self.start(f"{scratch_dir}/landed").awaitTermination()
        return self.result()
