"""Streaming ingestion and delivery monitoring for load curves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadloom.functions.curves import all_not_null, row_energy_kwh
from loadloom.functions.text import is_block_group_id
from loadloom.schemas import TABLE_SCHEMAS, to_ddl
from loadloom.sources.storage import create_empty_df, glob_paths, new_scratch_path
from loadloom.sources.tables import read_table
from loadloom.sources.upserts import UpsertTable
from loadloom.streaming.arrivals import LandingStreamJob

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CurveDeduplicationStream(LandingStreamJob):
    """Deduplicate load curves, regardless of how often or how late they are redelivered.

    Rows are duplicates if they match on all columns except ``landed_at``. The state retains a
    24-byte digest per curve indefinitely, so it is kept on disk in Spark's RocksDB state store.
    """

    _COLUMNS = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS["load_curves"].items()
        if name != "landed_at"
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.query_settings.update(_ROCKSDB_STATE_STORE_CONF)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        hash_args = ", ".join(f"{name}, {name} IS NULL" for name in self._COLUMNS)
        digest_cols = {
            f"digest_{seed}": F.expr(f"xxhash64({seed}, {hash_args})")
            for seed in range(3)
        }
        curves = (
            stream_df.withColumns(digest_cols)
            .dropDuplicates(list(digest_cols))
            .select(*self._COLUMNS)
        )
        return curves.writeStream.format("parquet").option(
            "path", f"{self.path}/result"
        )

    def result(self) -> DataFrame:
        if not glob_paths(self.spark, f"{self.path}/result"):
            return create_empty_df(self.spark, to_ddl(self._COLUMNS))
        return self.spark.read.schema(to_ddl(self._COLUMNS)).parquet(
            f"{self.path}/result"
        )


class DeliveryWindowStream(LandingStreamJob):
    """Aggregate on-time and late row counts and energy by scenario and ``modeled_at`` window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_hours: int = 6,
        late_after_hours: int = 24,
    ) -> None:
        super().__init__(spark, path)
        self._window_hours = window_hours
        self._late_after_hours = late_after_hours
        keys = {"window_start": "timestamp", "scenario": "string"}
        count_cols = dict.fromkeys(["on_time_rows", "late_rows"], "bigint")
        energy_cols = dict.fromkeys(["on_time_kwh", "late_kwh"], "double")
        self._table = UpsertTable(
            spark, f"{path}/result", keys | count_cols | energy_cols, list(keys)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        delay_micros = F.unix_micros("landed_at") - F.unix_micros("modeled_at")
        events = stream_df.filter("modeled_at IS NOT NULL").select(
            F.window("modeled_at", f"{self._window_hours} hours").start.alias(
                "window_start"
            ),
            "scenario",
            (delay_micros > self._late_after_hours * 3600 * 10**6).alias("late"),
            row_energy_kwh().alias("kwh"),
        )
        window_totals = events.groupBy(*self._table.keys).agg(
            F.expr("count_if(NOT late) AS on_time_rows"),
            F.expr("count_if(late) AS late_rows"),
            F.expr("sum(IF(late, 0, kwh)) AS on_time_kwh"),
            F.expr("sum(IF(late, kwh, 0)) AS late_kwh"),
        )
        return window_totals.writeStream.outputMode("update").foreachBatch(
            self._table.upsert
        )

    def result(self) -> DataFrame:
        return self._table.read()


class ModelRunStream(LandingStreamJob):
    """Sessionize rows into model runs per county and scenario, split at gaps over ``gap_minutes``.

    A late row can bridge two existing runs, so each micro-batch is merged with the runs of the
    affected counties. Rows in the same ``gap_minutes`` time bucket always belong to the same run
    and are pre-aggregated, which limits the sort for a skewed county to one new row per bucket.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, path)
        self._gap_micros = gap_minutes * 60 * 10**6
        keys = {"county": "string", "scenario": "string"}
        interval_cols = {"started_at": "timestamp", "ended_at": "timestamp"}
        metric_cols = {"row_count": "bigint", "last_landed_at": "timestamp"}
        self._table = UpsertTable(
            spark, f"{path}/result", keys | interval_cols | metric_cols, list(keys)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_valid = is_block_group_id("geoid") & all_not_null(["scenario", "modeled_at"])
        events = stream_df.filter(is_valid).selectExpr(
            "left(geoid, 5) AS county",
            "scenario",
            "modeled_at AS started_at",
            "modeled_at AS ended_at",
            "1L AS row_count",
            "landed_at AS last_landed_at",
        )
        return events.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self._table.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self._table.keys
        agg_exprs = [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
            F.max("last_landed_at").alias("last_landed_at"),
        ]
        time_bucket = F.floor(F.unix_micros("started_at") / self._gap_micros).alias(
            "slot"
        )
        new_intervals = batch_df.groupBy(*keys, time_bucket).agg(*agg_exprs)
        previous_runs = self._table.read(before=batch_id, wanted=batch_df)
        intervals = new_intervals.unionByName(previous_runs, allowMissingColumns=True)

        key_window = Window.partitionBy(*keys)
        ordered_window = key_window.orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.unix_micros("started_at") - F.unix_micros(max_previous_end)
        runs = (
            intervals.withColumn("opens_run", gap > self._gap_micros)
            .withColumn("run", F.count_if("opens_run").over(ordered_window))
            .withColumn("new_slots", F.count("slot").over(key_window))
            .filter("new_slots > 0")
            .groupBy(*keys, "run")
            .agg(*agg_exprs)
        )
        self._table.upsert(runs, batch_id)


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest load rows in micro-batches, dropping redelivered duplicates."""
    job = CurveDeduplicationStream(spark, new_scratch_path(spark, "distinct-curves"))
    return job.replay(read_table(spark, data_dir, "load_curves"))


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate modelled load per six-hour window, split by whether it landed over a day late."""
    job = DeliveryWindowStream(spark, new_scratch_path(spark, "delivery-windows"))
    return job.replay(read_table(spark, data_dir, "load_curves"))


def stream_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming rows into model runs to help detect reruns and interrupted runs."""
    job = ModelRunStream(spark, new_scratch_path(spark, "model-runs"))
    return job.replay(read_table(spark, data_dir, "load_curves"))
