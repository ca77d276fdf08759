"""Load allocations and capacity alerts, updated incrementally as load files arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadloom.functions.curves import all_not_null, sum_columns, sum_columns_or_zero
from loadloom.operators.allocation import (
    ADDITIVE_MEASURES,
    Weights,
    allocation_keys,
    with_rounded_ports,
)
from loadloom.operators.joins import lookup_join
from loadloom.plans.planning import compute_utility_headroom
from loadloom.schemas import (
    SCENARIO_YEAR_KEYS,
    HOURS,
    TABLE_SCHEMAS,
    UTILITY_CURVE_KEYS,
)
from loadloom.sources.deliveries import filter_production_deliveries
from loadloom.sources.storage import new_scratch_path, write_scratch_table
from loadloom.sources.tables import read_tables
from loadloom.sources.upserts import UpsertTable
from loadloom.streaming.arrivals import LandingStreamJob


class AllocationStream(LandingStreamJob):
    """Maintain the cumulative allocation of all deliveries, tracking ``last_landed_at`` per row.

    Sums are stored unrounded and ports are rounded up only on read, so micro-batch boundaries do
    not affect the result. The crosswalk must not change between runs.
    """

    def __init__(
        self, path: str, crosswalk: DataFrame, area_cols: Sequence[str]
    ) -> None:
        super().__init__(crosswalk.sparkSession, path)
        self._weights = Weights.of(crosswalk, area_cols)
        dtypes = {**dict(self._weights.rows.dtypes), **TABLE_SCHEMAS["load_curves"]}
        keys = {name: dtypes[name] for name in allocation_keys(area_cols)}
        metric_cols = {
            **dict.fromkeys(ADDITIVE_MEASURES, "double"),
            "last_landed_at": "timestamp",
        }
        self._table = UpsertTable(
            self.spark, f"{path}/result", keys | metric_cols, list(keys)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return filter_production_deliveries(stream_df).writeStream.foreachBatch(
            self._add
        )

    def result(self) -> DataFrame:
        return with_rounded_ports(self._table.read())

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        weighted_loads = self._weights.apply(
            batch_df, [*SCENARIO_YEAR_KEYS, "landed_at"], [*HOURS, "ports"]
        )
        previous_totals = self._table.read(before=batch_id, wanted=weighted_loads)
        running_totals = (
            weighted_loads.unionByName(previous_totals, allowMissingColumns=True)
            .groupBy(*self._table.keys)
            .agg(
                *sum_columns(ADDITIVE_MEASURES),
                F.max(F.coalesce("landed_at", "last_landed_at")).alias(
                    "last_landed_at"
                ),
                F.count("landed_at").alias("new_pairs"),
            )
        )
        self._table.upsert(running_totals.filter("new_pairs > 0"), batch_id)


class CapacityAlertStream(LandingStreamJob):
    """Emit one alert per utility, scenario and year when peak load first exceeds headroom.

    Files must arrive in ``landed_at`` order. Each micro-batch is pre-aggregated to one row per
    curve and landing time before computing running totals, so large utilities do not cause skew.
    """

    def __init__(self, path: str, crosswalk: DataFrame, territories: DataFrame) -> None:
        super().__init__(crosswalk.sparkSession, path)
        with_headroom = lookup_join(
            crosswalk, compute_utility_headroom(territories), ["utility_name"]
        )
        self._weights = Weights.of(
            write_scratch_table(with_headroom, "limits"),
            ["utility_name", "headroom_kw"],
        )
        alert_schema = {
            "utility_name": "string",
            "scenario": "string",
            "year": "bigint",
            "alert_at": "timestamp",
            "peak_kw": "double",
            "headroom_kw": "double",
        }
        curve_schema = {
            **alert_schema,
            "alert_batch": "bigint",
            **dict.fromkeys(HOURS, "double"),
        }
        self._alerts = UpsertTable(
            self.spark, f"{path}/result", alert_schema, UTILITY_CURVE_KEYS
        )
        self._curves = UpsertTable(
            self.spark, f"{path}/curves", curve_schema, UTILITY_CURVE_KEYS
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter(
            all_not_null(SCENARIO_YEAR_KEYS)
        ).writeStream.foreachBatch(self._advance)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            self._weights.apply(batch_df, [*SCENARIO_YEAR_KEYS, "landed_at"], HOURS)
            .groupBy(*UTILITY_CURVE_KEYS, "headroom_kw", "landed_at")
            .agg(*sum_columns_or_zero(HOURS))
        )
        # The stored curve has a null landed_at, so it sorts first and seeds the running total.
        previous_curves = self._curves.read(before=batch_id, wanted=increments)
        history = increments.unionByName(previous_curves, allowMissingColumns=True)
        partition_keys = ", ".join(UTILITY_CURVE_KEYS)
        running_window = (
            f"PARTITION BY {partition_keys} ORDER BY landed_at ROWS UNBOUNDED PRECEDING"
        )
        peak = F.greatest(
            *(F.expr(f"sum({hour}) OVER ({running_window})") for hour in HOURS)
        )
        alert_expr = f"""CASE WHEN alert_batch IS NOT NULL THEN struct(alert_batch, alert_at, peak_kw)
            WHEN landed_at IS NOT NULL AND peak > headroom_kw
            THEN struct({batch_id}L AS alert_batch, landed_at AS alert_at, peak AS peak_kw) END"""
        curves = (
            history.withColumn("peak", peak)
            .groupBy(*UTILITY_CURVE_KEYS)
            .agg(
                F.expr(f"min({alert_expr}) AS alert"),
                F.expr("max_by(headroom_kw, landed_at) AS headroom_kw"),
                F.count("landed_at").alias("steps"),
                *sum_columns(HOURS),
            )
            .filter("steps > 0")
        )
        upserted_curves = self._curves.upsert(curves.select("*", "alert.*"), batch_id)
        self._alerts.upsert(
            upserted_curves.filter(F.col("alert_batch") == batch_id), batch_id
        )


def stream_place_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the place allocation incrementally by replaying loads in arrival order."""
    loads, crosswalk = read_tables(spark, data_dir, "load_curves", "place_crosswalk")
    job = AllocationStream(
        new_scratch_path(spark, "place-allocation"), crosswalk, ["place_name"]
    )
    return job.replay(loads)


def stream_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when cumulative delivered load first exceeded each utility's headroom."""
    loads, crosswalk, territories = read_tables(
        spark, data_dir, "load_curves", "utility_crosswalk", "service_territories"
    )
    return CapacityAlertStream(
        new_scratch_path(spark, "capacity-alerts"), crosswalk, territories
    ).replay(loads)
