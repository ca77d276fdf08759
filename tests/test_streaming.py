"""Streaming results stay consistent across late data, restarts and replayed micro-batches."""

from datetime import timedelta
from pathlib import Path

import pytest

from loadloom.sources import upserts
from loadloom.sources.tables import read_tables
from loadloom.streaming import results_sql
from loadloom.streaming.ingest import (
    DeliveryWindowStream,
    CurveDeduplicationStream,
    ModelRunStream,
)
from loadloom.streaming.live_load import AllocationStream, CapacityAlertStream
from tests.support import NOON, assert_matches_sql, table, values


def noon_plus(**offset: float):
    return NOON + timedelta(**offset)


def run_micro_batch(job, *rows: dict, crash: bool = False):
    """Run one micro-batch. If ``crash`` is set, delete its commit so it is replayed on restart."""
    landing_dir = f"{job.path}/landing"
    table(job.spark, "load_curves", *rows).coalesce(1).write.mode("append").parquet(
        landing_dir
    )
    job.start(landing_dir).awaitTermination()
    if crash:
        commits_dir = Path(job.path, "progress", "commits")
        latest_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{latest_batch_id}", f".{latest_batch_id}.crc"):
            (commits_dir / name).unlink()
    return job.result()


def minutes_since_noon_sql(column: str) -> str:
    return f"(unix_seconds({column}) - {int(NOON.timestamp())}) DIV 60"


def test_ports_are_rounded_over_the_whole_stream(spark, tmp_path):
    crosswalk_df = table(spark, "place_crosswalk", {"weight": 0.25, "place_name": None})
    job = AllocationStream(str(tmp_path), crosswalk_df, ["place_name"])
    run_micro_batch(job, {}, {"year": 2030}, {"folder": "pilot"}, crash=True)
    result_df = run_micro_batch(job, {"landed_at": noon_plus(days=-90)})
    assert values(
        result_df.selectExpr(
            "year", "h0", "ports", minutes_since_noon_sql("last_landed_at")
        )
    ) == [
        (2025, 0.5, 1, 0),
        (2030, 0.25, 1, 0),
    ]


def test_deduplication_drops_late_duplicates_and_keeps_near_duplicates(spark, tmp_path):
    job = CurveDeduplicationStream(spark, str(tmp_path))
    assert (
        run_micro_batch(
            job, {}, {}, {"modeled_at": None}, {"h3": 0.0}, crash=True
        ).count()
        == 3
    )
    duplicates = [
        {"landed_at": noon_plus(days=900)},
        {"modeled_at": None},
        {"h3": -0.0},
    ]
    new_rows = [
        {"modeled_at": noon_plus(microseconds=1)},
        {"h3": None},
        {"h4": None},
        {"folder": "pilot"},
    ]
    assert run_micro_batch(job, *duplicates, *new_rows).count() == 7


def test_window_start_is_inclusive_and_one_day_delay_is_not_late(spark, tmp_path):
    job = DeliveryWindowStream(spark, str(tmp_path))
    run_micro_batch(
        job,
        {"modeled_at": noon_plus(hours=6)},
        {"landed_at": noon_plus(days=1)},
        {"modeled_at": None},
    )
    result_df = run_micro_batch(
        job, {"landed_at": noon_plus(days=1, microseconds=1), "h0": None}
    )
    metrics_df = result_df.selectExpr(
        minutes_since_noon_sql("window_start"), *result_df.columns[2:]
    )
    assert values(metrics_df) == [(0, 1, 1, 24, 23), (360, 1, 0, 24, 0)]


def test_late_row_merges_two_model_runs(spark, tmp_path):
    def collect_runs(df) -> list[tuple]:
        return values(
            df.selectExpr(
                minutes_since_noon_sql("started_at"),
                minutes_since_noon_sql("ended_at"),
                "row_count",
            )
        )

    job = ModelRunStream(spark, str(tmp_path))
    initial_rows = [{"modeled_at": noon_plus(minutes=minute)} for minute in (0, 60, 91)]
    other_scenario_row = {"modeled_at": noon_plus(minutes=5), "scenario": "high"}
    assert collect_runs(
        run_micro_batch(job, *initial_rows, other_scenario_row, crash=True)
    ) == [
        (0, 0, 1),
        (5, 5, 1),
        (60, 60, 1),
        (91, 91, 1),
    ]
    assert collect_runs(
        run_micro_batch(job, {"modeled_at": noon_plus(minutes=30)})
    ) == [(0, 60, 3), (5, 5, 1), (91, 91, 1)]


def test_alert_fires_once_and_persists_after_load_drops(spark, tmp_path):
    def run_and_collect_alerts(*events: tuple, crash: bool = False) -> list[tuple]:
        rows = (
            {"landed_at": noon_plus(minutes=minute), "kw": kw} for minute, kw in events
        )
        return values(
            run_micro_batch(job, *rows, crash=crash).selectExpr(
                minutes_since_noon_sql("alert_at"), "peak_kw"
            )
        )

    territories_df = table(
        spark,
        "service_territories",
        {"name": "North", "peak_mw": 1.0, "capacity_mw": 2.0},
    )
    job = CapacityAlertStream(
        str(tmp_path), table(spark, "utility_crosswalk", {}), territories_df
    )
    assert run_and_collect_alerts((0, 5000.0), (0, -4000.0)) == []
    assert run_and_collect_alerts((1, 1.0), (2, -500.0), crash=True) == [(1, 1001)]
    assert run_and_collect_alerts((3, 9000.0)) == [(1, 1001)]


@pytest.mark.parametrize("batches", [1, 5])
def test_results_are_independent_of_batching_and_snapshots(
    spark, odd_dir, tmp_path, monkeypatch, batches
):
    monkeypatch.setattr(upserts, "SNAPSHOT_EVERY", 3)
    loads_df, places_df, utilities_df, territories_df = read_tables(
        spark,
        odd_dir,
        "load_curves",
        "place_crosswalk",
        "utility_crosswalk",
        "service_territories",
    )
    jobs = {
        results_sql.STREAM_PLACE_ALLOCATION: AllocationStream(
            f"{tmp_path}/a", places_df, ["place_name"]
        ),
        results_sql.STREAM_CAPACITY_ALERTS: CapacityAlertStream(
            f"{tmp_path}/b", utilities_df, territories_df
        ),
        results_sql.STREAM_MODEL_RUNS: ModelRunStream(spark, f"{tmp_path}/c"),
    }
    for sql, job in jobs.items():
        assert_matches_sql(job.replay(loads_df, batches), odd_dir, sql)
