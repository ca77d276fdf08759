"""Refresh all five outputs in a single resumable run."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.plans.allocation import run_allocation
from loadloom.plans.census_places import run_census_places
from loadloom.plans.demographics import run_block_group_demographics
from loadloom.plans.utility_polygons import run_utility_polygons
from loadloom.sources.deliveries import write_deliveries
from loadloom.sources.storage import make_directory, glob_paths, new_scratch_path
from loadloom.sources.tables import read_table, get_table_path
from loadloom.sources.upserts import UpsertTable

_RUN_LOG_SCHEMA = {
    "job": "string",
    "position": "int",
    "attempt": "int",
    "row_count": "bigint",
}


@dataclass(frozen=True)
class RefreshInputs:
    """Input paths. ``deliveries`` is the directory containing ``block_group_load_curves``."""

    deliveries: str
    place_crosswalk: str
    utility_crosswalk: str
    service_territories: str
    acs_places: str
    place_boundaries: str
    acs_block_groups: str
    state_codes: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str, deliveries_dir: str) -> "RefreshInputs":
        """Build input paths from a data directory and a directory of delivered load files."""
        table_names = list(cls.__dataclass_fields__)[1:]
        return cls(
            deliveries_dir, *(get_table_path(data_dir, name) for name in table_names)
        )


def run_refresh(
    spark: SparkSession,
    inputs: RefreshInputs,
    outputs_path: str,
    check: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Run the jobs not yet logged as complete under ``outputs_path`` and return the run log.

    Each job writes to a directory named after it and is logged only afterwards, so an interrupted
    job reruns and overwrites its partial output. ``check`` receives each job's name and output
    before logging and may raise to abort the run. Use a new ``outputs_path`` for each new refresh.
    """
    run_log = UpsertTable(
        spark, f"{outputs_path}/finished_jobs", _RUN_LOG_SCHEMA, ["job"]
    )
    attempt = len(glob_paths(spark, outputs_path, "attempts/*")) + 1
    make_directory(spark, f"{outputs_path}/attempts/{attempt}")
    completed_positions = run_log.versions()
    for position, (job_name, job) in enumerate(
        _build_jobs(spark, inputs).items(), start=1
    ):
        if position in completed_positions:
            continue
        output = job(outputs_path=f"{outputs_path}/{job_name}")
        if check is not None:
            check(job_name, output)
        log_entry = output.select(
            F.lit(job_name), F.lit(position), F.lit(attempt), F.count("*")
        )
        run_log.upsert(log_entry.toDF(*_RUN_LOG_SCHEMA), position)
    return run_log.read()


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by interrupting a refresh after it writes its third output and resuming."""
    scratch_dir = new_scratch_path(spark, "refresh")
    write_deliveries(
        read_table(spark, data_dir, "load_curves"), f"{scratch_dir}/inputs"
    )
    inputs = RefreshInputs.in_folder(data_dir, f"{scratch_dir}/inputs")

    def interrupt(job_name: str, _: DataFrame) -> None:
        if job_name == "prepare_utility_polygons":
            raise InterruptedError(job_name)

    with suppress(InterruptedError):
        run_refresh(spark, inputs, f"{scratch_dir}/outputs", check=interrupt)
    return run_refresh(spark, inputs, f"{scratch_dir}/outputs")


def _build_jobs(
    spark: SparkSession, inputs: RefreshInputs
) -> dict[str, Callable[..., DataFrame]]:
    states_kwargs = {"states_path": inputs.state_codes}
    allocation_job = partial(run_allocation, spark, inputs.deliveries)
    return {
        "prepare_block_group_demographics": partial(
            run_block_group_demographics,
            spark,
            inputs.acs_block_groups,
            **states_kwargs,
        ),
        "prepare_census_places": partial(
            run_census_places,
            spark,
            inputs.acs_places,
            inputs.place_boundaries,
            **states_kwargs,
        ),
        "prepare_utility_polygons": partial(
            run_utility_polygons, spark, inputs.service_territories
        ),
        "allocate_load_to_places": partial(
            allocation_job,
            crosswalk_path=inputs.place_crosswalk,
            area_columns="place_name",
        ),
        "allocate_load_to_utilities": partial(
            allocation_job,
            crosswalk_path=inputs.utility_crosswalk,
            area_columns="utility_name",
        ),
    }
