"""Run the file-based batch jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadloom.plans.allocation import run_allocation
from loadloom.plans.census_places import run_census_places, run_places_geoparquet
from loadloom.plans.demographics import run_block_group_demographics
from loadloom.plans.refresh import RefreshInputs, run_refresh
from loadloom.plans.restatement import run_restatement
from loadloom.plans.utility_polygons import run_utility_polygons
from loadloom.session import build_session

_OPTIONS = {
    "inputs-path": "the folder that holds block_group_load_curves",
    "outputs-path": "the folder to write to",
    "crosswalk-path": "the crosswalk, as Parquet",
    "area-columns": "such as utility_name, or place_name,place_state",
    "territories-path": "service territories, as Parquet with WKB geometry",
    "boundaries-path": "place boundaries, as Parquet with WKB geometry",
    "figures-path": "the ACS extract",
    "data-dir": "the folder that holds the other input tables",
}
_OPTIONAL_OPTIONS = {
    "states-path": "a state list to use instead of the 50 states and DC",
    "figures-format": "parquet (the default) or csv",
    "load-id": "the block-group column of the load files (default: geoid)",
    "crosswalk-id": "the block-group column of the crosswalk (default: destination_bgrp)",
}
_ALLOCATION_OPTIONS = [
    "inputs-path",
    "crosswalk-path",
    "area-columns",
    "load-id",
    "crosswalk-id",
]
_PLACE_OPTIONS = ["figures-path", "boundaries-path", "states-path", "figures-format"]


def _run_refresh(
    spark: SparkSession, inputs_path: str, data_dir: str, outputs_path: str
) -> DataFrame:
    """Produce all five outputs, resuming a run that stopped midway."""
    return run_refresh(
        spark, RefreshInputs.in_folder(data_dir, inputs_path), outputs_path
    )


_JOBS = {
    "allocate": (run_allocation, _ALLOCATION_OPTIONS),
    "utility-polygons": (run_utility_polygons, ["territories-path"]),
    "census-places": (run_census_places, _PLACE_OPTIONS),
    "places-geoparquet": (run_places_geoparquet, _PLACE_OPTIONS),
    "block-groups": (run_block_group_demographics, ["figures-path", "states-path"]),
    "refresh": (_run_refresh, ["inputs-path", "data-dir"]),
    "restate": (run_restatement, ["data-dir"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="loadloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (job, options) in _JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for option in [*options, "outputs-path"]:
            help_text = (_OPTIONS | _OPTIONAL_OPTIONS)[option]
            subparser.add_argument(
                f"--{option}", required=option in _OPTIONS, help=help_text
            )
    args = vars(parser.parse_args(argv))
    output_df = args.pop("job")(build_session(), **args)
    print(f"{output_df.count()} rows written under {args['outputs_path']}")
