"""Incrementally update a stored allocation as deliveries are added, resent or withdrawn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.curves import sum_columns
from loadloom.operators.allocation import (
    ADDITIVE_MEASURES,
    Weights,
    allocation_keys,
    with_rounded_ports,
)
from loadloom.operators.joins import null_safe_semi_join
from loadloom.schemas import SCENARIO_YEAR_KEYS, HOURS
from loadloom.session import preserve_partitioning
from loadloom.sources.deliveries import (
    DELIVERY_PREFIX,
    FILE_COLUMNS,
    read_deliveries,
    write_deliveries,
)
from loadloom.sources.storage import new_scratch_path
from loadloom.sources.tables import read_tables
from loadloom.sources.upserts import UpsertTable


class StoredAllocation:
    """An allocation persisted under ``path``, along with each delivery's unrounded share.

    Totals for changed keys are recomputed from the shares, never adjusted by subtraction, so
    rounding error does not accumulate and other deliveries' load rows are not read. Updates are
    atomic: the result is written last and shares are read as of the result's version, so an
    interrupted update has no effect.
    """

    def __init__(
        self, path: str, crosswalk: DataFrame, area_cols: Sequence[str]
    ) -> None:
        self._spark = crosswalk.sparkSession
        self._weights = Weights.of(crosswalk, area_cols, by_district=True)
        self._keys = allocation_keys(area_cols)
        column_types = {**dict(self._weights.rows.dtypes), **FILE_COLUMNS}
        key_schema = {name: column_types[name] for name in self._keys}
        shares_schema = {
            **key_schema,
            "folder": "string",
            **dict.fromkeys(ADDITIVE_MEASURES, "double"),
        }
        result_schema = {
            **key_schema,
            **dict.fromkeys([*HOURS, "ports"], "double"),
            "deliveries": "bigint",
        }
        self._shares = UpsertTable(
            self._spark, f"{path}/shares", shares_schema, [*key_schema, "folder"]
        )
        self._result = UpsertTable(
            self._spark, f"{path}/result", result_schema, self._keys
        )

    def read(self) -> DataFrame:
        """Return the current allocation, with a count of contributing ``deliveries`` per row."""
        return self._result.read()

    def merge(self, inputs_path: str, folders: Sequence[str]) -> None:
        """Upsert the given delivery folders, replacing any data previously merged from them."""
        if folders:
            loads = read_deliveries(self._spark, inputs_path, list(folders))
            weighted_loads = self._weights.apply(
                loads, [*SCENARIO_YEAR_KEYS, "folder"], [*HOURS, "ports"]
            )
            self._replace(
                folders,
                weighted_loads.groupBy(*self._keys, "folder").agg(
                    *sum_columns(ADDITIVE_MEASURES)
                ),
            )

    def withdraw(self, folders: Sequence[str]) -> None:
        """Remove the given deliveries and delete keys that have no remaining deliveries."""
        if folders:
            self._replace(folders, self._shares.read(before=0))

    def _replace(self, folders: Sequence[str], new_shares: DataFrame) -> None:
        next_version = max(self._result.versions(), default=-1) + 1
        existing_shares = self._shares.read(before=next_version)
        is_replaced = F.col("folder").isin(list(folders))
        with preserve_partitioning(self._spark):
            upserted_shares = self._shares.upsert(
                new_shares, next_version, clear=existing_shares.filter(is_replaced)
            )
        changes = upserted_shares.filter(is_replaced)
        affected_shares = null_safe_semi_join(
            existing_shares.filter(~is_replaced), changes, self._keys
        ).unionByName(changes.filter("NOT deleted").drop("deleted"))
        totals = affected_shares.groupBy(*self._keys).agg(
            *sum_columns(ADDITIVE_MEASURES), F.count("*").alias("deliveries")
        )
        self._result.upsert(
            with_rounded_ports(totals), next_version, clear=changes.filter("deleted")
        )


def merge_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored utility allocation with the latest delivery.

    Builds the allocation from the earlier deliveries, merges the latest one, merges it again to
    simulate a duplicate delivery, and then withdraws the oldest.
    """
    loads, crosswalk = read_tables(spark, data_dir, "load_curves", "utility_crosswalk")
    scratch_path = new_scratch_path(spark, "deliveries")
    inputs_path = f"{scratch_path}/inputs"
    folders = [
        folder
        for folder in write_deliveries(loads, inputs_path)
        if folder.startswith(DELIVERY_PREFIX)
    ]
    allocation = StoredAllocation(
        f"{scratch_path}/allocation", crosswalk, ["utility_name"]
    )
    allocation.merge(inputs_path, folders[:-1])
    allocation.merge(inputs_path, folders[-1:])
    allocation.merge(inputs_path, folders[-1:])
    allocation.withdraw(folders[:1])
    return allocation.read()
