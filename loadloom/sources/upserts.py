"""Upsert tables persisted across runs as versioned Parquet directories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.operators.joins import lookup_join
from loadloom.schemas import to_ddl
from loadloom.session import get_broadcast_threshold
from loadloom.sources.storage import (
    create_empty_df,
    literal_path,
    glob_paths,
    materialize,
    get_directory_size,
    write_table,
)

SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table where each key's rows come from the latest version containing it.

    A version stores only the changed keys, so a small update is a small write. It is committed only
    when its write completes, so a failed run leaves the previous state readable. Every
    :data:`SNAPSHOT_EVERY`-th version is a full snapshot; older directories are then no longer read
    and can be left to the storage retention policy. Null is treated as a regular key value.
    """

    spark: SparkSession
    path: str
    columns: dict[str, str]
    keys: Sequence[str]

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        markers = glob_paths(self.spark, self.path, "version=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def read(
        self, before: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state prior to version ``before``.

        ``wanted`` is a pruning hint: keys missing from it may be omitted. Large tables filter them
        out during the scan, so that a small update does not shuffle the whole table.
        """
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        base_version = max(
            (version for version in versions if version % SNAPSHOT_EVERY == 0),
            default=0,
        )
        version_dirs = [
            f"{self.path}/version={version}"
            for version in versions
            if version >= base_version
        ]
        if not version_dirs:
            return create_empty_df(self.spark, to_ddl(self.columns))

        changelog = (
            self.spark.read.schema(
                to_ddl({**self.columns, "deleted": "boolean", "version": "bigint"})
            )
            .option("basePath", self.path)
            .parquet(*map(literal_path, version_dirs))
        )
        if wanted is not None and self._is_large(version_dirs):
            key_hash = F.xxhash64(*self.keys).alias("_key")
            lookup_hashes = materialize(wanted.select(key_hash).distinct())
            changelog = lookup_join(
                changelog.select("*", key_hash), lookup_hashes, ["_key"], "left_semi"
            )
        latest = self._latest(changelog) if len(version_dirs) > 1 else changelog
        return latest.filter("NOT deleted").select(*self.columns)

    def upsert(
        self, rows: DataFrame, version: int, clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key and delete any other keys listed in ``clear``.

        Rewriting the latest version overwrites it, which makes retries idempotent.
        Returns the written version, including ``deleted`` tombstones for the cleared keys.
        """
        changes = rows.select(*self.columns).withColumn("deleted", F.lit(False))
        if clear is not None:
            tombstones = clear.select(*self.keys, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if version and version % SNAPSHOT_EVERY == 0:
            previous = self.read(before=version).selectExpr(
                "*", "false AS deleted", "0 AS version"
            )
            merged = self._latest(
                previous.unionByName(changes.withColumn("version", F.lit(1)))
            )
            changes = merged.select(*self.columns, "deleted")
        return write_table(changes, f"{self.path}/version={version}")

    def _is_large(self, version_dirs: list[str]) -> bool:
        total_bytes = sum(get_directory_size(self.spark, path) for path in version_dirs)
        return total_bytes > get_broadcast_threshold(self.spark)

    def _latest(self, changelog: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        return changelog.withColumn("age", F.rank().over(version_window)).filter(
            "age = 1"
        )
