"""Merge-on-read result tables that support upserts and deletes by key.

The keys changed by one batch are spread across the whole table, so copy-on-write would rewrite
every file on every batch. Instead, each batch adds a versioned Parquet directory containing only
the changed rows, and readers select the latest row for each key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbside.operators.dedup import last_per_key
from kerbside.session import WRITE_SETTINGS, preferring
from kerbside.sources.files import Location
from kerbside.sources.frames import create_empty_df
from kerbside.sources.scratch import ScratchFolder

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMPLETE = "_COMPLETE"


class _VersionFolder(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass
class KeyedTable:
    """A versioned table with one row per non-null ``key``.

    Rewriting the latest version replaces it, so batch retries are idempotent. A full snapshot is
    written every ``snapshot_every`` versions to bound read amplification.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    snapshot_every: int = 64
    _written: dict[ScratchFolder, int] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, key_columns: Sequence[str]
    ) -> "KeyedTable":
        """Open an existing table using the schema of its latest snapshot."""
        folders = _list_versions_since_snapshot(Location(spark, path))
        if not folders:
            raise FileNotFoundError(f"There is no keyed table at {path}")
        return cls(spark, path, spark.read.parquet(folders[0].path).schema, key_columns)

    @property
    def location(self) -> Location:
        """The table's root directory."""
        return Location(self.spark, self.path)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or zero if there is none."""
        return max(
            (
                folder.version + 1
                for folder in _list_versions_since_snapshot(self.location)
            ),
            default=0,
        )

    def read(
        self, before: int | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows prior to ``before``, the version being written.

        ``within`` is a predicate applied at scan time. Once it matches one version of a row, it
        must also match every later version.
        """
        folders = _list_versions_since_snapshot(self.location, before)
        if not folders:
            return create_empty_df(self.spark, self.schema)
        key_columns = list(self.key)
        df = self._scan(folders[:1], within)
        if folders[1:]:
            changes = last_per_key(
                self._scan(folders[1:], within), key_columns, ["_version"]
            )
            df = df.join(changes, key_columns, "left_anti").unionByName(
                changes.filter("not _deleted")
            )
        return df.select(*self.schema.fieldNames())

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a full snapshot at ``version``."""
        self._write(version, _SNAPSHOT, df.select(*self.schema.fieldNames()))
        self._discard_superseded(version)

    def merge(
        self, version: int, changes: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert ``changes`` (one row per key) and delete the keys where ``deleted`` is true."""
        changes = self._tagged(changes, version, deleted)
        num_versions = len(_list_versions_since_snapshot(self.location, version))
        if 0 < num_versions < self.snapshot_every:
            self._write(version, _CHANGES, changes)
            return
        if num_versions:
            combined_df = changes.unionByName(
                self._tagged(self.read(version), version - 1)
            )
            changes = last_per_key(combined_df, self.key, ["_version"])
        self.replace(version, changes.filter("not _deleted"))

    def _tagged(
        self, df: DataFrame, version: int, deleted: Column | None = None
    ) -> DataFrame:
        return df.select(
            *self.schema.fieldNames(),
            (lit(False) if deleted is None else deleted).alias("_deleted"),
            lit(version).cast("long").alias("_version"),
        )

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        if version + 1 < self.next_version():
            raise ValueError(
                f"{self.path} is past version {version}; was its checkpoint reset?"
            )
        attempt = len(self.location.find(f"{version:012d}-*"))
        folder = ScratchFolder(
            self.location, prefix=f"{version:012d}-{attempt:04d}-{kind}-"
        )
        self._written[folder] = version
        with preferring(df.sparkSession, WRITE_SETTINGS):
            df.write.mode("append").parquet(folder.location.path)
        (folder.location / _COMPLETE).touch()

    def _discard_superseded(self, snapshot_version: int) -> None:
        """Delete version directories written by this run that predate the previous snapshot.

        The previous snapshot and its changes are retained for batch retries and active readers.
        """
        retained_folders = _list_versions_since_snapshot(
            self.location, before=snapshot_version
        )
        for folder, version in list(self._written.items()):
            if retained_folders and version < retained_folders[0].version:
                folder.discard(marker=_COMPLETE)
                del self._written[folder]

    def _scan(self, folders: list[_VersionFolder], within: Column | None) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        df = self.spark.read.schema(schema).parquet(
            *[folder.path for folder in folders]
        )
        return df if within is None else df.filter(within)


def _list_versions_since_snapshot(
    root: Location, before: int | None = None
) -> list[_VersionFolder]:
    """List the latest committed snapshot and later changes, using each version's last attempt."""
    folders_by_version = {}
    for marker in root.find(f"*-*-*-*/{_COMPLETE}"):
        folder_name = marker.partition("/")[0]
        version, _attempt, kind, _ = folder_name.split("-")
        if before is None or int(version) < before:
            if kind == _SNAPSHOT:
                folders_by_version.clear()
            folders_by_version[version] = _VersionFolder(
                int(version), kind, (root / folder_name).path
            )
    return list(folders_by_version.values())
