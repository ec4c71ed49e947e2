"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory, ``<table>/table_version=<n>/attempt=<unique>``, and commits by creating a
marker file there. Readers only see committed directories, so an interrupted job leaves the table
unchanged, and rewriting a version supersedes the earlier attempt instead of appending to it.
Files are never overwritten. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tastegrid.sources import folders
from tastegrid.sources.workspace import PARQUET_OPTIONS

COMMIT_MARKER = "_schema.json"
EMPTY_VERSION = -1

# Maximum number of leading-key values that a lookup pushes down to the Parquet reader for data skipping.
MAX_IN_LIST_KEYS = 1000


class _Version(NamedTuple):
    number: int
    folder: str

    @property
    def since(self) -> float:
        """The earliest version whose rows or changes this one includes; ``-inf`` for a full snapshot."""
        return (
            -inf
            if self.folder.endswith("-full")
            else int(self.folder.rpartition("-since")[2])
        )


class VersionedTable:
    """A table that supports replace and append. Versions start at 0 unless the caller specifies them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: list[_Version] = []

    def created(self, schema: str) -> Self:
        """Initialize an empty table with ``schema`` if no version has been committed, and return ``self``."""
        if self.latest_version() is None:
            marker = f"{self._new_attempt(EMPTY_VERSION, 'full')}/{COMMIT_MARKER}"
            folders.write_text(self.spark, marker, StructType.fromDDL(schema).json())
        return self

    def latest_version(self, as_of: int | None = None) -> int | None:
        """Return the latest committed version up to ``as_of``, or None if there is none."""
        return next((version.number for version in self._newest_first(as_of)), None)

    def next_version(self) -> int:
        """Return the default version number for the next write."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Replace the table's contents with ``rows`` and return the new version."""
        return self._write(
            rows,
            self.next_version() if version is None else version,
            "full",
            partition_by,
        )

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Append ``rows`` to the table and return the new version."""
        version = self.next_version() if version is None else version
        return self._write(rows, version, f"since{version}", partition_by)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of`` (default: latest)."""
        return self._scan(self._versions(as_of)).drop("table_version")

    def expire(self, min_version: int) -> None:
        """Delete versions written by this instance that are not needed to read ``min_version`` or later."""
        retained = {version.number for version in self._versions(min_version)}
        for expired in [
            v for v in self._made if v.number < min_version and v.number not in retained
        ]:
            file_system, hadoop_path = folders.resolve_hadoop_path(
                self.spark, expired.folder
            )
            file_system.delete(hadoop_path, True)
            self._made.remove(expired)

    def _versions(self, as_of: int | None) -> list[_Version]:
        """Return the versions needed to read the table at ``as_of``, oldest first."""
        return list(self._newest_first(as_of))[::-1]

    def _newest_first(self, as_of: int | None) -> Iterator[_Version]:
        """Yield each version's last committed attempt, newest first, skipping replaced or compacted versions."""
        numbers = (
            int(path.rpartition("=")[2])
            for path in folders.glob_paths(self.spark, f"{self.path}/table_version=*")
        )
        max_version = inf if as_of is None else as_of
        for number in sorted(numbers, reverse=True):
            marker_pattern = (
                f"{self.path}/table_version={number}/attempt=*/{COMMIT_MARKER}"
            )
            if number <= max_version and (
                markers := folders.glob_paths(self.spark, marker_pattern)
            ):
                yield (
                    version := _Version(
                        number, markers[-1].removesuffix(f"/{COMMIT_MARKER}")
                    )
                )
                max_version = version.since - 1

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"The table {self.path} has no complete version.")
        schema = StructType.fromJson(
            json.loads(
                folders.read_text(self.spark, f"{versions[-1].folder}/{COMMIT_MARKER}")
            )
        )
        reader = self.spark.read.schema(schema.add("table_version", "long")).option(
            "basePath", self.path
        )
        return reader.parquet(*(version.folder for version in versions)).select(
            *schema.names
        )

    def _new_attempt(self, version: int, suffix: str) -> str:
        version_dir = f"{self.path}/table_version={version}"
        attempt_dir = f"{version_dir}/attempt={time.time_ns()}-{suffix}"
        self._made.append(
            _Version(
                version,
                attempt_dir if folders.exists(self.spark, version_dir) else version_dir,
            )
        )
        return attempt_dir

    def _write(
        self,
        rows: DataFrame,
        version: int,
        suffix: str,
        partition_by: Sequence[str] = (),
    ) -> int:
        attempt_dir = self._new_attempt(version, suffix)
        rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            attempt_dir
        )
        folders.write_text(
            self.spark, f"{attempt_dir}/{COMMIT_MARKER}", rows.schema.json()
        )
        return version


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows, sorted by key.

    Once ``compact_every`` versions of similar size accumulate, the next upsert compacts them. This size-tiered
    compaction keeps both read and write amplification logarithmic in the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 4,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, changes: DataFrame, version: int | None = None) -> int:
        """Upsert one change per key. A true value in the optional ``deleted`` column deletes the key."""
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        version = self.next_version() if version is None else version
        active_versions = [
            v for v in self._versions(version - 1) if v.number != EMPTY_VERSION
        ]
        if to_compact := self._piled_up(active_versions):
            changes = self._overlaid(
                self._changes(to_compact), changes
            ).repartitionByRange(*self.keys)
        changes = changes.sortWithinPartitions(*self.keys)
        if to_compact == active_versions:
            return self.replace(_drop_tombstones(changes), version)
        return self._write(
            changes, version, f"since{to_compact[0].since if to_compact else version}"
        )

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current row for each key at version ``as_of`` (default: latest).

        ``among`` holds one or more leading key columns. Other keys are filtered out during or right after the scan.
        """
        return _drop_tombstones(self._changes(self._versions(as_of), among))

    def _changes(
        self, versions: Sequence[_Version], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest record per key across ``versions``, with ``deleted`` marking tombstones."""
        predicate = (
            "true" if among is None else _build_in_predicate(among, self.keys[0])
        )

        def scan(selected_versions: Sequence[_Version]) -> DataFrame:
            rows = self._scan(selected_versions).filter(predicate)
            return (
                rows
                if among is None
                else rows.join(among, among.columns, "left_semi").select(*rows.columns)
            )

        def get_latest_records(deltas: DataFrame) -> DataFrame:
            row = struct(*deltas.drop("table_version").columns)
            return (
                deltas.groupBy(*self.keys)
                .agg(max_by(row, "table_version").alias("newest"))
                .select("newest.*")
            )

        if versions and versions[0].since > -inf:
            return get_latest_records(scan(versions))
        snapshot = (
            scan(versions[:1]).drop("table_version").withColumn("deleted", lit(False))
        )
        return (
            self._overlaid(snapshot, get_latest_records(scan(versions[1:])))
            if versions[1:]
            else snapshot
        )

    def _overlaid(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.join(updates, self.keys, "left_anti")
            .unionByName(updates)
            .select(*existing.columns)
        )

    def _piled_up(self, versions: list[_Version]) -> list[_Version]:
        """Select the most recent versions for compaction, or none if fewer than ``compact_every`` qualify.

        Selection runs newest first and stops at a version more than twice the total size of those already selected.
        """
        candidates, total_bytes = [], 0
        for version in reversed(
            versions if len(versions) >= self.compact_every else []
        ):
            n_bytes = folders.size(self.spark, version.folder)
            if candidates and n_bytes > 2 * total_bytes:
                break
            candidates = [version, *candidates]
            total_bytes = total_bytes + n_bytes
        return candidates if len(candidates) >= self.compact_every else []


def _build_in_predicate(keys: DataFrame, column: str) -> str:
    """Build a SQL IN predicate from a column's distinct non-null values, or ``true`` if there are none or too many."""
    values = (
        keys.select(col(column).cast("string"))
        .na.drop()
        .distinct()
        .limit(MAX_IN_LIST_KEYS + 1)
        .collect()
    )
    literals = (
        f"CAST(string(X'{value.encode().hex()}') AS {dict(keys.dtypes)[column]})"
        for (value,) in values
    )
    return (
        f"{column} IN ({', '.join(literals)})"
        if 0 < len(values) <= MAX_IN_LIST_KEYS
        else "true"
    )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT deleted").drop("deleted")


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of the table at ``path`` and read back the new version."""
    table = VersionedTable(rows.sparkSession, path)
    return table.read(table.replace(rows, partition_by=partition_by))
