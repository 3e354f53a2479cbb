"""Versioned Parquet tables with atomic writes.

Every write goes to a new subdirectory and is committed only once Spark has written its `_SUCCESS`
marker there. A job that fails midway therefore leaves the previous version intact, and DataFrames
opened before a write keep their snapshot. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billfold import schemas
from billfold.sources import filesystem

FULL, ADDED, CHANGED = "full", "added", "changed"
# Each active version adds read overhead, so beyond this many the newest are compacted into one.
COMPACT_AFTER = 16

_VERSION_DIR_PATTERN = re.compile(r".*/v(\d+)(?:-(\d+))?\.(\w+)\.([\w-]*)\.\w+")


class Version(NamedTuple):
    """A write that covers the version numbers from `since` through `number`."""

    path: str
    number: int
    since: int
    kind: str
    label: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at `path`. `key` lists the non-null columns that `upsert` matches rows on.

    A write's optional label is an idempotency key: the write is skipped if that label is already
    committed. Streams label their batches, so one replayed after a restart is not applied twice.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def attempts(self) -> list[Version]:
        """Return all writes, committed or not, oldest first, from a single directory listing."""
        matches = filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                filesystem.glob(self.spark, self.path, "v*"),
            ),
        )
        return [
            Version(
                m[0], int(m[1]), 0 if m[3] == FULL else int(m[2] or m[1]), m[3], m[4]
            )
            for m in matches
        ]

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the current snapshot, oldest first."""
        active = []
        for version in reversed(self.attempts()):
            if (not active or version.number < active[0].since) and self._is_finished(
                version
            ):
                active.insert(0, version)
        return active

    def exists(self) -> bool:
        return bool(self.versions())

    def has(self, label: str) -> bool:
        return any(
            self._is_finished(write)
            for write in self.attempts()
            if write.label == label
        )

    def obsolete_folders(self) -> list[str]:
        """List directories that only readers of older snapshots need. The owner handles cleanup."""
        active = self.versions()
        return [
            v.path
            for v in self.attempts()
            if active and v not in active and v < active[-1]
        ]

    def read(self, partition_filter: Column | str = "true") -> DataFrame:
        """Read the current rows matching `partition_filter`. Keys must never change partition."""
        df = self._combine(self.versions(), partition_filter)
        return df.filter("_deleted IS NULL").select(*self.schema.names)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`."""
        self._write(FULL, self._conform(df), label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df`, whose keys must not already exist in the table."""
        self._write(ADDED, self._conform(df), label)

    def upsert(
        self, df: DataFrame, deletes: DataFrame | None = None, label: str = ""
    ) -> None:
        """Upsert `df` and delete the keys in `deletes`, writing only the changes."""
        changes = self._conform(df)
        if deletes is not None:
            tombstones = deletes.select(
                *{*self.key, *self.partition_by}, F.lit(True).alias("_deleted")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(CHANGED, changes, label)

    def _is_finished(self, version: Version) -> bool:
        return filesystem.exists(self.spark, filesystem.join(version.path, "_SUCCESS"))

    def _conform(self, df: DataFrame) -> DataFrame:
        schemas.require_schema(df, self.schema)
        return df.select(*self.schema.names)

    def _combine(
        self, versions: list[Version], partition_filter: Column | str = "true"
    ) -> DataFrame:
        """Merge `versions` into the latest row per key, with `_deleted` set on tombstones."""
        n_base = next(
            (i or 1 for i, v in enumerate(versions) if v.kind == CHANGED), len(versions)
        )
        df = self._scan(versions[:n_base]).filter(partition_filter)
        deltas = versions[n_base:]
        if deltas:
            changes = self._scan(deltas).filter(partition_filter)
            df = df.join(changes, list(self.key), "left_anti")
            if len(deltas) > 1:
                row_num = F.row_number().over(
                    Window.partitionBy(*self.key).orderBy(F.desc("_file"))
                )
                changes = (
                    changes.withColumn("_age", row_num).filter("_age = 1").drop("_age")
                )
            df = changes.unionByName(df)
        return df.drop("_file")

    def _scan(self, versions: list[Version]) -> DataFrame:
        """Read `versions`, adding each row's source path as `_file`. Paths sort by version."""
        schema = schemas.schema(self.schema, _deleted=schemas.BOOLEAN)
        if not versions:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        paths = [filesystem.escape_glob(version.path) for version in versions]
        # Spark's partition discovery supports only one root path per read.
        roots = [[path] for path in paths] if self.partition_by else [paths]
        columns = [*schema.names, F.col("_metadata.file_path").alias("_file")]
        scans = (
            self.spark.read.schema(schema).parquet(*root).select(*columns)
            for root in roots
        )
        return reduce(lambda acc, df: acc.union(df), scans)

    def _write(self, kind: str, df: DataFrame, label: str) -> None:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-': {label!r}"
            )
        if not (label and self.has(label)):
            existing = self.versions()
            self._commit(
                f"{existing[-1].number + 1 if existing else 1:09d}", kind, df, label
            )
            if kind != FULL and len(existing) >= COMPACT_AFTER:
                self._fold(self.versions())

    def _fold(self, active: list[Version]) -> None:
        """Compact the newest versions into one, stopping at an older one that is much larger."""
        sizes, start = [filesystem.size(self.spark, v.path) for v in active], len(
            active
        ) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        df = self._combine(active[start:]) if start else self.read()
        latest = active[-1]
        kind = (
            CHANGED
            if any(version.kind == CHANGED for version in active[start:])
            else ADDED
        )
        version_range = f"{latest.number + 1:09d}-{active[start].since}"
        self._commit(version_range, kind if start else FULL, df, latest.label)

    def _commit(self, version_range: str, kind: str, df: DataFrame, label: str) -> None:
        dir_name = f"v{version_range}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
        writer = df.write.partitionBy(*self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(filesystem.join(self.path, dir_name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
