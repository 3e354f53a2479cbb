"""Tables hash-partitioned on one column, so that a batch reads only the buckets it needs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import schemas, settings
from billfold.operators.increments import build_partition_filter
from billfold.sources import filesystem
from billfold.sources.versioned import VersionedTable

# Prefix of the empty marker file whose numeric suffix records the table's bucket count.
_MARKER = "_buckets."


@dataclass(frozen=True, kw_only=True)
class BucketedTable(VersionedTable):
    """A table bucketed by the `bucket_by` column, whose value must not change for a given key.

    The session setting fixes the bucket count at first write. A single bucket has no subdirectory.
    """

    bucket_by: str

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Read the current rows, pruned to the buckets that the rows of `batch` hash to."""
        if not self.exists() or self._count() == 1:
            return self.read()
        return self.read(build_partition_filter(self._with_bucket(batch), "bucket"))

    def _count(self) -> int:
        for marker in filesystem.glob(self.spark, self.path, f"{_MARKER}*"):
            return int(marker.rpartition(".")[2])
        return 1

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.hash(self.bucket_by), F.lit(self._count()))
        )

    def _on_disk(self) -> VersionedTable:
        """Return the underlying VersionedTable that matches the physical file layout."""
        table = VersionedTable(
            self.spark, self.path, self.schema, self.key, self.partition_by
        )
        if self._count() == 1:
            return table
        schema = schemas.schema(self.schema, bucket=schemas.INT)
        return replace(
            table, schema=schema, partition_by=[*self.partition_by, "bucket"]
        )

    def _scan(self, versions) -> DataFrame:
        return self._on_disk()._scan(versions)

    def _commit(self, version_range: str, kind: str, df: DataFrame, label: str) -> None:
        if not self.attempts() and not filesystem.count(
            self.spark, self.path, f"{_MARKER}*"
        ):
            marker = f"{_MARKER}{settings.buckets(self.spark)}"
            filesystem.touch(self.spark, filesystem.join(self.path, marker))
        table = self._on_disk()
        if "bucket" in table.partition_by:
            df = self._with_bucket(df).hint("rebalance", *table.partition_by)
        table._commit(version_range, kind, df, label)
