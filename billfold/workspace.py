"""Temporary storage in the shared directory configured by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from billfold.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="billfold-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty subdirectory of the shared directory that is deleted on application exit."""
    path = filesystem.join(
        get_shared_dir(spark), f"billfold-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = filesystem.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to a temporary Parquet table in the shared directory and read it back.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning,
    accurate size statistics for join planning and row counts from metadata.
    """
    path = filesystem.join(create_temp_dir(df.sparkSession, "step"), "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within the context. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
