"""Path utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    return "/".join([str(directory).rstrip("/"), *names])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of `path`, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match `pattern`."""
    if not (statuses := _glob_status(spark, directory, pattern)):
        return []
    # Fetch all paths at once: one JVM call per path would cost far more than the listing itself.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    separator = "//\n"
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString(separator)
    return sorted(joined.split(separator))


def count(spark: SparkSession, directory: str, pattern: str) -> int:
    return len(_glob_status(spark, directory, pattern))


def has_data(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is a file, or a directory with entries that Spark treats as visible."""
    return is_file(spark, path) or count(spark, path, "[!_.]*") > 0


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def _glob_status(spark: SparkSession, directory: str, pattern: str):
    fs, hadoop_path = get_fs_and_path(spark, join(escape_glob(directory), pattern))
    return fs.globStatus(hadoop_path) or []
