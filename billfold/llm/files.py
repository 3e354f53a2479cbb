"""Direct binary file I/O from Spark tasks on a shared file system."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from billfold.sources import filesystem


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, so that it resolves the same in every task."""
    fs, path = filesystem.get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if needed and return its URI. Raise `FileExistsError` if it is not empty."""
    if filesystem.count(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    fs, path = filesystem.get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    return resolve_folder_uri(spark, folder)


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file, and rename the file to `name` on success.

    A failed task leaves no visible partial output, and a task that runs twice produces one file.
    """
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> io.BufferedReader:
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), 2**20)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
