"""Readers that load directories of invoice files as one binary row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold import schemas
from billfold.sources import filesystem
from billfold.sources.tables import stream_reader

PDF_GLOB = "*.[pP][dD][fF]"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_documents(
    spark: SparkSession, directory: str, glob: str = "*.pdf", recursive: bool = False
) -> DataFrame:
    """Read matching files into the invoice_files schema, with paths relative to `directory`.

    Spark skips empty files and names that start with '_' or '.'.
    """
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader.options(pathGlobFilter=glob, recursiveFileLookup=recursive)
    return _with_relative_paths(
        reader.load(filesystem.escape_glob(directory)), directory
    )


def stream_documents(
    spark: SparkSession, directory: str, glob: str = "*.pdf", **options: str
) -> DataFrame:
    """Streaming version of `scan_documents`. Reads each file once, regardless of its age."""
    reader = stream_reader(spark, pathGlobFilter=glob, **options)
    reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _with_relative_paths(
        reader.load(filesystem.escape_glob(directory)), directory
    )


def is_pdf_file() -> Column:
    """Match non-empty, non-hidden files at any depth that end in '.pdf' (case-insensitive)."""
    path = F.col("path")
    return (
        (F.length("content") > 0)
        & path.rlike(r"(?i)\.pdf\z")
        & ~path.rlike(r"(\A|/)[_.]")
    )


def in_default_scan() -> Column:
    """Match the files ingested by default: top-level PDFs that end in lowercase '.pdf'."""
    return is_pdf_file() & F.col("path").endswith(".pdf") & ~F.col("path").contains("/")


def _with_relative_paths(files: DataFrame, directory: str) -> DataFrame:
    root = filesystem.absolute_path(files.sparkSession, directory).rstrip("/") + "/"
    absolute_path = F.regexp_replace("path", r"\A[^/:]+:(//[^/]*)?", "")
    return files.select(
        F.substr(absolute_path, F.lit(len(root) + 1)).alias("path"),
        F.col("modificationTime").cast(schemas.TIME).alias("modification_time"),
        "length",
        "content",
    )
