"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from billfold import schemas
from billfold.sources import filesystem

TABLES = {
    "invoices": schemas.INVOICES,
    "invoice_files": schemas.INVOICE_FILES,
    "invoice_texts": schemas.INVOICE_TEXTS,
    "invoice_csv_lines": schemas.INVOICE_CSV_LINES,
    "index_vectors": schemas.VECTORS,
    "incoming_vectors": schemas.VECTOR_OFFERS,
    "questions": schemas.QUESTIONS,
    "saved_questions": schemas.SAVED_QUESTIONS,
    "ask_requests": schemas.ASK_REQUESTS,
}

# Evenly distributed repartition keys for tables that cost far more to decode than to shuffle.
REPARTITION_KEYS = {
    "invoice_files": "path",
    "invoice_texts": "path",
    "invoice_csv_lines": "line_no",
}


def table_path(data_dir: str, name: str) -> str:
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLES[name]).parquet(filesystem.escape_glob(path))
    return _repartition_single_file(df, data_dir, name)


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def split_by_arrival(
    invoices: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split invoices into those received before `cutoff_date` and those received on or after it."""
    before_cutoff = F.col("received_at") < cutoff_date
    return invoices.filter(before_cutoff), invoices.filter(~before_cutoff)


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the questions, deduplicated by question_id. Retries produce exact duplicate rows."""
    return read_table(spark, data_dir, "questions").dropDuplicates(["question_id"])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a file stream. `options` such as maxFilesPerTrigger set the batch size."""
    path = table_path(data_dir, name)
    pattern = filesystem.escape_glob(path)
    if filesystem.is_file(spark, path):
        # File streams accept only directories and globs, so match a single file with a glob.
        pattern = filesystem.join(
            filesystem.escape_glob(data_dir), f"{{{name}.parquet}}"
        )
    stream = stream_reader(spark, **options).schema(TABLES[name]).parquet(pattern)
    return _repartition_single_file(stream, data_dir, name)


def stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Build a file stream reader that limits the micro-batch size and never skips old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if "maxFilesPerTrigger" not in options:
        reader.option("maxBytesPerTrigger", 256 * 2**30)
    return reader.options(**options)


def _repartition_single_file(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a single-file table for parallel decoding, as it often has only one row group."""
    spark = df.sparkSession
    if name in REPARTITION_KEYS and filesystem.is_file(
        spark, table_path(data_dir, name)
    ):
        return df.repartition(
            spark.sparkContext.defaultParallelism, REPARTITION_KEYS[name]
        )
    return df
