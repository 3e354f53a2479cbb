"""Input table loading, and the null and duplicate handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.sources import filesystem
from billfold.sources.tables import table_path

# Word delimiters: ASCII tab through carriage return, plus space.
WHITESPACE = "\t\n\x0b\x0c\r "


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table, including any extra columns."""
    return spark.read.parquet(filesystem.escape_glob(table_path(data_dir, name)))


def coalesce_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by=("text",)
) -> DataFrame:
    """Drop rows with a null key and return one row per key.

    Among duplicates, the row with the greatest `order_by` values is kept. If there are no
    duplicates, only the keys are shuffled.
    """
    non_null = df.filter(F.col(key).isNotNull())
    if non_null.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null
    max_row = F.max_by(F.struct("*"), F.struct(*order_by))
    return non_null.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return docs.select(
        F.col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Return non-null `doc_id` and `text` columns, deduplicated by id."""
    return select_id_and_text(deduplicate_by_key(docs.select("doc_id", "text")))


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one (`doc_id`, `label`) row per document whose 0/1 labels in `column` all agree."""
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    return (
        valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(column).cast("int").alias("label"), F.max(column).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
