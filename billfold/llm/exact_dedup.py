"""Exact duplicates by progressive refinement, in built-in functions only.

Documents are grouped by length, then by a hash of their first characters, then by SHA-256. Each
step keeps only groups of two or more. The last goes back to the texts of the survivors and hashes
them where they lie, so no text is shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.documents import WHITESPACE, distinct_documents, deduplicate_by_key
from billfold.llm.groups import (
    drop_singleton_groups,
    split_by_ids,
    with_group_totals,
    exclude_ids,
)
from billfold.workspace import materialize


def remove_whitespace(text: Column) -> Column:
    """The form in which texts are compared. Six byte searches are cheaper than one pattern."""
    return reduce(lambda rest, space: F.replace(rest, F.lit(space)), WHITESPACE, text)


def content_digest(text: Column) -> Column:
    return F.sha2(remove_whitespace(text), 256)


def find_exact_duplicates(docs: DataFrame, prefix_chars: int = 64) -> DataFrame:
    """Group the documents whose texts are equal but for whitespace.

    Returns `doc_id`, `keep_id`, `group_size` and `kept` for every document. The one that stays has
    the most code points, then the smallest id. Null, empty and blank texts form one group, and
    texts of any length are compared whole. Rows without an id are left out, rows that share one
    are one document with the greatest of their texts, other columns are ignored, and an empty
    table gives no rows.
    """
    docs = distinct_documents(docs)
    outlines = materialize(
        docs.withColumn("content", remove_whitespace(F.col("text"))).select(
            "doc_id",
            F.length("text").alias("n_chars"),
            F.octet_length("content").alias("n_bytes"),
            F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix_hash"),
        )
    )
    same_length = materialize(drop_singleton_groups(outlines, "n_bytes"))
    same_prefix = materialize(
        drop_singleton_groups(same_length, "n_bytes", "prefix_hash")
    )

    survivors, _ = split_by_ids(docs, same_prefix)
    digests = survivors.select(
        "doc_id", F.unhex(content_digest(F.col("text"))).alias("digest")
    )
    groups = with_group_totals(
        materialize(same_prefix.select("doc_id", "n_chars").join(digests, "doc_id")),
        ["digest"],
        "doc_id",
        group_size=(F.sum, F.lit(1)),
        best=(F.min, F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")),
    )

    keep_id = F.coalesce("best.doc_id", "doc_id")
    return outlines.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that `exact_duplicates` keeps, with all their columns."""
    return exclude_ids(
        deduplicate_by_key(docs), find_exact_duplicates(docs).filter(~F.col("kept"))
    )
