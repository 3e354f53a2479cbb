import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from billfold.llm import queries
from billfold.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from billfold.llm.groups import split_by_ids, with_group_totals
from tests.helpers import assert_tables_equal, configured, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    canonical_texts_by_id,
)

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def dedup_with_sql(texts: dict[int, str]) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register(
            "documents", pa.table({"doc_id": list(texts), "text": [*texts.values()]})
        )
        return conn.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()


def test_sample_corpus_matches_sql_reference(spark, sample_dir):
    expected = dedup_with_sql(canonical_texts_by_id(sample_rows(sample_dir)))
    assert_tables_equal(queries.exact_duplicate_groups(spark, sample_dir), expected)


def test_distinguishes_texts_by_suffix_and_keeps_longest_duplicate(spark):
    prefix = "x" * 500
    corpus = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + " a"),
        (4, prefix + "\na"),
    ]
    assert rows(find_exact_duplicates(documents(spark, corpus))) == [
        (1, 3, 3, False),
        (2, 2, 1, True),
        (3, 3, 3, True),
        (4, 3, 3, False),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = rows(dedup_with_sql(canonical_texts_by_id(EDGE_CASE_ROWS)), *COLUMNS)
    assert rows(find_exact_duplicates(odd_docs)) == expected
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert rows(deduped_df, "doc_id", "kept") == [
        (row[0], "kept") for row in expected if row[3]
    ]
    assert drop_exact_duplicates(no_docs).count() == 0


def test_group_totals_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).withColumn("key", F.lit(1))
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, shuffle_conf | {"spark.sql.shuffle.partitions": "32"}):
        totals_df = with_group_totals(
            skewed_df, ["key"], "id", n=(F.sum, "key"), top=(F.max, "id")
        )
        partition_stats = rows(
            totals_df.groupBy(F.spark_partition_id(), "n", "top").count()
        )
    assert {row[1:3] for row in partition_stats} == {(3000, 2999)}
    assert max(row[3] for row in partition_stats) < 600


def test_id_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(10_000).toDF("doc_id")
    candidates_df, unmatched_df = split_by_ids(
        docs_df, spark.range(0, 10_000, 10).toDF("doc_id")
    )
    assert candidates_df.filter("doc_id % 10 = 0").count() == 1000
    assert 8000 < unmatched_df.count() == 10_000 - candidates_df.count()
