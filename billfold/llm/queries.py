"""Queries that run the corpus operators with production settings on a data directory's tables.

Each query takes `(spark, data_dir)` and returns results for every row of its input table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.documents import distinct_documents, read_corpus_table
from billfold.llm.exact_dedup import content_digest, find_exact_duplicates
from billfold.llm.near_dedup import find_near_duplicates
from billfold.llm.packing import tokenize_into_pieces, pack_pieces
from billfold.llm.page_archive import archive_pages, list_archived_pages
from billfold.llm.pieces import encode_pieces
from billfold.llm.pii import detect_pii, format_spans
from billfold.llm.pii_candidates import BASE_KINDS
from billfold.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from billfold.llm.quality_rules import learn_and_apply_rules
from billfold.llm.substring_dedup import remove_repeated_passages
from billfold.llm.token_files import read_token_files, write_token_files
from billfold.llm.tokenizing import resolve_tokenizer_path
from billfold.workspace import create_temp_dir

SEQUENCE_TOKENS = 2048

# DuckDB equivalent of `exact_duplicate_groups`, used to validate its results.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM hashed
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes; return per-document counts and a hash of the result."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    docs = _read_documents(spark, data_dir)
    digest = content_digest(F.col("text")).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        distinct_documents(docs).select("doc_id", digest), "doc_id"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the learned rule that rejects it, if any."""
    labels = read_corpus_table(spark, data_dir, "labels")
    evaluated = learn_and_apply_rules(_read_documents(spark, data_dir), labels)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back and summarize each document."""
    output = output or create_temp_dir(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        _read_documents(spark, data_dir), output, tokenizer_path, end_id=1
    )
    return _with_ids_checksum(read_token_files(spark, output))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and a hash of the decoded text."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(
        _read_documents(spark, data_dir), model_path, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and summarize each record."""
    output = output or create_temp_dir(spark, "warc")
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"), output, min_revisit_bytes=1000
    )
    return list_archived_pages(spark, output)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = build_training_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(_with_ids_checksum(pieces), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component at an 85% similarity threshold."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), threshold=0.85, shingle_words=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained with 20% of the labels held out."""
    scored = score_quality(
        _read_documents(spark, data_dir), train_corpus_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of those in `BASE_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(_read_documents(spark, data_dir), labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE and split them into pieces that fit in a sequence."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return tokenize_into_pieces(
        docs, tokenizer_path, end_id=0, capacity=SEQUENCE_TOKENS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _with_ids_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
