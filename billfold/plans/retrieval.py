"""Queries that build, maintain and search the vector index of summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions.text import has_text
from billfold.jobs import index as index_jobs
from billfold.jobs.assistant import build_cell_search
from billfold.models.embedders import Embedder
from billfold.operators import context, corpus, inference, search
from billfold.sources.filesystem import join
from billfold.sources.tables import (
    read_invoices,
    read_questions,
    read_table,
    split_by_arrival,
)
from billfold.sources.vector_store import create_if_absent, read_index, read_vectors
from billfold.workspace import materialize, create_temp_dir


def summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-sentence summary document for each city and each customer."""
    return corpus.summary_documents(read_invoices(spark, data_dir))


def embed_questions(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Compute an embedding for each non-blank question."""
    embedded = inference.embed_text(
        read_questions(spark, data_dir), embedder, "question"
    )
    return embedded.select(
        "question_id", has_text("question").alias("embedded"), "embedding"
    )


def build_vector_index(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Embed the summaries and store them as documents with sequential IDs."""
    output = output or create_temp_dir(spark, "index")
    index_path = join(output, "index")
    summary_paths = index_jobs.publish_summaries(
        read_invoices(spark, data_dir), join(output, "summaries")
    )
    doc_count = index_jobs.index_summary_files(
        spark, *summary_paths, index_path, positional=True
    )
    n_indexed = F.lit(doc_count).cast("long").alias("n_indexed")
    return read_vectors(spark, index_path).select(*schemas.VECTORS.names, n_indexed)


def append_vectors(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Append newly embedded documents to the vector store, leaving existing IDs unchanged."""
    output = output or create_temp_dir(spark, "index")
    index_path = join(output, "index")
    create_if_absent(read_index(spark, data_dir), index_path)
    incoming_vectors = read_table(spark, data_dir, "incoming_vectors")
    index_jobs.append_offers(
        incoming_vectors, index_path, join(output, "rejected_offers")
    )
    return read_vectors(spark, index_path).drop("embedded_at")


def refresh_vector_index(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    loaded_before: date = date(2024, 7, 1),
) -> DataFrame:
    """Refresh the vector store twice and return each refresh's action per document.

    The first refresh uses invoices received before `loaded_before`; the second uses all invoices.
    """
    index_path = join(output or create_temp_dir(spark, "index"), "index")
    create_if_absent(read_index(spark, data_dir), index_path)
    invoices = read_invoices(spark, data_dir)
    first_actions = index_jobs.refresh_index(
        split_by_arrival(invoices, loaded_before)[0], index_path
    )
    second_actions = index_jobs.refresh_index(invoices, index_path)
    return (
        first_actions.toDF("doc_id", "first_action")
        .join(second_actions.toDF("doc_id", "second_action"), "doc_id", "full")
        .join(
            read_vectors(spark, index_path).select("doc_id", "text"), "doc_id", "left"
        )
    )


def train_index_cells(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Cluster the stored vectors into 16 index cells that can be read independently."""
    output = output or create_temp_dir(spark, "cells")
    cell_assignments = index_jobs.write_cell_index(read_index(spark, data_dir), output)
    return cell_assignments.select("doc_id", "cell", "distance")


def nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest documents for each saved question using exact search."""
    saved_questions = read_table(spark, data_dir, "saved_questions")
    return search.nearest_documents(saved_questions, read_index(spark, data_dir))


def nearest_documents_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each question's five approximate nearest documents without comparing all pairs."""
    questions = read_questions(spark, data_dir)
    return search.nearest_documents_approx(questions, read_index(spark, data_dir))


def similar_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five approximate nearest neighbors by summary embedding."""
    customers = read_index(spark, data_dir).filter(F.col("kind") == corpus.CUSTOMER)
    return search.find_similar_documents(customers)


def search_summaries(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder | None = None,
    output: str = "",
) -> DataFrame:
    """Embed current summaries and questions with one model, and return five hits per question."""
    summaries = materialize(
        inference.embed_text(summary_documents(spark, data_dir), embedder)
    )
    questions = read_questions(spark, data_dir).select("question_id", "question")
    embedded_questions = materialize(
        inference.embed_text(questions, embedder, "question")
    )
    search_fn = build_cell_search(summaries, output or create_temp_dir(spark, "search"))
    dimensions = inference.get_embedding_dimensions(embedded_questions)
    return search_fn(
        embedded_questions, summaries, carry=["text"], dimensions=dimensions
    )


def retrieve_context(
    spark: SparkSession, data_dir: str, k: int = search.TOP_K
) -> DataFrame:
    """Build each saved question's context from the text of its `k` nearest documents."""
    saved_questions = read_table(spark, data_dir, "saved_questions")
    return context.retrieve_context(
        saved_questions, read_index(spark, data_dir), k
    ).drop("question")


def retrieval_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the search rank of the customer mentioned in each saved question."""
    saved_questions = read_table(spark, data_dir, "saved_questions")
    return context.retrieval_hit_report(saved_questions, read_index(spark, data_dir))


def named_customer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's context using only the summaries of the customers it mentions."""
    questions = read_questions(spark, data_dir)
    return context.build_named_customer_context(questions, read_index(spark, data_dir))
