"""Build the prompt context for each question from retrieved documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.fields import extract_identifier, extract_identifiers
from billfold.functions.vectors import DIMENSIONS, is_valid_embedding, squared_distance
from billfold.models.language import NO_CONTEXT
from billfold.operators.corpus import CUSTOMER, document_id
from billfold.operators.search import (
    TOP_K,
    Search,
    nearest_documents,
    compute_target_rank,
)
from billfold.operators.skew import lookup_join
from billfold.workspace import materialize


def assemble_context(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add `n_hits` and `context`, which holds the hit texts in rank order, one per line."""
    contexts = hits.groupBy("question_id").agg(
        F.count("*").cast("int").alias("n_hits"), _concat_hit_texts().alias("context")
    )
    joined = questions.join(contexts, "question_id", "left")
    return joined.fillna({"n_hits": 0, "context": NO_CONTEXT})


def retrieve_context(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    search: Search = nearest_documents,
) -> DataFrame:
    """Return the questions with the texts of their `k` nearest documents as context."""
    hits = search(questions, vectors, k, carry=["text"])
    return assemble_context(questions.drop("embedding"), hits)


def build_named_customer_context(
    questions: DataFrame, documents: DataFrame
) -> DataFrame:
    """For questions that mention customers, build context from only those customers' summaries."""
    mentions = materialize(
        questions.select(
            "question_id",
            F.posexplode(extract_identifiers("question")).alias("rank", "customer"),
        ).select(
            "question_id", "rank", document_id(CUSTOMER, "customer").alias("doc_id")
        )
    )
    return (
        lookup_join(
            mentions,
            documents.select("doc_id", "text"),
            ["doc_id"],
            spread_by="question_id",
        )
        .groupBy("question_id")
        .agg(
            F.count("*").cast("int").alias("n_named"),
            F.count("text").cast("int").alias("n_found"),
            _concat_hit_texts().alias("context"),
        )
    )


def retrieval_hit_report(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """For questions that mention a customer, report the search rank of that customer's document."""
    customer_questions = (
        questions.withColumn("customer_id", extract_identifier("question"))
        .select("question_id", "embedding", "customer_id")
        .dropna(subset="customer_id")
        .withColumn("wanted_id", document_id(CUSTOMER, "customer_id"))
    )
    indexed_vectors = vectors.select(
        F.col("doc_id").alias("wanted_id"),
        F.col("embedding").alias("wanted_embedding"),
        F.lit(True).alias("is_indexed"),
    )
    both_valid = is_valid_embedding("embedding", dimensions) & is_valid_embedding(
        "wanted_embedding", dimensions
    )
    targets = materialize(
        lookup_join(
            customer_questions,
            indexed_vectors,
            ["wanted_id"],
            spread_by="question_id",
            how="inner",
        )
        .withColumn(
            "reach",
            F.when(both_valid, squared_distance("embedding", "wanted_embedding")),
        )
        .drop("wanted_embedding")
    )
    ranks = compute_target_rank(targets.dropna(subset="reach"), vectors, dimensions)
    return (
        customer_questions.select("question_id", "customer_id")
        .join(targets.select("question_id", "is_indexed"), "question_id", "left")
        .join(ranks, "question_id", "left")
        .withColumn("is_hit", F.col("wanted_rank") <= k)
        .fillna(False)
    )


def _concat_hit_texts() -> Column:
    """Concatenate a question's hit texts by rank. Their count is bounded by k or its length."""
    ranked_text = F.when(F.col("text").isNotNull(), F.struct("rank", "text"))
    lines = F.array_join(F.sort_array(F.collect_list(ranked_text))["text"], "\n")
    return F.when(F.count("text") > 0, lines).otherwise(NO_CONTEXT)
