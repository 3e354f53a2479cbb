"""Batch question answering using aggregates or retrieval-augmented generation (RAG)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions.questions import ANALYTICAL, RAG, tag_intent
from billfold.functions.text import has_text
from billfold.functions.vectors import (
    DIMENSIONS,
    get_embedding_model,
    require_dimensions,
    require_same_model,
    with_embedding_model,
)
from billfold.jobs.cell_search import CellSearch
from billfold.jobs.completions import complete_prompts
from billfold.models.embedders import (
    Embedder,
    HashingEmbedder,
    get_model_name,
    resolve_offline_embedder,
)
from billfold.models.language import LanguageModel, quote_context
from billfold.operators.answers import (
    CORRECTED_CONFIG,
    QuestionConfig,
    answer_analytical_questions,
)
from billfold.operators.context import retrieve_context
from billfold.operators.inference import (
    build_prompts,
    embed_text,
    get_embedding_dimensions,
)
from billfold.operators.name_search import HASHED_TEXT_RECALL, with_named_documents
from billfold.operators.search import TOP_K, Search, nearest_documents
from billfold.operators.skew import lookup_join
from billfold.sources.filesystem import count, join
from billfold.sources.requests import OK, parse_requests
from billfold.sources.versioned import store
from billfold.workspace import materialize


def build_cell_search(
    vectors: DataFrame, output: str, index_version: str = ""
) -> Search:
    """Build an approximate search suited to the embedding model, storing `cells` under `output`."""
    path = join(output, "cells")
    if resolve_offline_embedder(get_embedding_model(vectors)):
        return with_named_documents(CellSearch(path, index_version, HASHED_TEXT_RECALL))
    return CellSearch(path, index_version)


def retrieval_answers(
    questions: DataFrame,
    vectors: DataFrame,
    output: str,
    model: LanguageModel = quote_context,
    embedder: Embedder | None = None,
    k: int = TOP_K,
    search: Search = nearest_documents,
) -> DataFrame:
    """Return the context, prompt and answer for each non-blank question, and write `completions`.

    Questions are embedded with the model recorded in the index; pass it as `embedder` unless it is
    the built-in one. An index of external vectors is searched using the questions' own `embedding`
    column, or an `embedder` that the caller must ensure is compatible. Raises ValueError on a
    model or dimension mismatch.
    """
    queries = questions.filter(has_text("question"))
    dimensions = DIMENSIONS
    embedder = embedder or resolve_offline_embedder(get_embedding_model(vectors))
    if not embedder and "embedding" not in queries.columns:
        if not vectors.isEmpty():
            raise ValueError(
                "The questions have no embedding, so the index's embedder is needed"
            )
        embedder = HashingEmbedder()
    if embedder:
        vectors = with_embedding_model(
            vectors, get_embedding_model(vectors) or get_model_name(embedder)
        )
        require_same_model(get_model_name(embedder), get_embedding_model(vectors))
        queries = materialize(embed_text(queries, embedder, "question"))
        dimensions = get_embedding_dimensions(queries)
    if not queries.isEmpty():
        require_dimensions(vectors, dimensions)
    search = partial(search, dimensions=dimensions)
    prompts = build_prompts(retrieve_context(queries, vectors, k, search))
    return complete_prompts(prompts, model, join(output, "completions"))


def generate_hybrid_answers(
    questions: DataFrame,
    events: DataFrame,
    vectors: DataFrame,
    output: str,
    model: LanguageModel = quote_context,
    embedder: Embedder | None = None,
    reading: QuestionConfig = CORRECTED_CONFIG,
    search: Search | None = None,
) -> DataFrame:
    """Write one row per question to `answers`. Only RAG questions use the index and the model.

    Blank questions have a null route and answer. `search` defaults to the approximate search from
    `build_cell_search`, regardless of the number of questions.
    """
    search = search or build_cell_search(vectors, output)
    cols = [
        name
        for name in ("question_id", "question", "embedding")
        if name in questions.columns
    ]
    route = F.col("route")
    routed = materialize(questions.select(*cols, tag_intent("question").alias("route")))
    analytical_df = answer_analytical_questions(
        routed.filter(route == ANALYTICAL), events, reading
    )
    rag_df = retrieval_answers(
        routed.filter(route == RAG), vectors, output, model, embedder, search=search
    )
    answers = (
        analytical_df.withColumn("analytical_answer", F.col("answer"))
        .unionByName(rag_df, allowMissingColumns=True)
        .unionByName(routed.filter(route.isNull()), allowMissingColumns=True)
        .select(
            "question_id", "route", "analytical_answer", "context", "answer", "error"
        )
    )
    return store(answers, join(output, "answers"))


def answer_requests(
    requests: DataFrame,
    events: DataFrame,
    vectors: DataFrame,
    output: str,
    model: LanguageModel = quote_context,
    embedder: Embedder | None = None,
    reading: QuestionConfig = CORRECTED_CONFIG,
    search: Search | None = None,
) -> DataFrame:
    """Answer a log of raw JSON requests, deduplicating both requests and questions.

    Writes JSON Lines to a new numbered folder under `responses`, and invalid requests with their
    status to `rejected_requests`. If the model fails, the line has a null answer and the error.
    """
    parsed = materialize(parse_requests(requests.dropDuplicates(["request_id"])))
    is_valid = F.col("status") == OK
    store(parsed.filter(~is_valid).drop("question"), join(output, "rejected_requests"))

    keyed = parsed.withColumn("question_id", F.sha2("question", 256))
    questions = keyed.filter(is_valid).select("question_id", "question").distinct()
    answers = generate_hybrid_answers(
        questions, events, vectors, output, model, embedder, reading, search
    )
    answered = lookup_join(
        keyed, answers.drop("context"), ["question_id"], spread_by="request_id"
    )

    response = F.struct("answer")
    json_options = {"ignoreNullFields": "false"}
    run_id = f"{count(requests.sparkSession, output, 'responses/*') + 1:06d}"
    responses = answered.filter(is_valid).select(
        "request_id", response.alias("response"), "error"
    )
    responses.write.options(**json_options).json(join(output, "responses", run_id))
    response_json = F.when(is_valid, F.to_json(response, json_options)).alias(
        "response"
    )
    return answered.select(
        "request_id", "status", "question", "route", "analytical_answer", response_json
    )
