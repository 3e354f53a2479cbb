"""Queries that route, parse and answer questions."""

from pyspark.sql import DataFrame, SparkSession

from billfold.functions.questions import EARLIER_ROUTING_PHRASES, RAG, tag_intent
from billfold.functions.text import normalize_text
from billfold.jobs import assistant
from billfold.models.language import LanguageModel, quote_context
from billfold.operators import answers
from billfold.operators.answers import CLASSIC_CONFIG, CORRECTED_CONFIG
from billfold.operators.corpus import summary_documents
from billfold.operators.inference import embed_text, suppress_ungrounded_answers
from billfold.operators.lifecycle import billing_events
from billfold.sources.tables import (
    read_invoices,
    read_questions,
    read_table,
    table_path,
)
from billfold.sources.vector_store import edition, read_index, read_vectors
from billfold.workspace import materialize, create_temp_dir


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each question to analytics or retrieval under the current and earlier phrase lists."""
    return read_questions(spark, data_dir).select(
        "question_id",
        tag_intent("question").alias("route"),
        tag_intent("question", EARLIER_ROUTING_PHRASES).alias("earlier_route"),
    )


def normalize_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize question text so that different notations for a plan transition match."""
    normalized = normalize_text("question").alias("normalized")
    return read_questions(spark, data_dir).select("question_id", normalized)


def parse_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each question's rule, year, direction and plans using `CLASSIC_CONFIG`."""
    parsed = answers.parse_questions(read_questions(spark, data_dir), CLASSIC_CONFIG)
    return parsed.select("question_id", *answers.PARSED_COLUMNS)


def parse_questions_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each question's intended rule, year, direction and plans using `CORRECTED_CONFIG`."""
    parsed = answers.parse_questions(read_questions(spark, data_dir), CORRECTED_CONFIG)
    return parsed.select("question_id", *answers.PARSED_COLUMNS)


def analytical_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text answer to each question from the billing aggregates using `CLASSIC_CONFIG`."""
    events = billing_events(read_invoices(spark, data_dir))
    answered = answers.answer_analytical_questions(
        read_questions(spark, data_dir), events, CLASSIC_CONFIG
    )
    return answered.select("question_id", "rule", "answer")


def analytical_results_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typed results for each question using `CORRECTED_CONFIG`.

    Totals use billed amounts. Plan transitions are directional and may span any number of tiers.
    """
    events = billing_events(read_invoices(spark, data_dir))
    results = answers.compute_analytical_results(
        read_questions(spark, data_dir), events, CORRECTED_CONFIG
    )
    return results.select("question_id", "rule", *answers.RESULT_SCHEMA.names)


def question_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions that are unsupported or routed to retrieval despite matching a rule."""
    return answers.question_coverage(read_questions(spark, data_dir), CLASSIC_CONFIG)


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent question texts to identify answers worth caching."""
    return answers.find_frequent_questions(read_questions(spark, data_dir))


def retrieval_answers(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return the prompt and stored model answer for each saved question."""
    answered = assistant.retrieval_answers(
        read_table(spark, data_dir, "saved_questions"),
        read_index(spark, data_dir),
        output or create_temp_dir(spark, "answers"),
    )
    return answered.select(
        "question_id", "system_message", "user_message", "answer", "error"
    )


def checked_answers(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    model: LanguageModel = quote_context,
) -> DataFrame:
    """Answer each retrieval question, suppressing answers that contain ungrounded numbers."""
    questions = read_questions(spark, data_dir).select(
        "question_id", "question", "embedding"
    )
    answered = assistant.retrieval_answers(
        materialize(questions.filter(tag_intent("question") == RAG)),
        model=model,
        **_build_cell_search_args(spark, data_dir, output),
    )
    return suppress_ungrounded_answers(answered).select(
        "question_id", "answer", "unsupported", "error"
    )


def hybrid_answers(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Generate and store one answer per question, using either the billing aggregates or RAG."""
    return assistant.generate_hybrid_answers(
        read_questions(spark, data_dir),
        billing_events(read_invoices(spark, data_dir)),
        reading=CLASSIC_CONFIG,
        **_build_cell_search_args(spark, data_dir, output),
    ).drop("error")


def answer_ask_requests(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return one JSON response for each valid request in the `ask_requests` log."""
    invoices = read_invoices(spark, data_dir)
    return assistant.answer_requests(
        read_table(spark, data_dir, "ask_requests"),
        billing_events(invoices),
        materialize(embed_text(summary_documents(invoices))),
        output or create_temp_dir(spark, "requests"),
        reading=CLASSIC_CONFIG,
    )


def _build_cell_search_args(spark: SparkSession, data_dir: str, output: str) -> dict:
    """Build the keyword arguments for searching the vector index in `data_dir`.

    Later runs with the same `output` reuse the index cells.
    """
    index_path = table_path(data_dir, "index_vectors")
    output = output or create_temp_dir(spark, "answers")
    vectors = read_vectors(spark, index_path)
    search_fn = assistant.build_cell_search(vectors, output, edition(spark, index_path))
    return {"vectors": vectors, "output": output, "search": search_fn}
