"""Streaming jobs for questions. Retries are deduplicated by question_id, with no watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from billfold import schemas
from billfold.functions.questions import ANALYTICAL, RAG, tag_intent
from billfold.functions.text import has_text
from billfold.operators import answers
from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable, store
from billfold.streaming import running
from billfold.workspace import cached

BLANK = "BLANK"

ANSWERS_SCHEMA = schemas.schema(
    question_id=schemas.LONG, route=schemas.TEXT, answer=schemas.TEXT
)
DAILY_ROUTES_SCHEMA = schemas.schema(
    day=DateType(),
    route=schemas.TEXT,
    n_questions=schemas.LONG,
    n_characters=schemas.LONG,
)


def answers_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, join(output, "answers"), ANSWERS_SCHEMA)


def retrieval_queue(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, join(output, "retrieval_queue"), schemas.SAVED_QUESTIONS
    )


def daily_routes_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, join(output, "daily_routes"), DAILY_ROUTES_SCHEMA, ["day", "route"]
    )


def start_question_answers(
    questions: DataFrame,
    events: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    reading: answers.QuestionConfig = answers.CORRECTED_CONFIG,
) -> StreamingQuery:
    """Start a stream that answers analytical questions and queues the rest for retrieval.

    Billing events are aggregated once at startup; micro-batches do not rescan them.
    """
    spark = questions.sparkSession
    facts_df = store(
        answers.billing_facts(events, reading), join(output, "billing_facts")
    )
    route = F.col("route")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            # A replay may skip both writes, but the batch must be evaluated to commit its state.
            batch_df.count()
            answers_df = answers.format_answers(
                answers.look_up_results(batch_df, facts_df, reading)
            )
            answers_df = answers_df.withColumn(
                "answer", F.when(route == ANALYTICAL, F.col("answer"))
            )
            retrieval_queue(spark, output).append(batch_df.filter(route == RAG), label)
            answers_table(spark, output).append(answers_df, label)

    non_blank_df = questions.filter(has_text("question")).select(
        *schemas.SAVED_QUESTIONS.names
    )
    deduplicated_df = running.deduplicate_stream(non_blank_df, ["question_id"])
    routed_df = deduplicated_df.withColumn("route", tag_intent("question"))
    return running.start_foreach_batch(
        routed_df, process_batch, output, trigger_interval
    )


def start_daily_routes(
    questions: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the question count and total length per day and route."""
    metrics_df = questions.select(
        "question_id",
        F.to_date("asked_at").alias("day"),
        F.coalesce(tag_intent("question"), F.lit(BLANK)).alias("route"),
        F.coalesce(F.length("question"), F.lit(0)).alias("n_characters"),
    )
    totals_df = (
        running.deduplicate_stream(metrics_df, ["question_id"])
        .groupBy("day", "route")
        .agg(
            F.count("*").alias("n_questions"),
            F.sum("n_characters").alias("n_characters"),
        )
    )
    table = daily_routes_table(questions.sparkSession, output)
    return running.start_upsert_stream(totals_df, table, output, trigger_interval)
