"""Queries that stream a table's files and return the result once all of them are processed.

Calling one again with the same `output` processes only the files that have arrived since.
`options`, such as maxFilesPerTrigger, are passed to the stream reader.
"""

from pyspark.sql import DataFrame, SparkSession

from billfold.operators.answers import CLASSIC_CONFIG
from billfold.operators.lifecycle import billing_events
from billfold.sources.filesystem import join
from billfold.sources.tables import read_invoices, stream_table
from billfold.sources.vector_store import create_if_absent, read_index, read_vectors
from billfold.streaming import invoices, movements, questions, vectors
from billfold.workspace import create_temp_dir


def stream_pdf_ingest(
    spark: SparkSession, data_dir: str, output: str = "", **options: str
) -> DataFrame:
    """Ingest invoice PDFs as they arrive, each file exactly once."""
    output = output or create_temp_dir(spark, "stream")
    stream = stream_table(spark, data_dir, "invoice_files", **options)
    invoices.start_pdf_ingest(stream, output).awaitTermination()
    return invoices.read_ingested(spark, output).drop("error")


def stream_drop_resent_invoices(
    spark: SparkSession, data_dir: str, output: str = "", **options: str
) -> DataFrame:
    """Deduplicate invoices that are resent under a new id."""
    output = output or create_temp_dir(spark, "stream")
    stream = stream_table(spark, data_dir, "invoices", **options)
    invoices.start_invoice_dedup(stream, output).awaitTermination()
    return invoices.read_deduplicated_invoices(spark, output).drop("received_at")


def stream_customer_status(
    spark: SparkSession, data_dir: str, output: str = "", **options: str
) -> DataFrame:
    """Keep each customer's totals, current plan and churn label up to date."""
    output = output or create_temp_dir(spark, "stream")
    stream = stream_table(spark, data_dir, "invoices", **options)
    invoices.start_customer_status(stream, output).awaitTermination()
    return invoices.read_customer_status(spark, output)


def stream_city_month_revenue(
    spark: SparkSession, data_dir: str, output: str = "", **options: str
) -> DataFrame:
    """Maintain revenue and customer counts per city and month, including all late invoices."""
    output = output or create_temp_dir(spark, "stream")
    stream = stream_table(spark, data_dir, "invoices", **options)
    invoices.start_city_month_revenue(stream, output).awaitTermination()
    return invoices.read_city_month_revenue(spark, output)


def stream_plan_movements(
    spark: SparkSession, data_dir: str, output: str = "", **options: str
) -> DataFrame:
    """Detect plan movements as invoices arrive, and correct them when late data changes history."""
    output = output or create_temp_dir(spark, "stream")
    stream = stream_table(spark, data_dir, "invoices", **options)
    movements.start_plan_movements(stream, output).awaitTermination()
    return movements.plan_moves_table(spark, output).read()


def stream_question_answers(
    spark: SparkSession, data_dir: str, output: str = "", **options: str
) -> DataFrame:
    """Answer analytical questions as they arrive, and queue the others for retrieval."""
    output = output or create_temp_dir(spark, "stream")
    stream = stream_table(spark, data_dir, "questions", **options)
    events = billing_events(read_invoices(spark, data_dir))
    questions.start_question_answers(
        stream, events, output, reading=CLASSIC_CONFIG
    ).awaitTermination()
    return questions.answers_table(spark, output).read()


def stream_daily_routes(
    spark: SparkSession, data_dir: str, output: str = "", **options: str
) -> DataFrame:
    """Count questions per day and route, to monitor the load on the paid models."""
    output = output or create_temp_dir(spark, "stream")
    stream = stream_table(spark, data_dir, "questions", **options)
    questions.start_daily_routes(stream, output).awaitTermination()
    return questions.daily_routes_table(spark, output).read()


def stream_vector_upserts(
    spark: SparkSession, data_dir: str, output: str = "", **options: str
) -> DataFrame:
    """Upsert re-embedded documents into the vector store, keeping the latest version of each."""
    output = output or create_temp_dir(spark, "stream")
    index_path = join(output, "index")
    create_if_absent(read_index(spark, data_dir), index_path)
    stream = stream_table(spark, data_dir, "incoming_vectors", **options)
    vectors.start_vector_upserts(stream, index_path, output).awaitTermination()
    return read_vectors(spark, index_path).drop("embedded_at")
