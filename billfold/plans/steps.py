"""Queries that run individual pipeline steps on full tables, for debugging unexpected results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions import fields, money, periods, questions, text, tiers
from billfold.functions.fields import STANDARD_LAYOUT
from billfold.jobs import index as index_jobs
from billfold.models.language import LanguageModel, quote_context
from billfold.operators import (
    answers,
    context,
    corpus,
    extraction,
    inference,
    lifecycle,
    movements,
    revenue,
    search,
    summaries,
)
from billfold.sources import csv_files, vector_store
from billfold.sources.filesystem import join
from billfold.sources.tables import read_invoices, read_questions, read_table
from billfold.workspace import materialize, create_temp_dir


def extract_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text or extraction error for each file."""
    files = read_table(spark, data_dir, "invoice_files")
    return extraction.extract_document_text(files).select("path", "text", "error")


def extract_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer ID from each invoice text."""
    return _extract_from_texts(
        spark, data_dir, customer_id=fields.extract_identifier("text")
    )


def extract_labelled_text(
    spark: SparkSession, data_dir: str, label: str = "City"
) -> DataFrame:
    """Extract the value after `label` from each invoice text."""
    return _extract_from_texts(
        spark, data_dir, value=fields.extract_labelled_text("text", label)
    )


def extract_billing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the billing period from each invoice text."""
    return _extract_from_texts(
        spark, data_dir, billing_month=fields.extract_billing_period("text")
    )


def extract_amount(spark: SparkSession, data_dir: str, label: str = "") -> DataFrame:
    """Extract the amount after `label` from each invoice text, defaulting to usage charges."""
    labels = [label] if label else STANDARD_LAYOUT.usage
    return _extract_from_texts(
        spark, data_dir, amount=fields.extract_amount("text", labels)
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every amount printed on each invoice with its parsed numeric value."""
    raw_amounts = F.posexplode(F.regexp_extract_all("text", F.lit(fields.AMOUNT), 0))
    return (
        read_table(spark, data_dir, "invoice_texts")
        .select("path", raw_amounts.alias("place", "printed"))
        .withColumn("amount", money.parse_money("printed"))
    )


def with_bill_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's source total and the total recomputed as usage plus tax."""
    invoices = read_invoices(spark, data_dir).withColumnRenamed("bill_due", "as_loaded")
    return extraction.with_bill_due(invoices).select(
        "invoice_id", "as_loaded", "bill_due"
    )


def write_csv(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the eight invoice fields to CSV and read them back."""
    csv_dir = join(output or create_temp_dir(spark, "export"), "csv")
    invoices = read_invoices(spark, data_dir).select(*schemas.INVOICE_FIELDS.names)
    csv_files.write_csv(invoices, csv_dir)
    return csv_files.read_csv(spark, csv_dir, schemas.INVOICE_FIELDS)


def split_billing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each invoice's billing period into month name and year."""
    return _read_invoices_with_period(spark, data_dir).select(
        "invoice_id", "billing_month", "billing_year"
    )


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct `billing_month` value with its row count and parsed month number."""
    period_counts = read_invoices(spark, data_dir).groupBy("billing_month").count()
    return period_counts.withColumn("month_num", periods.month_number("billing_month"))


def with_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's billing period as a sequential month index."""
    return _read_invoices_with_period(spark, data_dir).select(
        "invoice_id", "time_index"
    )


def filter_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return the invoices billed in `year`."""
    invoices = revenue.filter_year(_read_invoices_with_period(spark, data_dir), year)
    return invoices.select("invoice_id", "customer_id", "bill_due")


def plan_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct `plan` value with its row count and tier rank."""
    plan_counts = read_invoices(spark, data_dir).groupBy("plan").count()
    return plan_counts.withColumn("plan_rank", tiers.plan_rank("plan"))


def with_previous_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous plan and its rank for each invoice."""
    return _build_billing_events(spark, data_dir).select(
        "invoice_id", "prev_plan", "prev_plan_rank"
    )


def with_plan_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in plan rank and the movement type for each invoice."""
    return _build_billing_events(spark, data_dir).select(
        "invoice_id", "plan_change", "movement_type"
    )


def with_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition from previous to current plan for each invoice."""
    return _build_billing_events(spark, data_dir).select("invoice_id", "transition")


def filter_movement(
    spark: SparkSession, data_dir: str, direction: str = tiers.UPGRADE
) -> DataFrame:
    """Return the invoices counted as upgrades or downgrades, depending on `direction`."""
    events = movements.filter_movement(
        _build_billing_events(spark, data_dir), direction
    )
    return events.select("invoice_id", "customer_id", "transition")


def filter_transition(
    spark: SparkSession, data_dir: str, from_plan: str = "Silver", to_plan: str = "Gold"
) -> DataFrame:
    """Return the invoices counted as transitions from `from_plan` to `to_plan`."""
    events = movements.filter_transition(
        _build_billing_events(spark, data_dir), from_plan, to_plan
    )
    return events.select("invoice_id", "customer_id", "transition")


def select_measure(
    spark: SparkSession, data_dir: str, measure: str = revenue.AUTO
) -> DataFrame:
    """Return each invoice's revenue contribution for the given `measure`."""
    invoices = read_invoices(spark, data_dir).drop("billing_month")
    return revenue.select_measure(invoices, measure).select("invoice_id", "measure")


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last billed month."""
    return lifecycle.get_last_activity(_read_invoices_with_period(spark, data_dir))


def with_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months from each customer's last invoice to the end of the observation period."""
    last_period = lifecycle.get_observation_end(
        lifecycle.billing_periods(read_invoices(spark, data_dir))
    )
    return lifecycle.with_recency(last_activity(spark, data_dir), last_period)


def label_churn(
    spark: SparkSession, data_dir: str, gap: int = lifecycle.CHURN_GAP
) -> DataFrame:
    """Label each customer's churn status using an inactivity threshold of `gap` months."""
    labelled = lifecycle.label_churn(with_recency(spark, data_dir), gap)
    return labelled.select("customer_id", "is_churned", "churn_confidence")


def read_summary_csv(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the customer summary to CSV and read it back as the index build does."""
    csv_dir = join(output or create_temp_dir(spark, "summaries"), "customer")
    csv_files.write_csv(
        summaries.customer_revenue(read_invoices(spark, data_dir)), csv_dir
    )
    return csv_files.read_summary_csv(spark, csv_dir, "customer")


def city_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-sentence summary document for each city."""
    return corpus.build_city_documents(
        summaries.city_totals(read_invoices(spark, data_dir))
    )


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-sentence summary document for each customer."""
    return corpus.build_customer_documents(
        summaries.customer_revenue(read_invoices(spark, data_dir))
    )


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and text of each document to be indexed."""
    return corpus.summary_documents(read_invoices(spark, data_dir)).select(
        "doc_id", "text"
    )


def number_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sequential document ID to its city or customer."""
    documents = corpus.summary_documents(read_invoices(spark, data_dir))
    return corpus.assign_sequential_ids(materialize(documents.drop("text")))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each document to be indexed."""
    return inference.embed_text(build_corpus(spark, data_dir))


def build_index(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Rebuild the index and return its documents, with IDs derived from the city or customer."""
    index_path = join(output or create_temp_dir(spark, "index"), "index")
    index_jobs.build_index(read_invoices(spark, data_dir), index_path, refresh=True)
    return vector_store.read_vectors(spark, index_path).select(
        "doc_id", "kind", "entity_key", "text"
    )


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored documents and their embeddings."""
    return vector_store.read_index(spark, data_dir).select(*schemas.VECTORS.names)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions by normalized text."""
    normalized = text.normalize_text("question").alias("normalized")
    return read_questions(spark, data_dir).groupBy(normalized).count()


def tag_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with its keyword-based route."""
    return _extract_from_questions(
        spark, data_dir, route=questions.tag_intent("question")
    )


def extract_year_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each question using both strict and loose matching."""
    strict_year, loose_year = (
        questions.extract_year_mention("question", loose) for loose in (False, True)
    )
    return _extract_from_questions(
        spark, data_dir, strict_year=strict_year, loose_year=loose_year
    )


def extract_plan_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source and target plans from each question about plan changes."""
    question_lower = F.lower("question")
    plans = questions.extract_plan_mentions(question_lower)
    mentions = _extract_from_questions(
        spark, data_dir, from_plan=plans.from_plan, to_plan=plans.to_plan
    )
    return mentions.filter(questions.contains_any(question_lower, tiers.DIRECTIONS))


def format_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a text answer for each question using the corrected config."""
    results = answers.compute_analytical_results(
        read_questions(spark, data_dir), _build_billing_events(spark, data_dir)
    )
    return answers.format_answers(results).select("question_id", "answer")


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved question with its retrieved context."""
    saved_questions = read_table(spark, data_dir, "saved_questions")
    hits = search.nearest_documents(
        saved_questions, read_vectors(spark, data_dir), carry=["text"]
    )
    return context.assemble_context(saved_questions, hits).select(
        "question_id", "question", "context"
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system and user messages for each non-blank saved question."""
    non_blank_questions = assemble_context(spark, data_dir).filter(
        text.has_text("question")
    )
    return inference.build_prompts(non_blank_questions).drop("question", "context")


def generate_answers(
    spark: SparkSession, data_dir: str, model: LanguageModel = quote_context
) -> DataFrame:
    """Answer each saved question without reading or writing the completion cache."""
    answered = inference.generate_answers(build_prompts(spark, data_dir), model)
    return answered.select("question_id", "answer", "error")


def _read_invoices_with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.with_period(read_invoices(spark, data_dir))


def _build_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.billing_events(read_invoices(spark, data_dir))


def _extract_from_texts(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "invoice_texts").withColumns(columns).drop("text")
    )


def _extract_from_questions(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_questions(spark, data_dir)
        .select("question_id", "question")
        .withColumns(columns)
    )
