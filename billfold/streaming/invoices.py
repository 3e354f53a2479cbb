"""Streaming jobs for invoice files and invoices.

Each job has a function that starts it and one that reads its result. `output` holds the tables
and the checkpoint of one job; see `running.start` for `every`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billfold import schemas
from billfold.functions import money, periods
from billfold.models.pdf import Decoder
from billfold.operators import lifecycle
from billfold.operators.extraction import extract_invoices
from billfold.operators.months import filter_dated_invoices
from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable
from billfold.streaming import running

CUSTOMER_TOTALS_SCHEMA = schemas.schema(
    has_customer=schemas.BOOLEAN,
    customer_id=schemas.TEXT,
    total_paid=schemas.MONEY_TOTAL,
    active_months=schemas.LONG,
    max_bill=schemas.MONEY,
    min_bill=schemas.MONEY,
    last_seen_time=schemas.INT,
    current_plan=schemas.TEXT,
)
CITY_MONTHS_SCHEMA = schemas.schema(
    city=schemas.TEXT,
    time_index=schemas.INT,
    n_invoices=schemas.LONG,
    total_users=schemas.LONG,
    total_revenue=schemas.MONEY_TOTAL,
    n_late=schemas.LONG,
)

# An invoice is late if it arrives at least this many calendar months after its billing month.
LATE_AFTER_MONTHS = 2


def start_pdf_ingest(
    files: DataFrame,
    output: str,
    every: str | None = None,
    decoder: Decoder | str | None = None,
) -> StreamingQuery:
    """Decode each new PDF once and append its invoice, recording the error for unreadable files."""
    invoices = extract_invoices(files, decoder)
    return running.start_append_stream(
        invoices, join(output, "invoices"), output, every
    )


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(schemas.INGESTED_INVOICES).parquet(
        join(output, "invoices")
    )


def start_invoice_dedup(
    invoices: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate invoices on their eight content fields and append the first occurrence.

    Invoices without a customer or billing month cannot be matched, so their fingerprint includes
    their invoice_id and they are all kept. The state store holds only fingerprints.
    """
    is_missing_key = F.col("customer_id").isNull() | F.col("billing_month").isNull()
    fallback_id = F.when(is_missing_key, F.col("invoice_id")).alias("invoice_id")
    content = F.to_json(F.struct(*schemas.INVOICE_FIELDS.names, fallback_id))
    fingerprinted = invoices.withColumn("fingerprint", F.unhex(F.sha2(content, 256)))
    deduplicated = running.deduplicate_stream(fingerprinted, ["fingerprint"]).drop(
        "fingerprint"
    )
    return running.start_append_stream(
        deduplicated, join(output, "invoices"), output, every
    )


def read_deduplicated_invoices(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(schemas.INVOICES).parquet(join(output, "invoices"))


def start_customer_status(
    invoices: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Keep each customer's totals, latest billing month and current plan up to date.

    An extra row aggregates invoices without a customer, as they can also advance the latest month.
    """
    month = F.col("time_index")
    latest = F.max(F.when(month.isNotNull(), F.struct(month, "invoice_id", "plan")))
    totals = (
        invoices.withColumn("time_index", periods.period_index("billing_month"))
        .groupBy(
            F.col("customer_id").isNotNull().alias("has_customer"),
            F.coalesce("customer_id", F.lit("")).alias("customer_id"),
        )
        .agg(
            money.total("bill_due").alias("total_paid"),
            F.count("bill_due").alias("active_months"),
            F.max("bill_due").alias("max_bill"),
            F.min("bill_due").alias("min_bill"),
            latest["time_index"].alias("last_seen_time"),
            latest["plan"].alias("current_plan"),
        )
    )
    table = _customer_totals_table(invoices.sparkSession, output)
    return running.start_upsert_stream(totals, table, output, every)


def read_customer_status(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored customers with their churn label as of the latest month seen.

    The label is computed at read time, so a new month does not rewrite inactive customers' rows.
    """
    totals = _customer_totals_table(spark, output).read()
    customers = totals.filter("has_customer").drop("has_customer")
    recency = lifecycle.with_recency(customers, totals.agg(F.max("last_seen_time")))
    return lifecycle.label_churn(recency).select(*customers.columns, "is_churned")


def _customer_totals_table(spark: SparkSession, output: str) -> VersionedTable:
    key = ["has_customer", "customer_id"]
    return VersionedTable(
        spark, join(output, "customer_totals"), CUSTOMER_TOTALS_SCHEMA, key
    )


def start_city_month_revenue(
    invoices: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain invoice counts, distinct customer counts and revenue per city and billing month.

    Customers are deduplicated per city and month before counting. This gives an exact distinct
    count without holding all of a city's customers in a single state value.
    """
    keys = ["city", "time_index"]
    dated_invoices = filter_dated_invoices(invoices, "city")
    is_late = (
        periods.months_until("received_at", F.col("time_index")) >= LATE_AFTER_MONTHS
    )
    customers = dated_invoices.select(*keys, "customer_id").dropna()
    totals = (
        dated_invoices.select(*keys, "invoice_id", "bill_due", is_late.alias("is_late"))
        .unionByName(
            running.deduplicate_stream(customers, customers.columns),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.count("invoice_id").alias("n_invoices"),
            F.count("customer_id").alias("total_users"),
            money.total("bill_due").alias("total_revenue"),
            F.count_if("is_late").alias("n_late"),
        )
    )
    table = _city_months_table(invoices.sparkSession, output)
    return running.start_upsert_stream(totals, table, output, every)


def read_city_month_revenue(spark: SparkSession, output: str) -> DataFrame:
    return _city_months_table(spark, output).read()


def _city_months_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, join(output, "city_months"), CITY_MONTHS_SCHEMA, ["city", "time_index"]
    )
