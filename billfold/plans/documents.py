"""Queries over invoice files, their text and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.jobs import analytics, ingest, refresh
from billfold.models.pdf import Decoder
from billfold.operators import extraction
from billfold.sources.csv_files import parse_invoice_lines
from billfold.sources.filesystem import escape_glob, join
from billfold.sources.tables import read_table, table_path
from billfold.workspace import create_temp_dir


def scan_invoice_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all PDFs recursively, flagging duplicates and files that ingestion would skip."""
    return extraction.build_file_inventory(read_table(spark, data_dir, "invoice_files"))


def extract_pdf_text(
    spark: SparkSession, data_dir: str, decoder: Decoder | str | None = None
) -> DataFrame:
    """Extract the text of each file, flagging corrupt files instead of failing the job."""
    return extraction.extract_document_text(
        read_table(spark, data_dir, "invoice_files"), decoder
    )


def extract_invoice_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer, city, plan, period and amounts from each decoded invoice."""
    return extraction.extract_invoice_fields(
        read_table(spark, data_dir, "invoice_texts")
    )


def extraction_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often extraction fails per field and office, to detect unknown layouts."""
    return extraction.extraction_miss_report(
        read_table(spark, data_dir, "invoice_texts")
    )


def reconcile_printed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose printed total includes fees, discounts or tax that ingestion misses."""
    return extraction.reconcile_printed_totals(extract_invoice_fields(spark, data_dir))


def extract_split_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the total tax from invoices that print it on multiple lines or after a rate."""
    return extraction.extract_split_tax(read_table(spark, data_dir, "invoice_texts"))


def ingest_invoice_pdfs(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Parse the invoice PDFs into a typed table and publish it as CSV."""
    files = read_table(spark, data_dir, "invoice_files")
    return ingest.ingest_files(files, output or create_temp_dir(spark, "ingest")).drop(
        "error"
    )


def full_refresh_from_pdfs(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Rebuild the CSV, events, summaries and index from the PDFs, and return the city overview."""
    files = read_table(spark, data_dir, "invoice_files")
    tables = refresh.full_refresh(files, output or create_temp_dir(spark, "refresh"))
    return analytics.city_overview(tables)


def load_invoice_csv(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Load the CSV exports as typed invoices, quarantine malformed records and return both."""
    records = parse_invoice_lines(read_table(spark, data_dir, "invoice_csv_lines"))
    invoices, malformed = ingest.load_records(
        records, output or create_temp_dir(spark, "load")
    )
    return invoices.drop("invoice_id").unionByName(malformed, allowMissingColumns=True)


def billing_tables_from_csv(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Store events and both summaries from the CSV exports, and return the customer overview."""
    records = parse_invoice_lines(read_table(spark, data_dir, "invoice_csv_lines"))
    tables = analytics.load_billing_tables(
        records, output or create_temp_dir(spark, "load")
    )
    return analytics.customer_overview(tables)


def validate_invoices(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Accept or quarantine each invoice and report its failed checks."""
    # Infer the schema from the files, since the schema itself is being validated.
    invoices = spark.read.parquet(escape_glob(table_path(data_dir, "invoices")))
    accepted, rejected = ingest.validate_invoices(
        invoices, output or create_temp_dir(spark, "validate")
    )
    results = accepted.withColumn("reasons", F.lit("")).unionByName(rejected)
    return results.select(
        "invoice_id", (F.col("reasons") == "").alias("accepted"), "reasons"
    )


def export_invoices_csv(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Export the invoices as CSV and read them back."""
    csv_dir = join(output or create_temp_dir(spark, "export"), "csv")
    return ingest.export_invoices(read_table(spark, data_dir, "invoices"), csv_dir)
