"""Ingest invoices from PDF and CSV, validate them and export them to CSV."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold import schemas
from billfold.models.pdf import Decoder
from billfold.operators.audit import with_validation_result
from billfold.operators.extraction import extract_invoices
from billfold.sources.csv_files import read_csv, write_csv
from billfold.sources.documents import scan_documents
from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable, store
from billfold.workspace import cached


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows written by a validation job."""

    accepted: DataFrame
    quarantine: DataFrame


def ingested_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, join(output, "ingested_invoices"), schemas.INGESTED_INVOICES
    )


def ingest_files(
    files: DataFrame,
    output: str,
    decoder: Decoder | str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Decode each PDF once, store the invoices and publish their fields as CSV.

    Writes `ingested_invoices`, where each unreadable file has a row with its error, and `csv`.
    """
    table = ingested_table(files.sparkSession, output)
    table.replace(extract_invoices(files, decoder))
    publish_csv(table.read(), output, single_file)
    return table.read()


def publish_csv(invoices: DataFrame, output: str, single_file: bool = False) -> None:
    write_csv(
        invoices.select(*schemas.INVOICE_FIELDS.names), join(output, "csv"), single_file
    )


def ingest_invoices(
    spark: SparkSession,
    folder: str,
    output: str,
    decoder: Decoder | str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Run `ingest_files` on a folder of PDFs."""
    return ingest_files(scan_documents(spark, folder), output, decoder, single_file)


def load_records(records: DataFrame, output: str) -> ValidationResult:
    """Write parsed CSV records to `loaded_invoices` and malformed lines to `malformed_records`.

    Records have no natural key, so a surrogate key is generated. Its prefix is a content hash,
    which makes the order of a customer's invoices within a month deterministic across runs.
    Its suffix is a unique row id that distinguishes duplicates.
    """
    content_hash = F.hex(F.xxhash64(*schemas.INVOICE_FIELDS.names))
    invoice_id = F.concat_ws("-", content_hash, F.hex(F.monotonically_increasing_id()))
    is_malformed = F.col("bad_line").isNotNull()
    with cached(records):
        invoices = (
            records.filter(~is_malformed)
            .drop("bad_line")
            .withColumn("invoice_id", invoice_id)
        )
        bad_lines = records.filter(is_malformed).select("file_name", "bad_line")
        return ValidationResult(
            store(invoices, join(output, "loaded_invoices")),
            store(bad_lines, join(output, "malformed_records")),
        )


def validate_invoices(invoices: DataFrame, output: str) -> ValidationResult:
    """Write each invoice to `accepted_invoices` unchanged, or `rejected_invoices` with reasons."""
    validated = with_validation_result(invoices)
    accepted = validated.filter("accepted").select(*invoices.columns)
    rejected = validated.filter("NOT accepted").drop("accepted")
    return ValidationResult(
        store(accepted, join(output, "accepted_invoices")),
        store(rejected, join(output, "rejected_invoices")),
    )


def export_invoices(
    invoices: DataFrame, folder: str, single_file: bool = False
) -> DataFrame:
    """Overwrite `folder` with the invoices as CSV, then read the export back and return it."""
    write_csv(invoices.select(*schemas.INVOICE_EXPORT.names), folder, single_file)
    return read_csv(invoices.sparkSession, folder, schemas.INVOICE_EXPORT)
