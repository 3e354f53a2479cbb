"""Extract text and fields from invoice files, and report on extraction quality."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import schemas, workers
from billfold.functions import fields, money
from billfold.functions.expressions import with_columns_evaluated_once
from billfold.functions.fields import STANDARD_LAYOUT, InvoiceLayout
from billfold.models.pdf import Decoder, resolve_decoder
from billfold.operators.skew import lookup_join
from billfold.sources.documents import in_default_scan, is_pdf_file
from billfold.workspace import materialize

FIELDS = (*schemas.INVOICE_FIELDS.names, "stated_bill_due")
PRINTED_FIELDS = tuple(name for name in FIELDS if name != "bill_due")


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List every PDF with its checksum, copy count and whether ingestion would read it."""
    digests = materialize(
        files.filter(is_pdf_file()).select(
            "path",
            F.length("content").cast("long").alias("n_bytes"),
            F.sha2("content", 256).alias("sha256"),
            in_default_scan().alias("in_default_scan"),
        )
    )
    copy_counts = digests.groupBy("sha256").agg(
        F.count("*").alias("n_copies"), F.min("path").alias("first_path")
    )
    inventory = lookup_join(digests, copy_counts, ["sha256"], spread_by="path")
    return inventory.select(*digests.columns, "n_copies", "first_path")


def extract_document_text(
    files: DataFrame, decoder: Decoder | str | None = None
) -> DataFrame:
    """Extract each file's full text. On failure, `text` is empty and `error` holds the reason."""
    decode = resolve_decoder(decoder)

    def try_decode(content: bytes) -> tuple[str, int | None, str | None]:
        try:
            pages = decode(content)
            return "".join(pages), len(pages), None
        except ImportError:
            # A missing decoder library on an executor is a cluster problem, not a bad file.
            raise
        except Exception as exc:
            return "", None, f"{type(exc).__name__}: {exc}"

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts, n_pages, errors = zip(
                *(try_decode(file.as_py()) for file in batch["content"])
            )
            yield pa.record_batch(
                {
                    "path": batch["path"],
                    "text": pa.array(texts, pa.string()),
                    "n_pages": pa.array(n_pages, pa.int32()),
                    "error": pa.array(errors, pa.string()),
                }
            )

    workers.register_pickle_by_value()
    return (
        files.select("path", "content")
        .mapInArrow(
            decode_batches, "path string, text string, n_pages int, error string"
        )
        .select(
            "path",
            "text",
            "n_pages",
            F.col("error").isNotNull().alias("unreadable"),
            "error",
        )
    )


def with_bill_due(df: DataFrame) -> DataFrame:
    """Add `bill_due` as usage plus tax, or null if either is missing. Other fees are excluded."""
    bill_due = F.col("usage_charges") + F.col("gst_amount")
    return df.withColumn("bill_due", bill_due.try_cast(schemas.MONEY))


def with_invoice_fields(
    texts: DataFrame, layout: InvoiceLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Add the FIELDS parsed from `text`. `stated_bill_due` is the total printed on the invoice."""
    return with_columns_evaluated_once(
        texts,
        customer_id=fields.extract_identifier("text", layout.id_prefix),
        customer_name=fields.extract_labelled_text("text", layout.customer_name),
        city=fields.extract_labelled_text("text", layout.city),
        plan=fields.extract_labelled_text("text", layout.plan, fields.WORD),
        billing_month=fields.extract_billing_period("text", layout.period),
        usage_charges=fields.extract_amount("text", layout.usage, layout.max_gap),
        gst_amount=fields.extract_amount("text", layout.tax, layout.max_gap),
        stated_bill_due=fields.extract_amount("text", layout.total, layout.max_gap),
    ).transform(with_bill_due)


def extract_invoice_fields(
    texts: DataFrame, layout: InvoiceLayout = STANDARD_LAYOUT
) -> DataFrame:
    return with_invoice_fields(texts, layout).select("path", *FIELDS)


def extract_invoices(
    files: DataFrame,
    decoder: Decoder | str | None = None,
    layout: InvoiceLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Extract one invoice per top-level PDF without a shuffle. Supports streaming DataFrames."""
    texts = extract_document_text(files.filter(in_default_scan()), decoder)
    return with_invoice_fields(texts, layout).select(*schemas.INGESTED_INVOICES.names)


def extraction_miss_report(
    texts: DataFrame, layout: InvoiceLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Report each field's miss rate by office (the first directory in the path)."""
    path = F.col("path")
    office = F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise("")
    has_text = F.coalesce(F.col("text") != "", F.lit(False))
    miss_stats = []
    for name in PRINTED_FIELDS:
        missed_path = F.when(has_text & F.col(name).isNull(), path)
        aggregates = F.count(missed_path).alias("n_missed"), F.min(missed_path).alias(
            "example_path"
        )
        miss_stats.append(F.struct(F.lit(name).alias("field"), *aggregates))
    miss_rate = money.ratio(
        F.col("n_missed"), F.col("n_documents") - F.col("n_without_text")
    )
    return (
        with_invoice_fields(texts, layout)
        .groupBy(office.alias("office"))
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(~has_text).alias("n_without_text"),
            F.array(*miss_stats).alias("misses"),
        )
        .select("*", F.inline("misses"))
        .select(
            "office",
            "field",
            "n_documents",
            "n_without_text",
            "n_missed",
            miss_rate.alias("miss_rate"),
            "example_path",
        )
    )


def reconcile_printed_totals(extracted: DataFrame) -> DataFrame:
    """Find invoices whose printed total is not usage plus tax, with per-customer net difference."""
    difference = (F.col("stated_bill_due") - F.col("bill_due")).cast(schemas.MONEY)
    mismatches = materialize(
        extracted.select(
            "path",
            "customer_id",
            "bill_due",
            "stated_bill_due",
            difference.alias("difference"),
        ).filter(F.col("difference") != 0)
    )
    customer_differences = mismatches.groupBy("customer_id").agg(
        F.sum("difference").alias("customer_difference")
    )
    joined = lookup_join(
        mismatches, customer_differences, ["customer_id"], spread_by="path"
    )
    return joined.select(*mismatches.columns, "customer_difference")


def extract_split_tax(
    texts: DataFrame, layout: InvoiceLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Sum each invoice's tax lines and compare with the first match, which ingestion records."""
    entries = F.col("entries")
    zero = F.lit(0).cast(schemas.MONEY_TOTAL)
    total_tax = F.aggregate(
        entries, zero, lambda acc, entry: (acc + entry).cast(schemas.MONEY_TOTAL)
    )
    missed_tax = (F.col("full_tax") - F.col("first_match_tax")).cast(
        schemas.MONEY_TOTAL
    )
    return (
        texts.select(
            "path",
            fields.extract_all_amounts("text", layout.tax, layout.max_gap).alias(
                "entries"
            ),
            fields.extract_amount("text", layout.tax, layout.max_gap).alias(
                "first_match_tax"
            ),
        )
        .select(
            "path",
            F.coalesce(F.array_size(entries), F.lit(0)).alias("n_tax_entries"),
            F.when(F.array_size(entries) > 0, total_tax).alias("full_tax"),
            "first_match_tax",
        )
        .withColumn("tax_missed", missed_tax)
    )
