"""Restartable end-to-end pipeline from invoice PDFs to events, summaries and the index."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from billfold import schemas
from billfold.jobs.analytics import BillingTables
from billfold.jobs.index import build_index
from billfold.jobs.ingest import ingested_table, publish_csv
from billfold.models.embedders import Embedder
from billfold.models.pdf import Decoder
from billfold.operators.extraction import extract_invoices
from billfold.sources import filesystem
from billfold.sources.documents import scan_documents

log = logging.getLogger(__name__)


def full_refresh(
    files: DataFrame,
    output: str,
    decoder: Decoder | str | None = None,
    embedder: Embedder | None = None,
) -> BillingTables:
    """Rebuild all datasets under `output`, or resume an interrupted rebuild."""
    spark = files.sparkSession
    ingested = ingested_table(spark, output)
    tables = BillingTables.at(spark, output, schemas.TEXT)
    index_path = filesystem.join(output, "index")
    stages = {
        "decode": lambda: ingested.replace(extract_invoices(files, decoder)),
        "csv": lambda: publish_csv(ingested.read(), output),
        "events": lambda: tables.store_events(
            ingested.read().withColumnRenamed("path", "invoice_id")
        ),
        "summaries": tables.store_summaries,
        "index": lambda: build_index(
            ingested.read(), index_path, embedder, refresh=True
        ),
    }
    _run_pending_stages(spark, filesystem.join(output, "runs"), stages)
    return tables


def refresh_from_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    decoder: Decoder | str | None = None,
    embedder: Embedder | None = None,
) -> BillingTables:
    """Run `full_refresh` on a folder of PDFs."""
    return full_refresh(scan_documents(spark, folder), output, decoder, embedder)


def _run_pending_stages(
    spark: SparkSession, runs_path: str, stages: dict[str, Callable[[], None]]
) -> None:
    """Run the stages that have no completion marker in the current run's folder.

    Every stage overwrites its output, so an interrupted stage is safe to rerun. Once the last
    stage has finished, the next call starts a new run.
    """
    n_completed_runs = filesystem.count(spark, runs_path, f"*/{list(stages)[-1]}.done")
    for name, stage in stages.items():
        marker = filesystem.join(
            runs_path, f"{n_completed_runs + 1:06d}", f"{name}.done"
        )
        if filesystem.exists(spark, marker):
            log.info("Stage %s finished earlier; skipping it", name)
        else:
            stage()
            filesystem.touch(spark, marker)
