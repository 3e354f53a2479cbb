"""Streaming upserts of re-embedded documents into the vector index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billfold.jobs.index import deduplicate_offers, quarantine_offers
from billfold.operators.increments import get_existing_rows
from billfold.sources.filesystem import join
from billfold.sources.vector_store import open_vector_store
from billfold.streaming import running


def start_vector_upserts(
    offers: DataFrame, index: str, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid offer for each document into `index` and quarantine invalid ones.

    Only offers newer than the stored row are written, so stale and replayed offers are no-ops.
    """
    table = open_vector_store(offers.sparkSession, index)
    # Documents not created from an offer have nulls here, which sort before any offer.
    version = F.struct("embedded_at", "offer_id")

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        quarantine_offers(batch_df, join(output, "rejected_offers"))
        latest_df = deduplicate_offers(batch_df, newest=True)
        candidates_df = table.read_near(batch_df.dropna(subset="doc_id"))
        stored_versions_df = get_existing_rows(
            latest_df,
            candidates_df.select("doc_id", version.alias("stored_age")),
            "doc_id",
        )
        is_newer = F.coalesce(version > F.col("stored_age"), F.lit(True))
        table.upsert(
            latest_df.join(stored_versions_df, "doc_id", "left").filter(is_newer)
        )

    return running.start_foreach_batch(offers, upsert_batch, output, trigger_interval)
