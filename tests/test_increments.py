"""Tests that small incremental batches stay cheap to process regardless of table size."""

from pathlib import Path

import pytest

from billfold import schemas, settings
from billfold.jobs import corrections, index
from billfold.jobs.analytics import BillingTables
from billfold.operators.lifecycle import billing_events
from billfold.plans import streams
from billfold.sources import versioned
from billfold.sources.tables import read_invoices, stream_table
from billfold.sources.vector_store import open_vector_store
from billfold.streaming.movements import start_plan_movements
from billfold.streaming.vectors import start_vector_upserts
from tests.helpers import (
    assert_tables_equal,
    configured,
    expected_rows,
    make_df,
    make_invoice,
    rows,
    corrupt_partition,
    collect_task_metrics,
    write_tables,
)
from tests.test_streams import FileFeed

MONTHS = ("January 2024", "March 2024", "May 2024")
INITIAL_INVOICES = [
    make_invoice(10 * customer + n, f"CUST{customer}", period)
    for customer in range(12)
    for n, period in enumerate(MONTHS)
]
LATE_INVOICE = make_invoice(999, "CUST1", "March 2024", "Silver")
# Half of these invoices belong to one bulk account, creating a skewed key.
SKEWED_INVOICES = [
    make_invoice(
        n,
        "BULK" if n % 2 else f"CUST{n % 200}",
        MONTHS[n % 3],
        "Gold" if n % 7 else "Silver",
    )
    for n in range(1000, 2200)
]


@pytest.fixture(autouse=True)
def four_buckets(spark):
    with configured(
        spark, {settings.BUCKETS: "4", "spark.sql.shuffle.partitions": "2"}
    ):
        yield


def get_bucket_partition(spark, key: str) -> str:
    return f"bucket={spark.sql('SELECT pmod(hash(?), 4)', [key]).first()[0]}"


def assert_touches_only(table_path: Path, partition: str, job) -> None:
    """Assert that `job` reads and writes only `partition`.

    Other partitions are corrupted while the job runs so that reading them fails.
    """
    original_files = {file: file.read_bytes() for file in table_path.rglob("*.parquet")}
    other_partitions = {file.parent.name for file in original_files} - {partition}
    assert other_partitions
    for other_partition in other_partitions:
        corrupt_partition(table_path, other_partition)
    job()
    assert {
        file.parent.name
        for file in set(table_path.rglob("*.parquet")) - set(original_files)
    } == {partition}
    for file, content in original_files.items():
        file.write_bytes(content)


def test_correction_touches_only_its_month_partition(spark, tmp_path):
    def merge_batch(batch: list[dict]) -> None:
        corrections.merge_corrections(make_df(spark, "invoices", batch), str(tmp_path))

    merge_batch(INITIAL_INVOICES)
    assert_touches_only(
        tmp_path, f"time_index={2024 * 12 + 3}", lambda: merge_batch([LATE_INVOICE])
    )
    latest_df = corrections.latest_invoices_table(spark, str(tmp_path)).read()
    assert latest_df.count() == len(INITIAL_INVOICES)
    assert rows(latest_df.filter("n_versions > 1"), "invoice_id", "n_versions") == [
        (999, 2)
    ]


def test_late_invoice_touches_only_its_events_bucket(spark, tmp_path):
    events_table = BillingTables.at(spark, str(tmp_path)).events

    def merge_batch(batch: list[dict]) -> None:
        corrections.merge_late_invoices(make_df(spark, "invoices", batch), events_table)

    merge_batch(INITIAL_INVOICES)
    # The bucket count is fixed when the table is created.
    with configured(spark, {settings.BUCKETS: "7"}):
        assert_touches_only(
            tmp_path,
            get_bucket_partition(spark, "CUST1"),
            lambda: merge_batch([LATE_INVOICE]),
        )
    assert_tables_equal(
        events_table.read(),
        billing_events(make_df(spark, "invoices", [*INITIAL_INVOICES, LATE_INVOICE])),
    )


def test_store_events_avoids_extra_scan_to_count_invoices(spark, tmp_path, tiny_tasks):
    invoices_df = read_invoices(spark, write_tables(tmp_path, invoices=SKEWED_INVOICES))
    tables = BillingTables.at(spark, str(tmp_path))
    metrics = collect_task_metrics(
        spark, tmp_path, lambda: tables.store_events(invoices_df)
    )
    assert metrics.scanned <= 4 * len(SKEWED_INVOICES)
    assert_tables_equal(tables.events.read(), billing_events(invoices_df))


@pytest.mark.parametrize(
    ("period", "passes"), [("April 2024", 4.5), ("December 2024", 7)]
)
def test_merge_detects_skewed_keys_once(spark, tmp_path, tiny_tasks, period, passes):
    tables = BillingTables.at(spark, str(tmp_path))
    late_invoices = [make_invoice(1, "BULK", period, "Platinum")]
    tables.store_events(make_df(spark, "invoices", SKEWED_INVOICES))
    batch_df = make_df(spark, "invoices", late_invoices)
    metrics = collect_task_metrics(
        spark,
        tmp_path,
        lambda: corrections.merge_late_invoices(batch_df, tables.events),
    )
    assert metrics.scanned <= passes * len(SKEWED_INVOICES)
    assert_tables_equal(
        tables.events.read(),
        billing_events(make_df(spark, "invoices", SKEWED_INVOICES + late_invoices)),
    )


def test_streamed_invoice_touches_only_its_history_bucket(spark, empty_dir, tmp_path):
    feed = FileFeed(tmp_path, "invoices", empty_dir)

    def process_batch(batch: list[dict]) -> None:
        feed.deliver(batch)
        invoice_stream = stream_table(spark, feed.data_dir, "invoices")
        start_plan_movements(invoice_stream, feed.output).awaitTermination()

    process_batch(INITIAL_INVOICES)
    history_path = Path(feed.output, "plan_history")
    assert_touches_only(
        history_path,
        get_bucket_partition(spark, "CUST1"),
        lambda: process_batch([LATE_INVOICE]),
    )
    movements_df = streams.stream_plan_movements(spark, feed.data_dir, feed.output)
    assert rows(movements_df, "invoice_id", "plan_change") == [(12, 1), (999, -1)]


def test_micro_batch_joins_history_once(spark, empty_dir, tmp_path, tiny_tasks):
    feed = FileFeed(tmp_path, "invoices", empty_dir)

    def process_batch(batch: list[dict]):
        feed.deliver(batch)
        return streams.stream_plan_movements(spark, feed.data_dir, feed.output)

    process_batch(SKEWED_INVOICES)
    late_invoices = [
        make_invoice(1, "BULK", "March 2024", "Platinum"),
        make_invoice(2, "BULK", "April 2024", None),
    ]
    assert collect_task_metrics(
        spark, tmp_path, lambda: process_batch(late_invoices)
    ).scanned <= 3 * len(SKEWED_INVOICES)
    reference_dir = write_tables(
        tmp_path / "everything", invoices=SKEWED_INVOICES + late_invoices
    )
    assert_tables_equal(
        process_batch([]), expected_rows(reference_dir, "stream_plan_movements")
    )


def test_streamed_vector_touches_only_its_index_bucket(spark, empty_dir, tmp_path):
    feed = FileFeed(tmp_path, "incoming_vectors", empty_dir)
    index_path = tmp_path / "index"

    def process_batch(offer_ids: range) -> None:
        base_record = {"embedding": [1] * 64}
        feed.deliver(
            [base_record | {"offer_id": n, "doc_id": f"d{n % 20}"} for n in offer_ids]
        )
        vector_stream = stream_table(spark, feed.data_dir, "incoming_vectors")
        start_vector_upserts(
            vector_stream, str(index_path), feed.output
        ).awaitTermination()

    process_batch(range(20))
    assert_touches_only(
        index_path,
        get_bucket_partition(spark, "d0"),
        lambda: process_batch(range(20, 21)),
    )
    assert rows(open_vector_store(spark, str(index_path)).read(), "offer_id") == [
        (n,) for n in range(1, 21)
    ]


def test_compaction_bounds_version_count_without_rewriting_base(spark, tmp_path):
    schema = schemas.schema(id=schemas.LONG, value=schemas.LONG)
    table = versioned.VersionedTable(spark, str(tmp_path), schema, key=["id"])

    def make_range_df(start: int, end: int, value_expr: str):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"{value_expr} AS value"
        )

    table.replace(make_range_df(0, 50_000, "id"))
    [base_version] = table.versions()
    for n in range(50):
        if n < 20 or n % 2:
            table.append(make_range_df(-n - 1, -n, "id"), f"batch-{n}")
        else:
            table.upsert(
                make_range_df(n, n + 1, "-id"),
                make_range_df(n + 1, n + 2, "id"),
                f"batch-{n}",
            )
    assert (
        len(table.versions()) <= versioned.COMPACT_AFTER
        and table.versions()[0] == base_version
    )
    assert rows(table.read().filter("id < 50")) == [
        *((-n - 1, -n - 1) for n in range(49, -1, -1) if n < 20 or n % 2),
        *((n, n) for n in range(20)),
        *((n, -n) for n in range(20, 50, 2)),
    ]


def test_index_compaction_preserves_model_and_deletions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    invoices = [make_invoice(n, f"CUST{n}") for n in range(1500)]
    for end in (1500, 1499, 1498):
        index.refresh_index(make_df(spark, "invoices", invoices[:end]), str(tmp_path))
    store = open_vector_store(spark, str(tmp_path))
    assert [version.kind for version in store.versions()] == [
        versioned.FULL,
        versioned.CHANGED,
    ]
    assert (store.model(), store.read().count()) == ("hashed-words/64", 1499)
