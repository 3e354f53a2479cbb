"""Tests that streaming output matches batch output regardless of batching, order or restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from billfold import schemas
from billfold.models.pdf import decode_plain
from billfold.plans import documents, streams
from billfold.sources.documents import stream_documents
from billfold.sources.tables import stream_table
from billfold.streaming import invoices, questions
from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    calls,
    configured,
    with_call_log,
    expected_rows,
    make_invoice,
    rows,
    stopped_at,
    read_table_rows,
)
from tests.pdfs import make_invoice_pdf

# (streaming query, source table, last sink table written in each micro-batch)
UPSERT_STREAMS = [
    (streams.stream_customer_status, "invoices", "customer_totals"),
    (streams.stream_city_month_revenue, "invoices", "city_months"),
    (streams.stream_plan_movements, "invoices", "plan_history"),
    (streams.stream_question_answers, "questions", "answers"),
    (streams.stream_daily_routes, "questions", "daily_routes"),
    (streams.stream_vector_upserts, "incoming_vectors", "index"),
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FileFeed:
    """Simulate a file stream for one table, giving each new file an older mtime than the last."""

    def __init__(self, folder: Path, table: str, static_tables_dir: str):
        self.data_dir = str(folder)
        self.output = str(folder / "output")
        self.table = table
        self.inbox = folder / f"{table}.parquet"
        self.inbox.mkdir()
        for file in Path(static_tables_dir).glob("*.parquet"):
            if file.name != self.inbox.name:
                (folder / file.name).symlink_to(file)

    def deliver(self, batch: list[dict]) -> None:
        file_index = len(list(self.inbox.iterdir()))
        staging_path = self.inbox / f"_{file_index}.parquet"
        pq.write_table(make_arrow_table(self.table, batch), staging_path)
        os.utime(staging_path, (1.7e9 - file_index * 1e7,) * 2)
        staging_path.rename(self.inbox / f"{file_index}.parquet")


@pytest.mark.parametrize(("query", "source", "sink"), UPSERT_STREAMS)
def test_output_is_exactly_once_with_failures_before_and_after_write(
    spark, awkward_dir, tmp_path, query, source, sink
):
    feed = FileFeed(tmp_path, source, awkward_dir)
    source_rows = read_table_rows(awkward_dir, source)
    feed.deliver(source_rows[0::3])
    query(spark, feed.data_dir, feed.output)
    feed.deliver(source_rows[1::3])
    for after_write in (False, True):
        with stopped_at(sink, after_write):
            query(spark, feed.data_dir, feed.output)
    feed.deliver(source_rows[2::3])
    assert_tables_equal(
        query(spark, feed.data_dir, feed.output),
        expected_rows(awkward_dir, query.__name__),
    )


def test_running_stream_marks_customer_without_new_invoices_as_churned(
    spark, empty_dir, tmp_path
):
    feed = FileFeed(tmp_path, "invoices", empty_dir)
    stream_df = stream_table(spark, feed.data_dir, "invoices")
    query = invoices.start_customer_status(
        stream_df, feed.output, every="200 milliseconds"
    )
    arrivals = [
        (make_invoice(1), [("CUST1", False)]),
        (make_invoice(2, None, "September 2024"), [("CUST1", True)]),
    ]
    try:
        for invoice, expected in arrivals:
            feed.deliver([invoice])
            # Wait twice: the first call may return on a directory listing that predates the file.
            query.processAllAvailable()
            query.processAllAvailable()
            status_df = invoices.read_customer_status(spark, feed.output)
            assert rows(status_df, "customer_id", "is_churned") == expected
    finally:
        query.stop()


def test_retrieval_questions_are_queued_once(spark, awkward_dir, tmp_path):
    feed = FileFeed(tmp_path, "questions", awkward_dir)
    source_rows = read_table_rows(awkward_dir, "questions")
    feed.deliver(source_rows[:300])
    feed.deliver(source_rows)
    answers_df = streams.stream_question_answers(
        spark, feed.data_dir, feed.output, maxFilesPerTrigger="1"
    )
    queue = questions.retrieval_queue(spark, feed.output)
    assert len(queue.versions()) == 2
    assert rows(queue.read(), "question_id") == rows(
        answers_df.filter("route = 'RAG'"), "question_id"
    )


def test_late_invoice_updates_or_retracts_plan_movement(spark, empty_dir, tmp_path):
    feed = FileFeed(tmp_path, "invoices", empty_dir)
    arrivals = [
        (
            [
                make_invoice(1, period="January 2024", plan="Silver"),
                make_invoice(2, period="May 2024"),
            ],
            [(2, 1)],
        ),
        ([make_invoice(3, period="February 2024", plan="Platinum")], [(2, -1), (3, 2)]),
        ([make_invoice(4, period="April 2024", plan=None)], [(3, 2)]),
    ]
    for batch, expected in arrivals:
        feed.deliver(batch)
        movements_df = streams.stream_plan_movements(spark, feed.data_dir, feed.output)
        assert rows(movements_df, "invoice_id", "plan_change") == expected


def test_late_invoices_correct_plan_movements_across_history_partitions(
    spark, awkward_dir, tmp_path, tiny_tasks
):
    feed = FileFeed(tmp_path, "invoices", awkward_dir)
    source_rows = read_table_rows(awkward_dir, "invoices")
    late_rows = [row for row in source_rows if "2024" in (row["billing_month"] or "")][
        ::2
    ]
    feed.deliver([row for row in source_rows if row not in late_rows])
    streams.stream_plan_movements(spark, feed.data_dir, feed.output)
    feed.deliver(late_rows)
    movements_df = streams.stream_plan_movements(spark, feed.data_dir, feed.output)
    assert_tables_equal(
        movements_df, expected_rows(awkward_dir, "stream_plan_movements")
    )


def test_plan_movements_handle_empty_batches_nulls_and_duplicate_ids(
    spark, empty_dir, tmp_path
):
    feed = FileFeed(tmp_path, "invoices", empty_dir)
    first = make_invoice(1, period="January 2024", plan="Silver")
    undated = make_invoice(2, period=None)
    null_customer_rows = [make_invoice(3, None, plan="Silver"), make_invoice(4, None)]
    arrivals = [
        ([], []),
        ([first, first, undated, undated], [(2, 1)]),
        (null_customer_rows, [(2, 1)]),
        ([first], [(2, 1)]),
    ]
    for batch, expected in arrivals:
        feed.deliver(batch)
        movements_df = streams.stream_plan_movements(spark, feed.data_dir, feed.output)
        assert rows(movements_df, "invoice_id", "plan_change") == expected


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_resent_invoices_are_deduplicated_across_batches_and_restarts(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    feed = FileFeed(tmp_path, "invoices", data_dir)
    source_rows = read_table_rows(data_dir, "invoices")
    for batch_index in range(3):
        feed.deliver(source_rows[batch_index::3])
        output_rows = rows(
            streams.stream_drop_resent_invoices(spark, feed.data_dir, feed.output)
        )

    def get_dedup_key(row: tuple) -> tuple:
        _, customer_id, _, _, _, period, *_ = row
        return row if customer_id is None or period is None else row[1:]

    input_rows = rows(
        make_arrow_table("invoices", source_rows), *schemas.INVOICE_EXPORT.names
    )
    assert set(output_rows) < set(input_rows)
    assert (
        len(output_rows)
        == len(set(map(get_dedup_key, output_rows)))
        == len(set(map(get_dedup_key, input_rows)))
    )


def test_streaming_pdf_ingest_matches_batch_ingest(spark, awkward_dir, tmp_path):
    feed = FileFeed(tmp_path, "invoice_files", awkward_dir)
    for batch_index in range(2):
        feed.deliver(read_table_rows(awkward_dir, "invoice_files")[batch_index::2])
        ingested_df = streams.stream_pdf_ingest(spark, feed.data_dir, feed.output)
    assert_tables_equal(ingested_df, documents.ingest_invoice_pdfs(spark, awkward_dir))


def test_file_stream_decodes_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    decoder = with_call_log(decode_plain, tmp_path / "calls")
    # The last file is intentionally not a valid PDF.
    input_files = {
        "a (1).pdf": make_invoice_pdf(),
        "b [old].pdf": make_invoice_pdf(),
        "c.pdf": b"<html>",
    }
    for file_index, (name, content) in enumerate(input_files.items()):
        (input_dir / name).write_bytes(content)
        os.utime(input_dir / name, (1.7e9 - file_index * 1e8,) * 2)
        files_df = stream_documents(spark, str(input_dir))
        invoices.start_pdf_ingest(
            files_df, output_dir, decoder=decoder
        ).awaitTermination()
    assert rows(
        invoices.read_ingested(spark, output_dir), "path", "customer_id", "error"
    ) == [
        ("a (1).pdf", "CUST0042", None),
        ("b [old].pdf", "CUST0042", None),
        ("c.pdf", None, "ValueError: the file is not a PDF"),
    ]
    assert len(calls(tmp_path / "calls")) == 3
