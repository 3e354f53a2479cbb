"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import csv
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from billfold import schemas
from billfold.jobs import corrections, index, ingest, refresh
from billfold.jobs.analytics import BillingTables, city_overview
from billfold.models.embedders import HashingEmbedder
from billfold.models.pdf import decode_plain
from billfold.operators.lifecycle import billing_events
from billfold.plans import billing, documents, retrieval
from billfold.plans.catalog import load_duckdb_sql
from billfold.sources.tables import read_invoices, read_table
from billfold.sources.vector_store import read_vectors
from billfold.sources.versioned import VersionedTable
from tests.helpers import (
    assert_tables_equal,
    calls,
    with_call_log,
    expected_rows,
    make_df,
    make_invoice,
    rows,
    run_sql,
    stopped_at,
    read_table_rows,
    write_file_tree,
    write_tables,
)

CITY_OVERVIEW_SQL = f"""
    FROM ({load_duckdb_sql("city_summary")}) JOIN (
        SELECT city, count(*) FILTER (plan_change > 0) AS n_upgrades,
            count(*) FILTER (plan_change < 0) AS n_downgrades,
            count(DISTINCT customer_id) FILTER (is_churned) AS churned_users
        FROM ({load_duckdb_sql("billing_events")}) GROUP BY city) USING (city)"""


def stored(spark, table_dir: Path):
    """Read a versioned table that has only one version."""
    return spark.read.parquet(f"{table_dir}/v*")


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_ingest_extracts_fields_from_top_level_pdfs(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    expected_paths = {
        file["path"]
        for file in read_table_rows(data_dir, "invoice_files")
        if file["content"] and file["path"].endswith(".pdf")
        if "/" not in file["path"] and file["path"][0] not in "_."
    }
    texts = documents.extract_pdf_text(spark, data_dir).toArrow().to_pylist()
    texts = [text for text in texts if text["path"] in expected_paths]
    expected = expected_rows(
        write_tables(tmp_path, invoice_texts=texts), "extract_invoice_fields"
    )
    ingested = documents.ingest_invoice_pdfs(spark, data_dir)
    assert_tables_equal(ingested.drop("unreadable"), expected)
    assert dict(rows(ingested, "path", "unreadable")) == {
        t["path"]: t["unreadable"] for t in texts
    }


def test_reingesting_directory_writes_one_csv_record_per_file(
    spark, awkward_dir, tmp_path
):
    input_dir = write_file_tree(tmp_path / "in", awkward_dir)
    output = str(tmp_path / "out")
    ingest.ingest_invoices(spark, input_dir, output)
    decoder = with_call_log(decode_plain, tmp_path / "calls")
    ingested = ingest.ingest_invoices(
        spark, input_dir, output, decoder, single_file=True
    )

    assert_tables_equal(
        ingested.drop("error"), documents.ingest_invoice_pdfs(spark, awkward_dir)
    )
    assert all(
        bool(error) == unreadable
        for unreadable, error in rows(ingested, "unreadable", "error")
    )
    [file] = Path(output, "csv").glob("*.csv")
    header, *records = csv.reader(file.read_text().splitlines())
    assert header == schemas.INVOICE_FIELDS.names
    assert len(records) == ingested.count() == len(calls(tmp_path / "calls"))


def test_validation_routes_each_invoice_unchanged_to_one_table(
    spark, awkward_dir, tmp_path
):
    invoices = read_invoices(spark, awkward_dir)
    accepted, rejected = ingest.validate_invoices(invoices, str(tmp_path))
    assert_tables_equal(accepted.union(rejected.drop("reasons")), invoices)
    bad_schema_df = invoices.withColumn(
        "bill_due", invoices.bill_due.cast("double")
    ).drop("plan")
    with pytest.raises(ValueError, match="plan is missing.*bill_due is double"):
        ingest.validate_invoices(bad_schema_df, str(tmp_path))


def test_csv_load_writes_all_tables_regardless_of_line_order(
    spark, sample_dir, tmp_path
):
    lines = read_table_rows(sample_dir, "invoice_csv_lines")
    reversed_dir = write_tables(tmp_path / "backwards", invoice_csv_lines=lines[::-1])
    documents.billing_tables_from_csv(spark, sample_dir, str(tmp_path / "a"))
    documents.billing_tables_from_csv(spark, reversed_dir, str(tmp_path / "b"))
    assert_tables_equal(
        *[
            stored(spark, tmp_path / run / "billing_events").drop("invoice_id")
            for run in "ab"
        ]
    )

    records = expected_rows(sample_dir, "load_invoice_csv").to_pylist()
    valid_dir = write_tables(
        tmp_path / "loaded", invoices=[r for r in records if not r["bad_line"]]
    )
    for table, query in ("city_summary", "city_summary"), (
        "customer_summary",
        "customer_revenue",
    ):
        assert_tables_equal(
            stored(spark, tmp_path / "a" / table), expected_rows(valid_dir, query)
        )
    bad_lines = sorted(
        (r["file_name"], r["bad_line"]) for r in records if r["bad_line"]
    )
    assert rows(stored(spark, tmp_path / "a" / "malformed_records")) == bad_lines


def test_interrupted_refresh_resumes_without_decoding_again(
    spark, awkward_dir, tmp_path, tiny_tasks
):
    files = read_table(spark, awkward_dir, "invoice_files")
    output = str(tmp_path / "out")
    with stopped_at("customer_summary"):
        refresh.full_refresh(files, output)
    decoder = with_call_log(decode_plain, tmp_path / "calls")
    tables = refresh.full_refresh(files, output, decoder)
    assert calls(tmp_path / "calls") == []

    ingested = (
        documents.ingest_invoice_pdfs(spark, awkward_dir).toArrow().sort_by("path")
    )
    invoices = [row | {"invoice_id": i} for i, row in enumerate(ingested.to_pylist())]
    data_dir = write_tables(tmp_path / "expected", invoices=invoices)
    assert_tables_equal(city_overview(tables), run_sql(data_dir, CITY_OVERVIEW_SQL))
    indexed = read_vectors(spark, f"{output}/index").select(
        "doc_id", "kind", "entity_key", "text"
    )
    assert_tables_equal(indexed, expected_rows(data_dir, "summary_documents"))

    refresh.full_refresh(files, output, decoder)
    assert len(calls(tmp_path / "calls")) == len(ingested)


@pytest.mark.parametrize("split", [False, True])
def test_ledger_is_globally_sorted_across_part_files(
    spark, request, sample_dir, tmp_path, split
):
    if split:
        request.getfixturevalue("tiny_tasks")
    ledger = billing.chronological_ledger(spark, sample_dir, str(tmp_path))
    files = sorted(tmp_path.rglob("part-*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert positions == list(range(ledger.count()))
    assert (len(files) > 1) == split


@pytest.mark.parametrize("day", [date(2020, 1, 1), date(2023, 8, 1), date(2030, 1, 1)])
def test_merged_corrections_are_independent_of_cutoff_date(spark, awkward_dir, day):
    merged = billing.merge_invoice_corrections(spark, awkward_dir, loaded_before=day)
    assert_tables_equal(merged, expected_rows(awkward_dir, "merge_invoice_corrections"))


def test_interrupted_or_repeated_merge_counts_each_invoice_once(spark, tmp_path):
    output = str(tmp_path)
    latest = corrections.latest_invoices_table(spark, output)
    corrections.merge_corrections(make_df(spark, "invoices", [make_invoice(2)]), output)
    batch = make_df(
        spark,
        "invoices",
        [
            make_invoice(1),
            make_invoice(3, plan=None),
            make_invoice(4, period="Mar 2024"),
        ],
    )
    with stopped_at("latest_invoices"):
        corrections.merge_corrections(batch, output)
    assert rows(latest.read(), "invoice_id", "plan", "n_versions") == [(2, "Gold", 1)]
    for _ in range(2):
        corrections.merge_corrections(batch, output)
        assert rows(latest.read(), "invoice_id", "plan", "n_versions") == [(3, None, 3)]
    assert rows(
        corrections.unkeyed_invoices_table(spark, output).read(), "invoice_id"
    ) == [(4,)]


def test_restated_events_match_full_rebuild(spark, awkward_dir, tmp_path, tiny_tasks):
    billing.restate_late_invoices(spark, awkward_dir, str(tmp_path))
    events = BillingTables.at(spark, str(tmp_path)).events
    assert_tables_equal(events.read(), expected_rows(awkward_dir, "billing_events"))
    corrections.merge_late_invoices(read_invoices(spark, awkward_dir), events)
    assert_tables_equal(events.read(), expected_rows(awkward_dir, "billing_events"))


def test_late_invoice_rewrites_only_itself_and_its_successor(spark, tmp_path):
    initial = [
        make_invoice(1, period="January 2024"),
        make_invoice(2),
        make_invoice(3, period="May 2024"),
        make_invoice(4, "CUST2"),
    ]
    late = [
        make_invoice(5, period="February 2024", plan="Silver"),
        make_invoice(6, None),
    ]
    new_month = [make_invoice(7, "CUST3", "September 2024")]
    events = BillingTables.at(spark, str(tmp_path)).events
    written_ids = []
    for batch in (initial, late, new_month):
        corrections.merge_late_invoices(make_df(spark, "invoices", batch), events)
        written_ids.append(
            rows(spark.read.parquet(events.versions()[-1].path), "invoice_id")
        )
    assert written_ids[1] == [(2,), (5,), (6,)]
    assert_tables_equal(
        events.read(),
        billing_events(make_df(spark, "invoices", initial + late + new_month)),
    )


def test_merge_handles_nulls_and_duplicate_ids(spark, tmp_path):
    tables = BillingTables.at(spark, str(tmp_path))
    with_nulls = [
        make_invoice(1, period=None, plan="Silver"),
        make_invoice(2, None, "May 2024"),
    ]
    tables.store_events(make_df(spark, "invoices", with_nulls))
    duplicates = [
        make_invoice(3, period="January 2024"),
        make_invoice(3, period="January 2024"),
    ]
    with_existing_id = [make_invoice(1, period="December 2030")]
    for batch in (
        [],
        with_existing_id,
        [*duplicates, make_invoice(4, None, "July 2024", None)],
        duplicates,
    ):
        corrections.merge_late_invoices(
            make_df(spark, "invoices", batch), tables.events
        )
    columns = ("invoice_id", "prev_plan", "months_since_last_seen", "is_churned")
    assert rows(tables.events.read(), *columns) == [
        (1, "Gold", 6, True),
        (2, None, None, None),
        (3, None, 6, True),
        (3, "Gold", 6, True),
        (4, None, None, None),
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_index_assigns_ids_to_cities_then_customers(
    spark, request, tmp_path, tiny_tasks, data
):
    data_dir = request.getfixturevalue(data)
    index_df = retrieval.build_vector_index(spark, data_dir, str(tmp_path))
    summaries = rows(
        expected_rows(data_dir, "summary_documents"), "kind", "entity_key", "text"
    )
    assert rows(index_df, "kind", "entity_key", "text", "doc_id", "n_indexed") == [
        (*summary, f"doc_{i}", len(summaries)) for i, summary in enumerate(summaries)
    ]
    assert np.allclose(np.linalg.norm(rows(index_df, "embedding"), axis=2), 1)
    assert_tables_equal(
        retrieval.build_vector_index(spark, data_dir, str(tmp_path)), index_df
    )


def test_refresh_embeds_only_new_and_changed_documents(spark, tmp_path):
    path = str(tmp_path / "index")
    index.build_index(
        make_df(spark, "invoices", [make_invoice(1), make_invoice(2, "CUST2")]), path
    )
    invoices = make_df(
        spark, "invoices", [make_invoice(1), make_invoice(3, "CUST3", city=None)]
    )
    with stopped_at("index"):
        index.refresh_index(invoices, path)
    embedder = with_call_log(HashingEmbedder(), tmp_path / "calls")
    assert dict(rows(index.refresh_index(invoices, path, embedder))) == {
        "city:Pune": "update",
        "customer:CUST1": "keep",
        "customer:CUST2": "delete",
        "customer:CUST3": "insert",
    }
    assert (
        rows(index.refresh_index(invoices, path, embedder), "action") == [("keep",)] * 3
    )
    assert sum(map(len, calls(tmp_path / "calls"))) == 2


def test_vector_append_and_quarantine_are_idempotent(spark, awkward_dir, tmp_path):
    retrieval.append_vectors(spark, awkward_dir, str(tmp_path))
    rerun_df = retrieval.append_vectors(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(rerun_df, expected_rows(awkward_dir, "append_vectors"))
    rejected = VersionedTable(
        spark, f"{tmp_path}/rejected_offers", schemas.VECTOR_OFFERS
    ).read()
    incoming_ids = {
        (row["offer_id"],) for row in read_table_rows(awkward_dir, "incoming_vectors")
    }
    valid_ids = rows(expected_rows(awkward_dir, "valid_offers"), "offer_id")
    assert rows(rejected, "offer_id") == sorted(incoming_ids.difference(valid_ids))
