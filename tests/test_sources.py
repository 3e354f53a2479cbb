"""Tests for folder, CSV, JSON request and stored table sources. Malformed inputs are synthetic."""

import csv
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from billfold import schemas
from billfold.jobs.ingest import export_invoices
from billfold.operators.extraction import build_file_inventory
from billfold.sources import csv_files, versioned
from billfold.sources.documents import PDF_GLOB, scan_documents
from billfold.sources.requests import parse_requests
from billfold.sources.vector_store import append_vectors, count_vectors, read_vectors
from tests.helpers import (
    assert_tables_equal,
    expected_rows,
    make_df,
    make_invoice,
    reference_parse_request,
    rows_by_key,
    rows,
    write_csv_folder,
    write_file_tree,
)

EDGE_CASE_TEXT = st.none() | st.text(
    st.sampled_from(",\"\\\n\r\t #'a\0é🙂\ufeff"), max_size=6
)
AMOUNTS = st.none() | st.decimals(
    "-9999999999999999.99", "9999999999999999.99", places=2
)


def test_directory_scan_matches_table_inventory(spark, awkward_dir, tmp_path):
    folder = write_file_tree(tmp_path / "in box [1]", awkward_dir)
    files_df = scan_documents(spark, folder, PDF_GLOB, recursive=True)
    assert_tables_equal(
        build_file_inventory(files_df),
        expected_rows(awkward_dir, "scan_invoice_folder"),
    )


def test_csv_directory_load_matches_table_load(spark, awkward_dir, tmp_path):
    records_df = csv_files.read_invoices_csv(
        spark, write_csv_folder(tmp_path, awkward_dir)
    )
    assert_tables_equal(records_df, expected_rows(awkward_dir, "load_invoice_csv"))


def test_csv_parser_validates_amounts_and_quoting(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.5E7": "15000000",
        "5.": "5",
        "0E99": "0",
    }
    amounts |= {
        "1e-999999999": "0",
        '"7"': "7",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid_amounts = [
        "9999999999999999.995",
        "1e999999999",
        "NaN",
        "1d",
        "0x1",
        "1 ",
        '"1',
        '"1"2',
        "1,2",
        ".",
    ]
    lines = [
        {"file_name": "part-0.csv", "line": f",,,,,,,{text}"}
        for text in [*amounts, *invalid_amounts]
    ]
    records_df = csv_files.parse_invoice_lines(
        make_df(spark, "invoice_csv_lines", lines)
    )
    expected = [(None, f",,,,,,,{text}") for text in sorted(invalid_amounts)]
    expected += [(amount, None) for amount in sorted(map(Decimal, amounts.values()))]
    assert rows(records_df, "bill_due", "bad_line") == expected


def test_csv_parser_handles_long_quoted_field(spark):
    name = 'a, "b" ' * 50_000
    lines = [
        {"file_name": "part-0.csv", "line": ',"' + name.replace('"', '""') + '",,,,,,'}
    ]
    records_df = csv_files.parse_invoice_lines(
        make_df(spark, "invoice_csv_lines", lines)
    )
    assert rows(records_df, "customer_name") == [(name,)]


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, AMOUNTS), min_size=40),
    st.booleans(),
)
def test_export_round_trips_values(spark, tmp_path_factory, values, single_file):
    invoices = [
        make_invoice(i, customer, city=city, bill_due=due)
        for i, (customer, city, due) in enumerate(values)
    ]
    folder = str(tmp_path_factory.mktemp("export"))
    exported_df = export_invoices(
        make_df(spark, "invoices", invoices), folder, single_file
    )
    assert rows(exported_df, "invoice_id", "customer_id", "city", "bill_due") == [
        (i, customer or None, city or None, due)
        for i, (customer, city, due) in enumerate(values)
    ]


def test_export_round_trips_special_characters(spark, tmp_path):
    names = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product(',"\\\n\r #a\0', repeat=n)
    ]
    invoices = [make_invoice(i, customer_name=name) for i, name in enumerate(names)]
    exported_df = export_invoices(make_df(spark, "invoices", invoices), str(tmp_path))
    assert rows(exported_df, "invoice_id", "customer_name") == list(enumerate(names))


def test_export_overwrites_previous_export(spark, tmp_path):
    invoices_df = make_df(
        spark, "invoices", [make_invoice(i) for i in range(9)]
    ).repartition(3)
    export_invoices(invoices_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 3
    export_invoices(invoices_df, str(tmp_path), single_file=True)
    [file] = tmp_path.glob("*.csv")
    header, *records = csv.reader(file.read_text().splitlines())
    assert header == schemas.INVOICE_EXPORT.names
    assert [record[-1] for record in records] == ["118.00"] * 9


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            csv_files.write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_request_parsing_matches_strict_json_parser(spark):
    json_fragments = [
        '"hi"',
        '" \\u00e9\\n"',
        '"\\ud83d\\ude42"',
        '"2024"',
        '"null"',
        '"\xa0"',
        '""',
        '" "',
    ]
    json_fragments += [
        "2024",
        "null",
        "true",
        '["a"]',
        '{"a":"b"}',
        '{"a":1,"a":2}',
        "1e999",
        "NaN",
        "01",
    ]
    json_fragments += [
        "'a'",
        '"\\x"',
        '"a\nb"',
        '"open',
        '"a",',
        '"a" /* c */',
        '"a","question":"b"',
    ]
    json_fragments += [
        '"a","question":null',
        '1,"question":"b"',
        '{"a":1,"a":2},"question":"b"',
    ]
    json_fragments += [
        '"a","x":{"k":1,"k":[2]}',
        '"a","x":"\\q"',
        '"a","x":[1,]',
        '"a","seal":{}',
    ]
    json_fragments += [
        '"a","question":{"a":1,"a":2}',
        '"{}","question":{}',
        '"\\":" , "x" : ":"',
    ]
    bodies = [f'{{"question":{fragment}}}' for fragment in json_fragments]
    valid_body = bodies[0]
    bodies += [
        None,
        "",
        "{}",
        "null",
        "7",
        '"hi"',
        f"[{valid_body}]",
        f" {valid_body}\n",
        f"\v{valid_body}",
    ]
    bodies += [
        f"\ufeff{valid_body}",
        f"{valid_body} x",
        f"{valid_body}{valid_body}",
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
        f"{valid_body}}}",
    ]
    bodies += [
        '{"Question":"a"}',
        '{"qu\\u0065stion":"a"}',
        '{"x":{"question":"a"}}',
        '{question:"a"}',
    ]
    requests = [{"request_id": i, "body": body} for i, body in enumerate(bodies)]
    parsed = rows_by_key(parse_requests(make_df(spark, "ask_requests", requests)))
    actual = {row["body"]: (row["status"], row["question"]) for row in parsed.values()}
    assert actual == {body: reference_parse_request(body) for body in bodies}


@pytest.fixture
def table(spark, tmp_path):
    schema = schemas.schema(id=schemas.LONG, value=schemas.TEXT)
    return versioned.VersionedTable(
        spark, str(tmp_path / "table [a]"), schema, key=["id"]
    )


def numbered(spark, start: int, end: int, value):
    return spark.range(start, end, numPartitions=2).withColumn(
        "value", F.lit(value).cast("string")
    )


def test_versioned_table_reads_latest_write_per_key(spark, table):
    assert rows(table.read()) == []
    table.replace(numbered(spark, 0, 3, "first"))
    snapshot_df = table.read()
    table.upsert(numbered(spark, 2, 4, None), deletes=spark.range(2))
    table.append(numbered(spark, 0, 1, "back"))
    assert rows(table.read()) == [(0, "back"), (2, None), (3, None)]
    assert rows(snapshot_df, "value") == [("first",)] * 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(numbered(spark, 0, 2, "old"))
    fail_on_last_row = F.when(F.col("id") < 99, "new").otherwise(
        F.raise_error(F.lit("stopped"))
    )
    for write in (table.replace, table.upsert, table.append):
        with pytest.raises(PySparkException, match="stopped"):
            write(numbered(spark, 0, 100, fail_on_last_row))
        assert rows(table.read()) == [(0, "old"), (1, "old")]
    table.upsert(numbered(spark, 1, 2, "new"))
    assert rows(table.read()) == [(0, "old"), (1, "new")]


def test_versions_are_compacted_and_labelled_upserts_are_idempotent(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    for batch_id in range(3):
        table.upsert(numbered(spark, batch_id, 3, batch_id), label=f"batch-{batch_id}")
    table.upsert(numbered(spark, 0, 3, "replayed"), label="batch-2")
    assert rows(table.read()) == [(0, "0"), (1, "1"), (2, "2")]
    assert table.versions()[-1].kind == versioned.FULL
    assert len(table.obsolete_folders()) == 3


def test_append_vectors_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    path = str(tmp_path / "index")
    assert rows(count_vectors(read_vectors(spark, path))) == [(0,)]
    append_vectors(
        make_df(spark, "index_vectors", [{"doc_id": "a", "text": "old"}]), path
    )
    mtimes = {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}
    incoming_df = make_df(
        spark, "index_vectors", [{"doc_id": doc_id, "text": "new"} for doc_id in "ab"]
    )
    append_vectors(incoming_df, path)
    append_vectors(incoming_df, path)
    assert rows(read_vectors(spark, path), "doc_id", "text") == [
        ("a", "old"),
        ("b", "new"),
    ]
    assert {file: file.stat().st_mtime_ns for file in mtimes} == mtimes
