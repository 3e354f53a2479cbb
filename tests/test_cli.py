"""End-to-end tests for CLI workflows, using synthetic invoices and questions."""

import json

import pytest

from billfold.cli import main
from billfold.plans.catalog import named_queries
from tests.helpers import make_invoice, rows, write_tables
from tests.pdfs import make_invoice_pdf


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_answers_questions_from_pdfs_end_to_end(spark, tmp_path, capsys):
    pdf_dir = tmp_path / "pdfs"
    store_dir = tmp_path / "store"
    pdf_dir.mkdir()
    (pdf_dir / "1.pdf").write_bytes(make_invoice_pdf(March="February", Gold="Silver"))
    (pdf_dir / "2.pdf").write_bytes(make_invoice_pdf())
    questions = ["How many upgraded in 2024?", "Tell me about New Delhi"]
    write_tables(
        tmp_path,
        ask_requests=[
            {"request_id": 1, "body": json.dumps({"question": questions[0]})}
        ],
    )
    questions_df = spark.createDataFrame(
        list(enumerate(questions)), "question_id long, question string"
    )
    questions_df.write.parquet(f"{tmp_path}/asked")

    run("refresh", pdf_dir, store_dir)
    assert "New Delhi" in capsys.readouterr().out
    run("answer", tmp_path / "asked", store_dir, store_dir / "index", store_dir)
    assert rows(
        spark.read.parquet(f"{store_dir}/answers/v*"), "question_id", "answer"
    ) == [
        (0, "1 customers upgraded in 2024."),
        (
            1,
            "City New Delhi has 1 users, generated total revenue 2832.00, "
            "with an average bill of 1416.00.",
        ),
    ]
    run(
        "respond",
        tmp_path / "ask_requests.parquet",
        store_dir,
        store_dir / "index",
        tmp_path / "box",
    )
    response = spark.read.json(f"{tmp_path}/box/responses/000001").first().response
    assert response.answer == "1 customers upgraded in 2024."


def test_ingested_csv_can_be_loaded(spark, tmp_path):
    pdf_dir = tmp_path / "pdfs"
    pdf_dir.mkdir()
    (pdf_dir / "1.pdf").write_bytes(make_invoice_pdf())
    run("ingest", pdf_dir, tmp_path / "out", "--single-file")
    run("load", tmp_path / "out/csv", tmp_path / "out")
    assert rows(spark.read.parquet(f"{tmp_path}/out/city_summary/v*")) == [
        ("New Delhi", 1, 1416, 1416)
    ]
    run("watch", pdf_dir, tmp_path / "watched")
    assert spark.read.parquet(f"{tmp_path}/watched/invoices").count() == 1


def test_merge_reindex_and_query(spark, tmp_path, capsys):
    write_tables(
        tmp_path, invoices=[make_invoice(1), make_invoice(2, period="May 2023")]
    )
    run("merge", tmp_path / "invoices.parquet", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out/latest_invoices/v*").count() == 2
    run("reindex", tmp_path / "invoices.parquet", tmp_path / "index")
    assert "insert" in capsys.readouterr().out
    run(
        "query",
        "total_revenue",
        tmp_path,
        "year=2023",
        "measure=auto",
        "--to",
        tmp_path / "result",
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [(18,)]


def test_lists_queries_and_rejects_unknown_names(capsys):
    run("list")
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(named_queries())
    with pytest.raises(SystemExit):
        run("query", "nonsense", "anywhere")
