"""Tests for vector index storage formats, embedding model checks and persisted search cells."""

import re
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest

from billfold import schemas, settings
from billfold.cli import main
from billfold.jobs import assistant, cell_search, index
from billfold.jobs.cell_search import CellSearch
from billfold.models.embedders import HashingEmbedder
from billfold.operators import search
from billfold.operators.corpus import build_city_documents, summary_documents
from billfold.operators.summaries import city_summary
from billfold.plans import assistant as assistant_plans
from billfold.plans import retrieval
from billfold.sources import vector_store
from billfold.sources.csv_files import read_summary_csv
from billfold.sources.tables import read_table
from billfold.sources.vector_store import append_vectors, read_index, read_vectors
from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    calls,
    configured,
    with_call_log,
    expected_rows,
    make_df,
    make_invoice,
    rows_by_key,
    rows,
    corrupt_partition,
    stopped_at,
    read_table_rows,
    get_valid_vectors,
    write_tables,
)
from tests.test_search import check_hits_and_get_recall

DOCUMENTS = [
    {
        "doc_id": f"{kind}:{n}",
        "kind": kind,
        "entity_key": str(n),
        "embedding": [n + 1.0] * 64,
    }
    for n, kind in enumerate(["city", "customer", "customer", None])
]
INITIAL_LOAD = [make_invoice(1), make_invoice(2, "CUST2")]
EXTENDED_LOAD = [*INITIAL_LOAD, make_invoice(3, "CUST0", city="Agra")]


@pytest.mark.parametrize("form", ["file", "folder", "partitioned", "store", "missing"])
def test_all_index_formats_are_readable_and_plain_parquet_rejects_writes(
    spark, tmp_path, form
):
    path = str(tmp_path / "index")
    expected = make_df(spark, "index_vectors", DOCUMENTS)
    if form == "file":
        pq.write_table(make_arrow_table("index_vectors", DOCUMENTS), path)
    elif form == "store":
        vector_store.create_if_absent(expected, path)
    elif form == "missing":
        expected = expected.limit(0)
    else:
        expected.write.partitionBy(*["kind"] * (form == "partitioned")).parquet(path)
    assert_tables_equal(
        read_vectors(spark, path).select(*schemas.VECTORS.names), expected
    )

    new_vectors = make_df(spark, "index_vectors", [{"doc_id": "new"}])
    version = vector_store.edition(spark, path)
    if form in ("store", "missing"):
        append_vectors(new_vectors, path)
        expected = expected.union(new_vectors)
    else:
        for write in partial(append_vectors, new_vectors), partial(
            index.refresh_index, new_vectors
        ):
            with pytest.raises(ValueError, match="plain Parquet"):
                write(path)
    assert_tables_equal(
        read_vectors(spark, path).select(*schemas.VECTORS.names), expected
    )
    assert (vector_store.edition(spark, path) == version) == (
        form not in ("store", "missing")
    )


def test_rebuild_adds_no_duplicates_and_rejects_conflicting_ids(spark, tmp_path):
    initial, extended = (
        make_df(spark, "invoices", load) for load in (INITIAL_LOAD, EXTENDED_LOAD)
    )
    keyed_path = str(tmp_path / "named")
    positional_path = str(tmp_path / "numbered")
    assert [
        index.build_index(invoices, keyed_path) for invoices in (initial, extended)
    ] == [3, 5]
    assert rows(read_vectors(spark, keyed_path), "doc_id") == rows(
        summary_documents(extended), "doc_id"
    )

    def build_positional_index(invoices, refresh=False) -> int:
        files = index.publish_summaries(invoices, str(tmp_path / "summaries"))
        return index.index_summary_files(
            spark, *files, positional_path, refresh=refresh, positional=True
        )

    assert build_positional_index(initial) == 3
    for rebuild in build_positional_index, partial(
        index.build_index, index=positional_path
    ):
        with pytest.raises(ValueError, match="does not fit the ids"):
            rebuild(extended)
    assert build_positional_index(extended, refresh=True) == 5


def test_cli_builds_index_from_city_and_customer_summary_files(spark, tmp_path):
    cities, customers, path = (
        str(tmp_path / name) for name in ("c.csv", "customers.csv", "index")
    )
    city_rows = [["Pune", 2, 236.0, 118.0]]
    pd.DataFrame(city_rows, columns=schemas.CITY_SUMMARY.names).to_csv(
        cities, index=False
    )
    customer_rows = [
        [f"CUST{n}", 118.0, 118.0, 1, 118.0, 117.99999999999999] for n in (1, 2)
    ]
    pd.DataFrame(customer_rows, columns=schemas.CUSTOMER_SUMMARY.names).to_csv(
        customers, index=False
    )
    main(["index", cities, customers, path])

    invoices = make_df(spark, "invoices", INITIAL_LOAD)
    expected = rows(summary_documents(invoices), "doc_id", "text")
    assert rows(read_vectors(spark, path), "doc_id", "text") == expected
    assert (
        rows(build_city_documents(city_summary(invoices)), "doc_id", "text")
        == expected[:1]
    )
    with pytest.raises(FileNotFoundError):
        read_summary_csv(spark, str(tmp_path), "customer")


def test_questions_use_the_index_embedding_model(spark, tmp_path):
    path = str(tmp_path / "index")
    invoices = make_df(spark, "invoices", EXTENDED_LOAD)
    index.build_index(invoices, path, HashingEmbedder(128))
    question_rows = [
        {"question_id": 1, "question": "What did CUST2 pay?", "embedding": [0.125] * 64}
    ]
    questions = make_df(spark, "saved_questions", question_rows)
    vectors = read_vectors(spark, path)
    answer = partial(assistant.retrieval_answers, output=str(tmp_path), k=1)
    assert (
        answer(questions, vectors).first().context.startswith("Customer with ID CUST2 ")
    )

    mismatched_calls = [
        lambda: answer(questions, vectors, embedder=HashingEmbedder(64)),
        lambda: search.nearest_documents(questions, vectors),
        lambda: append_vectors(make_df(spark, "index_vectors", DOCUMENTS), path),
        lambda: index.refresh_index(invoices, path, HashingEmbedder(64)),
    ]
    for call in mismatched_calls:
        with pytest.raises(ValueError, match="vectors of hashed-words/128"):
            call()
    with pytest.raises(ValueError, match="128 numbers"):
        answer(
            questions,
            make_df(spark, "index_vectors", [{"doc_id": "a", "embedding": [1] * 128}]),
        )
    with pytest.raises(ValueError, match="embedder is needed"):
        answer(questions.drop("embedding"), make_df(spark, "index_vectors", DOCUMENTS))


def test_refresh_replaces_external_embeddings(spark, tmp_path):
    path = str(tmp_path / "index")
    invoices = make_df(spark, "invoices", INITIAL_LOAD)
    documents = summary_documents(invoices).toArrow().to_pylist()
    external_vectors = [document | {"embedding": [1.0]} for document in documents]
    vector_store.create_if_absent(
        make_df(spark, "index_vectors", external_vectors), path
    )
    assert rows(index.refresh_index(invoices, path), "action") == [("keep",)] * 3
    assert [
        len(vector) for (vector,) in rows(read_vectors(spark, path), "embedding")
    ] == [64] * 3


@pytest.mark.parametrize(
    "query",
    [
        assistant_plans.hybrid_answers,
        assistant_plans.answer_ask_requests,
        assistant_plans.checked_answers,
        retrieval.search_summaries,
    ],
)
def test_broadcast_threshold_does_not_affect_results(spark, sample_dir, query):
    results = []
    for threshold in ("1", "100000"):
        with configured(spark, {settings.BROADCAST_QUERIES: threshold}):
            results.append(query(spark, sample_dir).toArrow())
    assert_tables_equal(*results)


@pytest.mark.parametrize(
    "query", [retrieval.nearest_documents, retrieval.retrieval_hit_report]
)
def test_results_are_exact_across_arrow_batches(spark, sample_dir, query):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_tables_equal(
            query(spark, sample_dir), expected_rows(sample_dir, query.__name__)
        )


def test_hashed_search_meets_recall_target_and_finds_named_customers(
    spark, large_dir, tmp_path
):
    results = retrieval.search_summaries(spark, large_dir, output=str(tmp_path))
    hits = rows(results, "question_id", "rank", "doc_id", "distance")
    documents = (
        spark.read.parquet(f"{tmp_path}/cells/documents/v*").toArrow().to_pylist()
    )
    documents = get_valid_vectors(documents, "doc_id")
    questions = retrieval.embed_questions(spark, large_dir).toArrow().to_pylist()
    assert (
        check_hits_and_get_recall(
            hits, get_valid_vectors(questions, "question_id"), documents
        )
        >= 0.8
    )

    expected_hits = {
        (row["question_id"], f"customer:{customer}")
        for row in read_table_rows(large_dir, "questions")
        for customer in re.findall(r"CUST\d+", row["question"] or "")
        if f"customer:{customer}" in documents
    }
    assert len(expected_hits & {(hit[0], hit[2]) for hit in hits}) >= 0.95 * len(
        expected_hits
    )
    cells = rows_by_key(spark.read.parquet(f"{tmp_path}/cells/directory/v*"))
    assert cells[0]["probes"] < len(cells) / 3


def test_rerun_skips_training_and_reads_only_probed_cells(
    spark, sample_dir, tmp_path, monkeypatch
):
    tables = {
        name: read_table_rows(sample_dir, name)
        for name in ("questions", "index_vectors")
    }
    data_dir = write_tables(tmp_path, **tables)
    output = str(tmp_path / "out")
    baseline = rows_by_key(assistant_plans.hybrid_answers(spark, data_dir, output))

    vectors = get_valid_vectors(tables["questions"], "question_id")
    question_id = next(i for i in vectors if baseline[i]["route"] == "RAG")
    question_rows = [
        row for row in tables["questions"] if row["question_id"] == question_id
    ]
    pq.write_table(
        make_arrow_table("questions", question_rows), tmp_path / "questions.parquet"
    )
    cells = spark.read.parquet(f"{output}/cells/directory/v*").collect()
    cells.sort(key=lambda cell: ((vectors[question_id] - cell.centre) ** 2).sum())
    for cell in cells[cells[0].probes :]:
        corrupt_partition(tmp_path, f"cell={cell.cell}")
    monkeypatch.delattr(cell_search, "file_documents")
    assert rows_by_key(assistant_plans.hybrid_answers(spark, data_dir, output)) == {
        question_id: baseline[question_id]
    }


def test_cell_index_updates_without_retraining_and_recovers_from_interruption(
    spark, sample_dir, tmp_path
):
    questions = read_table(spark, sample_dir, "saved_questions")
    vectors = read_index(spark, sample_dir)
    run_search = CellSearch(str(tmp_path), recall=1.0)
    (question_id, _, deleted_id, _), *_ = rows(run_search(questions, vectors))
    exact_match = questions.where(questions.question_id == question_id).selectExpr(
        "'twin' AS doc_id", "embedding"
    )
    updated = vectors.where(vectors.doc_id != deleted_id).unionByName(
        exact_match, allowMissingColumns=True
    )

    hits = rows(run_search(questions, updated))
    assert hits[0] == (question_id, 1, "twin", 0) and deleted_id not in {
        hit[2] for hit in hits
    }
    written = spark.read.parquet(f"{tmp_path}/documents/v*.changed.*")
    assert rows(written, "doc_id") == [(deleted_id,), ("twin",)]
    with stopped_at("directory"):
        run_search(questions, vectors)
    assert_tables_equal(
        run_search(questions, vectors), expected_rows(sample_dir, "nearest_documents")
    )


def test_request_job_embeds_each_document_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    embedder = with_call_log(HashingEmbedder(), tmp_path / "calls")
    embed_with_call_log = partial(assistant.embed_text, embedder=embedder)
    monkeypatch.setattr(assistant_plans, "embed_text", embed_with_call_log)
    assistant_plans.answer_ask_requests(spark, awkward_dir).collect()
    embedded = sorted((text,) for batch in calls(tmp_path / "calls") for text in batch)
    assert embedded == rows(expected_rows(awkward_dir, "summary_documents"), "text")


def test_rejects_cell_count_above_broadcast_limit(spark):
    documents = make_df(spark, "index_vectors", DOCUMENTS)
    with pytest.raises(ValueError, match="number of cells"):
        search.find_similar_documents(documents, cells=100_000)
