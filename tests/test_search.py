"""Tests for embedding, clustering and nearest-neighbour search against brute-force results."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from billfold.functions import distances as arithmetic
from billfold.jobs.index import read_cell_index
from billfold.models.hosted import HostedEmbedder
from billfold.operators import context, search
from billfold.operators.cells import CellIndex, make_hierarchical_assigner
from billfold.operators.inference import embed_text
from billfold.plans import retrieval
from billfold.sources.tables import read_table
from billfold.sources.vector_store import read_index, read_vectors
from tests.helpers import (
    assert_good_clusters,
    assert_tables_equal,
    calls,
    with_call_log,
    expected_rows,
    make_df,
    rows_by_key,
    rows,
    read_table_rows,
    get_valid_vectors,
    write_tables,
)


def check_hits_and_get_recall(
    hits: list[tuple], queries: dict, documents: dict
) -> float:
    """Check the order and distances of (query, rank, doc_id, distance) rows; return the recall."""
    doc_positions = {doc_id: i for i, doc_id in enumerate(documents)}
    vectors = np.array([*documents.values()])
    assert [hit[:2] for hit in hits] == [
        (query, rank) for query in queries for rank in range(1, 6)
    ]
    n_correct = 0
    for start in range(0, len(hits), 5):
        query = hits[start][0]
        distances = ((vectors - queries[query]) ** 2).sum(axis=1)
        if query in doc_positions:
            distances[doc_positions[query]] = np.inf
        top_k = [
            (distance, doc_id) for _, _, doc_id, distance in hits[start : start + 5]
        ]
        assert top_k == sorted(set(top_k))
        assert all(
            abs(distances[doc_positions[doc_id]] - distance) < 1e-9
            for distance, doc_id in top_k
        )
        kth_distance = np.partition(distances, 4)[4]
        n_correct += sum(distance <= kth_distance + 1e-9 for distance, _ in top_k)
    return n_correct / len(hits)


@pytest.mark.parametrize(
    "find", [search.nearest_documents, search.nearest_documents_approx]
)
def test_search_breaks_ties_by_id_and_returns_all_when_k_exceeds_store_size(
    spark, find
):
    embeddings = {"d": [-1, 0], "c": [0, -1], "b": [0, 1], "a": [1, 0]}
    vectors_df = make_df(
        spark,
        "index_vectors",
        [{"doc_id": d, "embedding": e} for d, e in embeddings.items()],
    )
    question_df = make_df(
        spark, "saved_questions", [{"question_id": 1, "embedding": [1, 0]}]
    )
    expected = [(1, 1, "a", 0), (1, 2, "b", 2), (1, 3, "c", 2), (1, 4, "d", 4)]
    assert rows(find(question_df, vectors_df, k=2, dimensions=2)) == expected[:2]
    assert rows(find(question_df, vectors_df, k=5, dimensions=2)) == expected


def test_missing_vector_store_returns_no_context(
    spark, awkward_dir, tmp_path, tiny_tasks
):
    questions_df = read_table(spark, awkward_dir, "saved_questions")
    context_df = context.retrieve_context(
        questions_df, read_vectors(spark, str(tmp_path / "absent"))
    )
    assert (
        rows(context_df, "n_hits", "context")
        == [(0, "No relevant context found.")] * questions_df.count()
    )


@pytest.mark.parametrize(
    "query", [retrieval.nearest_documents, retrieval.retrieval_hit_report]
)
def test_exact_search_without_broadcasting_questions(
    spark, sample_dir, tiny_tasks, query
):
    assert_tables_equal(
        query(spark, sample_dir), expected_rows(sample_dir, query.__name__)
    )


def test_probing_all_cells_matches_exact_search(spark, sample_dir):
    questions_df = read_table(spark, sample_dir, "saved_questions")
    hits_df = search.nearest_documents_approx(
        questions_df, read_index(spark, sample_dir), cells=9, probes=9
    )
    assert_tables_equal(hits_df, expected_rows(sample_dir, "nearest_documents"))


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_recall_for_questions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    questions = get_valid_vectors(read_table_rows(data_dir, "questions"), "question_id")
    documents = get_valid_vectors(read_table_rows(data_dir, "index_vectors"), "doc_id")
    hits = rows(retrieval.nearest_documents_approx(spark, data_dir))
    assert check_hits_and_get_recall(hits, questions, documents) >= 0.93


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_recall_for_similar_customers(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customer_rows = [
        row
        for row in read_table_rows(data_dir, "index_vectors")
        if row["kind"] == "customer"
    ]
    customers = get_valid_vectors(customer_rows, "doc_id")
    hits = rows(retrieval.similar_customers_approx(spark, data_dir))
    assert check_hits_and_get_recall(hits, customers, customers) >= 0.93


@pytest.mark.parametrize(
    "query", [retrieval.nearest_documents_approx, retrieval.train_index_cells]
)
def test_results_are_independent_of_row_order_and_task_size(
    spark, request, sample_dir, tmp_path, query
):
    expected = rows(query(spark, sample_dir))
    reversed_tables = {
        name: read_table_rows(sample_dir, name)[::-1]
        for name in ("questions", "index_vectors")
    }
    request.getfixturevalue("tiny_tasks")
    assert rows(query(spark, write_tables(tmp_path, **reversed_tables))) == expected


def test_cells_are_compact_and_stored_in_separate_partitions(
    spark, large_dir, tmp_path
):
    documents = get_valid_vectors(read_table_rows(large_dir, "index_vectors"), "doc_id")
    ids, cells, distances = zip(
        *rows(retrieval.train_index_cells(spark, large_dir, str(tmp_path)))
    )
    assert list(ids) == list(documents)
    vectors = np.array([*documents.values()])
    means = assert_good_clusters(
        vectors, np.array(cells), n_clusters=16, max_spread=0.7
    )
    assert np.allclose(
        distances, ((vectors - means[list(cells)]) ** 2).sum(axis=1), atol=1e-8
    )

    centroids_df = spark.read.parquet(f"{tmp_path}/cell_centres/*")
    assert np.allclose([centroid for _, centroid in rows(centroids_df)], means)
    assert spark.read.parquet(
        f"{tmp_path}/cell_vectors/*/cell=3"
    ).count() == cells.count(3)


def test_stored_index_search_reads_only_probed_cells(spark, sample_dir, tmp_path):
    cell_by_doc_id = dict(
        rows(
            retrieval.train_index_cells(spark, sample_dir, str(tmp_path)),
            "doc_id",
            "cell",
        )
    )
    index = read_cell_index(spark, str(tmp_path))
    document = read_table_rows(sample_dir, "index_vectors")[0]
    question_df = make_df(spark, "saved_questions", [document | {"question_id": 1}])
    # Corrupt the other cells' files so the search fails unless those partitions are pruned.
    for file in tmp_path.rglob("cell=*/*.parquet"):
        if file.parent.name != f"cell={cell_by_doc_id[document['doc_id']]}":
            file.write_bytes(b"ruined")
    hits = rows(search.search_cells(question_df, index, probes=1), "doc_id", "distance")
    assert len(hits) == 5 and (document["doc_id"], 0) in hits


def test_dense_cluster_is_split_across_cells(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 64))
    vectors[:1000] = 1 + vectors[:1000] / 1000
    documents = [
        {"doc_id": str(i), "embedding": v} for i, v in enumerate(vectors.tolist())
    ]
    index = CellIndex.build(make_df(spark, "index_vectors", documents))
    assert index.sizes.sum() == 3000 and index.sizes.max() < 300


def test_identical_vectors_are_assigned_to_same_cell(spark, awkward_dir):
    documents = get_valid_vectors(
        read_table_rows(awkward_dir, "index_vectors"), "doc_id"
    )
    cell_by_doc_id = dict(
        rows(retrieval.train_index_cells(spark, awkward_dir), "doc_id", "cell")
    )
    assert cell_by_doc_id.keys() == documents.keys()
    assignments = {
        (tuple(vector), cell_by_doc_id[doc_id]) for doc_id, vector in documents.items()
    }
    assert len(assignments) == len({vector for vector, _ in assignments})


def test_hierarchical_assigner_finds_nearest_centroid_with_fewer_comparisons(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    topics = rng.normal(size=(200, 64))
    points = topics[rng.integers(200, size=33_000)] + rng.normal(size=(33_000, 64))
    vectors, centroids = np.split(points, [1000])
    expected = arithmetic.nearest_row(vectors, centroids)
    assign = make_hierarchical_assigner(centroids)
    comparison_counts = []
    original_nearest = arithmetic.nearest

    def nearest_spy(left, right, k):
        comparison_counts.append(len(left) * len(right))
        return original_nearest(left, right, k)

    monkeypatch.setattr(arithmetic, "nearest", nearest_spy)
    assert (assign(vectors, centroids) == expected).mean() >= 0.99
    assert sum(comparison_counts) < len(vectors) * len(centroids) / 5


def test_searching_few_regions_preserves_recall_and_exact_results(
    spark, sample_dir, tiny_tasks, monkeypatch
):
    monkeypatch.setattr("billfold.operators.cells.REGION_CENTRES", 3)
    monkeypatch.setattr("billfold.operators.cells.REGIONS_SEARCHED", 1)
    questions_df = read_table(spark, sample_dir, "saved_questions")
    vectors_df = read_index(spark, sample_dir)
    expected = expected_rows(sample_dir, "nearest_documents")
    assert_tables_equal(search.nearest_documents(questions_df, vectors_df), expected)
    hits = rows(
        search.nearest_documents_approx(questions_df, vectors_df),
        "question_id",
        "doc_id",
    )
    assert len(set(hits) & set(rows(expected, "question_id", "doc_id"))) >= 0.95 * len(
        expected
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_embeddings_have_unit_norm_and_depend_only_on_text(spark, request, data):
    data_dir = request.getfixturevalue(data)
    texts = {
        row["question_id"]: row["question"]
        for row in read_table_rows(data_dir, "questions")
    }
    embedded = rows_by_key(retrieval.embed_questions(spark, data_dir))
    vector_by_text = {}
    assert embedded.keys() == texts.keys()
    for question_id, text in texts.items():
        _, is_embedded, vector = embedded[question_id].values()
        assert (
            is_embedded
            == (vector is not None)
            == bool((text or "").strip(" \t\n\v\f\r"))
        )
        if is_embedded:
            assert len(vector) == 64 and np.linalg.norm(vector) == pytest.approx(
                1, abs=1e-5
            )
            assert vector_by_text.setdefault(text, vector) == vector


def test_questions_with_same_intent_have_similar_embeddings(spark, sample_dir):
    embedded = rows_by_key(
        retrieval.embed_questions(spark, sample_dir).filter("embedded")
    )
    labelled = {
        row["question_id"]: (row["question"], row["intent_label"])
        for row in read_table_rows(sample_dir, "questions")
        if row["intent_label"] and row["question_id"] in embedded
    }
    texts, labels = np.array([*labelled.values()]).T
    vectors = np.array([embedded[question_id]["embedding"] for question_id in labelled])
    similarity = np.where(texts[:, None] == texts, -np.inf, vectors @ vectors.T)
    assert (labels[similarity.argmax(axis=1)] == labels).mean() >= 0.85


def test_offline_embedder_retrieves_customer_named_in_question(spark, sample_dir):
    billed_customers = {
        row["customer_id"] for row in read_table_rows(sample_dir, "invoices")
    }
    expected = {
        (row["question_id"], f"customer:{customer}")
        for row in read_table_rows(sample_dir, "questions")
        for customer in billed_customers.intersection(
            re.findall(r"CUST\d+", row["question"] or "")
        )
    }
    hits = rows(retrieval.search_summaries(spark, sample_dir), "question_id", "doc_id")
    assert len(expected.intersection(hits)) >= 0.9 * len(expected) > 0


def test_embedding_does_not_truncate_long_text(spark):
    texts_df = spark.createDataFrame(
        [("bill " * 9000 + suffix,) for suffix in ("Pune", "Agra")], "text string"
    )
    assert embed_text(texts_df).select("embedding").distinct().count() == 2


def test_custom_model_receives_bounded_deduplicated_batches(spark, tmp_path):
    texts_df = spark.createDataFrame(
        zip([*"abcdeab", " ", None]), "text string"
    ).coalesce(1)
    model = with_call_log(lambda batch: [[3, 4]] * len(batch), tmp_path / "calls")
    vectors = [
        vector
        for (vector,) in rows(embed_text(texts_df, model, batch_size=2), "embedding")
    ]
    assert vectors == [None] * 2 + [pytest.approx([0.6, 0.8])] * 7
    assert calls(tmp_path / "calls") == [["a", "b"], ["c", "d"], ["e"]]
    with pytest.raises(PythonException, match="zero or not finite"):
        embed_text(texts_df, lambda batch: [[0, 0]] * len(batch)).collect()


def test_summary_search_uses_hosted_model_embeddings(spark, awkward_dir, tmp_path):
    # Stub embeddings API: texts about the Taj Mahal or Agra get one vector, all others get another.
    def create(model, input, dimensions):
        about_agra = ["Taj Mahal" in text or "City Agra " in text for text in input]
        vectors = np.eye(dimensions)[np.array(about_agra, int)]
        items = [
            SimpleNamespace(index=i, embedding=vector)
            for i, vector in enumerate(vectors)
        ]
        return SimpleNamespace(data=items[::-1])

    embedder = HostedEmbedder(
        "any", lambda: SimpleNamespace(embeddings=SimpleNamespace(create=create))
    )
    data_dir = write_tables(
        tmp_path,
        invoices=read_table_rows(awkward_dir, "invoices"),
        questions=[{"question_id": 1, "question": "Bills near the Taj Mahal"}],
    )
    hits = rows(retrieval.search_summaries(spark, data_dir, embedder), "rank", "doc_id")
    assert len(hits) == 5 and hits[0] == (1, "city:Agra")
