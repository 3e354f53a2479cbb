"""Tests that skew handling spreads hot keys across tasks without changing results."""

from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from billfold import settings, workspace
from billfold.operators import audit, lifecycle, ordering, search
from billfold.operators.accounts import connected_components
from billfold.operators.cells import CellIndex
from billfold.operators.skew import lookup_join
from billfold.plans import assistant, billing, documents, retrieval
from billfold.sources.tables import read_invoices
from tests.helpers import (
    assert_tables_equal,
    configured,
    make_df,
    make_invoice,
    rows,
    collect_task_metrics,
)

SKEWED_KEYS = st.sampled_from(
    [None, None, "", "hot", "hot", "hot", "hot2", "a", "b", "é", "🙂", "\uffff"]
)
SMALL_INTS = st.none() | st.integers(0, 3)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@hypothesis_settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.tuples(SKEWED_KEYS, SMALL_INTS, SMALL_INTS), min_size=120),
    st.integers(1, 4),
)
def test_sliced_windows_match_native_windows(spark, values, partitions):
    data = [(key, period, i, value) for i, (key, period, value) in enumerate(values)]
    schema = "key string, period int, id long, value int"
    df = spark.createDataFrame(data, schema).coalesce(partitions)
    amount = F.coalesce("value", F.lit(0))
    window = Window.partitionBy("key").orderBy("period", "id")
    expected = df.withColumns(
        {
            "position": F.count("*").over(Window.orderBy("key", "period", "id")) - 1,
            "before": F.lag("value").over(window),
            "after": F.lead("value").over(window),
            "so_far": F.sum(amount).over(window),
            "top": F.max("value").over(Window.partitionBy("key")),
        }
    )
    with configured(spark, {settings.TASK_ROWS: "1"}):
        history = ordering.History.of(df, "key", ["period", "id"], ranged=True)
    assert history.cuts.points
    actual = history.with_values(
        ordering.with_row_index(df, ["key", "period", "id"], "position", history.cuts),
        before=ordering.lag_value("value"),
        after=ordering.lead_value("value"),
        so_far=ordering.running_sum(amount),
        top=ordering.max_value("value"),
    )
    assert_tables_equal(actual.select(*expected.columns), expected)


@pytest.fixture
def lopsided(spark):
    """Yield 90,000 skewed rows: one third share a hot key and one third have a null key."""
    key = F.when(F.col("id") % 3 == 0, "bulk").when(
        F.col("id") % 3 == 1, F.hex(F.col("id") % 999)
    )
    with configured(spark, {settings.TASK_ROWS: "1000"}):
        yield spark.range(90_000).select("id", key.alias("key"))


def test_hot_keys_are_split_across_window_partitions(lopsided):
    history = ordering.History.of(lopsided, "key", ["id"])
    assert set(history.long_keys) == {None, "bulk"}
    sizes = history.sliced(lopsided).groupBy(ordering.SLICE_COLUMN, "key").count()
    assert sizes.agg(F.max("count")).first()[0] < 6_000


def test_hot_keys_are_split_across_join_tasks(spark, lopsided):
    totals = lopsided.groupBy("key").count()
    join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, join_conf | {"spark.sql.shuffle.partitions": "32"}):
        joined = lookup_join(lopsided, totals, ["key"], spread_by="id")
        task_sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in task_sizes) < 12_000
    assert_tables_equal(joined, lopsided.join(totals, "key", "left"))


def test_salts_from_history_balance_skewed_join(spark, lopsided):
    totals = lopsided.groupBy("key").count()
    join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, join_conf | {"spark.sql.shuffle.partitions": "32"}):
        salts = ordering.History.of(lopsided, "key", ["id"]).salts_by_hash(spark)
        joined = lookup_join(
            lopsided, totals, ["key"], spread_by="id", salts_by_hash=salts
        )
        task_sizes = (
            joined.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
        )
    assert max(size for _, size in task_sizes) < 12_000
    assert_tables_equal(joined, lopsided.join(totals, "key", "left"))


def test_find_duplicate_billing_shuffles_each_invoice_once(spark, tmp_path):
    invoices = make_df(
        spark, "invoices", [make_invoice(n, f"CUST{n % 900}") for n in range(1000)]
    )
    metrics = collect_task_metrics(
        spark, tmp_path, lambda: audit.find_duplicate_billing(invoices).collect()
    )
    assert 0 < metrics.shuffled < 1100


@pytest.mark.parametrize("n_amounts", [1, 2000])
def test_skewed_customer_month_is_split_across_tasks(
    spark, tmp_path, tiny_tasks, n_amounts
):
    invoices = [make_invoice(n, bill_due=Decimal(n % n_amounts)) for n in range(2000)]
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        report = audit.find_duplicate_billing(make_df(spark, "invoices", invoices))
        assert (
            collect_task_metrics(spark, tmp_path, report.collect).most_in_a_task < 500
        )
    assert rows(report, "n_invoices", "n_distinct") == [(2000, n_amounts)]


def make_search_tables(spark, query_vectors: np.ndarray, doc_vectors: np.ndarray):
    questions = [
        {"question_id": i, "embedding": v} for i, v in enumerate(query_vectors.tolist())
    ]
    vectors = [
        {"doc_id": f"{i:04}", "embedding": v}
        for i, v in enumerate(doc_vectors.tolist())
    ]
    return make_df(spark, "saved_questions", questions), make_df(
        spark, "index_vectors", vectors
    )


def test_extra_probes_add_little_shuffle_volume(spark):
    questions, vectors = make_search_tables(
        spark, *np.random.default_rng(0).normal(size=(2, 1000, 64))
    )
    index = CellIndex.build(vectors, 100)
    with configured(spark, {settings.TASK_ROWS: "4000"}):
        low_probe_df, high_probe_df = (
            search.search_cells(questions, index, probes=n) for n in (10, 80)
        )
        assert (
            0
            < count_shuffled_rows(high_probe_df)
            < 1.2 * count_shuffled_rows(low_probe_df)
        )


@pytest.mark.parametrize(("probes", "k"), [(1, 40), (7, 5)])
def test_sharded_search_matches_brute_force_over_probed_cells(
    spark, tiny_tasks, probes, k
):
    # Integer coordinates produce many distance ties among both documents and centroids.
    rng = np.random.default_rng(0)
    query_vectors, doc_vectors = rng.integers(3, size=(2, 600, 6)).astype(float)
    centroids = doc_vectors[:30]
    cells = np.r_[np.full(300, 4), rng.integers(29, size=300)]
    questions, vectors = make_search_tables(spark, query_vectors, doc_vectors)
    assigned_df = vectors.withColumn(
        "cell", F.lit(cells.tolist())[F.col("doc_id").cast("int")]
    )
    sizes = np.bincount(cells, minlength=30)
    expected = []
    for i, vector in enumerate(query_vectors):
        order = np.argsort(((centroids - vector) ** 2).sum(axis=1), kind="stable")
        order = order[sizes[order] > 0]
        probed_cells = order[
            : max(probes, np.searchsorted(sizes[order].cumsum(), k) + 1)
        ]
        candidates = np.flatnonzero(np.isin(cells, probed_cells))
        hits = sorted(
            zip(((doc_vectors[candidates] - vector) ** 2).sum(axis=1), candidates)
        )[:k]
        expected += [
            (i, rank, f"{d:04}", distance) for rank, (distance, d) in enumerate(hits, 1)
        ]
    index = CellIndex(assigned_df, centroids, sizes)
    assert (
        rows(search.search_cells(questions, index, k, dimensions=6, probes=probes))
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    # Multiplication modulo a prime gives a deterministic permutation of 1 to 210.
    chain = [step * 89 % 211 for step in range(1, 211)]
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1300)],
        (7, 7),
        (500, 500),
    ]
    roots = connected_components(spark.createDataFrame(edges, "node int, parent int"))
    expected = [(node, 1) for node in range(2, 211)]
    assert rows(roots) == expected + [
        (node, 1000) for node in [*range(1001, 1300), 2000]
    ]


@pytest.mark.parametrize(
    "query",
    [
        billing.customer_churn,
        billing.transition_counts,
        billing.monthly_churn_as_of,
        billing.cohort_retention,
        billing.plan_mix_projection,
        documents.extraction_miss_report,
        retrieval.summary_documents,
        assistant.analytical_answers,
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    for operator in ("Python", "Arrow", "Cartesian", "NestedLoop"):
        assert operator not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(billing.customer_revenue(spark, sample_dir))
    assert "ReadSchema: struct<customer_id:string,bill_due:decimal(18,2)>" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_analytical_answers_scan_invoices_at_most_three_times(
    spark, sample_dir, tiny_tasks
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(assistant.analytical_answers(spark, sample_dir))
    assert 0 < plan.count("invoices.parquet") <= 3


def test_unused_history_columns_are_pruned_from_plan(spark, sample_dir, tiny_tasks):
    events = lifecycle.billing_events(read_invoices(spark, sample_dir))
    assert "BroadcastHashJoin" in physical_plan(events)
    assert "Exchange" not in physical_plan(
        events.select("city", "billing_year", "bill_due")
    )


@pytest.mark.parametrize("query", [billing.top_customers, retrieval.nearest_documents])
def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_intermediate_tables_use_configured_shared_directory(spark, tmp_path):
    cluster_session = SimpleNamespace(
        conf={workspace.CHECKPOINT_DIR: "hdfs:///shared"},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    assert workspace.get_shared_dir(cluster_session) == "hdfs:///shared"
    cluster_session.conf.clear()
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_shared_dir(cluster_session)
    shared_dir = workspace.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in file
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )
