"""Tests comparing sketches with exact counts and model predictions with held-out outcomes."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from billfold.plans import billing, predictions
from billfold.plans.catalog import load_duckdb_sql
from tests.helpers import (
    assert_good_clusters,
    assert_tables_equal,
    make_invoice,
    rows,
    run_sql,
    read_table_rows,
    write_tables,
)

DATED_INVOICES_SQL = f"""(SELECT *, max(time_index) OVER () - time_index AS age
             FROM ({load_duckdb_sql("dated_invoices")}))"""
CITY_USERS_SQL = f"""
    WITH known AS (FROM {DATED_INVOICES_SQL} WHERE COLUMNS('^(city|customer_id|billing_year)$') IS NOT NULL)
    SELECT city, billing_year, count(*) AS n, count(DISTINCT customer_id) AS users,
        (SELECT count(DISTINCT customer_id) FROM known b
         WHERE b.city = a.city AND b.billing_year <= a.billing_year) AS to_date
    FROM known a GROUP BY city, billing_year"""
BILLS_SQL = f"""
    SELECT city, plan, list(bill_due ORDER BY bill_due) AS bills FROM {DATED_INVOICES_SQL}
    WHERE city IS NOT NULL AND plan_rank IS NOT NULL AND bill_due IS NOT NULL GROUP BY ALL"""
OUTCOMES_SQL = {
    predictions.churn_prediction: f"""
        SELECT customer_id, min(age) FILTER (age >= 6) - 6 AS months_silent,
            min(age) >= 6 AS churned
        FROM {DATED_INVOICES_SQL} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING months_silent <= 5""",
    predictions.upgrade_propensity: f"""
        SELECT customer_id, last(plan ORDER BY invoice_id) FILTER (age = 6) AS plan,
            coalesce(max(plan_rank) FILTER (age < 6)
                > last(plan_rank ORDER BY invoice_id) FILTER (age = 6), false) AS upgraded
        FROM {DATED_INVOICES_SQL} WHERE customer_id IS NOT NULL GROUP BY 1
        HAVING last(plan_rank ORDER BY invoice_id) FILTER (age = 6) < 3""",
    predictions.next_bill_forecast: f"""
        SELECT customer_id, (sum(bill_due) FILTER (age = 1))::DECIMAL(28, 2) AS last_bill,
            (sum(bill_due) FILTER (age = 0))::DECIMAL(28, 2) AS actual_bill
        FROM {DATED_INVOICES_SQL} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING last_bill IS NOT NULL""",
    predictions.customer_segments: f"""
        SELECT customer_id, sum(bill_due)::DOUBLE / count(bill_due) AS avg_monthly_bill,
            count(bill_due) AS active_months, min(age) AS months_since_last_seen
        FROM {DATED_INVOICES_SQL} WHERE customer_id IS NOT NULL GROUP BY 1
        HAVING avg_monthly_bill > 0 AND months_since_last_seen IS NOT NULL""",
    predictions.learned_question_intent: r"""
        SELECT DISTINCT question_id,
            intent_label IS NOT NULL AND asked_at < '2025-02-12' AS in_training
        FROM questions WHERE regexp_matches(question, '[^ \t-\r]')""",
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_approx_city_users_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = rows(billing.approx_city_users(spark, data_dir))
    exact = rows(run_sql(data_dir, CITY_USERS_SQL))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_large_city_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    invoices = [
        make_invoice(i, f"CUST{i}", f"May {2023 + i % 2}") for i in range(40_000)
    ]
    with_duplicates = [
        row | {"invoice_id": -row["invoice_id"] - 1} for row in invoices[::-3]
    ] + invoices
    baseline = rows(
        billing.approx_city_users(
            spark, write_tables(tmp_path / "a", invoices=invoices)
        )
    )
    actual = rows(
        billing.approx_city_users(
            spark, write_tables(tmp_path / "b", invoices=with_duplicates)
        )
    )
    assert [row[3:] for row in baseline] == [row[3:] for row in actual]
    assert baseline[1][3:] == pytest.approx((20_000, 40_000), rel=0.04)


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    estimates = rows(billing.approx_bill_quantiles(spark, data_dir))
    exact = rows(run_sql(data_dir, BILLS_SQL))
    assert [row[:3] for row in estimates] == [
        (city, plan, len(bills)) for city, plan, bills in exact
    ]
    for (_, _, n, *quantiles), (_, _, bills) in zip(estimates, exact):
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, bill in enumerate(bills, start=1) if bill == value]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


@pytest.mark.parametrize("query", OUTCOMES_SQL)
def test_models_score_expected_rows_on_edge_case_data(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    assert_tables_equal(
        result_df.drop(result_df.columns[-1]), run_sql(awkward_dir, OUTCOMES_SQL[query])
    )
    assert result_df.toPandas().iloc[:, -1].notna().all()


def test_churn_model_outperforms_inactivity_baseline(spark, large_dir):
    scored = predictions.churn_prediction(spark, large_dir).toPandas()
    assert scored.churn_score.between(0, 1).all()
    model_auc = area_under_curve(scored.churned, scored.churn_score)
    assert model_auc > max(
        0.9, area_under_curve(scored.churned, scored.months_silent) + 0.02
    )


def test_upgrade_scores_rank_upgraders_higher(spark, large_dir):
    scored = predictions.upgrade_propensity(spark, large_dir).toPandas()
    assert scored.upgrade_score.between(0, 1).all()
    assert area_under_curve(scored.upgraded, scored.upgrade_score) >= 0.7


def test_forecast_outperforms_last_bill_baseline(spark, large_dir):
    forecasts_df = predictions.next_bill_forecast(spark, large_dir)
    bills = forecasts_df.drop("customer_id").toPandas().astype(float)
    assert np.isfinite(bills.forecast).all() and (bills.forecast >= 0).all()
    bills = bills[bills.actual_bill > 0]

    def compute_smape(predicted: pd.Series) -> float:
        return (
            (predicted - bills.actual_bill).abs()
            / (predicted.abs() + bills.actual_bill)
        ).mean()

    assert compute_smape(bills.forecast) < 0.9 * compute_smape(bills.last_bill)


@pytest.mark.parametrize(
    ("query", "held_out_months"),
    [
        (predictions.churn_prediction, 6),
        (predictions.upgrade_propensity, 6),
        (predictions.next_bill_forecast, 1),
    ],
)
def test_held_out_invoices_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, held_out_months
):
    history = run_sql(
        sample_dir, f"FROM {DATED_INVOICES_SQL} WHERE age >= {held_out_months}"
    ).to_pylist()
    latest = run_sql(
        sample_dir, f"FROM {DATED_INVOICES_SQL} WHERE age = 0 LIMIT 30"
    ).to_pylist()
    modified_holdout = [
        row | {"plan": "Platinum", "bill_due": Decimal(1)} for row in latest
    ]
    scores = [
        {row[0]: row[-1] for row in query(spark, data_dir).collect()}
        for data_dir in (
            sample_dir,
            write_tables(tmp_path, invoices=history + modified_holdout),
        )
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_segments_are_compact(spark, request, data):
    customers = predictions.customer_segments(
        spark, request.getfixturevalue(data)
    ).toPandas()
    log_features = np.log(customers[["avg_monthly_bill", "active_months"]])
    features = np.column_stack([log_features, customers.months_since_last_seen])
    assert_good_clusters(
        features / features.std(axis=0),
        customers.segment.to_numpy(),
        5,
        max_spread=0.45,
    )


@pytest.mark.parametrize(
    ("data", "accuracy"), [("sample_dir", 0.85), ("large_dir", 0.93)]
)
def test_intent_accuracy_on_held_out_questions(spark, request, data, accuracy):
    data_dir = request.getfixturevalue(data)
    labels = {
        row["question_id"]: row["intent_label"]
        for row in read_table_rows(data_dir, "questions")
    }
    held_out_df = predictions.learned_question_intent(spark, data_dir).where(
        "NOT in_training"
    )
    is_correct = [
        labels[i] == intent for i, _, intent in rows(held_out_df) if labels[i]
    ]
    assert np.mean(is_correct) >= accuracy


def test_intent_classifier_supports_many_classes(spark, tmp_path):
    labels = [first + second for first in "abcdefghijkl" for second in "abcdefghijkl"]
    labeled_questions = [
        {
            "question": f"about {label}",
            "intent_label": label,
            "asked_at": datetime(2025, month, 1),
        }
        for month in (1, 3)
        for label in labels
    ]
    questions = [
        question | {"question_id": n} for n, question in enumerate(labeled_questions)
    ]
    data_dir = write_tables(tmp_path, questions=questions)
    predictions_df = predictions.learned_question_intent(spark, data_dir)
    assert [intent for _, _, intent in rows(predictions_df)] == labels * 2


def test_models_handle_minimal_history(spark, tmp_path):
    periods = ["June 2024", "November 2024", "December 2024"]
    data_dir = write_tables(
        tmp_path,
        invoices=[make_invoice(i, period=period) for i, period in enumerate(periods)],
        questions=[
            {"question_id": 1, "question": "Hello", "asked_at": datetime(2025, 1, 1)}
        ],
    )
    assert rows(predictions.churn_prediction(spark, data_dir)) == [
        ("CUST1", 0, False, 0.5)
    ]
    assert rows(predictions.upgrade_propensity(spark, data_dir)) == [
        ("CUST1", "Gold", False, 0.5)
    ]
    assert predictions.next_bill_forecast(
        spark, data_dir
    ).first().forecast == pytest.approx(118)
    assert rows(predictions.customer_segments(spark, data_dir), "segment") == [(0,)]
    assert rows(predictions.learned_question_intent(spark, data_dir)) == [
        (1, False, "other")
    ]


def test_constant_bills_are_forecast_unchanged(spark, tmp_path):
    periods = [datetime(2024, month, 1).strftime("%B %Y") for month in range(1, 13)]
    data_dir = write_tables(
        tmp_path, invoices=[make_invoice(i, period=p) for i, p in enumerate(periods)]
    )
    assert rows(predictions.next_bill_forecast(spark, data_dir), "forecast") == [
        (pytest.approx(118),)
    ]
