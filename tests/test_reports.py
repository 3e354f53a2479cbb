"""Test each report on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pytest import approx

from billfold import settings
from billfold.plans import assistant, billing, documents, retrieval
from tests.helpers import configured, make_invoice, rows, write_tables

# The time index of December 2023, so that T + 1 is January 2024.
T = 2024 * 12
INVOICE_IDS = count()


def bill(
    customer: str | None, month: int, due=100, plan: str | None = "Gold", **overrides
) -> dict:
    """Build an invoice for month T + `month` with an auto-incrementing ID."""
    period = date(2024 + (month - 1) // 12, (month - 1) % 12 + 1, 1).strftime("%B %Y")
    amount = None if due is None else Decimal(due)
    return make_invoice(
        next(INVOICE_IDS), customer, period, plan, bill_due=amount, **overrides
    )


def make_bills(customer: str, *months: int) -> list[dict]:
    return [bill(customer, month) for month in months]


@pytest.fixture
def report(spark, tmp_path):
    def run(query, invoices=(), **tables) -> list[tuple]:
        return rows(
            query(spark, write_tables(tmp_path, invoices=list(invoices), **tables))
        )

    return run


def test_spike_must_exceed_3x_baseline_with_three_of_prior_six_months_billed(report):
    invoices = [*make_bills("spike", 1, 2, 4), bill("spike", 7, "300.01")]
    invoices += [
        *make_bills("just three times", 1, 2, 4),
        bill("just three times", 7, 300),
    ]
    invoices += [
        *make_bills("first month too old", 1, 2, 4),
        bill("first month too old", 8, 900),
    ]
    assert report(billing.bill_spikes, invoices) == [
        ("spike", T + 7, Decimal("300.01"), 3, 100, approx(3.0001))
    ]


def test_billing_gap_counts_as_churn_at_six_months(report):
    assert report(
        billing.billing_gaps, make_bills("A", 1, 2, 2, 8, 15) + make_bills("B", 3)
    ) == [
        ("A", T + 2, T + 8, 5, False),
        ("A", T + 8, T + 15, 6, True),
    ]


def test_customers_are_at_risk_for_five_months_in_their_latest_city_and_plan(report):
    invoices = [bill("churned", 1), bill("at risk", 2, 70), bill("current", 7)]
    invoices += [bill("moved", 6), bill("moved", 6, None, city="Agra")]
    invoices += [bill("no plan", 5), bill("no plan", 6, plan=None)]
    assert report(billing.churn_by_city_and_plan, invoices) == [
        ("Agra", "Gold", 1, 0, 0, 1, 0),
        ("Pune", "Gold", 3, 1, approx(1 / 3), 1, 70),
    ]


def test_city_moves_use_latest_city_per_month(report):
    history = [
        (1, "Pune"),
        (2, "Agra"),
        (3, None),
        (9, "Pune"),
        (10, "Goa"),
        (10, "Agra"),
    ]
    assert report(
        billing.city_moves, [bill("A", month, city=city) for month, city in history]
    ) == [
        ("Agra", "Pune", 1, 1, -1),
        ("Pune", "Agra", 2, 1, 1),
    ]


def test_cohort_retention_includes_months_without_invoices(report):
    invoices = make_bills("A", 1, 3, 3) + make_bills("B", 1) + make_bills("C", 3)
    assert report(billing.cohort_retention, invoices) == [
        (T + 1, 0, 2, 2, 1, 200, 100),
        (T + 1, 1, 2, 0, 0, 0, 100),
        (T + 1, 2, 2, 1, 0.5, 200, 200),
        (T + 3, 0, 1, 1, 1, 100, 100),
    ]


def test_customer_returning_in_sixth_month_is_not_churned(report):
    assert report(
        billing.monthly_churn_as_of, make_bills("A", 1, 7) + make_bills("B", 1, 8)
    ) == [
        (T + 1, 2, 2, 0, 0, 0, None),
        *((T + month, 2, 0, 0, 0, 0, 0) for month in range(2, 7)),
        (T + 7, 2, 0, 1, 1, 0, 0.5),
        (T + 8, 2, 0, 0, 0, 1, 0),
    ]


def test_ytd_revenue_resets_in_january_and_growth_from_zero_is_null(report):
    invoices = [bill("A", 1), bill("A", 12, 200), bill("A", 13), bill(None, 13, 50)]
    trend = report(billing.monthly_revenue_trend, invoices)
    assert len(trend) == 13
    assert trend[:2] + trend[-2:] == [
        (T + 1, 100, 18, 1, 100, None, None, 100),
        (T + 2, 0, 0, 0, None, -1, None, 100),
        (T + 12, 200, 18, 1, 200, None, None, 300),
        (T + 13, 150, 36, 1, 150, -0.25, 0.5, 150),
    ]


def test_plan_change_impact_compares_three_months_before_and_after(report):
    before = [
        bill("A", m, due, "Silver")
        for m, due in [(1, 999), (2, 100), (4, 50), (4, None)]
    ]
    plan_change = bill("A", 5, 777)
    assert report(
        billing.plan_change_bill_impact, [*before, plan_change, bill("A", 9, 999)]
    ) == [(plan_change["invoice_id"], "A", "Silver_to_Gold", T + 5, 2, 75, 0, None)]


def test_plan_without_outgoing_transitions_is_an_absorbing_state(report):
    invoices = [bill("A", 1, plan="Silver"), bill("A", 2, plan="Silver")]
    invoices += [bill("B", 1, plan="Silver"), bill("B", 2), bill("C", 3, plan="Bronze")]
    assert report(billing.plan_mix_projection, invoices) == [
        (months_ahead, state, approx(expected))
        for months_ahead in range(25)
        for state, expected in (
            ("Gold", 2 - 0.5**months_ahead),
            ("Platinum", 0),
            ("Silver", 0.5**months_ahead),
            ("Unbilled", 0),
        )
    ]


def test_plan_spells_span_gaps_and_are_case_sensitive(report):
    plans = [(1, "Gold"), (2, None), (9, "Gold"), (9, "gold"), (10, "Gold")]
    assert report(
        billing.plan_spells, [bill("A", month, plan=plan) for month, plan in plans]
    ) == [
        ("A", 1, "Gold", T + 1, T + 9, T + 9, 2, 200),
        ("A", 2, "gold", T + 9, T + 9, T + 10, 1, 100),
        ("A", 3, "Gold", T + 10, T + 10, None, 1, 100),
    ]


def test_duplicate_detection_is_null_safe_and_requires_exact_amounts(report):
    invoices = [bill("A", 1, due, city=None) for due in (100, 100, "100.01")] + [
        bill("A", 2)
    ]
    assert report(billing.repeated_billing, invoices) == [
        ("A", T + 1, 3, 2, Decimal("300.01"), 100, invoices[0]["invoice_id"])
    ]


@pytest.mark.parametrize("task_rows", ["20", "100000"])
def test_duplicate_counts_handle_hot_keys_nulls_and_repeated_ids(
    spark, report, task_rows
):
    skewed = [bill("bulk", 1, due, city=None) for due in (100, None, -5) * 20] + [
        bill("bulk", 2)
    ]
    with_nulls = [bill("blank", 1, None, None) for _ in range(2)]
    same_id = [bill("", 1)] * 3
    null_keys = [
        bill(None, 1),
        bill(None, 1),
        make_invoice(-1, period=None),
        make_invoice(-2, period=None),
    ]
    with configured(spark, {settings.TASK_ROWS: task_rows}):
        assert report(
            billing.repeated_billing, skewed + with_nulls + same_id + null_keys
        ) == [
            ("", T + 1, 3, 1, 300, 200, same_id[0]["invoice_id"]),
            ("blank", T + 1, 2, 1, 0, 0, with_nulls[0]["invoice_id"]),
            ("bulk", T + 1, 60, 3, 1900, 1805, skewed[0]["invoice_id"]),
        ]


def test_revenue_bridge_treats_null_amount_as_contraction_not_loss(report):
    invoices = [bill("A", 1), bill("A", 2, 130), bill("A", 3, None)]
    invoices += [bill("B", 1, 40), bill("B", 3, 7), bill("C", 3, 5), bill(None, 4)]
    assert report(billing.revenue_bridge, invoices) == [
        (T + 1, 0, 140, 0, 0, 0, 0, 140),
        (T + 2, 140, 0, 0, 30, 0, 40, 130),
        (T + 3, 130, 5, 7, 0, 130, 0, 12),
    ]


def test_revenue_cube_excludes_null_city_only_from_city_groupings(report):
    assert report(
        billing.revenue_cube, [bill("A", 1), bill("A", 2, 50, city=None)]
    ) == [
        (city, plan, year, *metrics)
        for city, metrics in ((None, (2, 1, 150, 75)), ("Pune", (1, 1, 100, 100)))
        for plan in (None, "Gold")
        for year in (None, 2024)
    ]


def test_full_tax_rate_allows_one_cent_tolerance(report):
    taxes = ["180", "180.01", "180.02", "90", "18"]
    invoices = [
        bill("A", 1, usage_charges=Decimal(1000), gst_amount=Decimal(tax))
        for tax in taxes
    ]
    assert report(billing.tax_rate_audit, invoices) == [(T + 1, 2, 1, 1, 1, 90 + 162)]


def test_arrival_lag_is_measured_in_calendar_months(report):
    arrivals = [
        datetime(2024, 1, 31, 23, 59),
        *[datetime(2024, 2, 1)] * 2,
        datetime(2025, 2, 1),
    ]
    assert report(
        billing.arrival_lags, [bill("A", 1, received_at=ts) for ts in arrivals]
    ) == [
        (0, 1, 100, 0.25),
        (1, 2, 200, 0.75),
        (13, 1, 100, 1),
    ]


def test_named_customers_are_deduplicated_in_mention_order(report):
    texts = {"CUST1": "one", "CUST2": "two", "CUST3": None}
    questions = ["xCUST2, CUST1, CUST2 and CUST3", "CUST12", "cust1"]
    assert report(
        retrieval.named_customer_context,
        questions=[
            {"question_id": n, "question": question}
            for n, question in enumerate(questions)
        ],
        index_vectors=[
            {"doc_id": f"customer:{key}", "text": text} for key, text in texts.items()
        ],
    ) == [(0, 3, 2, "two\none"), (1, 1, 0, "No relevant context found.")]


def test_coverage_deduplicates_retries_and_breaks_ties_lexicographically(report):
    records = [(1, "Top customer"), (1, "Top customer"), (2, "TOP CUSTOMER"), (3, " ")]
    records += [(4, "who upgraded"), (5, "any upgrade")]
    questions = [{"question_id": n, "question": question} for n, question in records]
    assert report(assistant.question_coverage_report, questions=questions) == [
        ("ANALYTICAL", "top_customer", 2, 0.5, 1, "top customer", 2),
        ("RAG", "movement", 2, 0.5, 2, "any upgrade", 1),
    ]


def test_reconciliation_reports_one_cent_discrepancy(report):
    printed = {
        "a": "CUST1 118.01",
        "b": "CUST1 108.00",
        "c": "CUST1 118.00",
        "d": "nobody 120.00",
    }
    template = "{}\nUsage Charges: 100.00\nGST: 18.00\nBill Due: {}"
    texts = [
        {"path": path, "text": template.format(*printed[path].split())}
        for path in printed
    ]
    assert report(documents.reconcile_printed_totals, invoice_texts=texts) == [
        ("a", "CUST1", 118, Decimal("118.01"), Decimal("0.01"), Decimal("-9.99")),
        ("b", "CUST1", 118, 108, -10, Decimal("-9.99")),
        ("d", None, 118, 120, 2, None),
    ]
