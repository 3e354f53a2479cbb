"""Tests for events, summaries and answers against hand-computed results for ten invoices."""

import pytest

from billfold.functions.questions import EARLIER_ROUTING_PHRASES, tag_intent
from billfold.functions.text import normalize_text
from billfold.operators import answers, lifecycle, movements, revenue, summaries
from tests.helpers import make_df, make_invoice, rows_by_key, rows

HISTORY = [
    make_invoice(1, "CUST1", "December 2023", "Silver"),
    make_invoice(2, "CUST1", "January 2024", "Gold"),
    make_invoice(3, "CUST1", "December 2024", "Gold"),
    make_invoice(4, "CUST2", "February 2024", "Silver"),
    make_invoice(5, "CUST2", "June 2024", "Platinum", city="Agra"),
    make_invoice(6, "CUST3", "July 2024", "Gold", city="Agra"),
    make_invoice(7, "CUST3", "July 2024", "Silver", city="Agra"),
    make_invoice(8, "CUST4", "January 2023", "Bronze", city=None),
    make_invoice(9, "CUST4", "February 2023", "Gold", city=None),
    make_invoice(10, "CUST5", "Mar 2024", "Gold", city="Agra"),
]
UNSUPPORTED_ANSWER = "This analytical question is not supported yet."
# Synthetic cases: (question, CORRECTED_CONFIG answer, CLASSIC_CONFIG answer if different).
ANSWER_CASES = [
    (
        "Who upgraded in 2024",
        "2 customers upgraded in 2024.",
        "1 customers upgraded in 2024.",
    ),
    (
        "Upgrades silver→gold in 2024",
        "1 customers upgraded from silver to gold in 2024.",
    ),
    ("Who upgraded to gold from silver", "1 customers upgraded from silver to gold."),
    (
        "Who upgraded from silver to platinum",
        "1 customers upgraded from silver to platinum.",
        "0 customers upgraded from silver to platinum.",
    ),
    (
        "Who downgraded from gold to silver",
        "1 customers downgraded from gold to silver.",
        "1 customers downgraded from silver to gold.",
    ),
    (
        "Who upgraded from gold to silver",
        "0 customers upgraded from gold to silver.",
        "1 customers upgraded from silver to gold.",
    ),
    ("Top 5 upgrades", "2 customers upgraded.", "0 customers upgraded in 5."),
    (
        "Total revenue in 2024",
        "Total revenue in 2024 is 826.00",
        "Total revenue in 2024 is 126.00",
    ),
    ("Total revenue in 2024?", "Total revenue in 2024 is 826.00", UNSUPPORTED_ANSWER),
    ("Total revenue in 2030", "Total revenue in 2030 is 0.00"),
    (
        "Which year had the highest revenue",
        "The highest revenue was in 2024 with 826.00",
        "The highest revenue was in 2024 with 126.00",
    ),
    (
        "Top customer in 2023",
        "Customer ID CUST1 is the highest contributor with total payment of 354.00",
    ),
    ("How many are in the city list", "The cities are: Agra, Pune"),
    ("List all cities", "The cities are: Agra, Pune", UNSUPPORTED_ANSWER),
    ("How many customers churned", UNSUPPORTED_ANSWER),
    (None, UNSUPPORTED_ANSWER),
]


@pytest.fixture(scope="module")
def invoices(spark):
    return make_df(spark, "invoices", HISTORY[::-1])


@pytest.fixture(scope="module")
def events(invoices):
    return lifecycle.billing_events(invoices)


def ask(spark, *texts):
    return make_df(
        spark,
        "questions",
        [{"question_id": i, "question": t} for i, t in enumerate(texts)],
    )


def test_classifies_plan_movements(events):
    assert rows(events, "invoice_id", "plan_change", "movement_type", "transition") == [
        (1, None, "new_customer", "NONE_to_Silver"),
        (2, 1, "upgrade", "Silver_to_Gold"),
        (3, 0, "no_change", "Gold_to_Gold"),
        (4, None, "new_customer", "NONE_to_Silver"),
        (5, 2, "upgrade", "Silver_to_Platinum"),
        (6, None, "new_customer", "NONE_to_Gold"),
        (7, -1, "downgrade", "Gold_to_Silver"),
        (8, None, "new_customer", "NONE_to_Bronze"),
        (9, None, "new_customer", "Bronze_to_Gold"),
        (10, None, "new_customer", "NONE_to_Gold"),
    ]


def test_churn_starts_at_exactly_six_months(invoices):
    churn_df = lifecycle.customer_churn(invoices).drop("last_seen_time")
    assert rows(churn_df) == [
        ("CUST1", 0, False, 0),
        ("CUST2", 6, True, 1),
        ("CUST3", 5, False, 5 / 6),
        ("CUST4", 22, True, 1),
        ("CUST5", None, False, None),
    ]


def test_tiers_and_churn_gap_are_configurable(invoices):
    events = rows_by_key(
        lifecycle.billing_events(invoices, tiers=("Bronze", "Silver", "Gold"), gap=5)
    )
    assert events[9]["plan_change"] == 2
    assert events[6]["is_churned"]


def test_year_filter_applies_after_computing_movements(events):
    assert rows(movements.count_movements(events, "upgrade", 2024)) == [(2, 2)]
    assert rows(movements.count_movements(events, "upgrade", 2024, steps=1)) == [(1, 1)]
    with pytest.raises(ValueError, match="direction"):
        movements.count_movements(events, "sideways")


def test_counts_directed_and_undirected_transitions(events):
    count = movements.count_transitions
    assert rows(count(events, "silver", "GOLD")) == [(1, 1)]
    assert rows(count(events, "Silver", "Gold", directed=False)) == [(2, 2)]
    assert rows(count(events, "Silver", "Gold", direction="downgrade")) == [(0, 0)]


def test_auto_measure_selects_tax_column(events):
    assert rows(revenue.total_revenue(events, 2024)) == [(826,)]
    assert rows(revenue.total_revenue(events, 2024, measure="auto")) == [(126,)]
    assert rows(revenue.total_revenue(events, 2030)) == [(0,)]


@pytest.mark.parametrize("measure", ["auto", "bill_due"])
def test_missing_measure_column_raises(events, measure):
    with pytest.raises(ValueError, match="No revenue column"):
        revenue.select_measure(events.select("city"), measure)


def test_relocated_customer_counts_in_both_cities(invoices):
    assert rows(summaries.city_summary(invoices)) == [
        ("Agra", 3, 472, 118),
        ("Pune", 2, 472, 118),
    ]


def test_breaks_ties_by_earliest_year_and_smallest_id(spark):
    tied_invoices = [
        make_invoice(1, "CUST9", "May 2022"),
        make_invoice(2, "CUST10", "May 2021"),
    ]
    events = lifecycle.billing_events(make_df(spark, "invoices", tied_invoices))
    assert rows(revenue.highest_revenue_year(events)) == [(2021, 118)]
    top_customers_df = summaries.top_customers(summaries.customer_revenue(events))
    assert rows(top_customers_df, "customer_id") == [("CUST10",)]


def test_sorts_events_chronologically(events):
    sorted_events = lifecycle.sort_chronologically(events).collect()
    assert [event.invoice_id for event in sorted_events] == list(range(1, 11))


@pytest.mark.parametrize(
    ("reading", "column"), [(answers.CORRECTED_CONFIG, 1), (answers.CLASSIC_CONFIG, -1)]
)
def test_answers_with_corrected_and_classic_configs(spark, events, reading, column):
    answers_df = answers.answer_analytical_questions(
        ask(spark, *[row[0] for row in ANSWER_CASES]), events, reading
    )
    assert dict(rows(answers_df, "question", "answer")) == {
        row[0]: row[column] for row in ANSWER_CASES
    }


def test_routes_with_default_and_legacy_phrases(spark):
    questions_df = ask(
        spark, "HOW MANY", "how  many", "a specialist", "max revenue", " \n", None
    )
    routes_df = questions_df.select(
        tag_intent("question"), tag_intent("question", EARLIER_ROUTING_PHRASES)
    )
    assert routes_df.collect() == [
        ("ANALYTICAL", "ANALYTICAL"),
        ("RAG", "RAG"),
        ("RAG", "ANALYTICAL"),
        ("ANALYTICAL", "RAG"),
        (None, None),
        (None, None),
    ]


def test_normalizes_text(spark):
    expected = {
        "Top customer": "p cus mer",
        "Silver_to_Gold": "silver  gold",
        "t-o    a→b": "t o  a b",
        "\xa0\nİ ΟΔΟΣ\u3000": "i̇ οδος",
        "to": "",
        None: None,
    }
    normalized_df = ask(spark, *expected).select("question", normalize_text("question"))
    assert dict(normalized_df.collect()) == expected
