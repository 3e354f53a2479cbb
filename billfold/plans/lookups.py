"""Simple lookup queries over the invoices and the vector index."""

from pyspark.sql import DataFrame, SparkSession

from billfold.functions.tiers import UPGRADE
from billfold.operators import lifecycle, movements, revenue, summaries
from billfold.sources import vector_store
from billfold.sources.tables import read_invoices


def count_movements(
    spark: SparkSession,
    data_dir: str,
    direction: str = UPGRADE,
    year: int | None = None,
) -> DataFrame:
    """Count upgrades or downgrades and the customers involved."""
    events = lifecycle.billing_events(read_invoices(spark, data_dir))
    return movements.count_movements(events, direction, year)


def count_transitions(
    spark: SparkSession,
    data_dir: str,
    from_plan: str = "Silver",
    to_plan: str = "Gold",
    year: int | None = None,
) -> DataFrame:
    """Count transitions from `from_plan` to `to_plan` and the customers involved."""
    events = lifecycle.billing_events(read_invoices(spark, data_dir))
    return movements.count_transitions(events, from_plan, to_plan, year)


def total_revenue(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    measure: str = "bill_due",
) -> DataFrame:
    """Return the total revenue for `year`, or for all years if it is None."""
    events = lifecycle.with_period(read_invoices(spark, data_dir)).drop("billing_month")
    return revenue.total_revenue(events, year, measure)


def highest_revenue_year(
    spark: SparkSession, data_dir: str, measure: str = "bill_due"
) -> DataFrame:
    """Return the year with the highest revenue."""
    events = lifecycle.with_period(read_invoices(spark, data_dir)).drop("billing_month")
    return revenue.highest_revenue_year(events, measure)


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cities, sorted by name."""
    return summaries.list_cities(read_invoices(spark, data_dir))


def observation_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last billed month, which is the reference point for churn."""
    return lifecycle.get_observation_end(
        lifecycle.billing_periods(read_invoices(spark, data_dir))
    )


def attach_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's churn label onto the source invoices."""
    invoices = read_invoices(spark, data_dir)
    churn = lifecycle.customer_churn(invoices)
    return lifecycle.attach_churn(invoices, churn).select(
        *invoices.columns, *churn.columns[1:]
    )


def sort_chronologically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the billing period into month and year, and sort invoices by customer and period."""
    invoices = lifecycle.split_billing_period(read_invoices(spark, data_dir))
    return lifecycle.sort_chronologically(invoices)


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in the vector index."""
    return vector_store.count_vectors(vector_store.read_index(spark, data_dir))
