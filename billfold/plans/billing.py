"""Queries over the invoice table: events, revenue, plan changes and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billfold.jobs import corrections
from billfold.jobs.analytics import BillingTables
from billfold.operators import (
    accounts,
    audit,
    lifecycle,
    movements,
    plan_mix,
    retention,
    revenue,
    sketches,
    summaries,
)
from billfold.sources.filesystem import join
from billfold.sources.tables import read_invoices, split_by_arrival
from billfold.sources.versioned import store
from billfold.workspace import create_temp_dir


def billing_events(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Store every invoice with its period, plan movement and the customer's churn label."""
    tables = BillingTables.at(spark, output or create_temp_dir(spark, "events"))
    tables.store_events(read_invoices(spark, data_dir))
    return tables.events.read()


def restate_late_invoices(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    loaded_before: date = date(2024, 7, 1),
) -> DataFrame:
    """Store events as of `loaded_before`, merge late invoices and return the changed events."""
    initial_load, late_invoices = split_by_arrival(
        read_invoices(spark, data_dir), loaded_before
    )
    tables = BillingTables.at(spark, output or create_temp_dir(spark, "events"))
    tables.store_events(initial_load)
    previous_events = tables.events.read()
    corrections.merge_late_invoices(late_invoices, tables.events)
    return corrections.find_restated_events(previous_events, tables.events.read())


def merge_invoice_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    loaded_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Upsert an initial and a later batch, and return the latest invoice per customer-month."""
    output = output or create_temp_dir(spark, "corrections")
    for batch in split_by_arrival(read_invoices(spark, data_dir), loaded_before):
        corrections.merge_corrections(batch, output)
    return corrections.latest_invoices_table(spark, output).read().drop("received_at")


def chronological_ledger(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write all invoices sorted by customer and period, with a running total per customer."""
    ledger = audit.build_chronological_ledger(read_invoices(spark, data_dir))
    return store(ledger, join(output or create_temp_dir(spark, "ledger"), "ledger"))


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer's churn status based on the months since their last invoice."""
    return lifecycle.customer_churn(read_invoices(spark, data_dir))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean, count, maximum and minimum of each customer's bills."""
    return summaries.customer_revenue(read_invoices(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, revenue and mean bill per city."""
    return summaries.city_summary(read_invoices(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-billed customers per year and overall."""
    return summaries.top_customers_by_period(
        lifecycle.with_period(read_invoices(spark, data_dir))
    )


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's billed total and auto-selected measure, flagging the highest years."""
    return revenue.compare_yearly_measures(read_invoices(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and customer counts by city, plan and year, with all subtotals."""
    return revenue.revenue_cube(lifecycle.with_period(read_invoices(spark, data_dir)))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, tax and customer counts, with growth and year-to-date totals."""
    return revenue.monthly_revenue_trend(read_invoices(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month revenue change by type of customer activity."""
    return revenue.revenue_bridge(read_invoices(spark, data_dir))


def movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrade and downgrade events and the customers involved, per year and overall."""
    return movements.movement_counts(read_invoices(spark, data_dir))


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of plans, per year and overall."""
    return movements.transition_counts(read_invoices(spark, data_dir))


def plan_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's history into contiguous intervals on the same plan."""
    return movements.plan_spells(read_invoices(spark, data_dir))


def plan_change_bill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean bill in the three months before and after each plan change."""
    return movements.plan_change_bill_impact(read_invoices(spark, data_dir))


def billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months between a customer's invoices and flag gaps that count as churn."""
    return retention.find_billing_gaps(read_invoices(spark, data_dir))


def monthly_churn_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's point-in-time churn rate, without using later data."""
    return retention.monthly_churn_as_of(read_invoices(spark, data_dir))


def churn_by_city_and_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and revenue at risk by each customer's latest invoiced city and plan."""
    return retention.churn_by_city_and_plan(read_invoices(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and customer value for cohorts defined by first invoice month."""
    return retention.cohort_retention(read_invoices(spark, data_dir))


def city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who move between each pair of cities."""
    return retention.city_moves(read_invoices(spark, data_dir))


def plan_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the plan mix of current customers over the next 24 months."""
    return plan_mix.project_plan_mix(read_invoices(spark, data_dir))


def repeated_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer-months with multiple invoices and the revenue added by duplicates."""
    return audit.find_duplicate_billing(read_invoices(spark, data_dir))


def bill_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a customer was billed far above their recent baseline."""
    return audit.detect_bill_spikes(read_invoices(spark, data_dir))


def tax_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly tax shortfall from split tax lines and rates parsed as amounts."""
    return audit.audit_tax_rates(read_invoices(spark, data_dir))


def arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure invoice arrival lag, which shows how long a month's metrics keep changing."""
    return audit.arrival_lags(read_invoices(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that share a name and city, such as reopened accounts."""
    return accounts.find_linked_accounts(read_invoices(spark, data_dir))


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of bills for each city and plan."""
    return sketches.estimate_bill_quantiles(read_invoices(spark, data_dir))


def approx_city_users(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Estimate yearly and cumulative distinct customers per city from stored sketches."""
    yearly_sketches = sketches.city_user_sketches(
        lifecycle.with_period(read_invoices(spark, data_dir))
    )
    path = join(output or create_temp_dir(spark, "sketches"), "city_user_sketches")
    return sketches.estimate_city_users(store(yearly_sketches, path))
