"""Customer retention, churn and reactivation metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import money
from billfold.operators.lifecycle import (
    CHURN_GAP,
    billing_periods,
    get_observation_end,
    with_recency,
)
from billfold.operators.months import (
    aggregate_customer_months,
    customer_month_window,
    filter_dated_invoices,
    fill_missing_months,
)
from billfold.operators.ordering import CUMULATIVE_FRAME


def find_billing_gaps(invoices: DataFrame, churn_gap: int = CHURN_GAP) -> DataFrame:
    """Find runs of missing months between a customer's invoices and flag those that count as churn."""
    months_missing = F.col("first_after") - F.col("last_before") - 1
    return (
        aggregate_customer_months(invoices)
        .select(
            "customer_id",
            F.col("time_index").alias("last_before"),
            F.lead("time_index").over(customer_month_window()).alias("first_after"),
        )
        .withColumns(
            {
                "months_missing": months_missing,
                "was_churned": months_missing >= churn_gap,
            }
        )
        .filter("months_missing > 0")
    )


def monthly_churn_as_of(invoices: DataFrame, churn_gap: int = CHURN_GAP) -> DataFrame:
    """Compute point-in-time churn for each month, using only the data available by then.

    Takes cumulative sums of state changes to avoid a cross join between customers
    and months.
    """
    month = F.col("time_index")
    customer_window = customer_month_window()
    since_prev = month - F.lag(month).over(customer_window)
    until_next = F.lead(month).over(customer_window) - month
    state_changes = aggregate_customer_months(invoices).select(
        month,
        since_prev.isNull().alias("joins"),
        (since_prev > churn_gap).alias("returns"),
        F.coalesce(until_next > churn_gap, F.lit(True)).alias("falls_silent"),
    )
    all_months = billing_periods(invoices).select(month).dropna()
    monthly = (
        state_changes.unionByName(all_months, allowMissingColumns=True)
        .groupBy(month)
        .agg(
            F.count_if("joins").alias("n_new"),
            F.count_if("returns").alias("n_won_back"),
            F.count_if("falls_silent").alias("n_last_seen"),
        )
    )
    month_window = Window.orderBy(month)
    cumulative_window = month_window.rowsBetween(*CUMULATIVE_FRAME)
    newly_churned = F.col("n_newly_churned")
    prev_active = F.lag(F.col("n_known") - F.col("n_churned")).over(month_window)
    return (
        fill_missing_months(monthly)
        .withColumn(
            "n_newly_churned", F.lag("n_last_seen", churn_gap, 0).over(month_window)
        )
        .select(
            month,
            F.sum("n_new").over(cumulative_window).alias("n_known"),
            "n_new",
            F.sum(newly_churned - F.col("n_won_back"))
            .over(cumulative_window)
            .alias("n_churned"),
            newly_churned,
            "n_won_back",
        )
        .withColumn("churn_rate", money.ratio(newly_churned, prev_active))
    )


def churn_by_city_and_plan(
    invoices: DataFrame, churn_gap: int = CHURN_GAP
) -> DataFrame:
    """Compute churn and at-risk revenue, grouped by each customer's latest city and plan."""
    latest_invoices = (
        filter_dated_invoices(invoices, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max(
                F.struct("time_index", "invoice_id", "city", "plan", "bill_due")
            ).alias("last")
        )
        .select("last.*")
        .withColumnRenamed("time_index", "last_seen_time")
        .dropna(subset=["city", "plan"])
    )
    months_inactive = F.col("months_since_last_seen")
    n_churned = F.count_if(months_inactive >= churn_gap)
    at_risk = months_inactive.between(1, churn_gap - 1)
    return (
        with_recency(latest_invoices, get_observation_end(billing_periods(invoices)))
        .groupBy("city", "plan")
        .agg(
            F.count("*").alias("n_customers"),
            n_churned.alias("n_churned"),
            money.ratio(n_churned, F.count("*")).alias("churn_rate"),
            F.count_if(at_risk).alias("n_at_risk"),
            money.total(F.when(at_risk, F.col("bill_due"))).alias("bills_at_risk"),
        )
    )


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first billing month."""
    monthly = (
        aggregate_customer_months(invoices, billed=F.sum("bill_due"))
        .withColumn(
            "cohort", F.min("time_index").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "time_index")
        .agg(F.count("*").alias("n_billed"), money.total("billed").alias("revenue"))
    )
    cohort_window = (
        Window.partitionBy("cohort")
        .orderBy("time_index")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    cohort_size = F.first("n_billed").over(cohort_window)
    last_month = F.max("time_index").over(Window.partitionBy())
    return fill_missing_months(monthly, "cohort", until=last_month).select(
        "cohort",
        (F.col("time_index") - F.col("cohort")).alias("age"),
        cohort_size.alias("cohort_size"),
        "n_billed",
        money.ratio(F.col("n_billed"), cohort_size).alias("retention"),
        "revenue",
        money.ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def city_moves(invoices: DataFrame) -> DataFrame:
    """Count moves between cities, based on each customer's last invoice in each billed month."""
    customer_months = aggregate_customer_months(
        invoices.filter(F.col("city").isNotNull()),
        to_city=F.max_by("city", "invoice_id"),
    )
    city_pair_window = Window.partitionBy(
        F.least("from_city", "to_city"), F.greatest("from_city", "to_city")
    )
    return (
        customer_months.withColumn(
            "from_city", F.lag("to_city").over(customer_month_window())
        )
        .filter(F.col("from_city") != F.col("to_city"))
        .groupBy("from_city", "to_city")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
        .withColumn(
            "net_moves", 2 * F.col("n_moves") - F.sum("n_moves").over(city_pair_window)
        )
    )
