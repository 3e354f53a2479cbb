"""Billing aggregates by customer and by city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions import money, periods
from billfold.workspace import materialize


def customer_revenue(invoices: DataFrame) -> DataFrame:
    """Return the total, mean, count, maximum and minimum of each customer's bills.

    `active_months` counts invoices, not distinct months.
    """
    return (
        invoices.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            money.total("bill_due").alias("total_paid"),
            money.mean("bill_due").alias("avg_monthly_bill"),
            F.count("bill_due").alias("active_months"),
            F.max("bill_due").alias("max_bill"),
            F.min("bill_due").alias("min_bill"),
        )
    )


def city_totals(invoices: DataFrame) -> DataFrame:
    """Return the city summary plus `n_bills`, so the mean bill can be recomputed exactly."""
    return (
        invoices.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count_distinct("customer_id").alias("total_users"),
            money.total("bill_due").alias("total_revenue"),
            money.mean("bill_due").alias("avg_bill"),
            F.count("bill_due").alias("n_bills"),
        )
    )


def city_summary(invoices: DataFrame) -> DataFrame:
    """Return the customer count, revenue and mean bill per city.

    A customer who moves is counted in every city where they were billed.
    """
    return city_totals(invoices).select(*schemas.CITY_SUMMARY.names)


def build_city_and_customer_summaries(
    invoices: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute `city_totals` and `customer_revenue` in a single scan of the invoices."""
    partials = materialize(
        invoices.groupBy("city", "customer_id").agg(
            F.sum("bill_due").alias("billed"),
            F.count("bill_due").alias("n"),
            F.max("bill_due").alias("largest"),
            F.min("bill_due").alias("smallest"),
        )
    )
    bill_count = F.sum("n")
    min_max_aggs = (F.max("largest"), F.min("smallest"))
    shared_aggs = (
        money.total("billed"),
        money.ratio(F.sum("billed"), bill_count),
        bill_count,
    )
    cities = (
        partials.dropna(subset="city")
        .groupBy("city")
        .agg(F.count("customer_id"), *shared_aggs)
    )
    customers = (
        partials.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(*shared_aggs, *min_max_aggs)
    )
    return cities.toDF(*schemas.CITY_TOTALS.names), customers.toDF(
        *schemas.CUSTOMER_SUMMARY.names
    )


def list_cities(df: DataFrame) -> DataFrame:
    return df.select("city").dropna().distinct().orderBy("city")


def top_customers(summary: DataFrame, n: int = 1) -> DataFrame:
    """Return the top `n` customer summary rows by `total_paid`, breaking ties by lowest ID."""
    return summary.orderBy(F.desc("total_paid"), "customer_id").limit(n)


def top_customers_by_period(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` highest-billed customers per year and overall."""
    # Spark keeps only each task's top `n` rows before this shuffle, so no single task
    # receives all the rows of a period.
    rank_window = Window.partitionBy("period").orderBy(
        F.desc("total_paid"), "customer_id"
    )
    return (
        events.filter(F.col("customer_id").isNotNull())
        .withColumn("period", F.explode(periods.report_periods(F.col("billing_year"))))
        .groupBy("period", "customer_id")
        .agg(money.total("bill_due").alias("total_paid"))
        .select(
            "period",
            F.row_number().over(rank_window).alias("rank"),
            "customer_id",
            "total_paid",
        )
        .filter(F.col("rank") <= n)
    )
