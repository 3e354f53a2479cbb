"""Revenue aggregations by year, by month and by every combination of city, plan and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import money, periods
from billfold.operators.months import (
    aggregate_customer_months,
    customer_month_window,
    filter_dated_invoices,
    fill_missing_months,
)
from billfold.operators.ordering import CUMULATIVE_FRAME

AUTO = "auto"
# Column name keywords used to auto-detect a revenue measure.
MEASURE_KEYWORDS = ("amount", "bill", "revenue", "paid")


def select_measure(
    df: DataFrame, measure: str = "bill_due", output_col: str = "measure"
) -> DataFrame:
    """Copy the revenue column to `output_col`.

    'auto' selects the first column whose name contains one of MEASURE_KEYWORDS. On billing events
    that is gst_amount, the tax, so pass the measure explicitly unless that is intended.
    """
    if measure == AUTO:
        matching_cols = [
            c
            for c in df.columns
            if any(keyword in c.lower() for keyword in MEASURE_KEYWORDS)
        ]
        expected = "a name that contains one of " + ", ".join(MEASURE_KEYWORDS)
    else:
        matching_cols = [c for c in df.columns if c == measure]
        expected = f"the name {measure}"
    if not matching_cols:
        raise ValueError(f"No revenue column: none of {df.columns} has {expected}")
    return df.withColumn(output_col, F.col(matching_cols[0]))


def filter_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Filter to one billing year, or keep all if `year` is None. Apply after computing plan history."""
    return df if year is None else df.filter(F.col("billing_year") == year)


def total_revenue(
    events: DataFrame, year: int | None, measure: str = "bill_due"
) -> DataFrame:
    """Return a single row with the year's total revenue, or 0 if nothing was billed."""
    year_events = filter_year(select_measure(events, measure), year)
    return year_events.agg(money.total("measure").alias("revenue"))


def revenue_by_year(events: DataFrame, measure: str = "bill_due") -> DataFrame:
    return (
        select_measure(events, measure)
        .filter(F.col("billing_year").isNotNull())
        .groupBy("billing_year")
        .agg(money.total("measure").alias("revenue"))
    )


def highest_revenue_year(events: DataFrame, measure: str = "bill_due") -> DataFrame:
    """Return the year with the highest revenue, breaking ties by earliest year."""
    return (
        revenue_by_year(events, measure)
        .orderBy(F.desc("revenue"), "billing_year")
        .limit(1)
    )


def is_best_year(revenue_col: str) -> Column:
    """Flag the row of a yearly table with the highest `revenue_col`, breaking ties by earliest year."""
    return F.row_number().over(Window.orderBy(F.desc(revenue_col), "billing_year")) == 1


def compare_yearly_measures(
    invoices: DataFrame, measure: str = "bill_due"
) -> DataFrame:
    """Compare yearly revenue by `measure` and the auto-detected measure, flagging each one's top year."""
    # The period column follows the amount columns in billing events, so it is never auto-detected.
    renamed = invoices.withColumnRenamed("billing_month", "period")
    with_measures = select_measure(select_measure(renamed, AUTO, "auto"), measure)
    return (
        with_measures.groupBy("period")
        .agg(
            F.count("*").alias("n"),
            F.sum("measure").alias("named"),
            F.sum("auto").alias("auto"),
        )
        .groupBy(periods.billing_year("period").alias("billing_year"))
        .agg(
            F.sum("n").alias("n_invoices"),
            money.total("named").alias("revenue"),
            money.total("auto").alias("auto_revenue"),
        )
        .dropna()
        .withColumn("is_best", is_best_year("revenue"))
        .withColumn("is_auto_best", is_best_year("auto_revenue"))
    )


def revenue_cube(events: DataFrame) -> DataFrame:
    """Aggregate invoices, customers and revenue over every grouping set of city, plan and year.

    A null dimension in the output means 'all values'. An invoice with a null dimension is
    excluded only from the grouping sets that use that column.
    """
    dimensions = ["city", "plan", "billing_year"]
    # Pre-aggregate by customer to reduce the row count before the cube multiplies it by eight.
    by_customer = events.groupBy(*dimensions, "customer_id").agg(
        F.count("*").alias("n_invoices"),
        F.sum("bill_due").alias("billed"),
        F.count("bill_due").alias("n_bills"),
    )
    null_count = sum(F.col(name).isNull().cast("int") for name in dimensions)
    return (
        by_customer.cube(*dimensions)
        .agg(
            F.sum("n_invoices").alias("n_invoices"),
            F.count_distinct("customer_id").alias("total_users"),
            money.total("billed").alias("total_revenue"),
            money.ratio(F.sum("billed"), F.sum("n_bills")).alias("avg_bill"),
            F.bit_count(F.grouping_id()).alias("rolled_up"),
        )
        .filter(null_count == F.col("rolled_up"))
        .drop("rolled_up")
    )


def monthly_revenue_trend(invoices: DataFrame) -> DataFrame:
    """Compute monthly revenue, tax and customer counts, with growth rates and year-to-date totals."""
    monthly = (
        filter_dated_invoices(invoices)
        .groupBy("time_index")
        .agg(
            money.total("bill_due").alias("revenue"),
            money.total("gst_amount").alias("tax"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    revenue = F.col("revenue")
    month_window = Window.orderBy("time_index")
    year = F.floor((F.col("time_index") - 1) / 12)
    ytd_window = month_window.partitionBy(year).rowsBetween(*CUMULATIVE_FRAME)

    def growth_rate(months_back: int) -> Column:
        prev_revenue = F.lag(revenue, months_back).over(month_window)
        return money.ratio(revenue - prev_revenue, prev_revenue)

    return fill_missing_months(monthly).withColumns(
        {
            "revenue_per_customer": money.ratio(revenue, F.col("n_customers")),
            "month_growth": growth_rate(1),
            "year_growth": growth_rate(12),
            "revenue_to_date": money.coalesce_zero(F.sum(revenue).over(ytd_window)),
        }
    )


def revenue_bridge(invoices: DataFrame) -> DataFrame:
    """Break down monthly revenue change into new, returning, expansion, contraction and lost revenue."""
    amount = F.col("amount")
    prev_amount = F.col("before")
    months_since_prev = F.col("apart")
    customer_months = aggregate_customer_months(
        invoices, amount=money.total("bill_due")
    ).withColumns(
        {
            "apart": F.col("time_index")
            - F.lag("time_index").over(customer_month_window()),
            "before": F.lag(amount).over(customer_month_window()),
        }
    )
    is_retained = months_since_prev == 1
    monthly = customer_months.groupBy("time_index").agg(
        money.total(F.when(months_since_prev.isNull(), amount)).alias("new_revenue"),
        money.total(F.when(months_since_prev > 1, amount)).alias("returning_revenue"),
        money.total(
            F.when(is_retained & (amount > prev_amount), amount - prev_amount)
        ).alias("expansion"),
        money.total(
            F.when(is_retained & (amount < prev_amount), prev_amount - amount)
        ).alias("contraction"),
        money.total(F.when(is_retained, prev_amount)).alias("retained"),
        money.total(amount).alias("closing"),
    )
    opening = money.coalesce_zero(F.lag("closing").over(Window.orderBy("time_index")))
    return fill_missing_months(monthly).select(
        "time_index",
        opening.alias("opening"),
        "new_revenue",
        "returning_revenue",
        "expansion",
        "contraction",
        money.coalesce_zero(opening - F.col("retained")).alias("lost_revenue"),
        "closing",
    )
