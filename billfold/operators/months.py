"""Helpers for monthly time series.

Years have four digits, so the row count of any monthly series is bounded. Windows over such
a series are safe regardless of invoice volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from billfold.functions import periods
from billfold.functions.expressions import with_columns_evaluated_once


def filter_dated_invoices(invoices: DataFrame, *required_columns: str) -> DataFrame:
    """Add `time_index` and keep invoices with a valid period and non-null `required_columns`."""
    indexed = with_columns_evaluated_once(
        invoices, time_index=periods.period_index("billing_month")
    )
    for column in ("time_index", *required_columns):
        indexed = indexed.filter(F.col(column).isNotNull())
    return indexed


def aggregate_customer_months(invoices: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per customer and invoiced month, with the named aggregates."""
    valid_invoices = filter_dated_invoices(invoices, "customer_id")
    if not aggregates:
        return valid_invoices.select("customer_id", "time_index").distinct()
    columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return valid_invoices.groupBy("customer_id", "time_index").agg(*columns)


def customer_month_window() -> WindowSpec:
    """Return the per-customer, month-ordered window for `aggregate_customer_months` output."""
    return Window.partitionBy("customer_id").orderBy("time_index")


def fill_missing_months(
    monthly: DataFrame, *series_keys: str, until: Column | None = None
) -> DataFrame:
    """Zero-fill the missing months in each series, extending it through `until` if given."""
    month = F.col("time_index")
    gap_end = F.lead(month).over(Window.partitionBy(*series_keys).orderBy(month)) - 1
    fill_end = F.coalesce(gap_end, month if until is None else until)
    metrics = [
        name for name in monthly.columns if name not in ("time_index", *series_keys)
    ]
    return (
        monthly.withColumn("_last", fill_end)
        .withColumn("_month", F.explode(F.sequence(month, "_last")))
        .withColumns(
            {
                name: F.when(F.col("_month") == month, F.col(name)).otherwise(0)
                for name in metrics
            }
        )
        .withColumn("time_index", F.col("_month"))
        .drop("_last", "_month")
    )
