"""Forecast each customer's next monthly bill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import money
from billfold.functions.tiers import plan_rank
from billfold.learning.linear import clip, fit_ridge_regression
from billfold.operators.lifecycle import billing_periods, collect_observation_end
from billfold.operators.months import aggregate_customer_months, customer_month_window
from billfold.workspace import materialize

# Log-scale clipping bound, so that outliers (one-off spikes, double billing) don't distort the fit.
TYPICAL_VARIATION = 0.2


def next_bill_forecast(invoices: DataFrame) -> DataFrame:
    """Forecast the final month from earlier months and return it alongside the actual bill.

    The baseline is the median of the last three months, which is robust to a single outlier.
    A regression on all earlier months estimates how much of the recent drift to add to it.
    """
    month = F.col("time_index")
    window = customer_month_window()
    end_month = F.lit(collect_observation_end(billing_periods(invoices))).cast("int")
    customer_months = aggregate_customer_months(
        invoices.filter(F.col("bill_due").isNotNull()),
        last_bill=F.sum("bill_due"),
        n_bills=F.count("*"),
        size=F.log1p(F.abs(money.mean("bill_due"))),
        rank=F.max_by(plan_rank("plan"), "invoice_id"),
    )
    # Backfill a lag from the following month if it is missing or was on a different plan.
    log_bills = [F.col("size")]
    bill_counts = [F.col("n_bills")]
    for lag in (1, 2):
        plan_changed = F.lag("rank", lag).over(window) != F.col("rank")
        lagged_log_bill = F.when(plan_changed, None).otherwise(
            F.lag("size", lag).over(window)
        )
        log_bills.append(F.coalesce(lagged_log_bill, log_bills[-1]))
        bill_counts.append(
            F.coalesce(F.lag("n_bills", lag).over(window), bill_counts[-1])
        )
    drifts = {
        f"drift_{i}": clip(x - _median(*log_bills), TYPICAL_VARIATION)
        for i, x in enumerate(log_bills)
    }
    is_billed_next_month = F.lead(month).over(window) == month + 1

    examples = materialize(
        customer_months.withColumns(drifts)
        .withColumn("base", _median(*log_bills) + F.log(_median(*bill_counts)))
        .withColumn(
            "actual_bill",
            F.when(is_billed_next_month, F.lead("last_bill").over(window)),
        )
        .select("customer_id", month, "last_bill", "actual_bill", "base", *drifts)
        .filter(month < end_month)
    )
    train_df = examples.filter(
        (month < end_month - 1) & (F.col("actual_bill") > 0)
    ).withColumn(
        "surprise", clip(F.log1p("actual_bill") - F.col("base"), TYPICAL_VARIATION)
    )
    forecast = F.expm1(
        F.col("base") + fit_ridge_regression(train_df, list(drifts), "surprise")
    )
    return (
        examples.filter(month == end_month - 1)
        .withColumn("forecast", F.greatest(forecast, F.lit(0.0)))
        .select("customer_id", "last_bill", "actual_bill", "forecast")
    )


def _median(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
