"""Invoice audits: data validation, duplicate billing, bill spikes and a chronological ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions import money, periods
from billfold.functions.tiers import TIERS
from billfold.operators.lifecycle import (
    INVOICE_ORDER,
    split_billing_period,
    with_period_order,
)
from billfold.operators.months import (
    aggregate_customer_months,
    customer_month_window,
    filter_dated_invoices,
)
from billfold.operators.ordering import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    History,
    running_sum,
    with_row_index,
)
from billfold.operators.skew import find_hot_keys

CENT = Decimal("0.01")
CUSTOMER_MONTH_KEY = ("customer_id", "time_index")
# Invoices for the same customer and month are duplicates if all other fields match.
CONTENT_COLUMNS = [
    name
    for name in schemas.INVOICE_FIELDS.names
    if name not in ("customer_id", "billing_month")
]


def with_validation_result(invoices: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed checks, and an `accepted` flag."""
    schemas.require_schema(invoices, schemas.INVOICES)
    usage = F.col("usage_charges")
    tax = F.col("gst_amount")
    due = F.col("bill_due")
    checks = {
        "customer_id": F.col("customer_id").rlike(r"\ACUST[0-9]+\z"),
        "city": F.col("city") != "",
        "plan": F.col("plan").isin(*TIERS),
        "year": periods.billing_year("billing_month").isNotNull(),
        "month": periods.month_number("billing_month").isNotNull(),
        "amount": (usage >= 0) & (tax >= 0) & (due >= 0),
        "total": F.coalesce(usage + tax == due, F.lit(True)),
    }
    failed_checks = [
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    ]
    validated = invoices.withColumn("reasons", F.concat_ws(",", *failed_checks))
    return validated.withColumn("accepted", F.col("reasons") == "")


def find_duplicate_billing(invoices: DataFrame) -> DataFrame:
    """Find customer-months with multiple invoices, and the amount overbilled by exact duplicates.

    A single shuffle by customer and month detects and sums the duplicates. Skewed customers, with
    a month too large for one task, are pre-aggregated by invoice content. These hot keys are found
    by sampling, which does not affect the result.
    """
    dated_invoices = filter_dated_invoices(invoices, "customer_id").select(
        "invoice_id", *CUSTOMER_MONTH_KEY, *CONTENT_COLUMNS
    )
    hot_keys = find_hot_keys(dated_invoices, CUSTOMER_MONTH_KEY, "invoice_id")
    is_skewed = F.col("customer_id").isin({key.customer_id for key in hot_keys})
    deduplicated_total = F.sum(F.when(F.col("is_first"), F.col("bill_due")))
    return (
        _flag_duplicates(dated_invoices.filter(~is_skewed))
        .unionByName(_group_duplicates(dated_invoices.filter(is_skewed)))
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            F.sum("n_copies").alias("n_invoices"),
            F.count_if("is_first").alias("n_distinct"),
            money.total("all_copies").alias("billed"),
            money.coalesce_zero(F.sum("all_copies") - deduplicated_total).alias(
                "billed_again"
            ),
            F.min("invoice_id").alias("first_invoice_id"),
        )
        .filter("n_invoices > 1")
    )


def _group_duplicates(invoices: DataFrame) -> DataFrame:
    """Aggregate each set of identical invoices into one row with their count and total."""
    return invoices.groupBy(*CUSTOMER_MONTH_KEY, *CONTENT_COLUMNS).agg(
        F.count("*").alias("n_copies"),
        F.sum("bill_due").alias("all_copies"),
        F.min("invoice_id").alias("invoice_id"),
        F.lit(True).alias("is_first"),
    )


def _flag_duplicates(invoices: DataFrame) -> DataFrame:
    """Keep customer-months with multiple invoices, setting `is_first` once per distinct invoice."""
    month_window = Window.partitionBy(*CUSTOMER_MONTH_KEY).orderBy(*CONTENT_COLUMNS)
    return (
        invoices.withColumn(
            "in_month", F.count("*").over(month_window.rowsBetween(*UNBOUNDED_FRAME))
        )
        .filter("in_month > 1")
        .withColumn(
            "is_first", F.row_number().over(month_window) == F.rank().over(month_window)
        )
        .withColumns({"n_copies": F.lit(1), "all_copies": F.col("bill_due")})
        .drop("in_month")
    )


def detect_bill_spikes(
    invoices: DataFrame, factor: int = 3, lookback: int = 6, min_months: int = 3
) -> DataFrame:
    """Find months billed above `factor` times the customer's mean in the prior `lookback` months."""
    lookback_window = customer_month_window().rangeBetween(-lookback, -1)
    billed = F.col("billed")
    n_prior = F.col("n_earlier")
    prior_total = F.col("earlier")
    return (
        aggregate_customer_months(
            invoices.filter(F.col("bill_due").isNotNull()), billed=F.sum("bill_due")
        )
        .withColumn("n_earlier", F.count("*").over(lookback_window).cast("int"))
        .withColumn("earlier", F.sum(billed).over(lookback_window))
        .filter(
            (n_prior >= min_months)
            & (prior_total > 0)
            & (billed * n_prior > prior_total * factor)
        )
        .withColumn("usual_bill", money.ratio(prior_total, n_prior))
        .withColumn("ratio", money.ratio(billed, F.col("usual_bill")))
        .drop("earlier")
    )


def audit_tax_rates(invoices: DataFrame, rate: Decimal = Decimal("0.18")) -> DataFrame:
    """Count invoices per month whose tax is the full amount, half of it, or the printed rate.

    Half the tax means that only one of two tax lines was parsed; a tax equal to the rate means
    that '18.00%' was parsed as the amount. `tax_shortfall` is the tax missed by those two errors.
    """
    tax = F.col("gst_amount")
    expected_tax = F.round(F.col("usage_charges") * rate, 2)
    finding = (
        F.when(F.abs(tax - expected_tax) <= CENT, "full")
        .when(F.abs(tax * 2 - expected_tax) <= 2 * CENT, "half")
        .when(tax.isin(rate * 100, rate * 50), "rate_as_tax")
        .otherwise("other")
    )
    finding_types = ("full", "half", "rate_as_tax", "other")
    is_parse_error = F.col("finding").isin("half", "rate_as_tax")
    return (
        filter_dated_invoices(invoices, "usage_charges", "gst_amount")
        .withColumn("finding", finding)
        .groupBy("time_index")
        .agg(
            *[
                F.count_if(F.col("finding") == name).alias(f"n_{name}")
                for name in finding_types
            ],
            money.total(F.when(is_parse_error, expected_tax - tax)).alias(
                "tax_shortfall"
            ),
        )
    )


def arrival_lags(invoices: DataFrame) -> DataFrame:
    """Group invoices by calendar months from billing period to arrival, with a cumulative share."""
    lag_window = Window.orderBy("months_late")
    cumulative_count, total_count = (
        F.sum("n_invoices").over(lag_window.rowsBetween(*frame))
        for frame in (CUMULATIVE_FRAME, UNBOUNDED_FRAME)
    )
    return (
        filter_dated_invoices(invoices)
        .groupBy(
            periods.months_until("received_at", F.col("time_index")).alias(
                "months_late"
            )
        )
        .agg(F.count("*").alias("n_invoices"), money.total("bill_due").alias("revenue"))
        .withColumn("share_arrived", money.ratio(cumulative_count, total_count))
    )


def build_chronological_ledger(invoices: DataFrame) -> DataFrame:
    """Number all invoices in customer and period order, and add a running total per customer.

    The output partitions follow the same order.
    """
    customer = F.col("customer_id")
    # The prefix makes invoices with a null customer_id sort last in ascending order.
    account_key = F.coalesce(F.concat(F.lit("0"), customer), F.lit("1"))
    keyed_invoices = with_period_order(split_billing_period(invoices)).withColumn(
        "account", account_key
    )
    history = History.of(keyed_invoices, "account", INVOICE_ORDER, ranged=True)
    ledger = history.with_values(
        with_row_index(
            keyed_invoices, ["account", *INVOICE_ORDER], "position", history.cuts
        ),
        source=keyed_invoices,
        so_far=running_sum(F.coalesce("bill_due", F.lit(0))),
    )
    running_total = F.when(customer.isNotNull(), money.coalesce_zero("so_far")).alias(
        "billed_so_far"
    )
    return ledger.select(
        "invoice_id", "position", customer, "billing_year", "month_num", running_total
    )
