"""Derive billing events from invoices: periods, plan movements and churn labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions import periods
from billfold.functions.tiers import TIERS, movement_type, plan_rank, transition
from billfold.operators.ordering import (
    History,
    SlicedWindowFunction,
    max_value,
    lag_value,
)
from billfold.operators.skew import lookup_join

# Months without an invoice after which a customer counts as churned.
CHURN_GAP = 6
# A customer's invoices are ordered by period, with the invoice ID as a tiebreaker.
INVOICE_ORDER = ("period_order", "invoice_id")


def split_billing_period(invoices: DataFrame) -> DataFrame:
    """Parse 'March 2024' into billing_month 'March', billing_year 2024 and month_num 3."""
    return invoices.withColumns(
        {
            "billing_month": periods.month_name("billing_month"),
            "billing_year": periods.billing_year("billing_month"),
            "month_num": periods.month_number("billing_month"),
        }
    )


def with_time_index(df: DataFrame) -> DataFrame:
    index = periods.time_index(F.col("billing_year"), F.col("month_num"))
    return df.withColumn("time_index", index)


def with_period(invoices: DataFrame) -> DataFrame:
    """Parse the billing period and add its time index."""
    return with_time_index(split_billing_period(invoices))


def with_period_order(df: DataFrame) -> DataFrame:
    sort_key = periods.period_order(F.col("billing_year"), F.col("month_num"))
    return df.withColumn("period_order", sort_key)


def billing_periods(invoices: DataFrame) -> DataFrame:
    """Count invoices per billing period, parsing once per distinct string, not per invoice."""
    return with_period(
        invoices.groupBy("billing_month").agg(F.count("*").alias("n_invoices"))
    )


def sort_chronologically(df: DataFrame) -> DataFrame:
    """Sort rows by customer, year, month and invoice ID, with nulls last."""
    columns = ("customer_id", "billing_year", "month_num", "invoice_id")
    return df.orderBy(*[F.asc_nulls_last(column) for column in columns])


def plan_history_partitioning(df: DataFrame, n_rows: int | None = None) -> History:
    """Plan how to partition customer histories across tasks. Reusable for any subset of `df`."""
    return History.of(
        with_period_order(df), "customer_id", INVOICE_ORDER, n_rows=n_rows
    )


def with_previous_plan(
    df: DataFrame,
    tiers: Sequence[str] = TIERS,
    history: History | None = None,
    source: DataFrame | None = None,
    **extra_functions: SlicedWindowFunction,
) -> DataFrame:
    """Add `plan_rank`, and the plan and rank of the customer's previous invoice, however old.

    `extra_functions` are window functions evaluated in the same pass over each customer's history.
    Invoices without a customer have no history. Skewed accounts are scanned twice, so if `df` is
    expensive to compute, pass a `source` that holds its customers' full histories.
    """
    history = history or plan_history_partitioning(df)
    source = None if source is None else with_period_order(source)
    window_functions = {"prev_plan": lag_value("plan"), **extra_functions}
    has_customer = F.col("customer_id").isNotNull()
    return (
        history.with_values(with_period_order(df), source, **window_functions)
        .withColumns(
            {name: F.when(has_customer, F.col(name)) for name in window_functions}
        )
        .withColumn("plan_rank", plan_rank("plan", tiers))
        .withColumn("prev_plan_rank", plan_rank("prev_plan", tiers))
        .drop("period_order")
    )


def with_plan_movement(df: DataFrame) -> DataFrame:
    rank_change = F.col("plan_rank") - F.col("prev_plan_rank")
    return df.withColumns(
        {"plan_change": rank_change, "movement_type": movement_type(rank_change)}
    )


def with_transition(df: DataFrame) -> DataFrame:
    return df.withColumn("transition", transition("prev_plan", "plan"))


def get_last_activity(events: DataFrame) -> DataFrame:
    """Return each customer's latest time index as `last_seen_time`."""
    customer_events = events.filter(F.col("customer_id").isNotNull())
    return customer_events.groupBy("customer_id").agg(
        F.max("time_index").alias("last_seen_time")
    )


def get_observation_end(events: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row with the latest time index of all rows, including those without a customer.

    `extra_aggregates` are computed in the same pass.
    """
    return events.agg(F.max("time_index").alias("end_time"), *extra_aggregates)


def collect_observation_end(events: DataFrame) -> int | None:
    """Collect the result of `get_observation_end` to the driver."""
    return get_observation_end(events).first().end_time


def with_recency(activity: DataFrame, end: DataFrame | int | None) -> DataFrame:
    """Add the months from `last_seen_time` to `end`, a time index or a scalar DataFrame."""
    end_time = end.scalar() if isinstance(end, DataFrame) else F.lit(end).cast("int")
    return activity.withColumn(
        "months_since_last_seen", end_time - F.col("last_seen_time")
    )


def label_churn(df: DataFrame, gap: int = CHURN_GAP) -> DataFrame:
    """Label customers inactive for at least `gap` months as churned, with a confidence from 0 to 1.

    Customers with no valid period are not churned. Rows without a customer get a null label.
    """
    months_inactive = F.col("months_since_last_seen")
    is_churned = F.coalesce(months_inactive >= gap, F.lit(False))
    confidence = (
        F.when(months_inactive >= gap, 1.0)
        .when(months_inactive <= 0, 0.0)
        .otherwise(months_inactive / gap)
    )
    return df.withColumns(
        {
            "is_churned": F.when(F.col("customer_id").isNotNull(), is_churned),
            "churn_confidence": confidence,
        }
    )


def customer_churn(invoices: DataFrame, gap: int = CHURN_GAP) -> DataFrame:
    """Return one churn label per customer, as of the latest period in the data."""
    end = get_observation_end(billing_periods(invoices))
    return label_churn(with_recency(get_last_activity(with_period(invoices)), end), gap)


def attach_churn(invoices: DataFrame, churn: DataFrame) -> DataFrame:
    """Join each customer's `churn` row to all of their invoices."""
    return lookup_join(invoices, churn, ["customer_id"], spread_by="invoice_id")


def enrich_invoices(
    dated_invoices: DataFrame,
    end: DataFrame | int | None,
    tiers: Sequence[str] = TIERS,
    gap: int = CHURN_GAP,
    history: History | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the billing event columns to full customer histories with already parsed periods."""
    return (
        with_previous_plan(
            dated_invoices,
            tiers,
            history,
            source,
            last_seen_time=max_value("time_index"),
        )
        .transform(with_plan_movement)
        .transform(with_transition)
        .transform(with_recency, end)
        .transform(label_churn, gap)
    )


def billing_events(
    invoices: DataFrame,
    tiers: Sequence[str] = TIERS,
    gap: int = CHURN_GAP,
    end: int | None = None,
    history: History | None = None,
) -> DataFrame:
    """Enrich every invoice with its period, plan movement and churn label in one shuffle.

    The churn label describes the customer at the end of the data and is repeated on their older
    invoices. It leaks future information, so do not use it as a point-in-time feature.
    `end` (the latest month) and `history` are computed from the invoices if not provided.
    """
    observation_end = end or get_observation_end(billing_periods(invoices))
    events = enrich_invoices(
        with_period(invoices), observation_end, tiers, gap, history
    )
    return events.select("invoice_id", *schemas.EVENT_FIELDS.names)
