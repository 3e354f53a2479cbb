"""Churn and upgrade propensity models.

Both models score customers at a cut-off one horizon before the end of the data, so the scores
can be backtested against actual outcomes. They train on earlier cut-offs whose outcomes were
already known at that point, so no later invoice leaks into a score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import money
from billfold.functions.tiers import TIERS, plan_rank
from billfold.learning.linear import clip, fit_logistic_regression
from billfold.operators.lifecycle import (
    CHURN_GAP,
    billing_periods,
    collect_observation_end,
)
from billfold.operators.months import aggregate_customer_months, customer_month_window
from billfold.operators.ordering import CUMULATIVE_FRAME
from billfold.workspace import materialize

HISTORY_FEATURES = (
    "bill_level",
    "bill_trend",
    "earlier_trend",
    "tenure",
    "regularity",
    *(f"on_{tier.lower()}" for tier in TIERS[1:]),
)


def build_history_features(invoices: DataFrame) -> DataFrame:
    """Return point-in-time HISTORY_FEATURES, with one row per customer and billed month."""
    rank = plan_rank("plan")
    customer_months = aggregate_customer_months(
        invoices,
        rank=F.max_by(rank, "invoice_id"),
        top_rank=F.max(rank),
        log_bill=F.log(money.mean("bill_due")),
    )
    window = customer_month_window()
    cumulative_window = window.rowsBetween(*CUMULATIVE_FRAME)
    known_rank = F.coalesce(
        F.last("rank", ignorenulls=True).over(cumulative_window), F.lit(0)
    )
    tenure = F.col("time_index") - F.min("time_index").over(cumulative_window) + 1

    # Compare bills within the same plan, since a plan change alone shifts the amount.
    def plan_rolling_avg(start: int, end: int) -> Column:
        plan_window = window.partitionBy("customer_id", "known_rank")
        return F.avg("log_bill").over(plan_window.rowsBetween(start, end))

    baseline = plan_rolling_avg(-8, -3)
    features = [
        F.coalesce(
            plan_rolling_avg(-5, 0),
            F.avg("log_bill").over(cumulative_window),
            F.lit(0.0),
        ),
        clip(F.col("log_bill") - baseline, 1.0),
        clip(plan_rolling_avg(-2, -1) - baseline, 1.0),
        F.log(tenure),
        F.count("*").over(cumulative_window) / tenure,
        *(F.col("known_rank") == rank for rank in range(2, len(TIERS) + 1)),
    ]
    return customer_months.withColumn("known_rank", known_rank).withColumns(
        dict(zip(HISTORY_FEATURES, features, strict=True))
    )


def churn_prediction(invoices: DataFrame, horizon: int = CHURN_GAP) -> DataFrame:
    """Predict the churn probability of each customer who was active at the cut-off."""
    month = F.col("time_index")
    cutoff = _get_cutoff_month(invoices, horizon)
    # Cut-offs are spaced one horizon apart, so each billed month maps to exactly one of them.
    months_inactive = F.pmod(cutoff - month, horizon)
    months_to_next_bill = F.lead(month).over(customer_month_window()) - (
        month + months_inactive
    )
    inactivity_flags = {f"silent_{n}": months_inactive == n for n in range(1, horizon)}
    features = [*HISTORY_FEATURES, *inactivity_flags]
    examples = materialize(
        build_history_features(invoices)
        .withColumns({"wait": months_to_next_bill, **inactivity_flags})
        .filter((month <= cutoff) & F.coalesce(F.col("wait") > 0, F.lit(True)))
        .select(
            "customer_id",
            months_inactive.alias("months_silent"),
            F.coalesce(F.col("wait") > horizon, F.lit(True)).alias("churned"),
            (month + months_inactive == cutoff).alias("is_current"),
            *features,
        )
    )
    score = fit_logistic_regression(
        examples.filter("NOT is_current"), features, "churned"
    )
    scoring_df = examples.filter("is_current")
    return scoring_df.select(
        "customer_id", "months_silent", "churned", score.alias("churn_score")
    )


def upgrade_propensity(invoices: DataFrame, horizon: int = 6) -> DataFrame:
    """Predict the upgrade probability of each customer below the top plan at the cut-off."""
    month = F.col("time_index")
    cutoff = _get_cutoff_month(invoices, horizon)
    max_future_rank = F.max("top_rank").over(
        customer_month_window().rangeBetween(1, horizon)
    )
    # Cut-offs are spaced one horizon apart, so no upgrade is counted twice in training.
    is_cutoff = (month <= cutoff) & (F.pmod(cutoff - month, horizon) == 0)
    examples = materialize(
        build_history_features(invoices)
        .withColumn(
            "upgraded", F.coalesce(max_future_rank > F.col("rank"), F.lit(False))
        )
        .filter(is_cutoff & (F.col("rank") < len(TIERS)))
        .select(
            "customer_id",
            F.element_at(F.lit(list(TIERS)), F.col("rank")).alias("plan"),
            "upgraded",
            (month == cutoff).alias("is_current"),
            *HISTORY_FEATURES,
        )
    )
    score = fit_logistic_regression(
        examples.filter("NOT is_current"), HISTORY_FEATURES, "upgraded"
    )
    scoring_df = examples.filter("is_current")
    return scoring_df.select(
        "customer_id", "plan", "upgraded", score.alias("upgrade_score")
    )


def _get_cutoff_month(invoices: DataFrame, horizon: int) -> Column:
    return (
        F.lit(collect_observation_end(billing_periods(invoices))).cast("int") - horizon
    )
