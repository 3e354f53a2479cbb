"""Plan mix forecasting with a Markov chain fitted to observed monthly transitions.

States are indexed by plan rank, with 0 for a month without an invoice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import money
from billfold.functions.expressions import nested_literal
from billfold.functions.tiers import TIERS, plan_rank
from billfold.operators.months import aggregate_customer_months, customer_month_window

UNBILLED = "Unbilled"


def project_plan_mix(
    invoices: DataFrame, months_ahead: int = 24, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Forecast the expected number of existing customers in each state for each future month."""
    states = nested_literal([UNBILLED, *tiers], "array<string>")

    def sum_by_target(value_fn) -> Column:
        """Sum `value_fn` over each state's incoming transitions."""

        def sum_incoming(_: Column, state: Column) -> Column:
            incoming = F.filter("flows", lambda t: t.target == state)
            return F.aggregate(incoming, F.lit(0.0), lambda acc, t: acc + value_fn(t))

        return F.transform(states, sum_incoming)

    def append_next_month(acc: Column, _: Column) -> Column:
        latest = F.element_at(acc, -1)
        return F.array_append(acc, sum_by_target(lambda t: latest[t.source] * t.chance))

    initial = F.array(sum_by_target(lambda t: t.at_end)).cast("array<array<double>>")
    distributions = F.aggregate(
        F.array_repeat(F.lit(0), months_ahead), initial, append_next_month
    )
    by_state = F.explode(F.map_from_arrays(states, "mix"))
    return (
        compute_transition_probabilities(invoices, tiers)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("flows"))
        .select(F.posexplode(distributions).alias("months_ahead", "mix"))
        .select("months_ahead", by_state.alias("state", "expected_customers"))
    )


def compute_transition_probabilities(
    invoices: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Return monthly transition probabilities (`chance`), at most one row per (source, target).

    On self-transitions, `at_end` counts the customers in that state in the final month.
    A state with no observed outgoing transitions is treated as absorbing.
    """
    state, next_state, gap, n = map(F.col, ("state", "next_state", "gap", "n"))
    unbilled, is_last = F.lit(0), next_state.isNull()

    def make_transition(
        source: Column, target: Column, months=None, at_end=None
    ) -> Column:
        fields = {
            "source": source,
            "target": target,
            "months": months,
            "at_end": at_end,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    # Count unbilled months from each gap's length instead of generating a row per month.
    transitions = F.array(
        make_transition(state, next_state, months=F.when(gap == 0, n)),
        make_transition(state, unbilled, months=F.when(gap > 0, n)),
        make_transition(unbilled, unbilled, months=F.when(gap > 1, n * (gap - 1))),
        make_transition(unbilled, next_state, months=F.when(gap > 0, n)),
        make_transition(state, state, at_end=F.when(is_last & (gap == 0), n)),
        make_transition(unbilled, unbilled, at_end=F.when(is_last & (gap > 0), n)),
    )
    probability = money.ratio(
        F.col("months"), F.sum("months").over(Window.partitionBy("source"))
    )
    is_self_transition = (F.col("source") == F.col("target")).cast("double")
    return (
        _count_state_transitions(invoices, tiers)
        .select(F.inline(transitions))
        .dropna(subset="target")
        .groupBy("source", "target")
        .agg(F.sum("months").alias("months"), F.sum("at_end").alias("at_end"))
        .fillna(0)
        .select(
            "source",
            "target",
            F.coalesce(probability, is_self_transition).alias("chance"),
            "at_end",
        )
    )


def _count_state_transitions(invoices: DataFrame, tiers: Sequence[str]) -> DataFrame:
    """Count transitions from a billed `state` to `next_state` with `gap` unbilled months between.

    For a customer's last invoice, `next_state` is null and the gap extends to the end of the data.
    """
    month = F.col("time_index")
    customer_window = customer_month_window()
    monthly_states = aggregate_customer_months(
        invoices.filter(F.col("plan").isin(*tiers)),
        state=F.max_by(plan_rank("plan", tiers), "invoice_id"),
    )
    trailing_gap = F.max("last_seen").over(Window.partitionBy()) - F.col("last_seen")
    return (
        monthly_states.withColumn(
            "gap", F.lead(month).over(customer_window) - month - 1
        )
        .withColumn("next_state", F.lead("state").over(customer_window))
        .withColumn("last_seen", F.when(F.col("gap").isNull(), month))
        .groupBy("state", "next_state", "gap", "last_seen")
        .agg(F.count("*").alias("n"))
        .withColumn("gap", F.coalesce("gap", trailing_gap))
    )
