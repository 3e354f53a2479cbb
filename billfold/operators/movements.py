"""Filters and reports for plan upgrades, downgrades and transitions."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import money, periods
from billfold.functions.expressions import nested_literal
from billfold.functions.tiers import DIRECTIONS, TIERS
from billfold.operators.lifecycle import billing_events, billing_periods, with_period
from billfold.operators.months import (
    aggregate_customer_months,
    customer_month_window,
    filter_dated_invoices,
)
from billfold.operators.ordering import History, lead_value, running_sum
from billfold.operators.revenue import filter_year
from billfold.operators.skew import lookup_join
from billfold.workspace import materialize


def filter_movement(
    events: DataFrame, direction: str | None = None, steps: int | None = None
) -> DataFrame:
    """Keep upgrades, downgrades or both, optionally only those of exactly `steps` ranks."""
    if direction not in (None, *DIRECTIONS):
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    # Most invoices have no plan change, so compare names first to skip computing their ranks.
    step_size = F.abs("plan_change")
    is_movement = (F.col("plan") != F.col("prev_plan")) & (
        step_size > 0 if steps is None else step_size == steps
    )
    movements = events.filter(is_movement)
    return (
        movements
        if direction is None
        else movements.filter(F.col("movement_type") == direction)
    )


def filter_transition(
    events: DataFrame, from_plan: str, to_plan: str, directed: bool = True
) -> DataFrame:
    """Keep transitions between two plans (case-insensitive), both ways unless `directed`."""

    def is_transition(source: str, target: str) -> Column:
        return (F.lower("prev_plan") == source.lower()) & (
            F.lower("plan") == target.lower()
        )

    is_forward = is_transition(from_plan, to_plan)
    return events.filter(
        is_forward if directed else is_forward | is_transition(to_plan, from_plan)
    )


def movement_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count movements and distinct customers."""
    return [
        F.count("customer_id").alias("n_events"),
        F.count_distinct("customer_id").alias("n_customers"),
    ]


def count_movements(
    events: DataFrame, direction: str, year: int | None = None, steps: int | None = None
) -> DataFrame:
    """Return one row counting upgrades or downgrades and the customers who made them."""
    return filter_year(filter_movement(events, direction, steps), year).agg(
        *movement_count_aggregates()
    )


def count_transitions(
    events: DataFrame,
    from_plan: str,
    to_plan: str,
    year: int | None = None,
    direction: str | None = None,
    steps: int | None = None,
    directed: bool = True,
) -> DataFrame:
    """Return one row counting transitions between two plans and the customers who made them."""
    movements = filter_transition(
        filter_year(events, year), from_plan, to_plan, directed
    )
    if direction or steps:
        movements = filter_movement(movements, direction, steps)
    return movements.agg(*movement_count_aggregates())


def movement_counts(invoices: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Count upgrades and downgrades per year and overall, including zero counts."""
    categories = F.explode(nested_literal(list(DIRECTIONS), "array<string>")).alias(
        "movement_type"
    )
    return (
        _moves_by_period(invoices, tiers, categories)
        .groupBy("period", F.col("movement_type").alias("direction"))
        .agg(
            *movement_count_aggregates(),
            F.count_if(F.abs("plan_change") == 1).alias("n_one_step"),
        )
        .select("period", "direction", "n_events", "n_one_step", "n_customers")
    )


def transition_counts(invoices: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Count transitions for each ordered plan pair per year and overall, including zero counts."""
    pairs = [
        {"prev_plan": source, "plan": target}
        for source, target in permutations(tiers, 2)
    ]
    categories = F.inline(
        nested_literal(pairs, "array<struct<prev_plan:string,plan:string>>")
    )
    undirected_pair_window = Window.partitionBy(
        "period", F.least("from_plan", "to_plan"), F.greatest("from_plan", "to_plan")
    )
    return (
        _moves_by_period(invoices, tiers, categories)
        .groupBy(
            "period",
            F.col("prev_plan").alias("from_plan"),
            F.col("plan").alias("to_plan"),
        )
        .agg(*movement_count_aggregates())
        .withColumn("n_either_way", F.sum("n_events").over(undirected_pair_window))
    )


def _moves_by_period(
    invoices: DataFrame, tiers: Sequence[str], categories: Column
) -> DataFrame:
    """Explode each movement into one row per reporting period.

    A placeholder row with a null customer is added for every period and category, so that a
    group with no movements gets a zero count instead of being omitted.
    """
    years = billing_periods(invoices).select("billing_year")
    null_year = invoices.sparkSession.sql("SELECT CAST(NULL AS INT) AS billing_year")
    return (
        filter_movement(billing_events(invoices, tiers))
        .unionByName(
            years.union(null_year).select("billing_year", categories),
            allowMissingColumns=True,
        )
        .withColumn("period", F.explode(periods.report_periods(F.col("billing_year"))))
    )


def plan_spells(invoices: DataFrame) -> DataFrame:
    """Group each customer's consecutive invoices on one plan into spells (gaps and islands)."""
    valid_invoices = filter_dated_invoices(invoices, "customer_id", "plan")
    history = History.of(
        with_period(invoices), "customer_id", ["time_index", "invoice_id"]
    )
    windowed = history.with_values(
        history.sliced(valid_invoices),
        next_plan=lead_value("plan"),
        next_time=lead_value("time_index"),
    )
    is_spell_end = ~F.col("plan").eqNullSafe(F.col("next_plan"))
    windowed = history.with_values(
        windowed, spells_ended=running_sum(is_spell_end.cast("long"))
    )
    spell_no = F.col("spells_ended") + (~is_spell_end).cast("long")
    return windowed.groupBy("customer_id", spell_no.alias("spell_no"), "plan").agg(
        F.min("time_index").alias("first_time"),
        F.max("time_index").alias("last_time"),
        F.max(F.when(is_spell_end, F.col("next_time"))).alias("next_time"),
        F.count("*").alias("n_invoices"),
        money.total("bill_due").alias("revenue"),
    )


def plan_change_bill_impact(invoices: DataFrame, months: int = 3) -> DataFrame:
    """Compute the customer's mean bill in the `months` before and after each plan movement."""
    movement_columns = ["invoice_id", "customer_id", "transition", "time_index"]
    movements = filter_movement(billing_events(invoices)).filter(
        F.col("time_index").isNotNull()
    )

    def build_window_stats(suffix: str, start: int, end: int) -> dict[str, Column]:
        frame = customer_month_window().rangeBetween(start, end)
        n_bills = F.coalesce(F.sum("n_bills").over(frame), F.lit(0))
        mean = money.ratio(F.sum("billed").over(frame), n_bills)
        return {f"n_{suffix}": n_bills, f"avg_{suffix}": mean}

    window_stats = build_window_stats("before", -months, -1) | build_window_stats(
        "after", 1, months
    )
    monthly = aggregate_customer_months(
        invoices, billed=F.sum("bill_due"), n_bills=F.count("bill_due")
    )
    return lookup_join(
        materialize(movements.select(*movement_columns)),
        monthly.withColumns(window_stats),
        ["customer_id", "time_index"],
        spread_by="invoice_id",
        how="inner",
    ).select(*movement_columns, *window_stats)
