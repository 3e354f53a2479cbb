"""Subscription plan tiers and transitions between them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.expressions import position_in

# Plans ordered from lowest to highest tier.
TIERS = ("Silver", "Gold", "Platinum")
UPGRADE, DOWNGRADE = DIRECTIONS = ("upgrade", "downgrade")


def plan_rank(plan: Column | str, tiers: Sequence[str] = TIERS) -> Column:
    """Return a plan's 1-based rank, or null if it has no exact match in `tiers`."""
    return position_in(plan, tiers)


def movement_type(rank_change: Column) -> Column:
    """Classify a change in plan rank. If either rank is missing, the customer counts as new."""
    return (
        F.when(rank_change > 0, UPGRADE)
        .when(rank_change < 0, DOWNGRADE)
        .when(rank_change == 0, "no_change")
        .otherwise("new_customer")
    )


def transition(prev_plan: Column | str, plan: Column | str) -> Column:
    """Build a label such as 'Silver_to_Gold' or 'NONE_to_Gold', or null if `plan` is null."""
    return F.concat(F.coalesce(prev_plan, F.lit("NONE")), F.lit("_to_"), plan)
