"""Keyword rules for routing questions and extracting their parameters."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.text import UNICODE_SPACE, has_text
from billfold.functions.tiers import DIRECTIONS, TIERS

ANALYTICAL, RAG = "ANALYTICAL", "RAG"

# Phrases that route a question to the analytical path: the current list, then the legacy one.
ROUTING_PHRASES = (
    "total revenue in",
    "highest revenue",
    "max revenue",
    "which year",
    "how many",
    "top customer",
    "highest contributor",
)
EARLIER_ROUTING_PHRASES = (
    "total revenue",
    "highest revenue",
    "which year",
    "how many",
    "top customer",
    "highest contributor",
    "list",
    "what all",
    "all cities",
    "show cities",
)

# Phrases that select the rule used to answer an analytical question.
LISTING_WORDS = ("list", "all")
YEAR_REVENUE_PHRASES = ("total revenue",)
BEST_YEAR_PHRASES = ("highest revenue", "max revenue")
TOP_CUSTOMER_PHRASES = ("top customer", "highest contributor")


def contains_any(text_lower: Column, phrases: Sequence[str]) -> Column:
    """Check whether lowercase text contains any of `phrases`, ignoring word boundaries."""
    return reduce(
        operator.or_, (text_lower.contains(p.lower()) for p in phrases), F.lit(False)
    )


def tag_intent(
    question: Column | str, phrases: Sequence[str] = ROUTING_PHRASES
) -> Column:
    """Return ANALYTICAL if any of `phrases` matches (case-insensitive), else RAG; null if blank."""
    return F.when(contains_any(F.lower(question), phrases), ANALYTICAL).when(
        has_text(question), RAG
    )


def match_question_rule(
    text_lower: Column, year: Column, city_words: Sequence[str]
) -> Column:
    """Return the name of the first rule whose keywords match a lowercase question."""
    return (
        F.when(contains_any(text_lower, DIRECTIONS), "movement")
        .when(
            contains_any(text_lower, city_words)
            & contains_any(text_lower, LISTING_WORDS),
            "cities",
        )
        .when(
            contains_any(text_lower, YEAR_REVENUE_PHRASES) & year.isNotNull(),
            "year_revenue",
        )
        .when(contains_any(text_lower, BEST_YEAR_PHRASES), "best_year")
        .when(contains_any(text_lower, TOP_CUSTOMER_PHRASES), "top_customer")
        .otherwise("unsupported")
    )


def extract_direction(text_lower: Column) -> Column:
    """Extract 'upgrade' or 'downgrade'. If both appear, 'upgrade' takes precedence."""
    return F.coalesce(*[F.when(text_lower.contains(word), word) for word in DIRECTIONS])


def extract_year_mention(text: Column | str, loose: bool = False) -> Column:
    """Extract the first standalone four-digit number.

    With `loose`, use the first whitespace-delimited numeric token instead, so 'top 5' returns 5
    and '2024?' returns null. In that mode, 0 is treated as no year.
    """
    if loose:
        pattern = f"(?<![^{UNICODE_SPACE}])[0-9]{{1,18}}(?![^{UNICODE_SPACE}])"
        return F.nullif(F.regexp_substr(text, F.lit(pattern)).cast("long"), F.lit(0))
    return F.regexp_substr(text, F.lit(r"(?<!\w)[0-9]{4}(?!\w)")).cast("int")


def extract_plan_mentions(
    text_lower: Column, tiers: Sequence[str] = TIERS, order: str = "text"
) -> Column:
    """Extract a lowercase struct(from_plan, to_plan), or null unless two distinct plans appear.

    With order 'text', use the first two plans mentioned; if only one follows 'from', it is the
    source. With order 'tier', use the lowest and highest plans mentioned.
    """
    if order not in ("text", "tier"):
        raise ValueError(f"order must be 'text' or 'tier', not {order!r}")
    plans = [tier.lower() for tier in tiers]

    def build_pair(source: Column, target: Column) -> Column:
        plan_pair = F.struct(source.alias("from_plan"), target.alias("to_plan"))
        return F.when(source != target, plan_pair)

    if order == "tier":
        mentions = [F.when(text_lower.contains(plan), plan) for plan in plans]
        return build_pair(F.coalesce(*mentions), F.coalesce(*reversed(mentions)))

    plan_pattern = "|".join(map(re.escape, plans))
    pair_pattern = (
        rf"(?s)\A(?>.*?(from\s+)?({plan_pattern})).*?(from\s+)?(?!\2)({plan_pattern})"
    )
    first_prefix, first, second_prefix, second = (
        F.regexp_extract(text_lower, pair_pattern, group) for group in (1, 2, 3, 4)
    )
    is_reversed = (second_prefix != "") & (first_prefix == "")
    return F.when(is_reversed, build_pair(second, first)).otherwise(
        build_pair(first, second)
    )
