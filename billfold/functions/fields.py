"""Regex extraction of labelled fields from invoice text.

Patterns are case-sensitive and ignore word boundaries. Single-value extractors return the first
match, or null if there is none.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.money import parse_money

# Regex patterns for field values.
WORD = r"[A-Za-z]+"
WORDS = r"[A-Za-z ]+"
PERIOD = r"[A-Za-z]+\s+\d{4}"
AMOUNT = r"[0-9,]+\.\d{2}"


@dataclass(frozen=True)
class InvoiceLayout:
    """Invoice field labels and the maximum number of characters between a label and its amount."""

    id_prefix: str = "CUST"
    customer_name: str = "Customer Name"
    city: str = "City"
    plan: str = "Plan"
    period: str = "Billing Month"
    usage: Sequence[str] = ("Usage Charges", "Total Usage")
    tax: Sequence[str] = ("GST", "CGST", "SGST")
    total: Sequence[str] = ("Total Amount Due", "Bill Due", "Net Payable")
    max_gap: int = 50


STANDARD_LAYOUT = InvoiceLayout()


def extract_identifier(
    text: Column | str, prefix: str = InvoiceLayout.id_prefix
) -> Column:
    """Extract the first occurrence of `prefix` followed by digits."""
    return F.regexp_substr(text, F.lit(re.escape(prefix) + "[0-9]+"))


def extract_identifiers(
    text: Column | str, prefix: str = InvoiceLayout.id_prefix
) -> Column:
    """Extract all distinct identifiers, in order of first occurrence."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(re.escape(prefix) + "[0-9]+"), 0)
    )


def extract_labelled_text(
    text: Column | str, label: str, value_pattern: str = WORDS
) -> Column:
    """Extract and trim the `value_pattern` match after a label and an optional ':' or '-'.

    The value may be on the next line, so a blank field returns the following label.
    """
    pattern = rf"{_label_pattern([label])}\s*(?:[:-]\s*)?({value_pattern})"
    return F.nullif(F.trim(F.regexp_extract(text, pattern, 1)), F.lit(""))


def extract_billing_period(
    text: Column | str, label: str = InvoiceLayout.period
) -> Column:
    """Extract the month name and year after `label`, separated by a single space."""
    return F.regexp_replace(extract_labelled_text(text, label, PERIOD), r"\s+", " ")


def extract_amount(
    text: Column | str, labels: Sequence[str], max_gap: int = InvoiceLayout.max_gap
) -> Column:
    """Extract the first number with two decimal places near any of `labels`, ignoring its sign."""
    raw_amount = F.regexp_extract(text, _amount_pattern(labels, max_gap), 1)
    return parse_money(F.nullif(raw_amount, F.lit("")))


def extract_all_amounts(
    text: Column | str, labels: Sequence[str], max_gap: int = InvoiceLayout.max_gap
) -> Column:
    """Extract all amounts near `labels`, skipping rates like '9.00%' and values that overflow."""
    matches = F.regexp_extract_all(
        text, F.lit(_amount_pattern(labels, max_gap) + "(?!%)"), 1
    )
    return F.array_compact(F.transform(matches, lambda amount: parse_money(amount)))


def _label_pattern(labels: Sequence[str]) -> str:
    patterns = (r"\s*".join(map(re.escape, label.split())) for label in labels)
    return "(?:" + "|".join(patterns) + ")"


def _amount_pattern(labels: Sequence[str], max_gap: int) -> str:
    return f"(?s){_label_pattern(labels)}.{{0,{max_gap}}}?({AMOUNT})"
