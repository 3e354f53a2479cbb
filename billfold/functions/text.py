"""Whitespace handling, normalization and formatting for free text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\v\f\r"
UNICODE_SPACE = (
    ASCII_SPACE
    + "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Separators between two plan names, as in 'Silver→Gold' or 'silver_to_gold'.
PLAN_SEPARATORS = ("→", "_", "-", "to")


def strip(text: Column | str, characters: str = ASCII_SPACE) -> Column:
    return F.btrim(text, F.lit(characters))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first regex match, or null. Intended for short strings."""
    # regexp_substr is equivalent, but evaluates the pattern twice when used in a filter.
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 0), 0)


def format_template(template: str, **values: Column) -> Column:
    """Fill each {name} placeholder from `values`, falling back to the column of that name.

    Returns null if any value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(values.get(name, F.col(name)).cast("string"))
    return F.concat(*parts)


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise. Never null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\S")), F.lit(False))


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and replace PLAN_SEPARATORS with spaces, so that plan pair variants match.

    'to' is replaced even inside words: 'customer' becomes 'cus mer'. Double spaces are replaced
    in a single pass, so longer runs are only halved.
    """
    spaced = F.regexp_replace(F.lower(text), "|".join(PLAN_SEPARATORS), " ")
    return strip(F.replace(spaced, F.lit("  "), F.lit(" ")), UNICODE_SPACE)


def wording(text: Column | str) -> Column:
    """Lowercase text, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
