"""Parsing, aggregation and arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.schemas import MONEY, MONEY_TOTAL

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?0*[0-9]{1,4})?\z"
# Matches zero with any exponent, and negative exponents too large for a decimal cast to handle.
_ROUNDS_TO_ZERO = (
    r"\A[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE][+-]?[0-9]+"
    r"|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[eE]-0*[1-9][0-9]{4,})\z"
)


def parse_money(text: Column | str) -> Column:
    """Parse a formatted amount such as '1,23,456.70'. Return null if it is invalid or overflows."""
    return F.replace(text, F.lit(",")).try_cast(MONEY)


def parse_decimal(text: Column) -> Column:
    """Parse a number such as '728.4' or '-2.35E7', rounded to cents. Return null if invalid."""
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(MONEY)),
        F.when(text.rlike(_ROUNDS_TO_ZERO), F.lit(0).cast(MONEY)),
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to `MONEY_TOTAL`."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Aggregate amounts to their sum, or 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def mean(amount: Column | str) -> Column:
    """Aggregate non-null amounts to their unrounded mean, or null if there are none."""
    return ratio(F.sum(amount), F.count(amount))


def rounded_mean(amount_sum: Column, count: Column) -> Column:
    """Return the mean rounded once to cents (half away from zero), or null if `count` is 0."""
    count = F.nullif(count, F.lit(0))
    cents = F.call_function("div", F.abs(amount_sum) * 200 + count, count * 2)
    signed_cents = F.when(amount_sum < 0, -cents).otherwise(cents)
    return (signed_cents.cast("decimal(20,0)") / 100).cast(MONEY)
