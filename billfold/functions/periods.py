"""Parsing and arithmetic for billing periods such as 'March 2024'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.expressions import position_in
from billfold.functions.text import first_match

# Only these exact spellings map to a month number; 'Mar' and 'march' do not.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
ALL_YEARS = "all"


def billing_year(period: Column | str) -> Column:
    """Extract the first four consecutive digits of a period as the year, or null if absent."""
    return first_match(period, "[0-9]{4}").cast("int")


def month_name(period: Column | str) -> Column:
    """Extract the first alphabetic token of a period, or null if absent."""
    return first_match(period, "[A-Za-z]+")


def month_number(period: Column | str) -> Column:
    """Return the month number (1-12), or null if the first alphabetic token is not in `MONTHS`."""
    # Fast path: nearly every period starts with the month and a space, so no regex is needed.
    first_word = F.substring_index(period, " ", 1)
    return F.coalesce(
        position_in(first_word, MONTHS), position_in(month_name(period), MONTHS)
    )


def time_index(year: Column, month: Column) -> Column:
    """Return a continuous month index, so that differences are durations in months."""
    return year * 12 + month


def period_index(period: Column | str) -> Column:
    """Return the time index of a period string, or null if its year or month cannot be parsed."""
    return time_index(billing_year(period), month_number(period))


def months_until(end_date: Column | str, index: Column) -> Column:
    """Return the number of calendar months from a time index to a date or timestamp."""
    return time_index(F.year(end_date), F.month(end_date)) - index


def period_order(year: Column, month: Column) -> Column:
    """Build a non-null sort key that orders by year, then month, with nulls last."""
    return F.coalesce(year, F.lit(10_000)) * 100 + F.coalesce(month, F.lit(13))


def report_periods(year: Column) -> Column:
    """Return a row's reporting periods: 'all', plus its year if not null."""
    overall = F.lit(ALL_YEARS)
    return F.when(year.isNull(), F.array(overall)).otherwise(
        F.array(overall, year.cast("string"))
    )
