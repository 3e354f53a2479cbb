"""Build the retrieval corpus: a one-sentence document for each city and each customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.money import rounded_mean
from billfold.functions.text import format_template
from billfold.operators.ordering import with_row_index
from billfold.operators.summaries import city_totals, customer_revenue
from billfold.schemas import MONEY

CITY, CUSTOMER = "city", "customer"

# Document templates and the placeholder for null amounts.
CITY_TEMPLATE = (
    "City {city} has {total_users} users, generated total revenue {total_revenue}, "
    "with an average bill of {mean}."
)
CUSTOMER_TEMPLATE = (
    "Customer with ID {customer_id} paid a total of {total_paid}, had an average monthly bill of "
    "{mean}, was active for {active_months} months, with a max bill of {largest} and min bill of "
    "{smallest}."
)
NULL_PLACEHOLDER = "nan"


def document_id(kind: str, entity_key: Column | str) -> Column:
    """Build an ID such as 'city:Pune' that is stable as other documents are added or removed."""
    return F.concat(F.lit(f"{kind}:"), entity_key)


def build_city_documents(summary: DataFrame) -> DataFrame:
    """Build city documents, rounding the exact mean if `n_bills` is present, else `avg_bill`."""
    mean_from_totals = rounded_mean(F.col("total_revenue"), F.col("n_bills"))
    mean = (
        mean_from_totals
        if "n_bills" in summary.columns
        else F.col("avg_bill").cast(MONEY)
    )
    return _build_documents(
        summary, CITY, "city", format_template(CITY_TEMPLATE, mean=_format_amount(mean))
    )


def build_customer_documents(summary: DataFrame) -> DataFrame:
    text = format_template(
        CUSTOMER_TEMPLATE,
        mean=_format_amount(rounded_mean(F.col("total_paid"), F.col("active_months"))),
        largest=_format_amount(F.col("max_bill")),
        smallest=_format_amount(F.col("min_bill")),
    )
    return _build_documents(summary, CUSTOMER, "customer_id", text)


def build_corpus(cities: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one document per row of the city and customer summaries."""
    return build_city_documents(cities).unionByName(build_customer_documents(customers))


def summary_documents(invoices: DataFrame) -> DataFrame:
    return build_corpus(city_totals(invoices), customer_revenue(invoices))


def assign_sequential_ids(documents: DataFrame) -> DataFrame:
    """Replace the IDs with doc_0, doc_1, ..., ordered by kind (cities first) and entity key."""
    indexed = with_row_index(documents, ["kind", "entity_key"], "position")
    sequential_id = F.concat(F.lit("doc_"), F.col("position").cast("string"))
    return indexed.withColumn("doc_id", sequential_id).select(*documents.columns)


def _format_amount(amount: Column) -> Column:
    return F.coalesce(amount.cast("string"), F.lit(NULL_PLACEHOLDER))


def _build_documents(
    summary: DataFrame, kind: str, key: str, text: Column
) -> DataFrame:
    return summary.select(
        document_id(kind, key).alias("doc_id"),
        F.lit(kind).alias("kind"),
        F.col(key).alias("entity_key"),
        text.alias("text"),
    )
