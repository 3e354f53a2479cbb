"""Analytics load job for the billing events, city summary and customer summary tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from billfold import schemas
from billfold.functions.tiers import DOWNGRADE, UPGRADE
from billfold.jobs.ingest import load_records
from billfold.operators import lifecycle
from billfold.operators.summaries import city_summary, customer_revenue
from billfold.sources.buckets import BucketedTable
from billfold.sources.csv_files import read_invoices_csv
from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable


class BillingTables(NamedTuple):
    events: BucketedTable
    cities: VersionedTable
    customers: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, output: str, id_type: DataType = schemas.LONG):
        """Return the tables under `output`. Invoices from PDFs and CSV have string IDs."""
        events_schema = schemas.schema(
            schemas.schema(invoice_id=id_type), schemas.EVENT_FIELDS
        )
        return cls(
            BucketedTable(
                spark,
                join(output, "billing_events"),
                events_schema,
                key=["invoice_id"],
                partition_by=["billing_year"],
                bucket_by="customer_id",
            ),
            VersionedTable(spark, join(output, "city_summary"), schemas.CITY_SUMMARY),
            VersionedTable(
                spark, join(output, "customer_summary"), schemas.CUSTOMER_SUMMARY
            ),
        )

    def store_events(self, invoices: DataFrame) -> None:
        # One pass finds both the latest month and the row count for sampling high-volume accounts.
        periods = lifecycle.billing_periods(invoices)
        end, n_rows = lifecycle.get_observation_end(
            periods, F.sum("n_invoices")
        ).first()
        partitioning = lifecycle.plan_history_partitioning(
            lifecycle.with_period(invoices), n_rows
        )
        self.events.replace(
            lifecycle.billing_events(invoices, end=end, history=partitioning)
        )

    def store_summaries(self) -> None:
        events = self.events.read()
        self.cities.replace(city_summary(events))
        self.customers.replace(customer_revenue(events))


def load_billing_tables(records: DataFrame, output: str) -> BillingTables:
    """Load all three tables from parsed CSV records, quarantining malformed records."""
    tables = BillingTables.at(records.sparkSession, output, schemas.TEXT)
    tables.store_events(load_records(records, output).accepted)
    tables.store_summaries()
    return tables


def load_csv_folder(spark: SparkSession, folder: str, output: str) -> BillingTables:
    """Load the billing tables from a folder of invoice CSV exports."""
    return load_billing_tables(read_invoices_csv(spark, folder), output)


def customer_overview(tables: BillingTables) -> DataFrame:
    """Join each customer's stored totals with their event count and churn label."""
    churn_cols = ["last_seen_time", "months_since_last_seen", "is_churned"]
    activity = (
        tables.events.read()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_events"),
            *[F.max(name).alias(name) for name in churn_cols]
        )
    )
    return activity.join(tables.customers.read(), "customer_id").select(
        "customer_id",
        "n_events",
        "total_paid",
        "active_months",
        "avg_monthly_bill",
        *churn_cols
    )


def city_overview(tables: BillingTables) -> DataFrame:
    """Join each city's stored summary with its upgrade, downgrade and churned customer counts."""
    churned_customer = F.when(F.col("is_churned"), F.col("customer_id"))
    activity = (
        tables.events.read()
        .groupBy("city")
        .agg(
            F.count_if(F.col("movement_type") == UPGRADE).alias("n_upgrades"),
            F.count_if(F.col("movement_type") == DOWNGRADE).alias("n_downgrades"),
            F.count_distinct(churned_customer).alias("churned_users"),
        )
    )
    return tables.cities.read().join(activity, "city")
