"""Merge new, late-arriving and corrected invoices into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions import periods
from billfold.operators import lifecycle
from billfold.operators.increments import build_partition_filter, filter_new_rows
from billfold.operators.months import aggregate_customer_months, filter_dated_invoices
from billfold.operators.skew import lookup_join
from billfold.sources.buckets import BucketedTable
from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable
from billfold.workspace import materialize

CUSTOMER_MONTH_KEY = ["customer_id", "time_index"]
INVOICE_VERSIONS_SCHEMA = schemas.schema(
    customer_id=schemas.TEXT,
    time_index=schemas.INT,
    received_at=schemas.TIME,
    invoice_id=schemas.LONG,
    plan=schemas.TEXT,
    bill_due=schemas.MONEY,
)


def latest_invoices_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = schemas.schema(INVOICE_VERSIONS_SCHEMA, n_versions=schemas.LONG)
    path = join(output, "latest_invoices")
    return VersionedTable(
        spark, path, schema, CUSTOMER_MONTH_KEY, partition_by=["time_index"]
    )


def unkeyed_invoices_table(spark: SparkSession, output: str) -> BucketedTable:
    path = join(output, "unkeyed_invoices")
    return BucketedTable(spark, path, schemas.INVOICES, bucket_by="invoice_id")


def merge_corrections(batch: DataFrame, output: str) -> None:
    """Upsert the most recently received invoice per customer and month into `latest_invoices`.

    New invoices are first appended to the `invoice_versions` log, or to `unkeyed_invoices` if
    they lack a customer or period. The months in the batch are then recomputed from that log,
    so the merge is idempotent and safe to retry after an interruption. No other month
    partitions are read or written.
    """
    spark = batch.sparkSession
    path = join(output, "invoice_versions")
    version_log = VersionedTable(
        spark, path, INVOICE_VERSIONS_SCHEMA, partition_by=["time_index"]
    )
    latest_table = latest_invoices_table(spark, output)
    unkeyed_table = unkeyed_invoices_table(spark, output)
    month_filter = build_partition_filter(
        lifecycle.billing_periods(batch), "time_index"
    )
    new_invoices = filter_new_rows(
        filter_dated_invoices(batch, "customer_id"),
        version_log.read(month_filter),
        "invoice_id",
    )
    version_log.append(new_invoices.hint("rebalance", "time_index"))
    has_null_key = (
        F.col("customer_id").isNull() | periods.period_index("billing_month").isNull()
    )
    unkeyed_invoices = batch.filter(has_null_key)
    unkeyed_table.append(
        filter_new_rows(
            unkeyed_invoices, unkeyed_table.read_near(unkeyed_invoices), "invoice_id"
        )
    )

    latest_version = F.max(F.struct("received_at", "invoice_id", "plan", "bill_due"))
    latest_invoices = (
        version_log.read(month_filter)
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(latest_version.alias("last"), F.count("*").alias("n_versions"))
        .select(*CUSTOMER_MONTH_KEY, "last.*", "n_versions")
        .join(aggregate_customer_months(batch), CUSTOMER_MONTH_KEY, "left_semi")
    )
    latest_table.upsert(latest_invoices.hint("rebalance", "time_index"))


def merge_late_invoices(batch: DataFrame, events: BucketedTable) -> None:
    """Merge the previously unseen invoices in `batch` into the stored billing events.

    Reads only the buckets of the batch's customers, re-sorts only those customers' histories,
    and writes only changed events. If the batch advances the observation end month, recency
    changes for every customer, so the whole table is read and rewritten.
    """
    stored_events = events.read_near(batch)
    input_columns = [
        "invoice_id",
        *schemas.INVOICE_FIELDS.names,
        "billing_year",
        "month_num",
        "time_index",
    ]
    new_invoices = materialize(
        lifecycle.with_period(
            filter_new_rows(batch, stored_events, "invoice_id")
        ).select(*input_columns)
    )
    affected_customers = new_invoices.select("customer_id").distinct()
    combined_invoices = stored_events.select(*input_columns).union(new_invoices)
    old_end_month = _get_as_of_month(
        stored_events
    ) or lifecycle.collect_observation_end(events.read())
    end_month = max(
        filter(None, [old_end_month, lifecycle.collect_observation_end(new_invoices)]),
        default=None,
    )

    # Sample all rows in scope once to detect skewed customer keys for both the sort and the joins.
    events_in_scope = stored_events if end_month == old_end_month else events.read()
    partitioning = lifecycle.plan_history_partitioning(
        events_in_scope.select(*input_columns).union(new_invoices)
    )
    salts = partitioning.salts_by_hash(batch.sparkSession)

    def join_affected_customers(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df,
            affected_customers,
            ["customer_id"],
            spread_by="invoice_id",
            how=how,
            salts_by_hash=salts,
        )

    history_fields = F.struct("prev_plan", "last_seen_time")
    existing_history = join_affected_customers(stored_events, "left_semi").select(
        *input_columns, history_fields.alias("before")
    )
    histories = existing_history.unionByName(new_invoices, allowMissingColumns=True)
    restated = lifecycle.enrich_invoices(
        histories, end_month, history=partitioning, source=combined_invoices
    )
    if end_month == old_end_month:
        events.upsert(restated.filter(~history_fields.eqNullSafe(F.col("before"))))
    else:
        other_events = lifecycle.with_recency(
            join_affected_customers(events_in_scope, "left_anti"), end_month
        )
        events.replace(
            restated.drop("before").unionByName(lifecycle.label_churn(other_events))
        )


def _get_as_of_month(events: DataFrame) -> int | None:
    """Return the as-of month shared by all events, derived from any event with non-null recency."""
    event = events.select("last_seen_time", "months_since_last_seen").dropna().first()
    return event.last_seen_time + event.months_since_last_seen if event else None


def find_restated_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return events in `before` whose previous plan, movement or churn label differs in `after`."""
    tracked_columns = ("prev_plan", "movement_type", "is_churned")
    old = before.select(
        "invoice_id", "customer_id", F.struct(*tracked_columns).alias("old")
    )
    new = after.select("invoice_id", F.struct(*tracked_columns).alias("new"))
    diff_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in tracked_columns
        for side in ("old", "new")
    ]
    changed = old.join(new, "invoice_id").filter("old != new")
    return changed.selectExpr("invoice_id", "customer_id", *diff_exprs)
