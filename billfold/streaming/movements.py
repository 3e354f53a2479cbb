"""Detect plan upgrades and downgrades in a stream of out-of-order invoices.

Plan history is stored in a table because a high-volume account would outgrow per-customer state.
Each micro-batch reads only the buckets of that narrow table that contain its customers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billfold import schemas
from billfold.operators import lifecycle
from billfold.operators.movements import filter_movement
from billfold.operators.skew import lookup_join
from billfold.sources.buckets import BucketedTable
from billfold.sources.filesystem import join
from billfold.sources.versioned import VersionedTable
from billfold.streaming import running
from billfold.workspace import cached

_PLAN_TRANSITION_SCHEMA = schemas.schema(
    invoice_id=schemas.LONG,
    customer_id=schemas.TEXT,
    prev_plan=schemas.TEXT,
    plan=schemas.TEXT,
)
PLAN_HISTORY_SCHEMA = schemas.schema(
    _PLAN_TRANSITION_SCHEMA, billing_year=schemas.INT, month_num=schemas.INT
)
PLAN_MOVES_SCHEMA = schemas.schema(
    _PLAN_TRANSITION_SCHEMA, plan_change=schemas.INT, movement_type=schemas.TEXT
)


def plan_moves_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, join(output, "plan_moves"), PLAN_MOVES_SCHEMA, ["invoice_id"]
    )


def start_plan_movements(
    invoices: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that inserts plan movements and updates or deletes them on late invoices."""
    spark = invoices.sparkSession
    path = join(output, "plan_history")
    history = BucketedTable(
        spark, path, PLAN_HISTORY_SCHEMA, ["invoice_id"], bucket_by="customer_id"
    )
    movements = plan_moves_table(spark, output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if history.has(label):
            return
        with cached(batch_df), cached(
            _get_changed_transitions(batch_df, history.read_near(batch_df))
        ) as changed_df:
            retracted_df = changed_df.filter(
                "before IS NOT NULL AND coalesce(plan_change, 0) = 0"
            )
            # count() populates the cache; otherwise both branches of the upsert would compute it.
            deletes_df = (
                retracted_df if history.exists() and retracted_df.count() else None
            )
            # Write the history last, so that a replay after a failure derives the same changes.
            movements.upsert(
                filter_movement(changed_df), deletes=deletes_df, label=label
            )
            history.upsert(changed_df, label=label)

    customer_invoices_df = lifecycle.split_billing_period(
        invoices.filter(F.col("customer_id").isNotNull())
    )
    plans_df = customer_invoices_df.select(
        "invoice_id", "customer_id", "plan", "billing_year", "month_num"
    )
    return running.start_foreach_batch(
        plans_df, process_batch, output, trigger_interval
    )


def _get_changed_transitions(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return new invoices, plus stored ones whose previous plan now differs from `before`.

    Each customer's history is re-sorted only from their earliest month in the batch onwards,
    with the immediately preceding invoice included as a lookback row.
    """
    combined_df = history_df.drop("prev_plan").unionByName(batch_df)
    partitioning = lifecycle.plan_history_partitioning(combined_df)
    salts = partitioning.salts_by_hash(batch_df.sparkSession)

    prev_plan_struct = F.struct("prev_plan")
    new_df = lifecycle.with_period_order(batch_df)
    existing_df = (
        lifecycle.with_period_order(history_df)
        .withColumn("before", prev_plan_struct)
        .drop("prev_plan")
    )
    start_periods_df = new_df.groupBy("customer_id").agg(
        F.min("period_order").alias("start")
    )
    affected_df = lookup_join(
        existing_df,
        start_periods_df,
        ["customer_id"],
        spread_by="invoice_id",
        how="inner",
        salts_by_hash=salts,
    )
    # Both uses of `affected_df` select the same columns to share one history scan and shuffle.
    lookback_df = (
        affected_df.filter("period_order < start")
        .groupBy("customer_id")
        .agg(
            F.max_by(
                F.struct(*existing_df.columns), F.struct(*lifecycle.INVOICE_ORDER)
            ).alias("last")
        )
        .select("last.*", F.lit(True).alias("only_leads_up"))
    )
    recompute_df = (
        affected_df.filter("period_order >= start")
        .unionByName(new_df, allowMissingColumns=True)
        .unionByName(lookback_df, allowMissingColumns=True)
    )
    return (
        lifecycle.with_previous_plan(
            recompute_df, history=partitioning, source=combined_df
        )
        .filter(
            F.col("only_leads_up").isNull()
            & ~prev_plan_struct.eqNullSafe(F.col("before"))
        )
        .transform(lifecycle.with_plan_movement)
    )
