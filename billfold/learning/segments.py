"""Customer segmentation by bill amount, history length and recency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import money, periods
from billfold.operators.clustering import assign_cells, train_kmeans
from billfold.operators.lifecycle import (
    billing_periods,
    get_observation_end,
    with_recency,
)
from billfold.workspace import materialize


def customer_segments(invoices: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster the customers who have a positive mean bill and a parseable billing period."""
    activity = (
        invoices.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            money.mean("bill_due").alias("avg_monthly_bill"),
            F.count("bill_due").alias("active_months"),
            F.max(periods.period_index("billing_month")).alias("last_seen_time"),
        )
        .filter("avg_monthly_bill > 0 AND last_seen_time IS NOT NULL")
    )
    end_month = get_observation_end(billing_periods(invoices))
    customers = materialize(with_recency(activity, end_month).drop("last_seen_time"))

    features = [
        F.log("avg_monthly_bill"),
        F.log("active_months"),
        F.col("months_since_last_seen"),
    ]
    feature_stats = [
        F.array(F.avg(feature), F.stddev_pop(feature)).cast("array<float>")
        for feature in features
    ]
    standardized = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            features, customers.agg(*feature_stats).first()
        )
    ]
    points = customers.withColumn("embedding", F.array(*standardized))
    clustered = assign_cells(points, train_kmeans(points, n_segments))
    return clustered.select(*customers.columns, F.col("cell").alias("segment"))
