"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions.tiers import TIERS
from billfold.operators.ordering import CUMULATIVE_FRAME

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
HLL_PRECISION = 13
# Keeps the rank error below 0.1% at 99% confidence.
KLL_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def city_user_sketches(events: DataFrame) -> DataFrame:
    """Return the invoice count and a HyperLogLog `sketch` of customer IDs for each city and year."""
    return (
        events.dropna(subset=["city", "customer_id"])
        .groupBy("city", "billing_year")
        .agg(
            F.count("billing_year").alias("n_invoices"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION).alias("sketch"),
        )
        .filter("n_invoices > 0")
    )


def estimate_city_users(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct customers per city using only the sketches."""
    cumulative_window = (
        Window.partitionBy("city")
        .orderBy("billing_year")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    return sketches.withColumn(
        "to_date", F.hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "city",
        "billing_year",
        "n_invoices",
        _estimate_cardinality("sketch").alias("users"),
        _estimate_cardinality("to_date").alias("users_to_date"),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    # Union the sketch with itself, because the estimator for unmerged sketches depends on row order.
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def estimate_bill_quantiles(
    invoices: DataFrame, quantiles: dict[str, float] = QUANTILES
) -> DataFrame:
    """Estimate bill quantiles per city and plan. Each estimate is an observed bill amount."""
    # Integer cents preserve precision that approx_percentile would lose by using doubles.
    sketch = F.kll_sketch_agg_bigint((F.col("bill_due") * 100).cast("long"), KLL_SIZE)
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(quantiles.values()))
    )
    quantile_cols = [
        (F.col("cents")[i].cast("decimal(20,0)") / 100).cast(schemas.MONEY).alias(name)
        for i, name in enumerate(quantiles)
    ]
    return (
        invoices.filter(F.col("plan").isin(*TIERS))
        .dropna(subset=["city", "bill_due"])
        .groupBy("city", "plan")
        .agg(F.count("*").alias("n_bills"), quantile_cents.alias("cents"))
        .select("city", "plan", "n_bills", *quantile_cols)
    )
