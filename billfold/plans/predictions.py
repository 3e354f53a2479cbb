"""Queries that train a model and report its predictions alongside actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.learning import forecast, intent, propensity, segments
from billfold.sources.tables import read_invoices, read_questions


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active customer's probability of churning within six months."""
    return propensity.churn_prediction(read_invoices(spark, data_dir))


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each Silver and Gold customer's probability of upgrading within six months."""
    return propensity.upgrade_propensity(read_invoices(spark, data_dir))


def next_bill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's bill for the latest month from the preceding months."""
    return forecast.next_bill_forecast(read_invoices(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by bill amount, tenure and recency."""
    return segments.customer_segments(read_invoices(spark, data_dir))


def learned_question_intent(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 2, 12)
) -> DataFrame:
    """Predict question intents, training on labelled questions asked before `train_before`."""
    return intent.predict_intents(
        read_questions(spark, data_dir), F.col("asked_at") < train_before
    )
