"""Queries that train and apply machine learning models on the snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import categories, forecast, linkage, repeat_purchase, segments
from tillworks.plans.sales import with_category
from tillworks.schema import EXPORTS, PRODUCTS
from tillworks.sources.snapshot import Snapshot


def _get_test_cutoff(snapshot: Snapshot) -> date:
    """Return the start of the test period, which covers the last twelve full months loaded."""
    return date(snapshot.loaded_on.year - 1, snapshot.loaded_on.month, 1)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    snapshot = Snapshot(spark, folder)
    customers, _, transactions = snapshot.tables()
    rfm_features = segments.compute_rfm_features(
        customers, transactions, snapshot.loaded_on
    )
    return segments.segment_customers(rfm_features)


def category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a standard category for each product from its name."""
    return categories.predict_categories(Snapshot(spark, folder).stored(PRODUCTS))


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's one-year repeat purchase probability and the actual outcome."""
    snapshot = Snapshot(spark, folder)
    customers, _, transactions = snapshot.tables()
    return repeat_purchase.predict_repeat_purchases(
        customers, transactions, _get_test_cutoff(snapshot)
    )


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-year forecast of monthly revenue per category, alongside actuals."""
    snapshot = Snapshot(spark, folder)
    _, products, transactions = snapshot.tables()
    return forecast.forecast_revenue(
        with_category(transactions, products), _get_test_cutoff(snapshot)
    )


def customer_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Link customer records that refer to the same person despite typos in name and email."""
    return linkage.link_customers(Snapshot(spark, folder).raw(EXPORTS.customers))
