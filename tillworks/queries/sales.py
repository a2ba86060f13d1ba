"""Sales reports over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import sales
from tillworks.schema import CUSTOMERS, PRODUCTS, TABLES, TRANSACTIONS
from tillworks.sources.catalog import run_query
from tillworks.sources.snapshot import Snapshot


def transaction_details(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the denormalized table of transactions with customer and product data."""
    store = Snapshot(spark, folder).scratch_store(*TABLES)
    sales.publish_transaction_details(store)
    return run_query(store, "SELECT * FROM transaction_details")


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, transaction count and distinct customer count per product."""
    snapshot = Snapshot(spark, folder)
    return sales.product_revenue(
        snapshot.stored(PRODUCTS), snapshot.stored(TRANSACTIONS)
    )


def category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by category and month, with subtotals for each and a grand total."""
    snapshot = Snapshot(spark, folder)
    return sales.category_month_rollup(
        snapshot.stored(PRODUCTS), snapshot.stored(TRANSACTIONS)
    )


def top_customers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customers by revenue in each category."""
    return sales.top_customers_per_category(Snapshot(spark, folder).tables())


def customer_spend_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's running total after each purchase."""
    return sales.spend_history(Snapshot(spark, folder).stored(TRANSACTIONS))


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue and retention for customer cohorts defined by first purchase month."""
    snapshot = Snapshot(spark, folder)
    return sales.cohort_revenue(
        snapshot.stored(CUSTOMERS), snapshot.stored(TRANSACTIONS)
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate transaction amount percentiles per category."""
    snapshot = Snapshot(spark, folder)
    return sales.amount_quantiles(
        snapshot.stored(PRODUCTS), snapshot.stored(TRANSACTIONS)
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active customers per month, over the trailing year and to date."""
    return sales.active_customers(Snapshot(spark, folder).stored(TRANSACTIONS))
