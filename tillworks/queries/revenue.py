"""Queries for revenue per customer."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.merge import upsert_rows
from tillworks.operators.rows import union_labelled
from tillworks.plans import revenue
from tillworks.schema import CUSTOMER_REVENUE, CUSTOMERS, TRANSACTIONS
from tillworks.sources.catalog import run_query
from tillworks.sources.snapshot import Snapshot


def revenue_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per valid customer directly from the three raw exports."""
    return revenue.revenue_from_exports(Snapshot(spark, folder).exports())


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the revenue table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(CUSTOMERS, TRANSACTIONS, CUSTOMER_REVENUE)
    revenue.refresh_revenue(store, snapshot.time)
    return store.read(CUSTOMER_REVENUE)


def customer_revenue_sql_script(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SQL refresh's row count and total, with and without an existing revenue table."""
    snapshot = Snapshot(spark, folder)
    stores = {
        "absent": snapshot.scratch_store(CUSTOMERS, TRANSACTIONS),
        "existing": snapshot.scratch_store(CUSTOMERS, TRANSACTIONS, CUSTOMER_REVENUE),
    }
    results = {
        state: revenue.refresh_revenue_in_sql(store, snapshot.time)
        for state, store in stores.items()
    }
    return union_labelled("starting_state", results)


def _current_totals(snapshot: Snapshot) -> DataFrame:
    return revenue.compute_customer_totals(
        snapshot.stored(CUSTOMERS), snapshot.stored(TRANSACTIONS)
    )


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customers after a revenue refresh, with totals formatted as currency."""
    snapshot = Snapshot(spark, folder)
    existing = snapshot.stored(CUSTOMER_REVENUE).drop("created_at")
    refreshed = upsert_rows(
        existing, _current_totals(snapshot), CUSTOMER_REVENUE.unique
    )
    return revenue.top_customers(refreshed)


def sort_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored customer's total revenue in descending order."""
    totals = _current_totals(Snapshot(spark, folder))
    return totals.orderBy(revenue.highest_first(revenue.TOTAL_COLUMN))


def revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by revenue and compute the cumulative revenue share."""
    snapshot = Snapshot(spark, folder)
    return revenue.rank_customers_by_revenue(
        snapshot.stored(CUSTOMERS), snapshot.stored(TRANSACTIONS)
    )


def revenue_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stored revenue table, classifying rows as stale, missing, outdated or current."""
    tables = map(
        Snapshot(spark, folder).stored, (CUSTOMERS, TRANSACTIONS, CUSTOMER_REVENUE)
    )
    return revenue.audit_revenue(*tables)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the revenue table by name through SQL, as an ad hoc query would."""
    store = Snapshot(spark, folder).scratch_store(CUSTOMER_REVENUE)
    return run_query(store, "SELECT * FROM customer_revenue")
