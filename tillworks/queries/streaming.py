"""Streaming queries that replay a snapshot table in batches, restarting the job after each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.schema import CUSTOMERS, EXPORTS, PRODUCTS
from tillworks.sources.snapshot import Snapshot
from tillworks.streaming import cleaning, ingest, totals
from tillworks.streaming.replay import (
    assign_delivery_by_range,
    replay,
    assign_delivery_by_hash,
)


def _cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: F.expr(f"double({column})") for column in columns})


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest uploads incrementally and report each file's status and landed record count."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store()
    replay(
        store,
        ingest.land_uploads,
        snapshot.uploads(),
        assign_delivery_by_hash("file_path"),
    )
    return ingest.build_landing_report(store)


def stream_clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate streamed customers, keeping the first per email, then per ID."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store()
    raw_df = snapshot.raw(EXPORTS.customers)
    replay(
        store,
        cleaning.admit_customers,
        raw_df,
        assign_delivery_by_range(raw_df, "row_no"),
    )
    return store.read(cleaning.ACCEPTED_CUSTOMERS)


def stream_clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean streamed transactions, returning the accepted rows and quarantining the rest."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(CUSTOMERS, PRODUCTS)
    raw_df = snapshot.raw(EXPORTS.transactions)
    replay(
        store,
        cleaning.accept_transactions,
        raw_df,
        assign_delivery_by_range(raw_df, "row_no"),
    )
    return store.read(cleaning.ACCEPTED_TRANSACTIONS)


def stream_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate revenue per customer from a stream of raw transactions."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(CUSTOMERS, PRODUCTS)
    raw_df = snapshot.raw(EXPORTS.transactions)
    replay(
        store,
        totals.track_customer_revenue,
        raw_df,
        assign_delivery_by_range(raw_df, "row_no"),
    )
    return _cast_to_double(
        store.read(totals.LIVE_CUSTOMER_REVENUE), "total_transaction_amount"
    )


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate total and late-arriving revenue by transaction date."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store()
    raw_df = snapshot.raw(EXPORTS.transactions)
    replay(
        store,
        totals.track_daily_revenue,
        raw_df,
        assign_delivery_by_range(raw_df, "row_no"),
    )
    return _cast_to_double(store.read(totals.DAILY_REVENUE), "revenue", "late_revenue")


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed transaction rows and their data quality defects by arrival day."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store()
    replay(
        store,
        totals.monitor_defects,
        snapshot.raw(EXPORTS.transactions),
        assign_delivery_by_hash("row_no"),
    )
    return store.read(totals.DAILY_DEFECTS)
