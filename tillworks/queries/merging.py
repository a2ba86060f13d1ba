"""Upsert queries that run against a scratch copy of the store."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import merging
from tillworks.schema import (
    CUSTOMER_REVENUE,
    CUSTOMERS,
    EXPORTS,
    PRODUCTS,
    TABLES,
    TRANSACTIONS,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.snapshot import Snapshot


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert uploaded customers, keeping ids and emails unique, and return the customer table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(CUSTOMERS)
    merging.merge_customers(store, snapshot.uploaded(EXPORTS.customers), snapshot.time)
    return store.read(CUSTOMERS)


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert uploaded price lists and new products, and return the product table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(PRODUCTS)
    merging.merge_products(store, snapshot.uploaded(EXPORTS.products), snapshot.time)
    return store.read(PRODUCTS)


def upsert_product_export(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the full export, retaining delisted products, and return the product table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(PRODUCTS)
    merging.merge_products(store, snapshot.raw(EXPORTS.products), snapshot.time)
    return store.read(PRODUCTS)


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected transactions from the uploads and return the transaction table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(*TABLES)
    incoming = merging.stage_incoming_transactions(
        store, snapshot.uploaded(EXPORTS.transactions)
    )
    merging.merge_transactions(store, incoming, snapshot.time)
    return store.read(TRANSACTIONS)


def revenue_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh revenue only for the customers affected by the uploaded transactions."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(*TABLES, CUSTOMER_REVENUE)
    incoming = merging.stage_incoming_transactions(
        store, snapshot.uploaded(EXPORTS.transactions)
    )
    return merging.refresh_affected_revenue(store, materialize(incoming), snapshot.time)
