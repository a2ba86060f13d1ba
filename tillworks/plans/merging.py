"""Incremental load: merge uploaded files into the store without a full reload.

Only the merged rows are written. Every merge is atomic and idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import exact_sum, to_report_amount
from tillworks.operators.rows import with_created_at
from tillworks.plans import cleaning
from tillworks.plans.revenue import as_revenue_rows, spend_by_customer
from tillworks.schema import (
    CUSTOMER_REVENUE,
    CUSTOMERS,
    EXPORTS,
    PRODUCTS,
    TRANSACTIONS,
    Table,
)
from tillworks.session import can_broadcast
from tillworks.sources.scratch import materialize, materialized
from tillworks.sources.store import Store
from tillworks.sources.uploads import uploads_as_export


def merge_uploads(store: Store, uploads: DataFrame, merged_at: datetime) -> DataFrame:
    """Merge a batch of uploads into all four tables and return the revenue changes."""
    merge_customers(store, uploads_as_export(uploads, EXPORTS.customers), merged_at)
    merge_products(store, uploads_as_export(uploads, EXPORTS.products), merged_at)
    store.create(TRANSACTIONS)
    raw = uploads_as_export(uploads, EXPORTS.transactions)
    with materialized(
        store.spark, stage_incoming_transactions(store, raw)
    ) as incoming_df:
        revenue_changes = refresh_affected_revenue(store, incoming_df, merged_at)
        merge_transactions(store, incoming_df, merged_at)
    return revenue_changes


def merge_customers(store: Store, raw: DataFrame, merged_at: datetime) -> None:
    """Clean and upsert customers, replacing existing rows that match on id or email."""
    store.upsert(
        CUSTOMERS,
        with_created_at(
            _drop_incomplete_rows(cleaning.clean_customers(raw), CUSTOMERS), merged_at
        ),
    )


def merge_products(store: Store, raw: DataFrame, merged_at: datetime) -> None:
    """Clean price lists and new products, and upsert them by product id."""
    store.upsert(
        PRODUCTS,
        with_created_at(
            _drop_incomplete_rows(cleaning.clean_products(raw), PRODUCTS), merged_at
        ),
    )


def stage_incoming_transactions(store: Store, raw: DataFrame) -> DataFrame:
    """Return the cleaned transactions that reference a stored customer and product.

    The input is materialized first so that hot key detection does not parse the uploads again.
    """
    parent_dfs = store.read(CUSTOMERS), store.read(PRODUCTS)
    return _drop_incomplete_rows(
        cleaning.loadable_transactions(materialize(raw), *parent_dfs), TRANSACTIONS
    )


def merge_transactions(
    store: Store, incoming_df: DataFrame, merged_at: datetime
) -> None:
    """Upsert new and corrected transactions by id. A rejected correction deletes nothing."""
    store.upsert(TRANSACTIONS, with_created_at(incoming_df, merged_at))


def refresh_affected_revenue(
    store: Store, incoming_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Refresh revenue for the customers on incoming transactions or on the rows they replace.

    Run this before ``merge_transactions``, which overwrites a corrected transaction's original
    customer id. Materialize ``incoming_df`` first, as it is read twice. Returns each affected
    customer's total before and after, and whether their row was ``replaced`` or ``added``.
    """
    store.create(CUSTOMER_REVENUE)
    stored_df = store.read(TRANSACTIONS)
    replaced_df = stored_df.join(
        incoming_df.select("transaction_id"), "transaction_id", "left_semi"
    )
    amount_deltas = incoming_df.select("customer_id", "amount").union(
        replaced_df.select("customer_id", F.negative("amount"))
    )
    affected_customers = materialize(
        amount_deltas.groupBy("customer_id").agg(exact_sum("amount").alias("change"))
    )

    # If the affected customer ids can be broadcast, aggregate only their transactions. Otherwise,
    # aggregating all customers is cheaper than shuffling the transactions to filter them.
    if can_broadcast(affected_customers.select("customer_id")):
        stored_df = stored_df.join(
            affected_customers.select("customer_id"), "customer_id", "left_semi"
        )
    existing_revenue = store.read(CUSTOMER_REVENUE).select(
        "customer_id", F.lit("replaced").alias("action")
    )
    refreshed_df = materialize(
        affected_customers.join(store.read(CUSTOMERS), "customer_id")
        .join(spend_by_customer(stored_df), "customer_id", "left")
        .join(existing_revenue, "customer_id", "left")
        .select(
            *CUSTOMERS.data_columns,
            to_report_amount("spend").alias("total_before"),
            to_report_amount(F.zeroifnull("spend") + F.col("change")).alias(
                "total_after"
            ),
            F.coalesce("action", F.lit("added")).alias("action"),
        )
    )
    store.upsert(
        CUSTOMER_REVENUE,
        with_created_at(as_revenue_rows(refreshed_df, "total_after"), run_time),
    )
    return refreshed_df.drop("name", "email")


def _drop_incomplete_rows(cleaned_df: DataFrame, table: Table) -> DataFrame:
    """Drop rows with nulls so that bad data from one branch does not block the whole batch."""
    return cleaned_df.select(*table.data_columns).dropna()
