"""Streaming aggregations of revenue and defect counts over incoming transactions.

Monetary amounts are stored as decimals so that totals do not depend on micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_date
from tillworks.functions.money import MONEY_DECIMAL_TYPE, exact_sum, in_money_range
from tillworks.operators.joins import lookup
from tillworks.plans import quality, revenue
from tillworks.schema import CUSTOMERS, PRODUCTS, Table
from tillworks.sources.store import Store
from tillworks.streaming.cleaning import first_transactions
from tillworks.streaming.runner import StreamJob

# A transaction is late if it arrives more than this many days after the purchase.
LATE_AFTER_DAYS = 7

# Defects are pre-aggregated by day before the shuffle, and the state holds one row per day.
DEFECT_STATE_PARTITIONS = 8

LIVE_CUSTOMER_REVENUE = Table(
    "live_customer_revenue",
    {
        "customer_id": "string",
        "customer_name": "string",
        "customer_email": "string",
        "total_transaction_amount": MONEY_DECIMAL_TYPE,
    },
    unique=("customer_id",),
)

DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "transaction_date": "date",
        "transaction_count": "bigint",
        "revenue": MONEY_DECIMAL_TYPE,
        "late_count": "bigint",
        "late_revenue": MONEY_DECIMAL_TYPE,
    },
    unique=("transaction_date",),
)

DAILY_DEFECTS = Table(
    "daily_defects",
    {
        "arrival_day": "date",
        "row_count": "bigint",
        "empty_rows": "bigint",
        "missing_dates": "bigint",
        "bad_dates": "bigint",
        "future_dates": "bigint",
        "bad_amounts": "bigint",
    },
    unique=("arrival_day",),
)


def track_customer_revenue(store: Store, raw: DataFrame) -> StreamJob:
    """Build a job that maintains running revenue totals per customer.

    Only customers and products in the store are included. Every total starts at zero.
    """
    table = LIVE_CUSTOMER_REVENUE

    def write_batch(sales: DataFrame, batch_id: int) -> None:
        products = store.read(PRODUCTS).select("product_id")
        matched_sales = lookup(
            sales, products, "product_id", "left_semi", spread_by="row_no"
        )
        customer_spend = revenue.spend_by_customer(matched_sales).join(
            store.read(CUSTOMERS), "customer_id"
        )
        _upsert_running_totals(
            store,
            table,
            revenue.as_revenue_rows(customer_spend, "spend"),
            [revenue.TOTAL_COLUMN],
            batch_id,
        )

    if not store.exists(table):
        store.replace(table, revenue.as_revenue_rows(store.read(CUSTOMERS), F.lit(0)))
    updates = _clean_transactions(raw, ["customer_id", "product_id"])
    return StreamJob("track_customer_revenue", store, updates, write_batch)


def track_daily_revenue(store: Store, raw: DataFrame) -> StreamJob:
    """Build a job that maintains running revenue totals per transaction date.

    Late-arriving rows update their transaction date's totals, with no lateness cutoff.
    """

    def write_batch(sales: DataFrame, batch_id: int) -> None:
        is_late = (
            F.datediff(utc_date("received_at"), "transaction_date") > LATE_AFTER_DAYS
        )
        batch_totals = sales.groupBy("transaction_date").agg(
            F.count("*").alias("transaction_count"),
            exact_sum("amount").alias("revenue"),
            F.count_if(is_late).alias("late_count"),
            exact_sum(F.when(is_late, F.col("amount"))).alias("late_revenue"),
        )
        _upsert_running_totals(
            store, DAILY_REVENUE, batch_totals, DAILY_REVENUE.data_columns[1:], batch_id
        )

    store.create(DAILY_REVENUE)
    updates = _clean_transactions(raw, ["transaction_date", "received_at"])
    return StreamJob("track_daily_revenue", store, updates, write_batch)


def monitor_defects(store: Store, raw: DataFrame) -> StreamJob:
    """Build a job that maintains defect counts per arrival date. Rows may arrive out of order."""

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        store.upsert(DAILY_DEFECTS, updated_counts, batch_id)

    store.create(DAILY_DEFECTS)
    updates = quality.daily_defects(raw)
    return StreamJob(
        "monitor_defects",
        store,
        updates,
        write_batch,
        state_partitions=DEFECT_STATE_PARTITIONS,
    )


def _clean_transactions(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    return first_transactions(raw, ["amount", *columns]).filter(
        in_money_range("amount")
    )


def _upsert_running_totals(
    store: Store,
    table: Table,
    batch_totals: DataFrame,
    measures: Sequence[str],
    batch_id: int,
) -> None:
    """Add each measure in ``batch_totals`` to its stored total and upsert the result."""
    current_totals = store.read(table).select(
        table.key, F.struct(*measures).alias("so_far")
    )
    updated_measures = {
        name: F.col(name) + F.zeroifnull(f"so_far.{name}") for name in measures
    }
    store.upsert(
        table,
        batch_totals.join(current_totals, table.key, "left").withColumns(
            updated_measures
        ),
        batch_id,
    )
