"""Compute total spend per customer and maintain the customer revenue table."""

import logging
from dataclasses import dataclass
from datetime import datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, first_match
from tillworks.functions.money import (
    COMPARISON_SCALE,
    currency_text,
    exact_sum,
    to_report_amount,
)
from tillworks.operators.rows import with_created_at
from tillworks.operators.running import with_running_aggregates
from tillworks.plans import cleaning
from tillworks.schema import CUSTOMER_REVENUE, CUSTOMERS, TRANSACTIONS, Datasets
from tillworks.sources.catalog import run_script
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

log = logging.getLogger(__name__)

TOTAL_COLUMN = "total_transaction_amount"


@dataclass(frozen=True)
class RevenueSummary:
    """The revenue table's row count and top customers after a refresh."""

    stored_rows: int
    top_customers: list[Row]


def spend_by_customer(transactions: DataFrame) -> DataFrame:
    """Return the exact ``spend`` of each ``customer_id`` that has transactions."""
    return transactions.groupBy("customer_id").agg(exact_sum("amount").alias("spend"))


def as_revenue_rows(customers: DataFrame, total_column: ColumnOrName) -> DataFrame:
    """Project customers and their totals onto the revenue table schema."""
    return customers.select(*CUSTOMERS.data_columns, total_column).toDF(
        *CUSTOMER_REVENUE.data_columns
    )


def compute_customer_totals(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each customer's total spend, or zero if they have no transactions.

    Aggregating before the join shuffles only partial sums, regardless of customer skew, and lets
    the join reuse their partitioning.
    """
    customers_with_spend = customers.join(
        spend_by_customer(transactions), "customer_id", "left"
    )
    return as_revenue_rows(customers_with_spend, to_report_amount("spend"))


def revenue_from_exports(raw: Datasets[DataFrame]) -> DataFrame:
    """Compute each valid customer's spend directly from the raw exports.

    The final join excludes transactions of dropped customers, so no separate filter join is needed.
    """
    customers = cleaning.clean_customers(raw.customers)
    return compute_customer_totals(
        customers, cleaning.clean_transactions_with_valid_product(raw)
    )


def refresh_revenue(store: Store, run_time: datetime) -> RevenueSummary:
    """Upsert every stored customer's total. Rows for deleted customers are left unchanged.

    The table is created if it does not exist. The upsert is atomic, so an interrupted refresh is
    safe to retry.
    """
    totals = compute_customer_totals(store.read(CUSTOMERS), store.read(TRANSACTIONS))
    store.create(CUSTOMER_REVENUE)
    store.upsert(CUSTOMER_REVENUE, with_created_at(totals, run_time))
    # Nearly every old row was replaced, so compaction rewrites little and saves all readers a join.
    store.compact(CUSTOMER_REVENUE.name)
    revenue = store.read(CUSTOMER_REVENUE)
    summary = RevenueSummary(revenue.count(), top_customers(revenue).collect())
    log.info("%s holds %d rows", CUSTOMER_REVENUE.name, summary.stored_rows)
    return summary


def refresh_revenue_in_sql(store: Store, run_time: datetime) -> DataFrame:
    """Run the revenue refresh as a SQL script and return the table's new row count and total."""
    script = files(__package__).joinpath("refresh_customer_revenue.sql").read_text()
    return run_script(store, script, CUSTOMER_REVENUE, {"run_time": run_time})


def highest_first(total_column: str) -> list[Column]:
    """Return the sort order for revenue rankings: total descending, then customer id ascending."""
    return [F.round(total_column, COMPARISON_SCALE).desc(), F.asc("customer_id")]


def top_customers(revenue: DataFrame, limit: int = 5) -> DataFrame:
    """Return the customers with the highest totals, each with their rank (``place``).

    Each task keeps only its local top ``limit`` rows, and only the global top rows are ranked.
    """
    display_fields = F.struct("customer_name", "customer_email", TOTAL_COLUMN).alias(
        "shown"
    )
    sortable_row = F.struct(
        -F.round(TOTAL_COLUMN, COMPARISON_SCALE), "customer_id", display_fields
    )
    return (
        revenue.orderBy(highest_first(TOTAL_COLUMN))
        .limit(limit)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("best"))
        .select(F.posexplode("best.shown").alias("before", "customer"))
        .select((F.col("before") + 1).alias("place"), "customer.*")
        .withColumn("total_text", currency_text(TOTAL_COLUMN))
    )


def rank_customers_by_revenue(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return every customer's rank by spend (``place``) and the cumulative share of revenue."""
    customer_spend = (
        customers.join(spend_by_customer(transactions), "customer_id", "left")
        .select("customer_id", F.zeroifnull("spend").alias("spend"))
        .withColumn("highest_first", -F.round("spend", COMPARISON_SCALE))
    )
    return with_running_aggregates(
        materialize(customer_spend), ["highest_first", "customer_id"], sums=["spend"]
    ).select(
        "customer_id",
        to_report_amount("spend").alias(TOTAL_COLUMN),
        F.col("position").alias("place"),
        F.try_divide(
            to_report_amount("running_spend"), to_report_amount("total_spend")
        ).alias("cumulative_share"),
    )


def audit_revenue(
    customers: DataFrame, transactions: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Classify each customer's revenue as ``stale``, ``missing``, ``outdated`` or ``current``."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        contact = F.struct("customer_name", "customer_email")
        return df.select(
            "customer_id",
            contact.alias(f"{prefix}_contact"),
            F.col(TOTAL_COLUMN).alias(f"{prefix}_total"),
        )

    difference = F.round(
        F.col("current_total") - F.col("stored_total"), COMPARISON_SCALE
    )
    mismatch_conditions = {
        "stale": F.isnull("current_total"),
        "missing": F.isnull("stored_total"),
        "outdated": (difference != 0)
        | (F.col("stored_contact") != F.col("current_contact")),
    }
    current_totals = compute_customer_totals(customers, transactions)
    joined_df = select_with_prefix(revenue, "stored").join(
        select_with_prefix(current_totals, "current"), "customer_id", "full"
    )
    return joined_df.select(
        "customer_id",
        "stored_total",
        "current_total",
        difference.alias("difference"),
        first_match(mismatch_conditions).otherwise("current").alias("state"),
    )
