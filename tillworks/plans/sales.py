"""Sales reports over the stored tables. Revenue comes from amounts paid, never from list prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import first_match
from tillworks.functions.dates import month_index, month_start
from tillworks.functions.money import (
    exact_sum,
    combine_money,
    to_report_amount,
    split_money,
)
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import top_per_group
from tillworks.operators.rows import literal_rows
from tillworks.operators.running import with_running_aggregates
from tillworks.operators.sketches import build_distinct_sketches, estimate_quantiles
from tillworks.plans.revenue import highest_first
from tillworks.schema import TABLES, Datasets, Table
from tillworks.sources.store import Store

TRANSACTION_DETAILS = Table(
    "transaction_details",
    {
        "transaction_id": "string",
        "transaction_date": "date",
        "amount": "double",
        "customer_id": "string",
        "customer_name": "string",
        "customer_email": "string",
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "price": "double",
    },
    nullable=("customer_name", "customer_email", "product_name", "category", "price"),
)

PERCENTILES = (1, 25, 50, 75, 95, 99)


def with_category(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product ``category`` to each transaction, dropping those with no matching product."""
    categories = products.select("product_id", "category")
    return lookup(transactions, categories, "product_id", spread_by="transaction_id")


def transaction_details(tables: Datasets[DataFrame]) -> DataFrame:
    """Left join transactions to their customer and product, with nulls where there is no match."""
    customers, products, transactions = (df.drop("created_at") for df in tables)
    customers = customers.withColumnsRenamed(
        {"name": "customer_name", "email": "customer_email"}
    )
    products = products.withColumnRenamed("name", "product_name")
    skew_options = {"spread_by": "transaction_id", "sample_from": transactions}
    return (
        transactions.transform(lookup, products, "product_id", "left", **skew_options)
        .transform(lookup, customers, "customer_id", "left", **skew_options)
        .select(*TRANSACTION_DETAILS.columns)
    )


def publish_transaction_details(store: Store) -> None:
    """Atomically rebuild the denormalized transaction table from the store's current rows."""
    store.replace(
        TRANSACTION_DETAILS, transaction_details(Datasets(*map(store.read, TABLES)))
    )


def product_revenue(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each product's revenue, sales count and distinct customer count, or zeros if unsold."""
    product_sales = transactions.groupBy("product_id").agg(
        F.count("*").alias("purchases"),
        F.count_distinct("customer_id").alias("buyers"),
        exact_sum("amount").alias("spend"),
        F.max("transaction_date").alias("last_sold"),
    )
    return products.join(product_sales, "product_id", "left").select(
        "product_id",
        "name",
        "category",
        F.zeroifnull("purchases").alias("transaction_count"),
        F.zeroifnull("buyers").alias("customer_count"),
        to_report_amount("spend").alias("revenue"),
        "last_sold",
    )


def category_month_rollup(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return revenue and exact customer counts by category and month, with subtotals and a total.

    Rows are pre-aggregated by customer, category and month before the grouping sets expand them.
    """
    dimensions = ["category", "month_start"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("purchases", "cents", "billionths")
    ]
    customer_totals = (
        _with_money_parts(with_category(transactions, products))
        .select("*", month_start("transaction_date"), F.lit(1).alias("purchases"))
        .groupBy(*dimensions, "customer_id")
        .agg(*sum_exprs)
    )
    grouping_sets = [
        [*grain, "customer_id"]
        for grain in (dimensions, ["category"], ["month_start"], [])
    ]
    default_total_row = literal_rows(
        products.sparkSession, [{"purchases": 0}], "purchases bigint"
    )
    grain = first_match(
        {
            "total": F.isnull("category") & F.isnull("month_start"),
            "month": F.isnull("category"),
            "category": F.isnull("month_start"),
        }
    )
    return (
        customer_totals.groupingSets(grouping_sets, *dimensions, "customer_id")
        .agg(*sum_exprs)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            F.sum("purchases").alias("transaction_count"),
            F.count("customer_id").alias("customer_count"),
            to_report_amount(combine_money(F.sum("cents"), F.sum("billionths"))).alias(
                "revenue"
            ),
        )
        .select(grain.otherwise("category_month").alias("grain"), "*")
    )


def top_customers_per_category(
    tables: Datasets[DataFrame], limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` stored customers by spend in each category."""
    customers, products, transactions = tables
    customer_spend = (
        with_category(transactions, products)
        .groupBy("category", "customer_id")
        .agg(exact_sum("amount").alias("spend"))
    )
    customer_names = customers.select(
        "customer_id", F.col("name").alias("customer_name")
    )
    joined_df = lookup(
        customer_spend,
        customer_names,
        "customer_id",
        spread_by="category",
        sample_from=transactions,
    )
    return top_per_group(joined_df, ["category"], highest_first("spend"), limit).select(
        "category",
        "place",
        "customer_id",
        "customer_name",
        to_report_amount("spend").alias("revenue"),
    )


def spend_history(transactions: DataFrame) -> DataFrame:
    """Return each transaction with the customer's running total spend."""
    running_totals = with_running_aggregates(
        _with_money_parts(transactions),
        order_by=["transaction_date", "transaction_id"],
        group_by=["customer_id"],
        sums=["cents", "billionths"],
        lags=["transaction_date"],
    )
    return running_totals.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        F.col("position").alias("purchase_no"),
        to_report_amount(combine_money("running_cents", "running_billionths")).alias(
            "running_total"
        ),
        F.datediff("transaction_date", "previous_transaction_date").alias(
            "days_since_previous"
        ),
    )


def cohort_revenue(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return revenue and retention of stored customers, grouped by month of first purchase.

    Both windows run over monthly aggregates, so their size is bounded by the number of months
    regardless of customer skew.
    """
    active_months = (
        transactions.groupBy("customer_id", month_start("transaction_date"))
        .agg(exact_sum("amount").alias("spend"))
        .join(customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month_start") - month_index("cohort_month")
    cohort_metrics = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"),
        to_report_amount(F.sum("spend")).alias("revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        F.try_divide("active_customers", "cohort_size").alias("retention"),
        "revenue",
    )


def amount_quantiles(
    products: DataFrame,
    transactions: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles of the transaction amounts in each category."""
    estimates = estimate_quantiles(
        with_category(transactions, products), "category", "amount", percentiles
    )
    transaction_count = F.col("row_count").alias("transaction_count")
    return estimates.select("category", "percentile", transaction_count, "amount")


def active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers for each month, its trailing 12 months and all months to date.

    A single scan builds one HyperLogLog sketch per month, which the windows then merge. The
    accepted date range limits this to 2,412 sketches.
    """

    def estimate_distinct_customers(start_offset: int) -> Column:
        window = Window.orderBy(month_index("month_start")).rangeBetween(
            start_offset, 0
        )
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    purchases = transactions.select("customer_id", month_start("transaction_date"))
    return build_distinct_sketches(purchases, "month_start", "customer_id").select(
        "month_start",
        F.col("row_count").alias("transaction_count"),
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        estimate_distinct_customers(-11).alias("year_customers"),
        estimate_distinct_customers(Window.unboundedPreceding).alias(
            "to_date_customers"
        ),
    )


def _with_money_parts(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        dict(zip(("cents", "billionths"), split_money("amount")))
    )
