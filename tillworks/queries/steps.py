"""Individual load and revenue refresh steps, each run in isolation on a full table.

These queries reuse the jobs' transformations, so a rule can be inspected before it is changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import format_iso_date
from tillworks.functions.emails import (
    matches_email_pattern,
    is_denied_email,
    is_valid_email,
)
from tillworks.functions.labels import capitalized, standard_spelling
from tillworks.functions.money import (
    currency_text,
    in_money_range,
    money_sum,
    round_to_cents,
)
from tillworks.functions.numbers import to_number
from tillworks.operators.dedup import keep_first
from tillworks.operators.joins import lookup
from tillworks.operators.rows import (
    conform_to_schema,
    nullify_missing_values,
    with_created_at,
    union_labelled,
)
from tillworks.plans import cleaning, revenue
from tillworks.schema import (
    CUSTOMER_REVENUE,
    CUSTOMERS,
    EXPORTS,
    PRODUCTS,
    TRANSACTIONS,
    Export,
)
from tillworks.sources.snapshot import Snapshot


def _read_normalized_export(
    spark: SparkSession, folder: str, export: Export
) -> DataFrame:
    raw = Snapshot(spark, folder).raw(export)
    return nullify_missing_values(raw, export.columns).select("row_no", *export.columns)


def _read_typed_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.convert_products(Snapshot(spark, folder).raw(EXPORTS.products))


def _read_typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    converted = cleaning.convert_transactions(
        Snapshot(spark, folder).raw(EXPORTS.transactions)
    )
    return converted.select("row_no", *TRANSACTIONS.data_columns)


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Drop customer rows with a missing email."""
    return _read_normalized_export(spark, folder, EXPORTS.customers).dropna(
        subset=["email"]
    )


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop transaction rows in which every field is missing."""
    export = EXPORTS.transactions
    return _read_normalized_export(spark, folder, export).dropna(
        how="all", subset=export.columns
    )


def email_denylist(spark: SparkSession, folder: str) -> DataFrame:
    """Drop customer rows with a denylisted email."""
    return _read_normalized_export(spark, folder, EXPORTS.customers).filter(
        ~is_denied_email("email")
    )


def email_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Keep customer rows with a well-formed email."""
    return _read_normalized_export(spark, folder, EXPORTS.customers).filter(
        matches_email_pattern("email")
    )


def price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Keep product rows with a price in the valid range."""
    return _read_typed_products(spark, folder).filter(in_money_range("price"))


def amount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Keep transaction rows with an amount in the valid range."""
    return _read_typed_transactions(spark, folder).filter(in_money_range("amount"))


def year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Keep transaction rows with a date in the valid year range."""
    return _read_typed_transactions(spark, folder).dropna(subset=["transaction_date"])


def dedup_email(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customers by valid email, keeping the first row."""
    valid_customers = _read_normalized_export(spark, folder, EXPORTS.customers).filter(
        is_valid_email("email")
    )
    return keep_first(valid_customers, ["email"])


def dedup_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customers by valid email, then by id, keeping the first row."""
    return keep_first(dedup_email(spark, folder), ["customer_id"])


def dedup_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate products by numeric id, keeping the first row."""
    return keep_first(_read_typed_products(spark, folder), ["product_id"])


def dedup_name_category(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate products by id, then by name and standard category, keeping the first row."""
    return keep_first(dedup_product_id(spark, folder), ["name", "category"])


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate transactions with valid dates by all converted fields, keeping the first row."""
    return keep_first(year_range(spark, folder), TRANSACTIONS.data_columns)


def dedup_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate transactions with valid dates by id, keeping the first row."""
    return keep_first(year_range(spark, folder), ["transaction_id"])


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer and product ids that are valid foreign key values for transactions."""
    raw = Snapshot(spark, folder).exports()
    keys = {
        "customer": cleaning.clean_customers(raw.customers).selectExpr(
            "customer_id key_value"
        ),
        "product": cleaning.clean_products(raw.products).selectExpr(
            "string(product_id) key_value"
        ),
    }
    return union_labelled("parent", keys).dropna()


def semi_join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Keep cleaned transactions that reference a cleaned customer."""
    raw = Snapshot(spark, folder).exports()
    customers = cleaning.clean_customers(raw.customers)
    return cleaning.clean_transactions_with_parent(
        raw.transactions, customers, "customer_id"
    )


def semi_join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Keep cleaned transactions that reference a cleaned product."""
    return cleaning.clean_transactions_with_valid_product(
        Snapshot(spark, folder).exports()
    )


def left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join stored customers to their transactions, with nulls for customers who have none.

    Spark cannot split a skewed key on the nullable side of an outer join, so matched rows and
    unmatched customers are computed separately.
    """
    snapshot = Snapshot(spark, folder)
    customers = snapshot.stored(CUSTOMERS).drop("created_at")
    transactions = snapshot.stored(TRANSACTIONS).select(
        "customer_id", "transaction_id", "amount"
    )
    unmatched = customers.join(
        transactions.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    matched = lookup(transactions, customers, "customer_id", spread_by="transaction_id")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum stored amounts per customer id, including ids missing from the customer table."""
    transactions = Snapshot(spark, folder).stored(TRANSACTIONS)
    return transactions.groupBy("customer_id").agg(
        money_sum("amount").alias(revenue.TOTAL_COLUMN)
    )


def coalesce_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored customer's total, coalesced to zero if they have no transactions."""
    snapshot = Snapshot(spark, folder)
    return revenue.compute_customer_totals(
        snapshot.stored(CUSTOMERS), snapshot.stored(TRANSACTIONS)
    )


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the transaction export's columns to match the stored table."""
    return _read_normalized_export(spark, folder, EXPORTS.transactions).toDF(
        "row_no", *TRANSACTIONS.data_columns
    )


def audit_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Add the load timestamp to cleaned customers as ``created_at``."""
    snapshot = Snapshot(spark, folder)
    return with_created_at(
        cleaning.clean_customers(snapshot.raw(EXPORTS.customers)), snapshot.time
    )


def project_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform cleaned products to the stored table's schema."""
    snapshot = Snapshot(spark, folder)
    products = cleaning.clean_products(snapshot.raw(EXPORTS.products))
    return conform_to_schema(with_created_at(products, snapshot.time), PRODUCTS.columns)


def standardize_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product row's raw and standardized category."""
    raw_categories = _read_normalized_export(
        spark, folder, EXPORTS.products
    ).selectExpr("row_no", "category AS spelling")
    return raw_categories.withColumn("category", standard_spelling("spelling"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction row's raw amount string and its parsed numeric value."""
    raw = Snapshot(spark, folder).raw(EXPORTS.transactions)
    return raw.select(
        "row_no", F.col("amount").alias("text"), to_number("amount").alias("amount")
    )


def capitalize(spark: SparkSession, folder: str) -> DataFrame:
    """Uppercase the first letter of each stored product's name and lowercase the rest."""
    products = Snapshot(spark, folder).stored(PRODUCTS)
    return products.select("product_id", capitalized("name").alias("name"))


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored amount and its value rounded to the nearest cent."""
    amounts = (
        Snapshot(spark, folder).stored(TRANSACTIONS).select("transaction_id", "amount")
    )
    return amounts.withColumn("rounded_amount", round_to_cents("amount"))


def format_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Format each total in the revenue table as a currency string."""
    totals = Snapshot(spark, folder).stored(CUSTOMER_REVENUE)
    return totals.select(
        "customer_id", currency_text(revenue.TOTAL_COLUMN).alias("total_text")
    )


def format_date(spark: SparkSession, folder: str) -> DataFrame:
    """Format each stored transaction's date as an ISO 8601 string."""
    transactions = Snapshot(spark, folder).stored(TRANSACTIONS)
    return transactions.select(
        "transaction_id", format_iso_date("transaction_date").alias("iso_date")
    )


def date_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each stored transaction's month, age, and last-ten-years and coming-year flags."""
    snapshot = Snapshot(spark, folder)
    today = F.lit(snapshot.time.date())
    transaction_date = F.col("transaction_date")
    return snapshot.stored(TRANSACTIONS).select(
        "transaction_id",
        F.make_date(
            F.year(transaction_date), F.month(transaction_date), F.lit(1)
        ).alias("month_start"),
        F.datediff(today, transaction_date).alias("age_days"),
        transaction_date.between(F.add_months(today, -120), today).alias("is_recent"),
        transaction_date.between(F.date_add(today, 1), F.date_add(today, 365)).alias(
            "is_in_coming_year"
        ),
    )
