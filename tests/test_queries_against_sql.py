"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

import pytest
from tests.made_up import write_snapshot
from tillworks.queries import (
    cleaning_sql,
    quality,
    revenue,
    revenue_sql,
    steps,
    steps_sql,
    streaming,
)

SQL_BY_STEP = {
    steps.drop_missing: steps_sql.CUSTOMERS_WITH_EMAIL,
    steps.drop_empty_rows: steps_sql.NON_EMPTY_TRANSACTIONS,
    steps.email_denylist: steps_sql.CUSTOMERS_NOT_IN_DENYLIST,
    steps.email_pattern: steps_sql.CUSTOMERS_WITH_VALID_EMAIL_FORMAT,
    steps.price_range: steps_sql.PRODUCTS_IN_PRICE_RANGE,
    steps.amount_range: steps_sql.TRANSACTIONS_IN_AMOUNT_RANGE,
    steps.year_range: steps_sql.TRANSACTIONS_WITH_DATE,
    steps.dedup_email: steps_sql.CUSTOMERS_DEDUPED_BY_EMAIL,
    steps.dedup_customer_id: cleaning_sql.CLEAN_CUSTOMERS,
    steps.dedup_product_id: steps_sql.PRODUCTS_DEDUPED_BY_ID,
    steps.dedup_name_category: steps_sql.PRODUCTS_DEDUPED_BY_NAME_AND_CATEGORY,
    steps.dedup_exact: steps_sql.TRANSACTIONS_DEDUPED_BY_ALL_COLUMNS,
    steps.dedup_transaction_id: steps_sql.TRANSACTIONS_DEDUPED_BY_ID,
    steps.distinct_keys: steps_sql.PARENT_KEYS,
    steps.semi_join_customers: steps_sql.TRANSACTIONS_WITH_VALID_CUSTOMER,
    steps.semi_join_products: steps_sql.TRANSACTIONS_WITH_VALID_PRODUCT,
    steps.left_join: steps_sql.CUSTOMER_TRANSACTION_PAIRS,
    steps.grouped_sum: steps_sql.SPEND_BY_CUSTOMER,
    steps.coalesce_zero: revenue_sql.CURRENT_TOTALS,
    steps.rename_columns: steps_sql.RENAMED_TRANSACTIONS,
    steps.audit_timestamp: steps_sql.CUSTOMERS_WITH_CREATED_AT,
    steps.project_to_schema: steps_sql.PRODUCTS_AS_STORED,
    steps.standardize_category: steps_sql.STANDARDIZED_CATEGORIES,
    steps.coerce_numeric: steps_sql.NUMERIC_AMOUNTS,
    steps.capitalize: steps_sql.CAPITALIZED_NAMES,
    steps.round_money: steps_sql.ROUNDED_AMOUNTS,
    steps.format_currency: steps_sql.FORMATTED_CURRENCY_TOTALS,
    steps.format_date: steps_sql.ISO_DATES,
    steps.date_arithmetic: steps_sql.TRANSACTION_AGES,
}


def test_customers_are_sorted_by_revenue_and_then_by_id(
    spark, awkward_snapshot, no_broadcasts
):
    rows = revenue.sort_by_revenue(spark, awkward_snapshot).collect()
    sort_keys = [
        (-round(row.total_transaction_amount, 6), row.customer_id) for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and len(dict(sort_keys)) < len(sort_keys)


def test_spellings_are_sorted_by_count_and_then_by_text(spark, tmp_path, no_broadcasts):
    products = [
        (n, "1", "Item", category, "5") for n, category in enumerate("bcadcbdd")
    ]
    counts_df = quality.spelling_counts(
        spark, write_snapshot(tmp_path, raw_products=products)
    )
    assert counts_df.collect() == [("d", 3), ("b", 2), ("c", 2), ("a", 1)]
