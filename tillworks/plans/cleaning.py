"""Cleaning rules for the customer, product and transaction exports.

Input rows have the export's string columns plus ``row_no``, a unique, sortable source position.
Step order matters. Emails and dates are validated before deduplication, so a later valid row
replaces an earlier invalid one. Prices and amounts are validated after deduplication, so an
invalid first row drops its key entirely.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillworks.functions.dates import nullify_out_of_range_date, date_status, parse_date
from tillworks.functions.emails import is_valid_email
from tillworks.functions.labels import standard_spelling
from tillworks.functions.money import in_money_range
from tillworks.functions.numbers import to_number, to_whole_number
from tillworks.operators.dedup import keep_first
from tillworks.operators.joins import lookup
from tillworks.operators.rows import (
    nullify_missing_values,
    with_column_evaluated_once,
    with_defaults,
)
from tillworks.operators.skew import HotKeys, make_hot_key_finders
from tillworks.schema import EXPORTS, TRANSACTIONS, Datasets


def convert_customers(raw: DataFrame) -> DataFrame:
    """Convert missing values to null and add a default name if that column is absent."""
    export = EXPORTS.customers
    return nullify_missing_values(with_defaults(raw, export.defaults), export.columns)


def convert_products(raw: DataFrame) -> DataFrame:
    """Parse the ID and price and standardize the category. Invalid values become null."""
    return nullify_missing_values(raw, ["name", "category"]).withColumns(
        {
            "product_id": to_whole_number("product_id"),
            "category": standard_spelling("category"),
            "price": to_number("price"),
        }
    )


def convert_dates(raw: DataFrame) -> DataFrame:
    """Parse ``date`` into ``date_status`` and ``transaction_date`` (null unless valid)."""
    parsed_df = with_column_evaluated_once(raw, "_date", parse_date("date"))
    return parsed_df.withColumns(
        {
            "date_status": date_status("date", "_date"),
            "transaction_date": nullify_out_of_range_date("_date"),
        }
    ).drop("_date")


def convert_ids(raw: DataFrame) -> DataFrame:
    """Convert only the three ID columns, which keeps the result cheap to scan for hot keys."""
    normalized_df = nullify_missing_values(raw, ["transaction_id", "customer_id"])
    return normalized_df.withColumn("product_id", to_whole_number("product_id"))


def convert_transactions(raw: DataFrame) -> DataFrame:
    """Convert the IDs, amount and date without dropping rows. Invalid values become null."""
    return convert_ids(convert_dates(raw)).withColumn("amount", to_number("amount"))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Drop invalid emails, then deduplicate by email and then by ID, keeping the first row."""
    return (
        convert_customers(raw)
        .select("row_no", *EXPORTS.customers.columns)
        .filter(is_valid_email("email"))
        .transform(keep_first, ["email"])
        .transform(keep_first, ["customer_id"])
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Keep the first row per ID, then per name and category, and drop invalid prices."""
    return (
        convert_products(raw)
        .select("row_no", *EXPORTS.products.columns)
        .transform(keep_first, ["product_id"])
        .transform(keep_first, ["name", "category"])
        .filter(in_money_range("price"))
    )


def clean_transactions(
    raw: DataFrame, extra_cols: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Drop invalid dates, keep the first row per transaction ID, then drop invalid amounts.

    Exact duplicates share an ID, so they need no separate pass. ``extra_cols`` lists additional
    columns to pass through. ``within`` lists columns that distinguish multiple exports in ``raw``,
    so each export is deduplicated separately.
    """
    return (
        convert_transactions(raw)
        .select("row_no", *TRANSACTIONS.data_columns, *extra_cols, *within)
        .filter("transaction_date IS NOT NULL")
        .transform(keep_first, [*within, "transaction_id"])
        .filter(in_money_range("amount"))
    )


def with_parent(
    transactions: DataFrame,
    parents: DataFrame,
    key: str,
    hot_keys: Callable[[], HotKeys],
) -> DataFrame:
    """Keep transactions whose foreign ``key`` exists in ``parents``. Null keys never match."""
    keys_df = parents.select(key)
    row_id = "transaction_id"
    matched_df = lookup(
        transactions, keys_df, key, "left_semi", spread_by=row_id, hot_keys=hot_keys
    )
    return matched_df.select(*transactions.columns)


def clean_transactions_with_parent(
    raw: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Clean transactions and enforce only the given foreign key."""
    (hot_keys,) = make_hot_key_finders(convert_ids(raw), [key])
    return with_parent(clean_transactions(raw), parents, key, hot_keys)


def clean_transactions_with_valid_product(raw: Datasets[DataFrame]) -> DataFrame:
    """Return cleaned transactions that reference a cleaned product, without checking customers."""
    return clean_transactions_with_parent(
        raw.transactions, clean_products(raw.products), "product_id"
    )


def loadable_transactions(
    raw: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return cleaned transactions with a match in both ``customers`` and ``products``.

    Orphans are dropped. They are never remapped to a surviving duplicate of their parent or
    replaced by a later row with the same ID. Products are joined first because their keys are more
    likely to fit in a broadcast, which removes their orphans before the shuffle by customer.
    """
    find_hot_customers, find_hot_products = make_hot_key_finders(
        convert_ids(raw), ["customer_id"], ["product_id"]
    )
    return (
        clean_transactions(raw, within=within)
        .transform(with_parent, products, "product_id", find_hot_products)
        .transform(with_parent, customers, "customer_id", find_hot_customers)
    )


def clean_exports(raw: Datasets[DataFrame]) -> Datasets[DataFrame]:
    """Clean all three exports and return the candidate rows to load into each table."""
    parents = clean_customers(raw.customers), clean_products(raw.products)
    return Datasets(*parents, loadable_transactions(raw.transactions, *parents))
