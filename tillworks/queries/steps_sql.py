"""DuckDB statements for the individual load and revenue refresh steps."""

from tillworks.functions.emails import DENIED_EMAILS, EMAIL_PATTERN
from tillworks.queries.cleaning_sql import (
    LOAD_TIME,
    WITH_CLEANING,
    first_per_key_sql,
    present,
    total,
)
from tillworks.queries.revenue_sql import FORMATTED_TOTAL

CUSTOMERS_WITH_EMAIL = f"{WITH_CLEANING} FROM customer_rows WHERE email IS NOT NULL"

NON_EMPTY_TRANSACTIONS = f"""{WITH_CLEANING} FROM transaction_texts
WHERE coalesce(transaction_id, customer_id, product_id, amount, date) IS NOT NULL"""

CUSTOMERS_NOT_IN_DENYLIST = f"""{WITH_CLEANING} FROM customer_rows
WHERE email IS NULL OR email NOT IN {DENIED_EMAILS}"""

CUSTOMERS_WITH_VALID_EMAIL_FORMAT = rf"""{WITH_CLEANING} FROM customer_rows
WHERE regexp_full_match(email, '{EMAIL_PATTERN}\n?')"""

PRODUCTS_IN_PRICE_RANGE = (
    f"{WITH_CLEANING} FROM product_rows WHERE price > 0 AND price <= 10000"
)

TRANSACTIONS_IN_AMOUNT_RANGE = f"""{WITH_CLEANING} FROM transaction_rows
WHERE amount > 0 AND amount <= 10000"""

TRANSACTIONS_WITH_DATE = f"{WITH_CLEANING} FROM dated_transactions"
CUSTOMERS_DEDUPED_BY_EMAIL = f"{WITH_CLEANING} FROM first_emails"
PRODUCTS_DEDUPED_BY_ID = f"{WITH_CLEANING} FROM first_product_ids"
PRODUCTS_DEDUPED_BY_NAME_AND_CATEGORY = f"{WITH_CLEANING} FROM first_articles"
TRANSACTIONS_DEDUPED_BY_ID = f"{WITH_CLEANING} FROM first_transactions"

TRANSACTIONS_DEDUPED_BY_ALL_COLUMNS = WITH_CLEANING + first_per_key_sql(
    "transaction_id, customer_id, product_id, amount, transaction_date",
    "dated_transactions",
)

PARENT_KEYS = f"""{WITH_CLEANING}
FROM (SELECT 'customer' AS parent, customer_id AS key_value FROM clean_customers
      UNION SELECT 'product', product_id::VARCHAR FROM clean_products)
WHERE key_value IS NOT NULL"""

TRANSACTIONS_WITH_VALID_CUSTOMER = f"""{WITH_CLEANING}
FROM clean_transactions SEMI JOIN clean_customers USING (customer_id)"""

TRANSACTIONS_WITH_VALID_PRODUCT = f"""{WITH_CLEANING}
FROM clean_transactions SEMI JOIN clean_products USING (product_id)"""

CUSTOMER_TRANSACTION_PAIRS = """
SELECT customer_id, name, email, transaction_id, amount
FROM stored_customers LEFT JOIN stored_transactions USING (customer_id)"""

SPEND_BY_CUSTOMER = f"""
SELECT customer_id, {total("amount")} AS total_transaction_amount
FROM stored_transactions GROUP BY customer_id"""

RENAMED_TRANSACTIONS = f"""{WITH_CLEANING}
SELECT * RENAME (date AS transaction_date) FROM transaction_texts"""

CUSTOMERS_WITH_CREATED_AT = (
    f"{WITH_CLEANING} SELECT *, {LOAD_TIME} AS created_at FROM clean_customers"
)

PRODUCTS_AS_STORED = f"""{WITH_CLEANING}
SELECT * EXCLUDE (row_no), {LOAD_TIME} AS created_at FROM clean_products"""

STANDARDIZED_CATEGORIES = f"""{WITH_CLEANING}
SELECT row_no, {present("r.category")} AS spelling, p.category
FROM raw_products r JOIN product_rows p USING (row_no)"""

NUMERIC_AMOUNTS = f"""{WITH_CLEANING}
SELECT row_no, r.amount AS text, t.amount
FROM raw_transactions r JOIN transaction_rows t USING (row_no)"""

CAPITALIZED_NAMES = """
SELECT product_id, upper(name[1]) || lower(name[2:]) AS name FROM stored_products"""

ROUNDED_AMOUNTS = """
SELECT transaction_id, amount,
       (if(cents % 2 = 0.5, floor(cents), round(cents)))::DOUBLE / 100 AS rounded_amount
FROM (SELECT *, amount::DECIMAL(24, 9) * 100 AS cents FROM stored_transactions)"""

FORMATTED_CURRENCY_TOTALS = f"SELECT customer_id, {FORMATTED_TOTAL} FROM stored_revenue"

ISO_DATES = "SELECT transaction_id, transaction_date::VARCHAR AS iso_date FROM stored_transactions"

TRANSACTION_AGES = """
SELECT transaction_id, date_trunc('month', transaction_date)::DATE AS month_start,
       (DATE '2027-01-01' - transaction_date)::INT AS age_days,
       transaction_date BETWEEN DATE '2017-01-01' AND DATE '2027-01-01' AS is_recent,
       age_days BETWEEN -365 AND -1 AS is_in_coming_year
FROM stored_transactions"""
