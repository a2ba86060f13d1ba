"""DuckDB statements for the state of the store after a merge."""

from tillworks.queries.cleaning_sql import LOAD_TIME, WITH_CLEANING, total
from tillworks.queries.files_sql import WITH_UPLOADS
from tillworks.queries.loading_sql import utc_table_sql
from tillworks.schema import CUSTOMERS, PRODUCTS, TRANSACTIONS, Table


def _build_upsert_ctes(table: Table, source_cte: str) -> str:
    not_matched_condition = " AND ".join(
        f"{key} NOT IN (SELECT {key} FROM incoming)" for key in table.unique
    )
    return f""",
        incoming AS (SELECT * EXCLUDE (row_no) FROM {source_cte} WHERE COLUMNS(*) IS NOT NULL),
        merged AS (
            SELECT *, {LOAD_TIME} AS created_at FROM incoming
            UNION ALL SELECT * FROM {utc_table_sql(f"stored_{table.name}")} WHERE {not_matched_condition})"""


MERGED_CUSTOMERS = (
    f"{WITH_UPLOADS} {_build_upsert_ctes(CUSTOMERS, 'clean_customers')} FROM merged"
)
MERGED_PRODUCTS = (
    f"{WITH_UPLOADS} {_build_upsert_ctes(PRODUCTS, 'clean_products')} FROM merged"
)
MERGED_PRODUCT_EXPORT = (
    f"{WITH_CLEANING} {_build_upsert_ctes(PRODUCTS, 'clean_products')} FROM merged"
)
MERGED_TRANSACTIONS = f"{WITH_UPLOADS} {_build_upsert_ctes(TRANSACTIONS, 'storable_transactions')} FROM merged"

AFFECTED_REVENUE = f"""{WITH_UPLOADS} {_build_upsert_ctes(TRANSACTIONS, "storable_transactions")}
SELECT customer_id,
       (SELECT {total("amount")} FROM stored_transactions t WHERE t.customer_id = c.customer_id)
           AS total_before,
       (SELECT {total("amount")} FROM merged t WHERE t.customer_id = c.customer_id) AS total_after,
       if(customer_id IN (SELECT customer_id FROM stored_revenue), 'replaced', 'added') AS action
FROM stored_customers c
WHERE customer_id IN (
    SELECT customer_id FROM incoming
    UNION SELECT customer_id FROM stored_transactions SEMI JOIN incoming USING (transaction_id))"""
