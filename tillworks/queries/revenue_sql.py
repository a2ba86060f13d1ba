"""DuckDB statements for revenue per customer."""

from tillworks.queries.cleaning_sql import LOAD_TIME, WITH_CLEANING, total
from tillworks.queries.loading_sql import utc_table_sql


def customer_totals(customers: str, transactions: str) -> str:
    """Build SQL that sums the amounts in ``transactions`` for each row of ``customers``."""
    return f"""
        SELECT customer_id, name AS customer_name, email AS customer_email,
               (SELECT {total("amount")} FROM {transactions} t WHERE t.customer_id = c.customer_id)
                   AS total_transaction_amount
        FROM {customers} c"""


_ORDER_BY_REVENUE_DESC = "ORDER BY round(total_transaction_amount, 6) DESC, customer_id"

FORMATTED_TOTAL = (
    "'$' || round(total_transaction_amount::VARCHAR::DECIMAL(38, 6), 2) AS total_text"
)

REVENUE_FROM_EXPORTS = WITH_CLEANING + customer_totals(
    "clean_customers", "loadable_transactions"
)

CURRENT_TOTALS = customer_totals("stored_customers", "stored_transactions")

STORED_REVENUE = f"SELECT * FROM {utc_table_sql('stored_revenue')}"

REFRESHED_REVENUE = f"""
SELECT *, {LOAD_TIME} AS created_at FROM ({CURRENT_TOTALS})
UNION ALL {STORED_REVENUE} ANTI JOIN stored_customers USING (customer_id)"""

REVENUE_BY_STARTING_STATE = " UNION ALL ".join(
    f"""SELECT '{state}' AS starting_state, count(*) AS total_customer_revenue_records,
               coalesce(sum(total_transaction_amount), 0) AS total_amount FROM ({query})"""
    for state, query in (("absent", CURRENT_TOTALS), ("existing", REFRESHED_REVENUE))
)

TOP_CUSTOMERS = f"""
SELECT (row_number() OVER ({_ORDER_BY_REVENUE_DESC}))::INT AS place, customer_name, customer_email,
       total_transaction_amount, {FORMATTED_TOTAL}
FROM ({REFRESHED_REVENUE}) QUALIFY place <= 5"""

REVENUE_RANKING = f"""
SELECT customer_id, total_transaction_amount, row_number() OVER ({_ORDER_BY_REVENUE_DESC}) AS place,
       sum(total_transaction_amount) OVER ({_ORDER_BY_REVENUE_DESC})
           / nullif(sum(total_transaction_amount) OVER (), 0) AS cumulative_share
FROM ({CURRENT_TOTALS})"""

REVENUE_AUDIT = f"""
SELECT customer_id, s.total_transaction_amount AS stored_total,
       c.total_transaction_amount AS current_total,
       round(current_total - stored_total, 6) AS difference,
       CASE WHEN current_total IS NULL THEN 'stale'
            WHEN stored_total IS NULL THEN 'missing'
            WHEN difference <> 0 OR s.customer_name <> c.customer_name
                 OR s.customer_email <> c.customer_email THEN 'outdated'
            ELSE 'current' END AS state
FROM stored_revenue s FULL JOIN ({CURRENT_TOTALS}) c USING (customer_id)"""
