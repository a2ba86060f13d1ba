"""DuckDB queries for constraint violations, conflicts and anomalies."""

from tillworks.queries.cleaning_sql import WITH_CLEANING
from tillworks.queries.loading_sql import LOAD_SOURCES
from tillworks.schema import TABLES, TRANSACTIONS, Table


def _matching_column_names_sql(table: Table, condition: str) -> str:
    """Build SQL for the comma-separated names of non-key columns that satisfy ``condition``."""
    name_exprs = (
        f"if({condition.format(c=c)}, '{c}', NULL)" for c in table.data_columns[1:]
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


NULL_VIOLATIONS = WITH_CLEANING + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS dataset, '{column}' AS column_name, count(*) AS null_rows,
               min(row_no) AS first_row_no, count(*) = 0 AS passed
        FROM {table.name[:-1]}_rows WHERE {column} IS NULL"""
    for table in TABLES
    for column in table.data_columns
)

UNIQUE_VIOLATIONS = WITH_CLEANING + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS dataset, '{column}' AS column_name, {column}::VARCHAR AS key_value,
               count(*) AS occurrences, min(row_no) AS first_row_no, max(row_no) AS last_row_no
        FROM {table.name[:-1]}_rows GROUP BY {column} HAVING count({column}) > 1"""
    for table in TABLES
    for column in table.unique
)

FOREIGN_KEY_VIOLATIONS = """
SELECT 'stored_transactions' AS child_table, transaction_id AS child_key,
       'customer_id' AS column_name, customer_id AS missing_value
FROM stored_transactions ANTI JOIN stored_customers USING (customer_id)
UNION ALL SELECT 'stored_transactions', transaction_id, 'product_id', product_id::VARCHAR
FROM stored_transactions ANTI JOIN stored_products USING (product_id)
UNION ALL SELECT 'stored_revenue', customer_id, 'customer_id', customer_id
FROM stored_revenue ANTI JOIN stored_customers USING (customer_id)"""

CONFLICTING_TRANSACTIONS = f"""{WITH_CLEANING}
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (customer_id, product_id, amount, transaction_date)) AS version_count,
       min(row_no) AS first_row_no,
       {_matching_column_names_sql(TRANSACTIONS, "count(DISTINCT [{c}]) > 1")} AS differing_columns
FROM transaction_rows WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING version_count > 1"""

RELOAD_CHANGES = WITH_CLEANING + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS dataset, {table.key}::VARCHAR AS row_key,
               CASE WHEN s.created_at IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type,
               if(change_type = 'changed',
                  {_matching_column_names_sql(table, "s.{c} IS DISTINCT FROM n.{c}")}, NULL)
                   AS changed_columns
        FROM stored_{table.name} s FULL JOIN {LOAD_SOURCES[table.name]} n USING ({table.key})
        WHERE row_key IS NOT NULL AND changed_columns IS DISTINCT FROM ''"""
    for table in TABLES
)

NEAR_DUPLICATES = """
SELECT transaction_id, customer_id, product_id, amount,
       lag(transaction_id) OVER in_time AS previous_id,
       (transaction_date - lag(transaction_date) OVER in_time)::INT AS days_apart,
       count(*) OVER (PARTITION BY customer_id, product_id, amount) AS group_size
FROM stored_transactions
WINDOW in_time AS (PARTITION BY customer_id, product_id, amount
                   ORDER BY transaction_date, transaction_id)
QUALIFY previous_id IS NOT NULL"""

AMOUNT_OUTLIERS = """
SELECT transaction_id, product_id, amount, median_amount,
       CASE WHEN exact > 10 * usual THEN 'high' WHEN 10 * exact < usual THEN 'low' END AS direction
FROM (SELECT *, median(amount) OVER (PARTITION BY product_id) AS median_amount,
             amount::DECIMAL(18, 6)::DECIMAL(18, 7) AS exact,
             median(exact) OVER (PARTITION BY product_id) AS usual
      FROM stored_transactions)
WHERE direction IS NOT NULL"""
