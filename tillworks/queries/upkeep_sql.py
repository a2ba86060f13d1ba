"""DuckDB SQL for the maintenance jobs that run between full loads."""

from tillworks.queries.cleaning_sql import (
    LOAD_TIME,
    WITH_CLEANING,
    build_cleaning_ctes,
    present,
    total,
)
from tillworks.queries.files_sql import WITH_UPLOADS
from tillworks.queries.loading_sql import utc_table_sql
from tillworks.queries.merging_sql import MERGED_CUSTOMERS, MERGED_PRODUCTS
from tillworks.schema import STORED_TABLES

_RECONCILIATION_COUNTS = " UNION ALL ".join(f"""SELECT '{dataset}' AS dataset,
               (SELECT count(*) FROM audit a WHERE a.dataset = '{dataset}' AND status <> 'ok')
                   AS broken_files,
               (SELECT count(*) FROM uploaded_{dataset}) AS read_rows,
               (SELECT count(*) FROM new_{dataset}) AS written_rows,
               count(*) AS table_rows, {total(table.money or "0")} AS money_total
        FROM all_{dataset}""" for dataset, table in STORED_TABLES.items())

UPLOAD_RECONCILIATION = f"""{WITH_UPLOADS},
new_customers AS (FROM clean_customers WHERE COLUMNS(*) IS NOT NULL),
all_customers AS (
    SELECT customer_id FROM new_customers
    UNION ALL SELECT customer_id FROM stored_customers
    WHERE customer_id NOT IN (SELECT customer_id FROM new_customers)
      AND email NOT IN (SELECT email FROM new_customers)),
new_products AS (FROM clean_products WHERE COLUMNS(*) IS NOT NULL),
all_products AS (
    SELECT product_id, price FROM new_products UNION ALL
    SELECT product_id, price FROM stored_products ANTI JOIN new_products USING (product_id)),
new_transactions AS (
    FROM clean_transactions SEMI JOIN all_customers USING (customer_id)
    SEMI JOIN all_products USING (product_id) WHERE transaction_id IS NOT NULL),
all_transactions AS (
    SELECT customer_id, amount FROM new_transactions
    UNION ALL SELECT customer_id, amount FROM stored_transactions
    ANTI JOIN new_transactions USING (transaction_id)),
uploaded_revenue AS (SELECT 1 WHERE false),
new_revenue AS (
    SELECT customer_id, {total("amount")} AS total_transaction_amount
    FROM all_customers LEFT JOIN all_transactions USING (customer_id) GROUP BY 1),
all_revenue AS (
    SELECT total_transaction_amount FROM new_revenue UNION ALL
    SELECT total_transaction_amount FROM stored_revenue ANTI JOIN new_revenue USING (customer_id))
SELECT dataset, broken_files, read_rows, greatest(read_rows - written_rows, 0) AS rejected_rows,
       written_rows, table_rows, money_total
FROM ({_RECONCILIATION_COUNTS})"""

ORPHAN_OUTCOMES = f"""
SELECT o.*,
       CASE WHEN o.transaction_id IS NULL THEN 'missing_id'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN t.transaction_id IS NOT NULL THEN 'already_stored'
            ELSE 'readmitted' END AS outcome,
       CASE outcome WHEN 'already_stored' THEN t.created_at WHEN 'readmitted' THEN {LOAD_TIME} END
           AS created_at
FROM ({WITH_CLEANING} FROM clean_transactions ANTI JOIN storable_transactions USING (row_no)) o
LEFT JOIN ({MERGED_CUSTOMERS}) c ON c.customer_id = o.customer_id
LEFT JOIN ({MERGED_PRODUCTS}) p ON p.product_id = o.product_id
LEFT JOIN {utc_table_sql("stored_transactions")} t ON t.transaction_id = o.transaction_id"""

ROWS_AFTER_ERASURE = f"""
SELECT * FROM (
    SELECT 'customers' AS dataset, customer_id AS row_key, customer_id, NULL::DOUBLE AS money,
           created_at FROM {utc_table_sql("stored_customers")}
    UNION ALL SELECT 'products', product_id::VARCHAR, NULL, price, created_at
    FROM {utc_table_sql("stored_products")}
    UNION ALL SELECT 'transactions', transaction_id, customer_id, amount, created_at
    FROM {utc_table_sql("stored_transactions")}
    UNION ALL SELECT 'revenue', customer_id, customer_id, total_transaction_amount, created_at
    FROM {utc_table_sql("stored_revenue")})
ANTI JOIN (SELECT {present("customer_id")} AS customer_id FROM erasure_requests) USING (customer_id)
"""

EXPORTED_STORE = """
SELECT dataset, nullif(row_key, '') AS row_key, nullif(customer_id, '') AS customer_id, product_id,
       nullif(name, '') AS name, nullif(email, '') AS email, nullif(category, '') AS category,
       price, amount, transaction_date AS date
FROM (SELECT 'customers' AS dataset, customer_id AS row_key, * FROM stored_customers
      UNION ALL BY NAME
      SELECT 'products' AS dataset, product_id::VARCHAR AS row_key, * FROM stored_products
      UNION ALL BY NAME
      SELECT 'transactions' AS dataset, transaction_id AS row_key, * FROM stored_transactions)"""

DRIFT_BY_FEED = f"""WITH
sent_customers AS (FROM raw_customers),
sent_products AS (FROM raw_products),
sent_transactions AS (
    SELECT * REPLACE ({{'feed': feed, 'place': row_no}} AS row_no,
                      md5(feed) || coalesce({present("transaction_id")}, '') AS transaction_id)
    FROM (FROM feed_transactions
          UNION ALL BY NAME SELECT *, 'raw_transactions' AS feed FROM raw_transactions)),
{build_cleaning_ctes("sent")},
sales AS (
    SELECT t.row_no.feed AS feed, amount, transaction_date, category
    FROM loadable_transactions t JOIN clean_products USING (product_id)
    UNION ALL SELECT NULL, amount, transaction_date, category
    FROM stored_transactions JOIN stored_products USING (product_id)),
observed AS (
    SELECT feed, 'amount' AS column_name, amount AS number, NULL AS label FROM sales
    UNION ALL SELECT feed, 'transaction_date', epoch(transaction_date), NULL FROM sales
    UNION ALL SELECT feed, 'category', 0, category FROM sales),
counts AS (
    SELECT f.feed, column_name, number, label, count(number) FILTER (o.feed = f.feed) AS fresh,
           count(number) FILTER (o.feed IS NULL) AS stored
    FROM (SELECT feed, unnest(['amount', 'transaction_date', 'category']) AS column_name
          FROM (SELECT feed FROM feed_transactions UNION SELECT 'raw_transactions')) f
    LEFT JOIN observed o USING (column_name) GROUP BY 1, 2, 3, 4),
gaps AS (
    SELECT *, fresh / sum(fresh) OVER whole - stored / sum(stored) OVER whole AS excess,
           sum(fresh) OVER so_far / sum(fresh) OVER whole
               - sum(stored) OVER so_far / sum(stored) OVER whole AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY feed, column_name), so_far AS (whole ORDER BY number)),
distances AS (
    SELECT feed, column_name, sum(fresh)::BIGINT AS new_rows, sum(stored)::BIGINT AS old_rows,
           CASE WHEN new_rows = 0 OR old_rows = 0 THEN NULL
                WHEN column_name = 'category' THEN sum(abs(excess)) / 2
                ELSE max(abs(gap)) END AS distance,
           coalesce(round(distance, 9) > 0.15, old_rows > 0) AS drifted
    FROM gaps GROUP BY feed, column_name)
SELECT *, if(bool_or(drifted) OVER (PARTITION BY feed), 'FAIL', 'PASS') AS status FROM distances"""
