"""DuckDB statements for the rows rejected during cleaning."""

from tillworks.queries.cleaning_sql import WITH_CLEANING, total

_NOT_EMPTY = (
    "coalesce(transaction_id, customer_id, product_id, amount, date) IS NOT NULL"
)

_WITH_OUTCOMES = f"""{WITH_CLEANING},
outcomes AS (
    SELECT row_no, amount AS money,
           CASE WHEN row_no NOT IN (SELECT row_no FROM transaction_texts WHERE {_NOT_EMPTY})
                    THEN 'empty_row'
                WHEN status = 'out_of_range' THEN 'date_out_of_range'
                WHEN status <> 'ok' THEN status || '_date'
                WHEN row_no NOT IN (SELECT row_no FROM first_transactions) THEN 'repeated_id'
                WHEN amount IS NULL THEN 'amount_not_a_number'
                WHEN amount <= 0 OR amount > 10000 THEN 'amount_out_of_range'
                WHEN (customer_id IN (SELECT customer_id FROM clean_customers)) IS NOT TRUE
                    THEN 'unknown_customer'
                WHEN (product_id IN (SELECT product_id FROM clean_products)) IS NOT TRUE
                    THEN 'unknown_product' END AS reason
    FROM transaction_rows JOIN dates USING (row_no))"""

REJECTED_CUSTOMERS = f"""{WITH_CLEANING}
SELECT raw.*,
       CASE WHEN c.email IS NULL THEN 'missing_email'
            WHEN e.row_no IS NULL THEN 'invalid_email'
            WHEN e.row_no <> c.row_no THEN 'repeated_email'
            ELSE 'repeated_id' END AS reason,
       CASE reason WHEN 'repeated_email' THEN e.row_no
                   WHEN 'repeated_id' THEN i.row_no END AS beaten_by
FROM raw_customers raw
JOIN customer_rows c ON c.row_no = raw.row_no
LEFT JOIN first_emails e ON e.email = c.email
LEFT JOIN clean_customers i ON i.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE i.row_no IS DISTINCT FROM c.row_no"""

REJECTED_PRODUCTS = f"""{WITH_CLEANING}
SELECT raw.*,
       CASE WHEN i.row_no <> p.row_no THEN 'repeated_id'
            WHEN a.row_no <> p.row_no THEN 'repeated_name_category'
            WHEN p.price IS NULL THEN 'price_not_a_number'
            ELSE 'price_out_of_range' END AS reason,
       coalesce(nullif(i.row_no, p.row_no), nullif(a.row_no, p.row_no)) AS beaten_by
FROM raw_products raw
JOIN product_rows p ON p.row_no = raw.row_no
JOIN first_product_ids i ON i.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN first_articles a
       ON a.name IS NOT DISTINCT FROM p.name AND a.category IS NOT DISTINCT FROM p.category
WHERE p.row_no NOT IN (SELECT row_no FROM clean_products)"""

REJECTED_TRANSACTIONS = f"""{_WITH_OUTCOMES}
SELECT * EXCLUDE (received_at, money) FROM raw_transactions JOIN outcomes USING (row_no)
WHERE reason IS NOT NULL"""

REVENUE_LOST_TO_CLEANING = f"""{_WITH_OUTCOMES}
SELECT *, amount_total / nullif(sum(amount_total) OVER (PARTITION BY arrival_year), 0) amount_share
FROM (SELECT year(make_timestamp(epoch_us(received_at)))::INT AS arrival_year,
             coalesce(reason, 'kept') AS outcome, count(*) AS row_count,
             {total("CASE WHEN money > 0 AND money <= 10000 THEN money END")} AS amount_total
      FROM raw_transactions JOIN outcomes USING (row_no) GROUP BY 1, 2)"""

STAGE_COUNTS = f"""{WITH_CLEANING},
counts(dataset, stage, stage_no, rows_left) AS (
    SELECT 'customers', 'raw', 0, count(*) FROM raw_customers
    UNION ALL SELECT 'customers', 'valid_email', 1, count(*) FROM valid_customers
    UNION ALL SELECT 'customers', 'unique_email', 2, count(*) FROM first_emails
    UNION ALL SELECT 'customers', 'unique_id', 3, count(*) FROM clean_customers
    UNION ALL SELECT 'products', 'raw', 0, count(*) FROM raw_products
    UNION ALL SELECT 'products', 'unique_id', 1, count(*) FROM first_product_ids
    UNION ALL SELECT 'products', 'unique_name_category', 2, count(*) FROM first_articles
    UNION ALL SELECT 'products', 'valid_price', 3, count(*) FROM clean_products
    UNION ALL SELECT 'transactions', 'raw', 0, count(*) FROM raw_transactions
    UNION ALL SELECT 'transactions', 'not_empty', 1, count(*) FROM transaction_texts
              WHERE {_NOT_EMPTY}
    UNION ALL SELECT 'transactions', 'valid_date', 2, count(*) FROM dated_transactions
    UNION ALL SELECT 'transactions', 'unique_id', 3, count(*) FROM first_transactions
    UNION ALL SELECT 'transactions', 'valid_amount', 4, count(*) FROM clean_transactions
    UNION ALL SELECT 'transactions', 'known_customer', 5, count(*)
              FROM clean_transactions SEMI JOIN clean_customers USING (customer_id)
    UNION ALL SELECT 'transactions', 'known_product', 6, count(*) FROM loadable_transactions)
SELECT *, coalesce(lag(rows_left) OVER (PARTITION BY dataset ORDER BY stage_no) - rows_left, 0)
          AS rows_dropped
FROM counts"""

ORPHAN_KEYS = WITH_CLEANING + " UNION ALL ".join(
    f"""SELECT '{parent}' AS parent, {parent}_id::VARCHAR AS key_value,
               CASE WHEN {parent}_id IN (SELECT {parent}_id FROM {parent}_rows) THEN 'rejected'
                    ELSE 'never_exported' END AS cause,
               count(*) AS transaction_count, {total("amount")} AS amount_total,
               max(transaction_date) AS last_date
        FROM clean_transactions ANTI JOIN clean_{parent}s USING ({parent}_id)
        WHERE {parent}_id IS NOT NULL GROUP BY {parent}_id"""
    for parent in ("customer", "product")
)
