"""DuckDB queries for the sales reports."""

from tillworks.queries.cleaning_sql import total

_MONTH_START = "date_trunc('month', transaction_date)::DATE"

TRANSACTION_DETAILS = """
SELECT transaction_id, transaction_date, amount, customer_id, c.name AS customer_name,
       email AS customer_email, product_id, p.name AS product_name, category, price
FROM stored_transactions
LEFT JOIN stored_customers c USING (customer_id) LEFT JOIN stored_products p USING (product_id)"""

PRODUCT_REVENUE = f"""
SELECT product_id, name, category, count(transaction_id) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count, {total("amount")} AS revenue,
       max(transaction_date) AS last_sold
FROM stored_products LEFT JOIN stored_transactions USING (product_id) GROUP BY 1, 2, 3"""

CATEGORY_MONTH_ROLLUP = f"""
SELECT ['category_month', 'category', 'month', 'total'][grouping(category, month_start) + 1] grain,
       category, month_start, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count, {total("amount")} AS revenue
FROM (SELECT *, {_MONTH_START} AS month_start FROM stored_transactions)
JOIN stored_products USING (product_id) GROUP BY CUBE (category, month_start)"""

TOP_CUSTOMERS_PER_CATEGORY = f"""
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY round(revenue, 6) DESC, customer_id))::INT
           AS place,
       customer_id, name AS customer_name, revenue
FROM (SELECT category, customer_id, {total("amount")} AS revenue
      FROM stored_transactions JOIN stored_products USING (product_id) GROUP BY 1, 2)
JOIN stored_customers USING (customer_id) QUALIFY place <= 5"""

SPEND_HISTORY = """
SELECT transaction_id, customer_id, transaction_date, row_number() OVER in_time AS purchase_no,
       sum(amount) OVER in_time AS running_total,
       (transaction_date - lag(transaction_date) OVER in_time)::INT AS days_since_previous
FROM stored_transactions
WINDOW in_time AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)"""

COHORT_REVENUE = f"""
WITH sales AS (
    SELECT customer_id, amount, {_MONTH_START} AS month_start,
           min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM stored_transactions SEMI JOIN stored_customers USING (customer_id)),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       {total("amount")} AS revenue
FROM sales JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3"""
