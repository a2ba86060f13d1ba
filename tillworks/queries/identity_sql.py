"""DuckDB queries for customer identity resolution, using a simple transitive closure."""

from tillworks.queries.cleaning_sql import build_cleaning_ctes, total

_WITH_CLUSTERS = f"""WITH RECURSIVE {build_cleaning_ctes("raw")},
addresses AS (
    SELECT * FROM (SELECT DISTINCT lower(email) AS email, customer_id FROM valid_customers
                   WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY email) <= 10),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM addresses a JOIN addresses b USING (email)),
reach(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM customer_rows WHERE customer_id IS NOT NULL
    UNION SELECT customer_id, b FROM reach JOIN links ON other = a),
clusters AS (
    SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1)"""

IDENTITY_CLUSTERS = f"{_WITH_CLUSTERS} SELECT * FROM clusters"

GOLDEN_RECORDS = f"""{_WITH_CLUSTERS},
members AS (FROM customer_rows JOIN clusters USING (customer_id))
SELECT cluster_id, cluster_size,
       (SELECT name FROM members m WHERE m.cluster_id = c.cluster_id AND name IS NOT NULL
        GROUP BY name ORDER BY count(*) DESC, max(row_no) DESC LIMIT 1) AS name,
       (SELECT arg_max(email, row_no) FROM members m SEMI JOIN valid_customers USING (row_no)
        WHERE m.cluster_id = c.cluster_id AND lower(email) IN (SELECT email FROM addresses)) email
FROM clusters c WHERE customer_id = cluster_id"""

REVENUE_BY_IDENTITY = f"""{_WITH_CLUSTERS}
SELECT cluster_id, cluster_size, count(amount) AS transaction_count,
       {total("amount")} AS total_amount,
       {total("if(kept.email IS NULL, amount, NULL)")} AS recovered_amount
FROM clusters
LEFT JOIN (FROM clean_transactions SEMI JOIN clean_products USING (product_id)) USING (customer_id)
LEFT JOIN clean_customers kept USING (customer_id)
GROUP BY 1, 2"""
