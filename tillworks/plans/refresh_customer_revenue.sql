-- Refreshes customer_revenue from the tables customers and transactions.
--   :run_time       the created_at of the refreshed rows
--   :next_location  an unused folder for the table's next version, published after the script
BEGIN
    CREATE TABLE IF NOT EXISTS customer_revenue (
        customer_id STRING,
        customer_name STRING,
        customer_email STRING,
        total_transaction_amount DOUBLE,
        created_at TIMESTAMP
    ) USING parquet;

    -- A Parquet table cannot be merged into, so its next version is written beside it.
    CREATE TABLE next_customer_revenue USING parquet LOCATION :next_location AS
    WITH spend AS (
        SELECT customer_id, sum(CAST(amount AS DECIMAL(18, 9))) AS total
        FROM transactions
        GROUP BY customer_id
    )
    SELECT
        customer_id,
        name AS customer_name,
        email AS customer_email,
        CAST(coalesce(total, 0) AS DOUBLE) AS total_transaction_amount,
        date_trunc('SECOND', :run_time) AS created_at
    FROM customers
    LEFT JOIN spend USING (customer_id)
    UNION ALL
    SELECT *
    FROM customer_revenue
    LEFT ANTI JOIN customers USING (customer_id);

    SELECT
        count(*) AS total_customer_revenue_records,
        coalesce(sum(total_transaction_amount), 0) AS total_amount
    FROM next_customer_revenue;
END
