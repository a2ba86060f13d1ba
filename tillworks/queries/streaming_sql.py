"""DuckDB SQL for the final state of the streaming jobs after all input is processed."""

from tillworks.queries.cleaning_sql import WITH_CLEANING, present, total
from tillworks.queries.files_sql import WITH_UPLOADS
from tillworks.queries.quality_sql import ARRIVAL_DAY
from tillworks.queries.revenue_sql import customer_totals
from tillworks.schema import EXPORTS

_LANDED = " UNION ALL ".join(
    f"""SELECT row_no.file_path, {" || ".join(map(present, export.required))} IS NULL AS incomplete
        FROM uploaded_{export.name}"""
    for export in EXPORTS
)

LANDING_REPORT = f"""{WITH_UPLOADS}
SELECT file_path, dataset, status, count(incomplete) AS landed_records,
       count(*) FILTER (incomplete) AS incomplete_records
FROM audit LEFT JOIN ({_LANDED}) USING (file_path) GROUP BY 1, 2, 3"""

ACCEPTED_TRANSACTIONS = f"{WITH_CLEANING} SELECT * FROM storable_transactions"

LIVE_CUSTOMER_REVENUE = WITH_CLEANING + customer_totals(
    "stored_customers", "storable_transactions"
)

_ARRIVALS = f"(SELECT row_no, {ARRIVAL_DAY} AS arrival_day FROM raw_transactions)"

DAILY_REVENUE = f"""{WITH_CLEANING}
SELECT transaction_date, count(*) AS transaction_count, {total("amount")} AS revenue,
       count(*) FILTER (arrival_day - transaction_date > 7) AS late_count,
       {total("if(arrival_day - transaction_date > 7, amount, NULL)")} AS late_revenue
FROM clean_transactions JOIN {_ARRIVALS} USING (row_no) GROUP BY 1"""

DAILY_DEFECTS = f"""{WITH_CLEANING}
SELECT arrival_day, count(*) AS row_count,
       count(*) - count(coalesce(x.transaction_id, x.customer_id, x.product_id, x.amount, x.date))
           AS empty_rows,
       count(*) FILTER (status = 'missing') AS missing_dates,
       count(*) FILTER (status IN ('invalid', 'out_of_range')) AS bad_dates,
       count(*) FILTER (t.transaction_date > arrival_day) AS future_dates,
       count(*) FILTER ((t.amount > 0 AND t.amount <= 10000) IS NOT TRUE) AS bad_amounts
FROM {_ARRIVALS} JOIN dates USING (row_no) JOIN transaction_texts x USING (row_no)
JOIN transaction_rows t USING (row_no) GROUP BY 1"""
