"""DuckDB statements for the data profiling and data quality reports."""

from string import ascii_lowercase, ascii_uppercase

from tillworks.functions.dates import SUSPECT_DATES
from tillworks.functions.emails import DENIED_EMAILS
from tillworks.queries.cleaning_sql import WITH_CLEANING, present
from tillworks.schema import EXPORTS

ARRIVAL_DAY = "make_timestamp(epoch_us(received_at))::DATE"

_COLUMNS = [(export.name, column) for export in EXPORTS for column in export.columns]

MISSING_MARKERS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{column}' AS column_name, coalesce({column}, '') AS marker,
               count(*) AS row_count
        FROM raw_{dataset} WHERE {present(column)} IS NULL GROUP BY marker"""
    for dataset, column in _COLUMNS
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS missing_count, count(DISTINCT v) AS distinct_count,
               min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
               first(v ORDER BY copies DESC, v) AS top_value, coalesce(max(copies), 0) AS top_count
        FROM (SELECT {present(column)} AS v, count(v) OVER (PARTITION BY v) AS copies
              FROM raw_{dataset})""" for dataset, column in _COLUMNS
)

EMAIL_DEFECTS = f"""
SELECT count(*) AS "rows", count(*) - count(v) AS missing_emails,
       count(*) FILTER (v IS NULL OR v IN {DENIED_EMAILS}) AS invalid_emails
FROM (SELECT {present("email")} AS v FROM raw_customers)"""

DATE_DEFECTS = f"""
SELECT count(*) AS "rows", count(*) - count(v) AS missing_dates,
       count(*) FILTER (v IS NULL OR v IN {SUSPECT_DATES}) AS invalid_dates
FROM (SELECT {present("date")} AS v FROM raw_transactions)"""

DUPLICATE_COUNT = f"""
SELECT count(*) - count(DISTINCT [{", ".join(map(present, EXPORTS.transactions.columns))}])
           AS duplicate_rows
FROM raw_transactions"""

CATEGORY_VARIANT_COUNTS = f"""
SELECT category AS spelling, count(*) AS row_count FROM raw_products
WHERE {present("category")} IS NOT NULL GROUP BY category"""

DISTINCT_CATEGORY_COUNT = (
    f"SELECT count(*) AS category_variations FROM ({CATEGORY_VARIANT_COUNTS})"
)

QUALITY_SUMMARY = f"""
SELECT 'products' AS dataset, 'rows' AS metric, count(*) AS "value" FROM raw_products
UNION ALL SELECT 'products', 'category_variations', * FROM ({DISTINCT_CATEGORY_COUNT})
UNION ALL SELECT 'products', 'category:' || spelling, row_count FROM ({CATEGORY_VARIANT_COUNTS})
UNION ALL SELECT 'customers', * FROM (UNPIVOT ({EMAIL_DEFECTS}) ON COLUMNS(*))
UNION ALL SELECT 'transactions', * FROM (UNPIVOT ({DATE_DEFECTS}) ON COLUMNS(*))
UNION ALL SELECT 'transactions', 'duplicate_rows', * FROM ({DUPLICATE_COUNT})"""

CATEGORY_VARIANTS = f"""
SELECT spelling, coalesce(standard, spelling) AS category, standard IS NOT NULL AS recognised,
       row_count, count(*) OVER (PARTITION BY category) AS variations,
       rank() OVER (ORDER BY row_count DESC) AS place
FROM ({CATEGORY_VARIANT_COUNTS})
LEFT JOIN (VALUES ('Electronics'), ('Books'), ('Home')) s(standard)
       ON lower(standard) = lower(spelling)"""

DATE_PATTERNS = f"""{WITH_CLEANING}
SELECT regexp_replace(regexp_replace(date, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count, count(transaction_date) AS ok_rows,
       count(*) FILTER (field_order = 'mdy' AND day(transaction_date) <= 12
                        AND day(transaction_date) <> month(transaction_date)) AS ambiguous_rows,
       min(transaction_date) AS earliest_date, max(transaction_date) AS latest_date
FROM raw_transactions JOIN dates USING (row_no) WHERE status <> 'missing' GROUP BY shape"""

EMAIL_DOMAINS = f"""{WITH_CLEANING}
SELECT translate(regexp_extract(coalesce(r.email, ''), '@[[:space:]]*([^@]*?)[[:space:]]*$', 1),
                 '{ascii_uppercase}', '{ascii_lowercase}') AS email_domain,
       count(*) AS row_count, count(v.email) AS valid_rows,
       count(DISTINCT v.email) AS distinct_valid_emails, count(c.email) AS kept_rows
FROM raw_customers r LEFT JOIN valid_customers v USING (row_no)
LEFT JOIN clean_customers c USING (row_no) GROUP BY email_domain"""

DEFECT_ALERTS = f"""{WITH_CLEANING},
days AS (
    SELECT {ARRIVAL_DAY} AS arrival_day, count(*) AS row_count,
           count(*) FILTER (status <> 'ok') AS bad_rows
    FROM raw_transactions JOIN dates USING (row_no) GROUP BY arrival_day)
SELECT *, bad_rows / row_count AS bad_rate,
       sum(bad_rows) OVER earlier / sum(row_count) OVER earlier AS baseline_rate,
       (bad_rows * sum(row_count) OVER earlier > 3 * row_count * sum(bad_rows) OVER earlier) IS TRUE
           AS alert
FROM days
WINDOW earlier AS (
    ORDER BY arrival_day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
