"""DuckDB queries for the expected state of the store after a load."""

from tillworks.functions.lenient_dates import WEEKDAYS
from tillworks.queries.cleaning_sql import (
    LOAD_TIME,
    WITH_CLEANING,
    build_cleaning_ctes,
    total,
)
from tillworks.schema import CUSTOMERS, PRODUCTS, TABLES, TRANSACTIONS, Table

LOAD_SOURCES = {
    "customers": "clean_customers",
    "products": "clean_products",
    "transactions": "loadable_transactions",
}


def _has_null_sql(table: Table) -> str:
    return " OR ".join(f"{column} IS NULL" for column in table.data_columns)


def _is_refused_sql(table: Table) -> str:
    return f"EXISTS (FROM {LOAD_SOURCES[table.name]} WHERE {_has_null_sql(table)})"


def _loaded_table_sql(table: Table) -> str:
    return f"""{WITH_CLEANING}
        SELECT * EXCLUDE (row_no), {LOAD_TIME} AS created_at FROM {LOAD_SOURCES[table.name]}
        WHERE NOT {_is_refused_sql(table)}
        UNION ALL SELECT * FROM {utc_table_sql(f"stored_{table.name}")} WHERE {_is_refused_sql(table)}"""


def utc_table_sql(table_name: str) -> str:
    """Build a subquery that reads a stored table with ``created_at`` as a naive UTC timestamp."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM {table_name})"


LOADED_CUSTOMERS = _loaded_table_sql(CUSTOMERS)
LOADED_PRODUCTS = _loaded_table_sql(PRODUCTS)
LOADED_TRANSACTIONS = _loaded_table_sql(TRANSACTIONS)

_WEEKDAY_PATTERN = "|".join([*WEEKDAYS, *(name[:3] for name in WEEKDAYS)])
_MINUTES_PATTERN = r":[0-5]\d(:[0-5]\d(\.\d+)?)?"
_TIME_PATTERN = (
    rf"((0?[1-9]|1[0-2]){_MINUTES_PATTERN} ?[ap]m|([01]?\d|2[0-3]){_MINUTES_PATTERN})"
)
_TIMEZONE_PATTERN = r"( ?(z|utc|gmt|[+-]([01]\d|2[0-3]):?[0-5]\d))?"
_ANY_REFUSED = " OR ".join(map(_is_refused_sql, TABLES))

LENIENTLY_LOADED_TRANSACTIONS = rf"""WITH
lenient_customers AS (FROM raw_customers),
lenient_products AS (FROM raw_products),
bare_dates AS (
    SELECT *, trim(date, ' ').regexp_replace('(?i)^({_WEEKDAY_PATTERN})(, ?| )', '')
                             .regexp_replace('[ T](?i){_TIME_PATTERN}{_TIMEZONE_PATTERN}$', '')
                             .regexp_replace('(?i)(^| )(\d\d?)(st|nd|rd|th)\b', '\1\2') AS bare
    FROM feed_transactions),
lenient_transactions AS (
    SELECT * REPLACE (
        CASE WHEN bare SIMILAR TO '\d+-[A-Za-z]+-\d+' THEN replace(bare, '-', ' ')
             WHEN bare SIMILAR TO '[A-Za-z]+ \d+ \d\d\d\d' THEN bare[:-6] || ',' || bare[-5:]
             WHEN bare SIMILAR TO '[A-Za-z]+ \d\d\d\d' THEN '1 ' || bare
             WHEN bare SIMILAR TO '\d\d\d\d-\d\d?' THEN bare || '-1'
             ELSE bare END AS date)
    FROM bare_dates),
{build_cleaning_ctes("lenient")}
SELECT * EXCLUDE (row_no), {LOAD_TIME} AS created_at FROM loadable_transactions
WHERE NOT ({_ANY_REFUSED})
UNION ALL SELECT * FROM {utc_table_sql("stored_transactions")} WHERE {_ANY_REFUSED}"""

CUSTOMER_PERIODS = f"""
WITH earlier AS (SELECT * EXCLUDE (created_at) FROM stored_customers),
     later AS (SELECT * EXCLUDE (created_at) FROM ({LOADED_CUSTOMERS}))
SELECT *, TIMESTAMP '2026-07-01' AS valid_from, {LOAD_TIME} AS valid_to
FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, TIMESTAMP '2026-07-01', NULL FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, {LOAD_TIME}, NULL FROM (FROM later EXCEPT FROM earlier)"""

_LOAD_METRICS = " UNION ALL ".join(
    f"""SELECT {load_order} AS turn, '{table.name}' AS dataset, {_is_refused_sql(table)} AS refused,
               (SELECT count(*) FROM raw_{table.name}) AS raw_rows,
               (SELECT count(*) FROM {LOAD_SOURCES[table.name]}) AS new_rows,
               (SELECT count(*) FROM stored_{table.name}) AS old_rows,
               (SELECT {total(amount_expr)} FROM {LOAD_SOURCES[table.name]}) AS new_money,
               (SELECT {total(amount_expr)} FROM stored_{table.name}) AS old_money"""
    for load_order, (table, amount_expr) in enumerate(
        zip(TABLES, ("0", "price", "amount"))
    )
)

_WITH_LOAD = f"""{WITH_CLEANING},
load_run AS (
    SELECT *, min(if(refused, turn, 3)) OVER () AS last_turn, turn < last_turn AS published
    FROM ({_LOAD_METRICS}))"""

_WITH_OVERALL = """
SELECT * FROM report
UNION ALL SELECT 'overall', sum(COLUMNS(* EXCLUDE (dataset, status)))::BIGINT,
                 if(bool_and(status = 'PASS'), 'PASS', 'FAIL') FROM report"""

LOAD_REPORT = f"""{_WITH_LOAD},
report AS (
    SELECT dataset, raw_rows, new_rows AS transformed_rows,
           if(published, new_rows, old_rows) AS loaded_rows,
           CASE WHEN published THEN 'PASS' WHEN turn = last_turn THEN 'REFUSED' ELSE 'SKIPPED'
           END AS status
    FROM load_run) {_WITH_OVERALL}"""

RECONCILED_COUNTS = f"""{_WITH_LOAD},
report AS (
    SELECT dataset, new_rows AS transformed_rows, old_rows AS loaded_rows,
           old_rows - new_rows AS difference, if(difference = 0, 'PASS', 'FAIL') AS status
    FROM load_run) {_WITH_OVERALL}"""

STORE_STATE_BY_RESTART_PHASE = f"""{_WITH_LOAD}
SELECT phase, dataset, if(is_new, new_rows, old_rows) AS row_count,
       if(is_new, new_money, old_money) AS money_total
FROM (SELECT 'stopped' AS phase, published AND turn < 2 AS is_new, * FROM load_run
      UNION ALL SELECT 'restarted', published, * FROM load_run)"""

_ATTEMPTS = " UNION ALL ".join(
    f"""SELECT {attempt} AS attempt, count(*) AS offered_rows,
               count(*) FILTER ({_has_null_sql(CUSTOMERS)}) AS null_rows,
               count(DISTINCT customer_id) FILTER (with_id > 1) AS repeated_ids,
               count(DISTINCT email) FILTER (with_email > 1) AS repeated_emails
        FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS with_id,
                     count(*) OVER (PARTITION BY email) AS with_email FROM {source})"""
    for attempt, source in enumerate(
        (
            "customer_rows",
            f"customer_rows WHERE NOT ({_has_null_sql(CUSTOMERS)})",
            "clean_customers",
        ),
        1,
    )
)

PUBLISH_ATTEMPTS = f"""{WITH_CLEANING}
SELECT *, coalesce(last(if(published, offered_rows, NULL) IGNORE NULLS) OVER (ORDER BY attempt),
                   (SELECT count(*) FROM stored_customers)) AS table_rows
FROM (SELECT *, null_rows + repeated_ids + repeated_emails = 0 AS published FROM ({_ATTEMPTS}))"""

_BASE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM stored_{name}"
    for name in LOAD_SOURCES
)

ROW_COUNTS = (
    f"{_BASE_COUNTS} UNION ALL SELECT 'customer_revenue', count(*) FROM stored_revenue"
)

DECLARED_TABLES = f"""
SELECT dataset, false AS created, row_count FROM ({_BASE_COUNTS})
UNION ALL SELECT 'customer_revenue', true, 0"""
