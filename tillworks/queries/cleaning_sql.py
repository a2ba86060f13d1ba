"""DuckDB queries for type conversion and cleaning, plus the CTEs shared by other SQL modules."""

from tillworks.functions.dates import MONTHS
from tillworks.functions.emails import DENIED_EMAILS, EMAIL_PATTERN
from tillworks.functions.missing import MISSING_TOKENS

LOAD_TIME = "TIMESTAMP '2027-01-01 00:00:00'"

_NUMBER_PATTERN = (
    r"[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*"
)
_NUMERIC_DATE_PATTERN = r"^([0-9]{1,4})([-/. ])([0-9]{1,2})([-/. ])([0-9]{1,4})$"
_MONTH_NAMES = [*MONTHS, *(name[:3] for name in MONTHS)]


def present(text: str) -> str:
    """Build SQL that converts empty strings and missing-value tokens to null."""
    return f"CASE WHEN {text} NOT IN {('', *MISSING_TOKENS)} THEN {text} END"


def total(amount: str) -> str:
    """Build SQL that sums ``amount`` as decimals and returns a double, or zero for no rows."""
    return f"coalesce(sum(({amount})::DECIMAL(18, 9)), 0)::VARCHAR::DOUBLE"


def first_per_key_sql(keys: str, source: str) -> str:
    """Build SQL that deduplicates ``source`` by ``keys``, keeping the lowest ``row_no``."""
    return f"FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY row_no) = 1"


def _parse_number_sql(text: str) -> str:
    value = f"try_cast(regexp_replace({text}, '[[:space:]]', '', 'g') AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def _parse_integer_sql(text: str) -> str:
    """Build SQL to parse an integer, shifting the decimal point in the string to avoid rounding."""
    digits = f"replace(regexp_extract({text}, '[0-9.]+'), '.', '')"
    exponent = (
        f"coalesce(try_cast(regexp_extract({text}, '[eE]([-+0-9]+)', 1) AS DOUBLE), 0)"
    )
    trailing_zeros = f"""({exponent} - length(regexp_extract({text}, '[.]([0-9]*)', 1))
                 + length({digits}) - length(rtrim({digits}, '0')))"""
    sign = f"regexp_extract({text}, '^[[:space:]]*(-?)', 1)"
    return f"""
        CASE WHEN NOT regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN NULL
             WHEN trim({digits}, '0') = '' THEN 0
             WHEN {trailing_zeros} BETWEEN 0 AND 18
                 THEN try_cast({sign} || trim({digits}, '0') || repeat('0', {trailing_zeros}::INT) AS BIGINT)
        END"""


def _month_number_sql(month_name: str) -> str:
    return (
        f"((list_position({_MONTH_NAMES}, lower({month_name})) - 1) % 12 + 1)::VARCHAR"
    )


def build_cleaning_ctes(prefix: str) -> str:
    """Build the CTEs that clean the ``<prefix>_*`` customer, product and transaction tables."""
    return rf"""
customer_rows AS (
    SELECT * REPLACE ({present("customer_id")} AS customer_id, {present("name")} AS name,
                      {present("email")} AS email)
    FROM {prefix}_customers),
valid_customers AS (
    SELECT * FROM customer_rows
    WHERE regexp_full_match(email, '{EMAIL_PATTERN}\n?') AND email NOT IN {DENIED_EMAILS}),
first_emails AS ({first_per_key_sql("email", "valid_customers")}),
clean_customers AS ({first_per_key_sql("customer_id", "first_emails")}),
product_rows AS (
    SELECT * REPLACE ({_parse_integer_sql("product_id")} AS product_id, {present("name")} AS name,
                      CASE lower(category) WHEN 'electronics' THEN 'Electronics'
                                           WHEN 'books' THEN 'Books'
                                           WHEN 'home' THEN 'Home'
                                           ELSE {present("category")} END AS category,
                      {_parse_number_sql("price")} AS price)
    FROM {prefix}_products),
first_product_ids AS ({first_per_key_sql("product_id", "product_rows")}),
first_articles AS ({first_per_key_sql("name, category", "first_product_ids")}),
clean_products AS (SELECT * FROM first_articles WHERE price > 0 AND price <= 10000),
date_texts AS (
    SELECT row_no, date,
           regexp_replace(trim(date, ' '), '[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){{1,2}}$', '') AS t,
           regexp_extract(t, '{_NUMERIC_DATE_PATTERN}', ['a', 'sep', 'b', 'sep2', 'c']) AS n,
           string_split(replace(t, ',', ''), ' ') AS w
    FROM {prefix}_transactions),
date_fields AS (
    SELECT row_no, date,
           CASE WHEN n.a = '' OR n.sep <> n.sep2 THEN NULL
                WHEN length(n.a) = 4 OR try_cast(n.a AS INT) > 31 THEN 'ymd'
                WHEN try_cast(n.a AS INT) > 12 THEN 'dmy'
                ELSE 'mdy' END AS field_order,
           CASE WHEN field_order = 'ymd' THEN [n.a, n.b, n.c]
                WHEN field_order = 'dmy' THEN [n.c, n.b, n.a]
                WHEN field_order = 'mdy' THEN [n.c, n.a, n.b]
                WHEN regexp_full_match(t, '[0-9]{{8}}') THEN [t[1:4], t[5:6], t[7:8]]
                WHEN regexp_full_match(t, '[0-9]+ [A-Za-z]+ [0-9]{{4}}')
                    THEN [w[3], {_month_number_sql("w[2]")}, w[1]]
                WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]+, [0-9]{{4}}')
                    THEN [w[3], {_month_number_sql("w[1]")}, w[2]] END AS f,
           CASE WHEN length(f[1]) = 4 THEN f[1]
                WHEN length(f[1]) < 3 THEN (1977 + (f[1]::INT + 23) % 100)::VARCHAR END AS y,
           CASE WHEN length(f[2]) < 3 AND length(f[3]) < 3
                THEN try_cast(y || '-' || f[2] || '-' || f[3] AS DATE) END AS parsed
    FROM date_texts),
dates AS (
    SELECT row_no, field_order,
           CASE WHEN {present("date")} IS NULL THEN 'missing'
                WHEN parsed IS NULL THEN 'invalid'
                WHEN year(parsed) NOT BETWEEN 1900 AND 2100 THEN 'out_of_range'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN parsed END AS transaction_date
    FROM date_fields),
transaction_texts AS (
    SELECT row_no, {present("transaction_id")} AS transaction_id,
           {present("customer_id")} AS customer_id, {present("product_id")} AS product_id,
           {present("amount")} AS amount, {present("date")} AS date
    FROM {prefix}_transactions),
transaction_rows AS (
    SELECT row_no, transaction_id, customer_id, {_parse_integer_sql("product_id")} AS product_id,
           {_parse_number_sql("amount")} AS amount, transaction_date
    FROM transaction_texts JOIN dates USING (row_no)),
dated_transactions AS (SELECT * FROM transaction_rows WHERE transaction_date IS NOT NULL),
first_transactions AS ({first_per_key_sql("transaction_id", "dated_transactions")}),
clean_transactions AS (SELECT * FROM first_transactions WHERE amount > 0 AND amount <= 10000),
loadable_transactions AS (
    SELECT * FROM clean_transactions
    SEMI JOIN clean_customers USING (customer_id) SEMI JOIN clean_products USING (product_id)),
storable_transactions AS (
    SELECT * FROM clean_transactions
    SEMI JOIN stored_customers USING (customer_id) SEMI JOIN stored_products USING (product_id))
"""


WITH_CLEANING = f"WITH {build_cleaning_ctes('raw')}"

PARSED_DATES = f"""{WITH_CLEANING}
SELECT row_no, status, transaction_date, transaction_date::VARCHAR AS iso_date FROM dates"""

COERCED_NUMBERS = f"""{WITH_CLEANING}
SELECT 'products' AS dataset, row_no, product_id, price AS money FROM product_rows
UNION ALL SELECT 'transactions', row_no, product_id, amount FROM transaction_rows"""

CLEAN_CUSTOMERS = f"{WITH_CLEANING} SELECT * FROM clean_customers"
CLEAN_PRODUCTS = f"{WITH_CLEANING} SELECT * FROM clean_products"
CLEAN_TRANSACTIONS = f"{WITH_CLEANING} SELECT * FROM clean_transactions"
LOADABLE_TRANSACTIONS = f"{WITH_CLEANING} SELECT * FROM loadable_transactions"
