"""DuckDB statements for the suggested data corrections."""

from tillworks.functions.emails import DENIED_EMAILS, EMAIL_PATTERN
from tillworks.functions.labels import ASCII_FOLDING_MAP
from tillworks.queries.cleaning_sql import WITH_CLEANING, total

CATEGORY_CORRECTIONS = rf"""{WITH_CLEANING},
spellings AS (
    SELECT category AS spelling, count(*) AS row_count,
           regexp_replace(translate(lower(category), '{"".join(ASCII_FOLDING_MAP)}',
                                    '{"".join(ASCII_FOLDING_MAP.values())}'),
                          '[^\pL\pN]', '', 'g') AS plain
    FROM product_rows WHERE category NOT IN ('Electronics', 'Books', 'Home') GROUP BY category),
proposals AS (
    SELECT *, CASE WHEN levenshtein(one_byte_each, 'electronics') <= 1 THEN 'Electronics'
                   WHEN levenshtein(one_byte_each, 'books') <= 1 THEN 'Books'
                   WHEN levenshtein(one_byte_each, 'home') <= 1 THEN 'Home' END AS standard,
           first(spelling) OVER (PARTITION BY plain ORDER BY row_count DESC, spelling) AS commonest
    FROM (SELECT *, regexp_replace(plain, '[^a-z]', '?', 'g') AS one_byte_each FROM spellings)
    WHERE plain <> '')
SELECT spelling, row_count, coalesce(standard, commonest) AS proposed_category,
       if(standard IS NULL, 'commoner', 'standard') AS basis
FROM proposals WHERE proposed_category <> spelling"""

EMAIL_REPAIRS = rf"""{WITH_CLEANING},
mended AS (
    SELECT row_no, customer_id, email,
           regexp_replace(replace(split_part(email, ';', 1), ' at ', '@'),
                          '^[[:space:].<>]+|[[:space:].<>]+$', '', 'g') AS repaired_email
    FROM customer_rows ANTI JOIN valid_customers USING (row_no) WHERE email NOT IN {DENIED_EMAILS})
SELECT *, (SELECT min(v.row_no) FROM valid_customers v WHERE v.email = repaired_email) AS taken_by
FROM mended
WHERE regexp_full_match(repaired_email, '{EMAIL_PATTERN}')
  AND repaired_email NOT IN {DENIED_EMAILS}"""

PRODUCT_ALIASES = f"""{WITH_CLEANING}
SELECT listed.product_id, kept.product_id AS kept_product_id, name, category,
       count(amount) AS transaction_count, {total("amount")} AS amount_total
FROM first_product_ids listed
JOIN clean_products kept USING (name, category)
LEFT JOIN clean_transactions sale ON sale.product_id = listed.product_id
WHERE listed.product_id <> kept.product_id
GROUP BY 1, 2, 3, 4"""
