"""DuckDB queries for the corpus reports that can be expressed in SQL."""

from tillworks.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN
from tillworks.llm.recipe import URL_RULES

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower(text: str) -> str:
    return f"translate({text}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE
sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[place:place + 2], ' ')
                          FOR place IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0])
               AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_lower("coalesce(text, '')")}, '{WORD_PATTERN}') AS words
          FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id,
       doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(text, '[{WHITESPACE_CHARS}]', '', 'g') AS content
      FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
WINDOW copies AS (PARTITION BY content)"""

WORDS_AFTER_SUBSTRING_DEDUP = f"""WITH
texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
                  PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING))
              AS passage
    FROM places),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM (SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
          FROM windows))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

URL_VERDICTS = f"""
SELECT page_id, host, path, domain || start AS rule, coalesce(decision, 'allow') AS verdict
FROM (SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
             regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
      FROM pages)
LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(domain, start, decision)
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
