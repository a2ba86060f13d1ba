"""DuckDB queries for uploaded files and CSV round trips."""

from tillworks.queries.cleaning_sql import WITH_CLEANING, build_cleaning_ctes
from tillworks.schema import EXPORTS, Export

# Matches a field and its trailing delimiter (a comma or line break).
_CSV_TOKEN_PATTERN = (
    r'(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)[,\r\n]'
)
_QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]|"")*)"(.*)$'
_REQUIRED_COLUMN_CASES = " ".join(
    f"WHEN '{export.name}' THEN {list(export.required)}" for export in EXPORTS
)


def _build_upload_cte(export: Export) -> str:
    def column_sql(name: str) -> str:
        default = repr(export.defaults[name]) if name in export.defaults else "NULL"
        value = f"fields[list_position(header, '{name}')]"
        return f"if('{name}' IN header, {value}, {default}) AS {name}"

    return f"""uploaded_{export.name} AS (
        SELECT {{'file_path': file_path, 'record_no': record_no}} AS row_no,
               {", ".join(map(column_sql, export.columns))}
        FROM audit JOIN records USING (file_path)
        WHERE dataset = '{export.name}' AND status = 'ok' AND record_no > 0)"""


WITH_UPLOADS = f"""WITH
files AS (
    SELECT file_path, dataset, regexp_replace(content, '^' || chr(65279), '') || chr(10) AS text,
           regexp_extract_all(text, '{_CSV_TOKEN_PATTERN}') AS tokens
    FROM csv_uploads),
tokens AS (
    SELECT file_path, place, left(token, -1) AS field,
           count(*) FILTER (right(token, 1) <> ',') OVER (
               PARTITION BY file_path ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM (SELECT file_path, unnest(tokens) token, generate_subscripts(tokens, 1) place FROM files)),
records AS (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line) - 1 AS record_no,
           list(if(starts_with(field, '"'),
                   replace(regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                       || regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 2),
                   field) ORDER BY place) AS fields
    FROM tokens GROUP BY file_path, line HAVING count(*) > 1 OR max(field) <> ''),
audit AS (
    SELECT f.file_path, dataset, h.fields AS header,
           (SELECT coalesce(list(len(fields)), []) FROM records r
            WHERE r.file_path = f.file_path AND r.record_no > 0) AS widths,
           CASE WHEN trim(text, chr(10) || chr(13)) = '' THEN 'empty'
                WHEN array_to_string(tokens, '') <> text THEN 'unclosed_quote'
                WHEN NOT list_has_all(h.fields, CASE dataset {_REQUIRED_COLUMN_CASES} END) THEN 'missing_column'
                WHEN EXISTS (FROM records r
                             WHERE r.file_path = f.file_path AND len(r.fields) > len(h.fields))
                    THEN 'long_row'
                ELSE 'ok' END AS status
    FROM files f LEFT JOIN records h ON h.file_path = f.file_path AND h.record_no = 0),
{", ".join(map(_build_upload_cte, EXPORTS))},
{build_cleaning_ctes("uploaded")}"""

FILE_AUDIT = f"""{WITH_UPLOADS}
SELECT file_path, dataset, status, if(status = 'ok', len(widths), NULL) AS record_count,
       if(status = 'ok', len([w FOR w IN widths IF w < len(header)]), NULL) AS short_records
FROM audit"""

_WITH_ORIGIN = (
    f"{WITH_UPLOADS} SELECT row_no.file_path, row_no.record_no, * EXCLUDE (row_no) FROM"
)

UPLOADED_CUSTOMERS = f"{_WITH_ORIGIN} customer_rows"
UPLOADED_PRODUCTS = f"{_WITH_ORIGIN} product_rows"
UPLOADED_TRANSACTIONS = f"{_WITH_ORIGIN} transaction_rows"

_SELECT_RECORD_NO = "SELECT row_number() OVER (ORDER BY row_no) AS record_no"
_RAW_COLUMNS = r"""nullif(COLUMNS(* EXCLUDE (row_no)), '') AS "\0" """

EXPORTED_CUSTOMERS = f"{_SELECT_RECORD_NO}, {_RAW_COLUMNS} FROM raw_customers"
EXPORTED_PRODUCTS = f"{_SELECT_RECORD_NO}, {_RAW_COLUMNS} FROM raw_products"
SCANNED_TRANSACTIONS = (
    f"{WITH_CLEANING} {_SELECT_RECORD_NO}, * EXCLUDE (row_no) FROM transaction_texts"
)
