"""Parse CSV text stored in a column into records and fields.

Spark's CSV reader works on files and ``from_csv`` on single records with a known field count.
Neither can count the records in a string column or find their boundaries. A field that starts with
a double quote extends to its closing quote and may contain commas, line breaks and escaped
(doubled) quotes; any other quote is literal. All quantifiers are possessive, so matching takes
linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"

_NEXT_RECORD = rf"\G{_BYTE_ORDER_MARK}[\r\n]*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_NEXT_FIELD = rf"\G({_FIELD}),"
_QUOTED_FIELD = rf'\A"({_QUOTED_CONTENT})"((?s:.*))'
_ALL_QUOTES_CLOSED = rf"\A{_BYTE_ORDER_MARK}{_FIELD}(?:[,\r\n]{_FIELD})*+\z"


def split_csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into raw records, including the header but skipping empty lines and a BOM."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD))


def csv_records(text: ColumnOrName) -> Column:
    """Parse each record from ``split_csv_records`` into an array of fields."""
    return F.transform(split_csv_records(text), csv_fields)


def csv_fields(record: ColumnOrName) -> Column:
    """Split a record into its unquoted fields."""
    parsed_fields = F.transform(
        F.regexp_extract_all(_append_delimiter(record), F.lit(_NEXT_FIELD)), _unquote
    )
    return F.when(as_column(record).contains('"'), parsed_fields).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """True if the text ends inside a quoted field, as a file that was cut off may."""
    text = as_column(text)
    return text.contains('"') & ~text.rlike(_ALL_QUOTES_CLOSED)


def _append_delimiter(record: ColumnOrName) -> Column:
    """Append a trailing comma so that every field matches the same pattern."""
    return F.concat(record, F.lit(","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
