"""Detect missing values in CSV fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, all_of, any_of, as_column

# Tokens that spreadsheets, databases and numeric libraries write in place of a missing value.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_missing(text: ColumnOrName) -> Column:
    """Check for null, an empty string or a missing-value token (case- and whitespace-sensitive)."""
    return F.coalesce(text, F.lit("")).isin("", *MISSING_TOKENS)


def all_missing(cols: Iterable[ColumnOrName]) -> Column:
    """Check whether every column has a missing value."""
    return all_of(map(is_missing, cols))


def any_missing(cols: Iterable[ColumnOrName]) -> Column:
    """Check whether at least one column has a missing value."""
    return any_of(map(is_missing, cols))


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing values with null, leaving other text unchanged."""
    return F.when(~is_missing(text), as_column(text))
