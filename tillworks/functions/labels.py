"""Text normalization for product categories and names."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column, first_match

# Categories that have a canonical spelling.
STANDARD_CATEGORIES = ("Electronics", "Books", "Home")

# Maps each accented or full-width Latin letter to the ASCII base letter in its Unicode name.
ASCII_FOLDING_MAP = {
    letter: named[1].lower()
    for letter in map(chr, [*range(0xE0, 0x180), *range(0xFF41, 0xFF5B)])
    if (named := re.search(r"LATIN SMALL LETTER (\w)\b", unicodedata.name(letter)))
}


def standard_spelling(
    text: ColumnOrName, standards: Iterable[str] = STANDARD_CATEGORIES
) -> Column:
    """Return the case-insensitive match in ``standards``, or the original text if none matches."""
    conditions = {standard: F.lower(text) == standard.lower() for standard in standards}
    return first_match(conditions).otherwise(as_column(text))


def capitalized(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and fold accented and full-width Latin letters to ASCII."""
    return F.translate(
        F.lower(text), "".join(ASCII_FOLDING_MAP), "".join(ASCII_FOLDING_MAP.values())
    )


def tokenize_name(text: ColumnOrName) -> Column:
    """Split a name into lowercase word tokens, removing accents and punctuation."""
    return F.regexp_extract_all(normalize_text(text), F.lit(r"\p{L}++"), 0)
