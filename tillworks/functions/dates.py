"""Parse the mixed date formats produced by point-of-sale systems and branch offices.

Regular expressions match the supported formats and normalize them to year-month-day. Spark's
built-in date parser then validates the result.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column, first_match
from tillworks.functions.missing import is_missing

# Inclusive range of valid purchase years.
FIRST_YEAR, LAST_YEAR = 1900, 2100

# One- and two-digit years map to the 100-year window starting at this pivot year. The pivot is
# fixed so that reloading an old export produces the same dates.
TWO_DIGIT_YEAR_START = 1977

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Invalid or unusually formatted dates that quality reports count by exact match. Six of them parse.
SUSPECT_DATES = (
    "2024-13-45",
    "2023-02-30",
    "2024-04-31",
    "2023-06-31",
    "2024-09-31",
    "2023-11-31",
    "2024-02-29",
    "2023-02-29",
    "2024-00-15",
    "2024-13-01",
    "2024-01-00",
    "2024-01-32",
    "invalid_date",
    "2024/01/15",
    "15-01-2024",
    "01-15-2024",
    "2024.01.15",
    "2024 01 15",
)

_SECONDS_PER_DAY = 86_400

# Matches a full or three-letter month name and captures its first three letters.
_MONTH_NAME = "(?=(?<m>...))(?i:{})".format(
    "|".join(f"{name}|{name[:3]}" for name in MONTHS)
)
_TIME_OF_DAY = r"[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"

_ISO = r"\d{4}-\d\d?-\d\d?"
_YEAR_FIRST = r"(?<y>\d{4}|3[2-9]|[4-9]\d)(?<s>[-/. ])(?<m>\d\d?)\k<s>(?<d>\d\d?)"
_DAY_FIRST = r"(?<d>1[3-9]|2\d|3[01])(?<s>[-/. ])(?<m>\d\d?)\k<s>(?<y>\d{4}|\d\d?)"
_MONTH_FIRST = r"(?<m>1[0-2]|0?\d)(?<s>[-/. ])(?<d>\d\d?)\k<s>(?<y>\d{4}|\d\d?)"
_COMPACT_DATE = r"(?<y>\d{4})(?<m>\d\d)(?<d>\d\d)"
_DAY_MONTH_NAME = rf"(?<d>\d\d?) {_MONTH_NAME} (?<y>\d{{4}})"
_MONTH_NAME_DAY = rf"{_MONTH_NAME} (?<d>\d\d?), (?<y>\d{{4}})"


def parse_date(text: ColumnOrName) -> Column:
    """Parse text as a date without checking the year range, returning null if it is invalid.

    Accepts ``20240105``, ``5 Jan 2024``, ``January 5, 2024`` and three numbers with a consistent
    separator. The numbers are read as year-month-day if the first has four digits or exceeds 31,
    as day-month-year if it exceeds 12, and as month-day-year otherwise, so ``24-01-15`` is in 2015.
    Surrounding spaces and a trailing time of day are ignored. ISO dates, the common case, skip
    normalization.
    """
    text = as_column(text)
    numeric_month_text = _extract_year_month_day(
        text, [_YEAR_FIRST, _DAY_FIRST, _MONTH_FIRST, _COMPACT_DATE]
    )
    named_month_text = _extract_year_month_day(text, [_DAY_MONTH_NAME, _MONTH_NAME_DAY])
    return F.when(text.rlike(_full_match_pattern(_ISO)), F.try_to_date(text)).otherwise(
        F.coalesce(
            F.try_to_date(_expand_short_year(numeric_month_text)),
            F.try_to_date(named_month_text, "yyyy-MMM-d"),
        )
    )


def nullify_out_of_range_date(date_col: ColumnOrName) -> Column:
    """Replace dates outside the valid year range with null. Future dates are allowed."""
    return F.when(_in_year_range(date_col), as_column(date_col))


def date_status(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Classify a date as ``ok``, ``out_of_range``, ``missing`` or ``invalid``.

    ``parsed`` is the result of ``parse_date(text)``.
    """
    return first_match(
        {
            "ok": _in_year_range(parsed),
            "out_of_range": F.isnotnull(parsed),
            "missing": is_missing(text),
        }
    ).otherwise("invalid")


def is_day_month_ambiguous(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether text parsed as month-first would give a different valid date as day-first."""
    can_swap = (F.day(parsed) <= 12) & (F.day(parsed) != F.month(parsed))
    return can_swap & as_column(text).rlike(_full_match_pattern(_MONTH_FIRST))


def format_iso_date(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(date_col).cast("string")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _full_match_pattern(layout: str) -> str:
    return rf"\A *+{layout}(?:{_TIME_OF_DAY})? *+\z"


def _extract_year_month_day(text: Column, patterns: Iterable[str]) -> Column:
    """Return the year, month and day joined by hyphens, or null if no pattern matches."""
    return F.coalesce(
        *(
            F.when(
                text.rlike(pattern), F.regexp_replace(text, pattern, "${y}-${m}-${d}")
            )
            for pattern in map(_full_match_pattern, patterns)
        )
    )


def _expand_short_year(text: Column) -> Column:
    """Expand a leading one- or two-digit year to four digits using the pivot year."""
    century, pivot = divmod(TWO_DIGIT_YEAR_START, 100)
    years_from_pivot = "|".join(f"{year:02}" for year in range(pivot, 100))
    text = F.regexp_replace(text, r"\A(?=\d-)", "0")
    text = F.regexp_replace(text, rf"\A(?=\d\d-)(?={years_from_pivot})", str(century))
    return F.regexp_replace(text, r"\A(?=\d\d-)", str(century + 1))


def _in_year_range(date_col: ColumnOrName) -> Column:
    return as_column(date_col).between(
        str(date(FIRST_YEAR, 1, 1)), str(date(LAST_YEAR, 12, 31))
    )
