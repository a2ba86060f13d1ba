"""Additional date formats that a load accepts when lenient parsing is enabled.

Unlike ``free_form_dates``, which infers formats for reporting, this module uses a short fixed list
so that data producers can be told exactly what will be loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.dates import MONTHS

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _name_or_abbreviation_pattern(names: Sequence[str]) -> str:
    return "(?i:{})".format("|".join(f"{name}|{name[:3]}" for name in names))


_MONTH = _name_or_abbreviation_pattern(MONTHS)
_MINUTES = r":[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"
_TIME_OF_DAY = (
    rf"(?:(?:0?[1-9]|1[0-2]){_MINUTES} ?(?i:[ap]m)|(?:[01]?\d|2[0-3]){_MINUTES})"
)
_TIME_ZONE = r"(?: ?(?:(?i:z|utc|gmt)|[+-](?:[01]\d|2[0-3]):?[0-5]\d))?"

# Matches a date up to and including its day field, in each supported format.
_PREFIX_THROUGH_DAY = "|".join(
    (
        rf"\d\d?(?=..[ -]{_MONTH})",
        rf"{_MONTH} \d\d?",
        r"(?:\d{4}|3[2-9]|[4-9]\d)[-/. ]\d\d?[-/. ]\d\d?",
        r"1[3-9]|2\d|3[01]",
        r"(?:1[0-2]|0?\d)[-/. ]\d\d?",
        r"\d{8}",
    )
)

# (pattern, replacement) pairs, applied in order.
_NORMALIZATION_RULES = (
    (rf"\A{_name_or_abbreviation_pattern(WEEKDAYS)}(?:, ?| )", ""),
    (rf"\A([^:]*?[^ :])[ T]{_TIME_OF_DAY}{_TIME_ZONE}\z", "$1"),
    (rf"\A({_PREFIX_THROUGH_DAY})(?i:st|nd|rd|th)\b", "$1"),
    (rf"\A(\d\d?)-({_MONTH})-(\d{{4}})\z", "$1 $2 $3"),
    (rf"\A({_MONTH}) (\d\d?) (\d{{4}})\z", "$2 $1 $3"),
    (rf"\A{_MONTH} \d{{4}}\z", "1 $0"),
    (r"\A\d{4}-\d\d?\z", "$0-01"),
)


def normalize_lenient_date(text: ColumnOrName) -> Column:
    """Convert text in one of the lenient formats to a format that ``parse_date`` accepts.

    Strips a leading weekday, the day's ordinal suffix, and a trailing time and time zone, none of
    which can shift the date. ``15-Jan-2024`` and ``January 15 2024`` are reformatted, and
    ``2024-01`` and ``January 2024`` resolve to the first of the month.
    """
    normalized = F.trim(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return normalized
