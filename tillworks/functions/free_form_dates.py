"""Format inference for free-form dates that ``parse_date`` does not accept.

``normalize_date_text`` reduces text to its date tokens. ``infer_date_format`` reorders them for
``parse_date``, so its rules for field order and short years also apply here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.functions.dates import MONTHS

_MONTH = "(?<m>{})".format("|".join(name[:3] for name in MONTHS))
_WEEKDAY = "(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d++)?)?(?: ?[ap]\.?m\b)?"
_HOUR_ONLY = r"(?:0?[1-9]|1[0-2]) ?[ap]\.?m\b"
_TIME_ZONE = (
    r"(?: ?(?:z|utc|gmt|bst|ces?t|[ecmp][sd]t)\b)?(?: ?[+-]\d\d?(?::?\d\d)?(?![-\d]))?"
)

# (pattern, replacement) pairs, applied in order to the lowercased text.
_NORMALIZATION_RULES = (
    (r"[\s\p{Z}]++", " "),
    (
        rf"(?:\A| |(?<=\d)t|(?<=\d{{4}}):)(?:{_TIME_OF_DAY}|{_HOUR_ONLY}){_TIME_ZONE}",
        " ",
    ),
    (rf"\A ?(\d{{8}})t?(?:[01]\d|2[0-3])(?:[0-5]\d){{1,2}}{_TIME_ZONE} ?\z", "$1"),
    (rf"\b(?:{_WEEKDAY}|the|of|on|at)\b|(?<=\d)(?:st|nd|rd|th)\b", " "),
    (r"[-/.,_' ]++|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)", " "),
    (r"\b(?=(...))(?:{}|sept)\b".format("|".join(MONTHS)), "$1"),
)

# Formats of the normalized text, grouped by precision. A partial date resolves to the first day of
# its period.
_DATE_FORMATS = {
    "day": {
        rf"(?<d>\d\d?) {_MONTH} (?<y>\d{{4}}|\d\d)": "${m} ${d} ${y}",
        rf"(?<y>\d{{4}}) {_MONTH} (?<d>\d\d?)": "${m} ${d} ${y}",
        r"(\d\d)(\d\d)(\d\d)": "$1 $2 $3",
    },
    "month": {
        rf"{_MONTH} (?<y>\d{{4}})": "${m} 1 ${y}",
        rf"(?<y>\d{{4}}) {_MONTH}": "${m} 1 ${y}",
        r"(?<m>\d\d?) (?<y>\d{4})": "${y} ${m} 1",
        r"(?<y>\d{4}) (?<m>\d\d?)": "${y} ${m} 1",
    },
    "quarter": {
        rf"q {quarter} (\d{{4}})|(\d{{4}}) q {quarter}": f"$1$2 {3 * quarter - 2} 1"
        for quarter in range(1, 5)
    },
    "year": {r"(?<y>\d{4})": "${y} 1 1"},
}


def normalize_date_text(text: ColumnOrName) -> Column:
    """Strip the weekday, time, time zone, ordinal suffixes and punctuation from date text.

    Time zone offsets are discarded and never shift the date.
    """
    normalized = F.lower(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.trim(normalized)


def infer_date_format(normalized: ColumnOrName) -> Column:
    """Map ``normalize_date_text`` output to a struct of reordered ``text`` and ``precision``."""

    def build_candidate(text: Column, precision: str) -> Column:
        return F.struct(text.alias("text"), F.lit(precision).alias("precision"))

    normalized, candidates = as_column(normalized), []
    for precision, formats in _DATE_FORMATS.items():
        for pattern, replacement in formats.items():
            anchored = rf"\A(?:{pattern})\z"
            reordered = F.regexp_replace(normalized, anchored, replacement)
            candidates.append(
                F.when(
                    normalized.rlike(anchored), build_candidate(reordered, precision)
                )
            )
    return F.coalesce(*candidates, build_candidate(normalized, "day"))


def replace_month_name(text: ColumnOrName) -> Column:
    """Replace a leading three-letter month name with its number."""
    month = F.array_position(
        F.lit([f"{name[:3]} " for name in MONTHS]), F.substring(text, 1, 4)
    )
    return F.when(month > 0, F.overlay(text, month.cast("string"), 1, 3)).otherwise(
        as_column(text)
    )
