"""Strict conversion of text to numbers.

A plain cast also accepts ``1d``, ``0x1p3``, ``NaN`` and ``Infinity``, so a regex validates the text
first: an optional sign, ASCII digits with at most one decimal point, and an optional exponent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

_START = r"\A\s*+[+-]?"
_EXPONENT = r"(?:[eE][+-]?\d++)?"
_END = r"\s*+\z"

_NUMBER = rf"{_START}(?:\d++\.?\d*+|\.\d++){_EXPONENT}{_END}"
_PLAIN_DIGITS = rf"{_START}\d++{_END}"
_ZERO = rf"{_START}[0.]++{_EXPONENT}{_END}"
_UP_TO_19_SIGNIFICANT_DIGITS = (
    rf"{_START}[0.]*+(?:\d\.?){{1,19}}+[0.]*+{_EXPONENT}{_END}"
)


def to_number(text: ColumnOrName) -> Column:
    """Parse text as the nearest double, returning null if it is not numeric or overflows."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) < math.inf), value)


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse text as an exact 64-bit integer, returning null if it does not represent one.

    ``7``, ``007``, ``7.0`` and ``0.7e1`` all parse as 7. A 64-bit integer has at most 19
    significant digits, so the decimal cast used to check for a fractional part never rounds.
    """
    text = as_column(text)
    decimal_value = text.try_cast("decimal(38,18)")
    fits_decimal = text.rlike(_UP_TO_19_SIGNIFICANT_DIGITS) & (
        F.abs(text.try_cast("double")) >= 1
    )
    return (
        F.when(text.rlike(_PLAIN_DIGITS), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER), None)
        .when(text.rlike(_ZERO), 0)
        .when(fits_decimal & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )
