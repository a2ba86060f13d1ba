"""Shared helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even inside a lambda or filter."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null. Chain ``otherwise`` for a default."""
    (label, condition), *remaining_cases = cases.items()
    result = F.when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result


def all_matches(cases: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in cases.items())
    )


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching the condition, returning zero if none match."""
    return F.zeroifnull(F.sum(F.when(condition, as_column(value))))
