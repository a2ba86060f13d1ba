"""Range validation, deterministic sums and formatting for monetary amounts.

A floating-point sum depends on the order of its terms, and therefore on partitioning and task
retries. These sums add whole cents and the remaining billionths as integers, which is deterministic
and much cheaper than casting every row to a decimal.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

# Maximum valid price or amount.
MONEY_LIMIT = 10_000

_SUM_SCALE = 9
MONEY_DECIMAL_TYPE = f"decimal(28,{_SUM_SCALE})"

# Totals that match to this many decimal places are treated as equal when ranked or compared.
COMPARISON_SCALE = 6


def in_money_range(amount: ColumnOrName, limit: float = MONEY_LIMIT) -> Column:
    """Check that ``0 < amount <= limit``, which excludes refunds. Returns false for null."""
    amount = as_column(amount)
    return F.coalesce((amount > 0) & (amount <= limit), F.lit(False))


def split_money(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split a double into two integers: the nearest whole cents and the remainder in billionths."""
    amount = as_column(amount)
    cents = F.rint(amount * 100)
    return cents.cast("bigint"), F.rint((amount - cents / 100) * 1e9).cast("bigint")


def combine_money(cents: ColumnOrName, billionths: ColumnOrName) -> Column:
    """Combine the two integers from ``split_money``, or their sums, into a decimal."""
    total = as_column(cents) * Decimal("0.01") + as_column(billionths) * Decimal(
        "0.000000001"
    )
    return total.cast(MONEY_DECIMAL_TYPE)


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum a double column as a decimal with scale 9, returning zero if there are no rows."""
    cents, billionths = split_money(amount)
    return F.zeroifnull(combine_money(F.sum(cents), F.sum(billionths)))


def money_sum(amount: ColumnOrName) -> Column:
    """Return ``exact_sum`` as a double, for totals that are not aggregated further."""
    return exact_sum(amount).cast("double")


def to_report_amount(total: ColumnOrName) -> Column:
    """Cast an exact total to a double for reporting, replacing null with zero."""
    return F.zeroifnull(total).cast("double")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return F.bround(amount, 2)


def currency_text(amount: ColumnOrName) -> Column:
    """Format an amount with ``$``, two decimals (rounded half up) and no thousands separator."""
    return F.format_string("$%.2f", F.round(amount, _SUM_SCALE))
