"""Forecast monthly revenue per category a year ahead as an annual level times a seasonal share.

Both components are estimated per category and from pooled sales, then blended according to the
category's transaction count. Sparse categories shrink towards the pooled trend and seasonality.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import sum_where
from tillworks.functions.dates import month_index
from tillworks.functions.money import money_sum
from tillworks.sources.scratch import materialize

# Weight of each year relative to the following year.
YEARLY_DECAY = 0.8

# A partial first year is weighted by its share of active months to this power: six months get 0.4%.
OPENING_DISCOUNT = 8

# Lower bound on the variance of the year offsets in the trend fit. Two full years exceed it. It
# stops a year with negligible weight from determining the slope when there is only one other year.
MIN_SPREAD = 0.2

# Transaction count at which the category and pooled estimates get equal weight.
SHRINKAGE_PRIOR_TRANSACTIONS = 20_000


@dataclass(frozen=True)
class _PooledEstimates:
    """Estimates across all categories. Yearly weights start with the year before the cutoff."""

    mean_weights: np.ndarray
    trend_weights: np.ndarray
    growth: float
    seasons: np.ndarray


def forecast_revenue(sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the twelve months from ``cutoff``, the first of a month, using only earlier sales.

    ``sales`` holds transactions with a ``category``. The result also includes each month's actual
    revenue and a baseline equal to one twelfth of the previous year's revenue.
    """
    start, months = F.lit(cutoff), range(12)
    month_offset = month_index("transaction_date") - month_index(start)
    monthly = materialize(
        sales.filter(F.col("transaction_date") < F.add_months(start, 12))
        .groupBy(
            "category",
            (-F.floor(month_offset / 12)).alias("years_ago"),
            F.pmod(month_offset, 12).alias("month"),
        )
        .agg(F.count("*").alias("sales"), money_sum("amount").alias("revenue"))
    )
    pooled = _fit_pooled_estimates(monthly)
    years_ago = F.col("years_ago")
    month = F.col("month")

    def weighted_revenue(year_weights: np.ndarray) -> Column:
        return F.get(F.lit(year_weights), years_ago - 1) * F.col("revenue")

    def sum_by_month(condition: Column, value: Column) -> Column:
        return F.array(*(sum_where(condition & (month == m), value) for m in months))

    is_historical = years_ago > 0
    categories = monthly.groupBy("category").agg(
        sum_where(is_historical, "sales").alias("sales"),
        (sum_where(years_ago == 1, "revenue") / 12).alias("baseline_revenue"),
        sum_where(is_historical, weighted_revenue(pooled.mean_weights)).alias(
            "typical_year"
        ),
        sum_where(is_historical, weighted_revenue(pooled.trend_weights)).alias(
            "trend_year"
        ),
        sum_by_month(is_historical, weighted_revenue(pooled.mean_weights)).alias(
            "typical_months"
        ),
        sum_by_month(years_ago == 0, F.col("revenue")).alias("actual_months"),
    )
    category_seasonality = F.zeroifnull(
        F.try_divide(F.get("typical_months", month), "typical_year")
    )
    seasonality = _shrink_to_pooled(
        category_seasonality, F.get(F.lit(pooled.seasons), month)
    )
    level = _shrink_to_pooled(
        F.col("trend_year"), F.col("typical_year") * pooled.growth
    )
    return (
        categories.filter("sales > 0")
        .select("*", F.posexplode("actual_months").alias("month", "actual_revenue"))
        .select(
            "category",
            F.add_months(start, month).alias("month_start"),
            "actual_revenue",
            "baseline_revenue",
            (F.greatest(level, F.lit(0.0)) * seasonality).alias("forecast_revenue"),
        )
    )


def _shrink_to_pooled(category_estimate: Column, pooled_estimate: Column) -> Column:
    weight = F.col("sales") / (F.col("sales") + SHRINKAGE_PRIOR_TRANSACTIONS)
    return weight * category_estimate + (1 - weight) * pooled_estimate


def _fit_pooled_estimates(monthly: DataFrame) -> _PooledEstimates:
    """Fit trend and seasonality to past monthly totals (at most 2,412 in the valid date range).

    All years are included, and months without sales count as zero. A year's weight also depends on
    the highest share of active months in that year or any earlier one. This keeps a partial first
    year or an outlier date from being read as growth, without penalising later years for gaps.
    """
    monthly_totals = (
        monthly.filter("years_ago > 0")
        .groupBy("years_ago", "month")
        .sum("revenue")
        .collect()
    )
    offsets = np.arange(
        1, max((row.years_ago for row in monthly_totals), default=1) + 1
    )
    revenue_matrix = np.zeros((len(offsets), 12))
    for years_ago, month, revenue in monthly_totals:
        revenue_matrix[years_ago - 1, month] = revenue
    if not revenue_matrix.any():
        return _PooledEstimates(
            np.ones(len(offsets)), np.ones(len(offsets)), 1.0, np.full(12, 1 / 12)
        )

    active_months = np.count_nonzero(revenue_matrix, axis=1)
    running_max = np.maximum.accumulate(
        np.where(active_months > 1, active_months, 0)[::-1]
    )[::-1]
    weights = (
        YEARLY_DECAY**offsets
        * (np.maximum(active_months, running_max) / 12) ** OPENING_DISCOUNT
    )
    mean_weights = weights / weights.sum()
    # Weighted linear regression on the yearly totals, evaluated at years_ago = 0.
    mean_offset = mean_weights @ offsets
    variance = mean_weights @ (offsets - mean_offset) ** 2
    trend_weights = mean_weights * (
        1 - mean_offset * (offsets - mean_offset) / max(variance, MIN_SPREAD)
    )

    monthly_means = mean_weights @ revenue_matrix
    growth = float((trend_weights @ revenue_matrix).sum() / monthly_means.sum())
    return _PooledEstimates(
        mean_weights, trend_weights, growth, monthly_means / monthly_means.sum()
    )
