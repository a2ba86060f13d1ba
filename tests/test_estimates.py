"""Test approximate queries against exact results on the edge-case and largest snapshots."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.compare import connect_duckdb
from tillworks.queries import cleaning_sql, quality, quality_sql, sales


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_snapshot, snapshots) -> str:
    return (
        awkward_snapshot
        if request.param == "awkward"
        else str(snapshots / request.param)
    )


@pytest.fixture
def exact(folder):
    with connect_duckdb(folder) as conn:
        yield lambda sql: conn.execute(sql).fetchall()


def is_within_tolerance(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def test_distinct_counts(spark, folder, exact):
    actual = {
        row[:2]: row[2:]
        for row in quality.approx_distinct_counts(spark, folder).collect()
    }
    profile = exact(quality_sql.COLUMN_PROFILE)
    assert len(actual) == len(profile) == 12
    for dataset, column, row_count, missing_count, distinct_count, *_ in profile:
        value_count, estimate = actual[dataset, column]
        assert value_count == row_count - missing_count and is_within_tolerance(
            estimate, distinct_count
        )


def test_heavy_keys(spark, folder, exact):
    ids = exact(
        f"{cleaning_sql.WITH_CLEANING} SELECT customer_id, product_id FROM transaction_rows"
    )
    exact_counts = Counter(
        (column, str(value))
        for row in ids
        for column, value in zip(("customer_id", "product_id"), row)
        if value is not None
    )
    actual = {
        row[:2]: row for row in quality.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(ids)
    } <= set(actual)
    for key, row in actual.items():
        assert row.total_rows == len(ids) and exact_counts[key] >= 0.005 * len(ids)
        assert abs(row.row_estimate - exact_counts[key]) <= 0.0025 * len(ids) + 1


def test_amount_quantiles(spark, folder, exact):
    amounts_by_category = dict(
        exact(
            """SELECT category, list(amount ORDER BY amount)
                 FROM stored_transactions JOIN stored_products USING (product_id) GROUP BY 1"""
        )
    )
    actual = sales.approx_amount_quantiles(spark, folder).collect()
    assert {row[:2] for row in actual} == {
        (c, p) for c in amounts_by_category for p in (1, 25, 50, 75, 95, 99)
    }
    for category, percentile, count, amount in actual:
        amounts = amounts_by_category[category]
        tolerance = 0.001 * count + 1
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_active_customers(spark, folder, exact):
    customers_by_month = defaultdict(list)
    for day, customer_id in exact(
        "SELECT transaction_date, customer_id FROM stored_transactions"
    ):
        customers_by_month[12 * day.year + day.month].append(customer_id)
    actual = sales.approx_active_customers(spark, folder).collect()
    assert len(actual) == len(customers_by_month)
    for month_start, count, *estimates in actual:
        month = 12 * month_start.year + month_start.month
        assert count == len(customers_by_month[month])
        for estimate, lookback in zip(estimates, (1, 12, month)):
            window_ids = (
                ids
                for m, ids in customers_by_month.items()
                if month - lookback < m <= month
            )
            assert is_within_tolerance(estimate, len(set().union(*window_ids)))
