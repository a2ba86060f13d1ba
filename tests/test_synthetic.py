"""Tests that synthetic data has the expected distributions and is independent of partitioning."""

import math
import re
from collections import Counter
from datetime import date, timedelta
from uuid import UUID

from tests.compare import connect_duckdb, rows_of
from tillworks.functions.dates import SUSPECT_DATES
from tillworks.functions.emails import DENIED_EMAILS, is_valid_email
from tillworks.plans import synthetic
from tillworks.queries import synthetic as queries
from tillworks.schema import EXPORTS, Datasets
from tillworks.sources.csv_files import read_export

TODAY = date(2027, 1, 1)


def assert_distribution(values, weights: dict) -> None:
    """Assert only weighted values occur, each within 5 standard deviations of its expected count."""
    counts = Counter(values)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected) + 1, value


def assert_distinct_uuids(values: list[str]) -> None:
    assert len(set(values)) == len(values)
    assert all(str(UUID(value, version=4)) == value for value in values)


def test_generate_customers(spark):
    customers_df = synthetic.generate_customers(spark, 20_000)
    rows = customers_df.withColumn("passes", is_valid_email("email")).collect()
    assert [row.row_no for row in rows] == list(range(1, 20_001))
    assert_distinct_uuids([row.customer_id for row in rows])
    assert all(re.fullmatch("[A-Z][a-z]+ [A-Z][a-z]+", row.name) for row in rows)
    weights = {"missing": 15, "invalid": 10, "borderline": 10, "valid": 65}
    assert_distribution((row.email_kind for row in rows), weights)

    rows_by_kind = {
        kind: [row for row in rows if row.email_kind == kind] for kind in weights
    }
    assert all(row.email is None for row in rows_by_kind["missing"])
    assert all(row.passes for row in rows_by_kind["valid"])
    assert_distribution(
        (row.email for row in rows_by_kind["invalid"]), dict.fromkeys(DENIED_EMAILS, 1)
    )
    assert_distribution(
        (row.passes for row in rows_by_kind["borderline"]), {True: 4, False: 2}
    )


def test_generate_products(spark):
    rows = synthetic.generate_products(spark, 20_000).collect()
    assert [row.product_id for row in rows] == list(range(1, 20_001))
    assert all(re.fullmatch("[A-Z][a-z]+", row.name) for row in rows)
    assert all(
        5 <= row.price <= 1000 and round(row.price, 2) == row.price for row in rows
    )
    weights = synthetic.CATEGORY_SPELLING_WEIGHTS
    joint_weights = {
        (spelling, quintile): weights[spelling]
        for spelling in weights
        for quintile in range(5)
    }
    assert_distribution(
        ((row.category, min(4, (row.price - 5) // 199)) for row in rows), joint_weights
    )


def test_generate_transactions_from_existing_customers_and_products(
    spark, awkward_snapshot
):
    rows = queries.generate_transactions(spark, awkward_snapshot).collect()
    assert sorted(row.row_no for row in rows) == list(range(1, 3001))
    assert_distinct_uuids([row.transaction_id for row in rows])
    assert all(
        10 <= row.amount <= 500 and round(row.amount, 2) == row.amount for row in rows
    )
    with connect_duckdb(awkward_snapshot) as conn:
        for parent in ("customer", "product"):
            id_counts = conn.execute(
                f"SELECT {parent}_id, count(*) FROM raw_{parent}s GROUP BY 1"
            )
            assert_distribution(
                (row[f"{parent}_id"] for row in rows), dict(id_counts.fetchall())
            )

    date_validators = {
        "missing": lambda text: text is None,
        "odd": lambda text: text in SUSPECT_DATES,
        "loose": lambda text: re.fullmatch("(20)?24-0?1-1?5", text) and len(text) < 10,
        "future": lambda text: TODAY
        < date.fromisoformat(text)
        <= TODAY + timedelta(365),
        "ancient": lambda text: text[:4] == "1800"
        and date.fromisoformat(text).day <= 28,
        "recent": lambda text: date(2017, 1, 1) <= date.fromisoformat(text) <= TODAY,
    }
    assert_distribution(
        (row.date_kind for row in rows),
        {**dict.fromkeys(date_validators, 10), "recent": 50},
    )
    assert all(date_validators[row.date_kind](row.date) for row in rows)


def test_inject_duplicates(spark, snapshots):
    rows = queries.inject_duplicates(spark, str(snapshots / "sf0.01")).collect()
    originals = {row.source_id: row[2:] for row in rows if row.kind == "original"}
    with connect_duckdb(snapshots / "sf0.01") as conn:
        stored = conn.execute("SELECT * EXCLUDE (created_at) FROM stored_transactions")
        assert originals == {row[0]: row for row in stored.fetchall()}

    duplicates = {row.source_id: row for row in rows if row.kind != "original"}
    assert len(rows) == len(originals) + len(duplicates)
    kinds = (
        duplicates[source_id].kind if source_id in duplicates else None
        for source_id in originals
    )
    assert_distribution(kinds, {"exact": 5, "near": 2.85, None: 92.15})
    near_duplicates = [row for row in duplicates.values() if row.kind == "near"]
    assert all(
        row[2:] == originals[source_id]
        for source_id, row in duplicates.items()
        if row.kind == "exact"
    )
    assert all(row[3:6] == originals[row.source_id][1:4] for row in near_duplicates)
    assert all(
        date(2017, 1, 1) <= row.transaction_date <= TODAY for row in near_duplicates
    )
    assert_distinct_uuids([row.transaction_id for row in near_duplicates])
    assert not {row.transaction_id for row in near_duplicates} & set(originals)


def test_each_duplicate_immediately_follows_its_original(spark):
    exports = synthetic.generate_exports(
        spark, Datasets(50, 10, 2000), date(2028, 2, 29)
    )
    rows = exports.transactions.orderBy("row_no").collect()
    for previous_row, row in zip(rows, rows[1:]):
        assert (row.kind == "original") == (
            row.source_id != previous_row.transaction_id
        )
    customer_ids = {row.customer_id for row in exports.customers.collect()}
    assert {row.customer_id for row in rows} == customer_ids
    assert {row.product_id for row in rows} == set(range(1, 11))


def test_output_depends_on_seed_and_not_on_partitioning(spark, monkeypatch):
    def generate_rows(seed: int, rows_per_task: int):
        monkeypatch.setattr(synthetic, "ROWS_PER_TASK", rows_per_task)
        exports = synthetic.generate_exports(spark, Datasets(90, 30, 200), TODAY, seed)
        return list(map(rows_of, exports))

    assert generate_rows(1, 1000) == generate_rows(1, 2)
    assert all(
        first != second
        for first, second in zip(generate_rows(1, 1000), generate_rows(2, 1000))
    )


def test_written_exports_preserve_row_order(spark, tmp_path):
    sizes = Datasets(50, 10, 500)
    folders = synthetic.write_test_exports(spark, str(tmp_path), sizes, TODAY)
    written_df = read_export(spark, folders.transactions, EXPORTS.transactions)
    generated_df = synthetic.generate_exports(spark, sizes, TODAY).transactions

    def collect_sorted(df) -> list:
        return df.orderBy("row_no").select("transaction_id", "date").collect()

    assert collect_sorted(written_df) == collect_sorted(generated_df)


def test_written_exports_have_expected_defect_rates(spark, snapshots):
    folder = str(snapshots / "sf0.01")
    metrics = {
        row[:2]: row.value
        for row in queries.generate_test_exports(spark, folder).collect()
    }
    customer_count = queries.generate_customers(spark, folder).count()
    assert metrics["customers", "rows"] == customer_count
    assert metrics["products", "rows"] == math.ceil(customer_count / 5)
    assert metrics["products", "category_variations"] <= 9
    rates_per_customer = {
        ("customers", "missing_emails"): 0.15,
        ("customers", "invalid_emails"): 0.25,
        ("transactions", "rows"): 2.157,
        ("transactions", "missing_dates"): 0.21,
        ("transactions", "invalid_dates"): 0.42,
        ("transactions", "duplicate_rows"): 0.1,
    }
    for metric, rate in rates_per_customer.items():
        assert (
            abs(metrics[metric] - rate * customer_count)
            <= 6 * math.sqrt(rate * customer_count) + 1
        ), metric
