"""Test model quality on held-out data and behaviour on edge cases. Customer data is synthetic."""

from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.made_up import create_raw_df
from tillworks.models import categories, forecast, linkage, repeat_purchase, segments
from tillworks.plans.synthetic import generate_customers
from tillworks.queries import models
from tillworks.schema import EXPORTS
from tillworks.sources.snapshot import Snapshot

RFM_SCHEMA = "customer_id string, recency_days int, transaction_count bigint, total_amount double"
SALES_SCHEMA = "category string, transaction_date date, amount double"
CUTOFF = date(2025, 7, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, snapshots) -> str:
    return str(snapshots / request.param)


def roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, snapshots, size):
    segments_df = models.customer_segments(spark, str(snapshots / size))
    rfm_sql = """SELECT customer_id,
                       (DATE '2026-07-01' - max(transaction_date))::INT AS recency_days,
                       count(*) AS transaction_count, sum(amount) AS total_amount
                FROM stored_transactions SEMI JOIN stored_customers USING (customer_id)
                WHERE transaction_date < '2026-07-01' GROUP BY 1"""
    assert_matches_sql(segments_df.drop("segment"), rfm_sql, snapshots / size)

    pdf = segments_df.toPandas()
    features = np.log1p(pdf[list(segments.FEATURES)].to_numpy(float))
    features = (features - features.mean(0)) / features.std(0)
    assert set(pdf.segment) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[pdf.segment == segment].mean(0) for segment in range(1, 6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment - 1]
    assert assigned_sq_distances.sum() <= 0.35 * (features**2).sum()
    assert np.mean(assigned_sq_distances == sq_distances.min(1)) >= 0.95


def test_segmentation_handles_few_or_identical_customers(spark):
    rows = [("a", 5, 1, 10.0), ("b", 5, 1, 10.0), ("c", 5, 1, 900.0)]
    segments_df = segments.segment_customers(spark.createDataFrame(rows, RFM_SCHEMA))
    assert_rows_equal(
        segments_df.select("customer_id", "segment"), [("a", 1), ("b", 1), ("c", 2)]
    )


def test_category_prediction_accuracy_on_held_out_products(spark, folder):
    pdf = models.category_prediction(spark, folder).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert pdf.confidence.between(0, 1).all() and (test_pdf.product_id % 5 == 0).all()
    assert (test_pdf.category == test_pdf.predicted_category).mean() >= 0.75


def test_category_prediction_depends_only_on_product_name(spark):
    rows = [
        *(
            (1, "Acme Kettle", "Home"),
            (2, "Bolt Kettle", "Home"),
            (3, "Acme Novel", "Books"),
        ),
        *(
            (5, "Zed NOVEL", "Electronics"),
            (6, "zed novel", "toys"),
            (-10, "", "Books"),
        ),
    ]
    products_df = spark.createDataFrame(
        rows, "product_id bigint, name string, category string"
    )
    actual = {
        row.product_id: row[2:]
        for row in categories.predict_categories(products_df).collect()
    }
    assert (actual[5][0], actual[6][0], actual[-10][0]) == (
        "test",
        "unlabelled",
        "test",
    )
    assert actual[5][1:] == actual[6][1:] and actual[5][1] == "Books"
    assert actual[-10][1:] == ("Home", pytest.approx(0.5))
    untrained_df = categories.predict_categories(products_df.where("product_id > 3"))
    assert_rows_equal(
        untrained_df.select("predicted_category", "confidence"), [(None, None)] * 2
    )


def test_repeat_purchase_auc_and_calibration(spark, folder):
    pdf = models.repeat_purchase_model(spark, folder).toPandas()
    baseline_auc = roc_auc(-pdf.recency_days, pdf.bought_again)
    assert pdf.probability.between(0, 1).all()
    assert roc_auc(pdf.probability, pdf.bought_again) >= baseline_auc - 0.03
    assert abs(pdf.probability.mean() - pdf.bought_again.mean()) <= 0.08


def test_post_cutoff_purchases_do_not_leak_into_predictions(spark, awkward_snapshot):
    customers_df, _, transactions_df = Snapshot(spark, awkward_snapshot).tables()
    predictions_df = repeat_purchase.predict_repeat_purchases(
        customers_df, transactions_df, CUTOFF
    )
    expected_sql = """SELECT customer_id, min(age) FILTER (age > 0)::INT AS recency_days,
                      bool_or(age BETWEEN -364 AND 0) AS bought_again
               FROM (SELECT *, DATE '2025-07-01' - transaction_date AS age FROM stored_transactions)
               SEMI JOIN stored_customers USING (customer_id) GROUP BY 1 HAVING max(age) > 0"""
    assert_matches_sql(
        predictions_df.drop("probability"), expected_sql, awkward_snapshot
    )

    pre_cutoff_df = transactions_df.where(transactions_df.transaction_date < CUTOFF)
    pre_cutoff_predictions_df = repeat_purchase.predict_repeat_purchases(
        customers_df, pre_cutoff_df, CUTOFF
    )
    assert [row[-1] for row in rows_of(pre_cutoff_predictions_df)] == pytest.approx(
        [row[-1] for row in rows_of(predictions_df)]
    )

    recent_df = transactions_df.where("transaction_date >= DATE'2025-01-01'")
    untrained_df = repeat_purchase.predict_repeat_purchases(
        customers_df, recent_df, CUTOFF
    )
    assert_rows_equal(untrained_df.select("probability").distinct(), [(0.5,)])


def test_forecast_outperforms_prior_year_average(spark, snapshots):
    pdf = models.revenue_forecast(spark, str(snapshots / "sf0.1")).toPandas()
    forecast_error = (pdf.forecast_revenue - pdf.actual_revenue).abs().sum()
    assert (
        forecast_error <= 0.95 * (pdf.baseline_revenue - pdf.actual_revenue).abs().sum()
    )


def test_forecast_extrapolates_trend_and_seasonality(spark):
    def monthly_revenue(years_ago: int, month: int) -> float:
        return (10.0 - years_ago) * month

    def make_sale(years_ago: int, month: int, amount: float):
        return "Books", date(2025 - years_ago + (month < 7), month, 28), amount

    months = range(1, 13)
    history = [
        make_sale(years_ago, month, monthly_revenue(years_ago, month))
        for years_ago in (1, 2, 3)
        for month in months
    ]
    edge_cases = [
        make_sale(0, 7, 999.0),
        ("old", date(1950, 1, 1), 5.0),
        ("new", date(2025, 7, 1), 5.0),
    ]
    forecast_df = forecast.forecast_revenue(
        spark.createDataFrame(history + edge_cases, SALES_SCHEMA), CUTOFF
    )
    month_starts = {month: date(2025 + (month < 7), month, 1) for month in months}
    assert_rows_equal(
        forecast_df,
        [
            ("Books", month_starts[m], 999.0 * (m == 7), 9 * 6.5, monthly_revenue(0, m))
            for m in months
        ]
        + [("old", month_starts[m], 0.0, 0.0, 0.0) for m in months],
    )


def test_forecast_uses_history_before_a_month_without_sales(spark):
    def forecast_total(oldest_amount: float) -> float:
        amounts = {2022: oldest_amount, 2023: 10.0, 2024: 10.0}
        months = [
            (year, date(year + (m < 7), m, 1)) for year in amounts for m in range(1, 13)
        ]
        sales = [
            ("Books", day, amounts[year])
            for year, day in months
            if day != date(2024, 2, 1)
        ]
        forecast_df = forecast.forecast_revenue(
            spark.createDataFrame(sales, SALES_SCHEMA), CUTOFF
        )
        return sum(row.forecast_revenue for row in forecast_df.collect())

    assert forecast_total(5.0) > 130 > 120 > forecast_total(10.0) > 110


@pytest.mark.parametrize(("strangers", "order"), [(1, 1), (1, -1), (300, 1)])
def test_unrelated_records_in_same_block_do_not_prevent_match(spark, strangers, order):
    customers = generate_customers(spark, 1500).where("email_kind = 'valid'").collect()
    rows = [(customer_id, name, email) for _, customer_id, name, email, _ in customers]
    rows += [
        (f"again-{key}", name[1:], email[0] + email) for key, name, email in rows[:60]
    ]
    block = [
        (f"s{n}", rows[n][1], f"{chr(0x4E00 + n)}annlee@mail.test")
        for n in range(strangers)
    ]
    block += [
        ("a1", "Ann Leeson", "annlee@mail.test"),
        ("a2", "Ann Leson", "aannlee@mail.test"),
    ]

    linked_df = linkage.link_customers(
        create_raw_df(spark, EXPORTS.customers, rows + block[::order])
    )
    clusters = {
        row.customer_id: (row.person_id, row.person_rows) for row in linked_df.collect()
    }
    assert len(clusters) == len(rows) + len(block)
    assert clusters["a1"] == clusters["a2"] and clusters["a1"][1] == 2


@pytest.mark.parametrize("strangers", [28, 300])
def test_name_variants_are_linked_among_many_unrelated_records(spark, strangers):
    customers = generate_customers(spark, 1500).where("email_kind = 'valid'").collect()
    rows = [(customer_id, name, email) for _, customer_id, name, email, _ in customers]
    rows += [
        (f"again-{key}", name[1:], email[0] + email) for key, name, email in rows[:60]
    ]
    rows += [
        (f"s{n}", rows[n][1], f"{chr(0x4E00 + n)}annlee@mail.test")
        for n in range(strangers)
    ]
    variants = [
        ("plain", "Ann Leeson", "annlee@mail.test"),
        ("reordered", "Leeson Ann", "aannlee@mail.test"),
        ("extra-word", "Ann Marie Leeson", "annxlee@mail.test"),
        ("two-edits", "Enn Leesan", "annleez@mail.test"),
    ]

    linked_df = linkage.link_customers(
        create_raw_df(spark, EXPORTS.customers, rows + variants)
    )
    person_ids = {row.customer_id: row.person_id for row in linked_df.collect()}
    assert {key for key in person_ids if person_ids[key] == person_ids["plain"]} == {
        key for key, *_ in variants
    }


def test_all_pairs_in_large_block_are_scored_including_null_names(spark):
    letters = [chr(0x4E00 + n) for n in range(300)]
    rows = [
        (f"s{letter}", letter * 5, f"{letter}annlee@mail.test") for letter in letters
    ]
    rows += [("nameless", None, "annlee@mail.test")]
    normalised_df = linkage._normalise_customers(
        create_raw_df(spark, EXPORTS.customers, rows)
    )
    row_numbers = sorted(row.row_no for row in normalised_df.collect())
    scored_pairs = linkage.score_candidates(normalised_df).select("b", "a").collect()
    assert len(scored_pairs) == 301 * 300 // 2
    assert set(map(tuple, scored_pairs)) == set(combinations(row_numbers, 2))


def test_linkage_precision_and_recall_on_injected_duplicates(spark):
    customers = generate_customers(spark, 3000).where("email_kind = 'valid'").collect()
    labelled_rows = []
    for person, (_, customer_id, name, email, _) in enumerate(customers):
        first_name, last_name = name.split()
        labelled_rows.append((person, customer_id, name, email))
        variants = [
            (person, f"again-{person}", name[:2] + name[3:], email[0] + email),
            (
                person,
                f"again-{person}",
                f"{last_name}, {first_name}".upper(),
                f" {email.upper()}",
            ),
            (person, None, name.replace("e", "é"), email.replace("@", " at ")),
            (person, f"again-{person}", name, email[1] + email[0] + email[2:]),
            (person, customer_id, None, f"moved{person}@example.com"),
            (
                -person,
                f"namesake-{person}",
                name,
                f"{last_name}{7 * person}@example.org",
            ),
            (
                -person,
                f"walk-in-{person}",
                customers[person - 1].name,
                "till@example.com",
            ),
            (-person, f"silent-{person}", "Cash Customer", None),
        ]
        labelled_rows += variants[person % 25 : person % 25 + 1]

    raw_df = create_raw_df(spark, EXPORTS.customers, [row[1:] for row in labelled_rows])
    linked_rows = linkage.link_customers(raw_df).orderBy("row_no").collect()
    assert len(linked_rows) == len(labelled_rows)

    def get_matching_pairs(labels) -> set:
        groups = defaultdict(list)
        for index, label in enumerate(labels):
            groups[label].append(index)
        return {pair for group in groups.values() for pair in combinations(group, 2)}

    true_pairs = get_matching_pairs(row[0] for row in labelled_rows)
    predicted_pairs = get_matching_pairs(row.person_id for row in linked_rows)
    assert len(true_pairs & predicted_pairs) >= 0.98 * len(true_pairs)
    assert len(true_pairs & predicted_pairs) >= 0.99 * len(predicted_pairs)


def test_linkage_preserves_all_edge_case_rows(spark, awkward_snapshot):
    pdf = models.customer_record_linkage(spark, awkward_snapshot).toPandas()
    assert len(pdf) == pdf.row_no.nunique() == 400
    assert (pdf.groupby("person_id").row_no.transform("min") == pdf.person_id).all()
    assert (pdf.groupby("person_id").row_no.transform("size") == pdf.person_rows).all()
