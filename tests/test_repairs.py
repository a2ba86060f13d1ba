"""Tests for suggested data repairs and golden records. All names, emails and typos are synthetic."""

from tests.compare import assert_rows_equal
from tests.made_up import SAMPLE_EXPORTS, create_raw_df
from tillworks.plans import identity, repairs
from tillworks.schema import EXPORTS


def test_categories_map_to_standard_or_more_frequent_spelling(spark):
    spellings = [
        "BOOKS",
        "Books ",
        "Hôme",
        "ＢＯＯＫＳ",
        "Electronic",
        "Homeware",
        "?",
        "??",
        None,
    ]
    spellings += ["Outdoor", "Outdoor", "out-door", "Size 1", "Size 2"]
    raw_df = create_raw_df(
        spark,
        EXPORTS.products,
        [("1", "Lamp", category, "5") for category in spellings],
    )
    assert_rows_equal(
        repairs.suggest_category_corrections(raw_df).drop("row_count"),
        [
            ("Books ", "Books", "standard"),
            ("Hôme", "Home", "standard"),
            ("ＢＯＯＫＳ", "Books", "standard"),
            ("Electronic", "Electronics", "standard"),
            ("out-door", "Outdoor", "commoner"),
        ],
    )


def test_repairs_only_email_formatting_errors(spark):
    repairable = [
        " ada@example.com",
        "bo at example.com.",
        "<cy@example.com>; di@example.com",
    ]
    unchanged = [
        "ada@example.com",
        "user@example.com.",
        "ed@",
        "f lo@example.com",
        None,
    ]
    raw_df = create_raw_df(
        spark,
        EXPORTS.customers,
        [("c", "N", email) for email in repairable + unchanged],
    )
    assert_rows_equal(
        repairs.suggest_email_repairs(raw_df).select(
            "row_no", "repaired_email", "taken_by"
        ),
        [
            (10, "ada@example.com", 40),
            (20, "bo@example.com", None),
            (30, "cy@example.com", None),
        ],
    )


def test_duplicate_product_maps_to_canonical_id(spark):
    products_df = create_raw_df(spark, EXPORTS.products, SAMPLE_EXPORTS.products)
    transactions_df = create_raw_df(
        spark, EXPORTS.transactions, SAMPLE_EXPORTS.transactions
    )
    assert_rows_equal(
        repairs.find_product_aliases(products_df, transactions_df),
        [(2, 1, "Lamp", "Home", 1, 8.0)],
    )


def test_golden_record_uses_most_frequent_name_and_latest_personal_email(spark):
    ada_rows = [
        ("a1", "Ada", "ada@example.com"),
        ("a2", "Ada", "ADA@example.com"),
        ("a2", "Adaa", "moved@example.com"),
        ("a2", None, "till@example.com"),
    ]
    shared_email_rows = [(f"w{n}", None, "till@example.com") for n in range(10)]
    raw_df = create_raw_df(spark, EXPORTS.customers, ada_rows + shared_email_rows)
    assert_rows_equal(
        identity.build_golden_records(raw_df, identity.build_identity_clusters(raw_df)),
        [
            ("a1", 2, "Ada", "moved@example.com"),
            *((f"w{n}", 1, None, None) for n in range(10)),
        ],
    )
