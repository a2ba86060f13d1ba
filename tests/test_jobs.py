"""Test the load, merge and revenue jobs on synthetic shop data with hand-computed results."""

from datetime import date, datetime, timezone

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal, rows_of
from tests.made_up import SAMPLE_EXPORTS, write_csv_exports, create_raw_df
from tillworks.plans import cleaning, integrity, loading, merging, revenue
from tillworks.schema import (
    CUSTOMER_REVENUE,
    CUSTOMERS,
    EXPORTS,
    PRODUCTS,
    TABLES,
    TRANSACTIONS,
    Datasets,
)
from tillworks.sources.catalog import run_query
from tillworks.sources.csv_files import UnreadableExport
from tillworks.sources.store import Store
from tillworks.sources.uploads import UPLOADS_SCHEMA

MONDAY = datetime(2027, 1, 4)
TUESDAY = datetime(2027, 1, 5)


def as_utc(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=timezone.utc)


def create_raw_dfs(spark, records: Datasets) -> Datasets:
    return Datasets(
        *(create_raw_df(spark, export, rows) for export, rows in zip(EXPORTS, records))
    )


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("shop")
    store = Store(spark, str(base_dir / "store"))
    report_df = loading.run_load(
        store,
        write_csv_exports(base_dir, SAMPLE_EXPORTS),
        as_utc(MONDAY),
        keep_rejects=True,
    )
    return store, report_df, revenue.refresh_revenue(store, as_utc(MONDAY))


@pytest.fixture
def shop(first_load, store) -> Store:
    """Return a per-test copy of the store after the initial load and revenue refresh."""
    for table in (*TABLES, CUSTOMER_REVENUE):
        store.adopt(table, first_load[0].versions(table.name).current())
    return store


def test_load_stores_valid_deduplicated_rows(first_load):
    store, report_df, _ = first_load
    assert_rows_equal(
        report_df,
        [
            ("customers", 9, 3, 3, "PASS"),
            ("products", 9, 4, 4, "PASS"),
            ("transactions", 13, 4, 4, "PASS"),
            ("overall", 31, 11, 11, "PASS"),
        ],
    )
    assert_rows_equal(
        store.read(CUSTOMERS),
        [
            ("c1", "Ada", "ada@example.com", MONDAY),
            ("c4", "Gus", "ADA@example.com", MONDAY),
            ("c6", "Hal", "a..b@example.com", MONDAY),
        ],
    )
    assert_rows_equal(
        store.read(PRODUCTS),
        [
            (1, "Lamp", "Home", 20.0, MONDAY),
            (4, "Radio", "Electronics", 10000.0, MONDAY),
            (6, "Rake", "garden", 12.5, MONDAY),
            (7, "Rake", "Garden", 13.0, MONDAY),
        ],
    )
    assert_rows_equal(
        store.read(TRANSACTIONS),
        [
            ("t1", "c1", 1, 10.5, date(2024, 1, 15), MONDAY),
            ("t2", "c1", 4, 30.0, date(2024, 1, 15), MONDAY),
            ("t4", "c4", 6, 10000.0, date(2015, 1, 24), MONDAY),
            ("t8", "c1", 1, 10.5, date(2100, 12, 31), MONDAY),
        ],
    )


def test_quarantine_records_first_failed_rule(first_load):
    query = "SELECT reason FROM rejected_transactions ORDER BY row_no"
    assert [row.reason for row in run_query(first_load[0], query).collect()] == [
        *(
            "repeated_id",
            "invalid_date",
            "amount_out_of_range",
            "repeated_id",
            "empty_row",
        ),
        *(
            "unknown_customer",
            "unknown_product",
            "date_out_of_range",
            "date_out_of_range",
        ),
    ]


def test_refresh_reports_row_count_and_top_customers(first_load):
    summary = first_load[2]
    assert summary.stored_rows == 3
    assert [
        (row.place, row.customer_name, row.total_text) for row in summary.top_customers
    ] == [
        (1, "Gus", "$10000.00"),
        (2, "Ada", "$51.00"),
        (3, "Hal", "$0.00"),
    ]


def test_duplicated_input_does_not_change_revenue_or_reloaded_rows(spark, shop):
    duplicated_dfs = create_raw_dfs(
        spark, Datasets(*(2 * records for records in SAMPLE_EXPORTS))
    )
    stored_revenue = rows_of(shop.read(CUSTOMER_REVENUE).drop("created_at"))
    assert_rows_equal(revenue.revenue_from_exports(duplicated_dfs), stored_revenue)
    stored_dfs = Datasets(*map(shop.read, TABLES))
    assert integrity.preview_reload_changes(
        cleaning.clean_exports(duplicated_dfs), stored_dfs
    ).isEmpty()


def test_refused_table_and_subsequent_tables_are_unchanged(spark, shop):
    missing_name_exports = SAMPLE_EXPORTS._replace(products=[("9", "N/A", "Home", "5")])
    report_df = loading.load_exports(
        shop, create_raw_dfs(spark, missing_name_exports), as_utc(TUESDAY)
    )
    assert_rows_equal(
        report_df,
        [
            ("customers", 9, 3, 3, "PASS"),
            ("products", 1, 1, 4, "REFUSED"),
            ("transactions", 13, 0, 4, "SKIPPED"),
            ("overall", 23, 4, 11, "FAIL"),
        ],
    )
    load_timestamps = [
        {row[-1] for row in rows_of(shop.read(table))} for table in TABLES
    ]
    assert load_timestamps == [{TUESDAY}, {MONDAY}, {MONDAY}]
    assert shop.versions(TRANSACTIONS.name).unused_locations() == []


def test_no_table_is_written_after_customers_are_refused(spark, shop):
    raw_dfs = create_raw_dfs(spark, SAMPLE_EXPORTS)
    null_name_df = raw_dfs.customers.drop("name").selectExpr(
        "*", "string(NULL) AS name"
    )
    report_df = loading.load_exports(
        shop, raw_dfs._replace(customers=null_name_df), as_utc(TUESDAY)
    )
    assert_rows_equal(
        report_df.filter("dataset != 'overall'").select(
            "dataset", "transformed_rows", "status"
        ),
        [
            ("customers", 3, "REFUSED"),
            ("products", 4, "SKIPPED"),
            ("transactions", 4, "SKIPPED"),
        ],
    )
    for table in (PRODUCTS, TRANSACTIONS):
        assert shop.versions(table.name).unused_locations() == []


def test_load_can_be_retried_after_transactions_write_fails(spark, shop):
    class FailingStore(Store):
        def stage(self, table, df):
            if table is TRANSACTIONS:
                df = df.filter("IF(amount < 100, true, raise_error('made-up crash'))")
            return super().stage(table, df)

    def get_load_timestamps() -> list[set]:
        return [{row[-1] for row in rows_of(shop.read(table))} for table in TABLES]

    raw_dfs = create_raw_dfs(spark, SAMPLE_EXPORTS)
    with pytest.raises(PySparkException, match="made-up crash"):
        loading.load_exports(
            FailingStore(spark, shop.folder.path), raw_dfs, as_utc(TUESDAY)
        )
    assert get_load_timestamps() == [{TUESDAY}, {TUESDAY}, {MONDAY}]
    loading.load_exports(shop, raw_dfs, as_utc(TUESDAY))
    assert (
        get_load_timestamps() == [{TUESDAY}] * 3
        and shop.read(TRANSACTIONS).count() == 4
    )


def test_rows_lost_in_storage_fail_reconciliation(spark, tmp_path):
    class LossyStore(Store):
        def read(self, table):
            df = super().read(table)
            return df.filter("amount < 100") if table is TRANSACTIONS else df

    report_df = loading.load_exports(
        LossyStore(spark, tmp_path),
        create_raw_dfs(spark, SAMPLE_EXPORTS),
        as_utc(MONDAY),
    )
    expected_failures = [
        ("transactions", 13, 4, 3, "FAIL"),
        ("overall", 31, 11, 10, "FAIL"),
    ]
    assert_rows_equal(report_df.filter("status != 'PASS'"), expected_failures)


def test_unreadable_export_aborts_load_without_modifying_store(shop, tmp_path):
    before = shop.contents()
    extra_field_exports = write_csv_exports(
        tmp_path, SAMPLE_EXPORTS._replace(transactions=[tuple("abcdef")])
    )
    for exports in (
        extra_field_exports,
        extra_field_exports._replace(transactions=str(tmp_path / "absent.csv")),
    ):
        with pytest.raises(UnreadableExport):
            loading.run_load(shop, exports, as_utc(TUESDAY))
    assert shop.contents() == before


@pytest.mark.parametrize(
    "after_the_quote", ["", ",x\n", "\n" + "t2,c1,1,5,2024-01-01\n" * 1000], ids=len
)
def test_unclosed_quote_aborts_load(shop, tmp_path, after_the_quote):
    before = shop.contents()
    exports = write_csv_exports(tmp_path, SAMPLE_EXPORTS)
    with open(exports.transactions, "a") as file:
        file.write('tx,c1,1,5,"' + after_the_quote)
    with pytest.raises(UnreadableExport, match="ends inside a quoted field"):
        loading.run_load(shop, exports, as_utc(TUESDAY))
    assert shop.contents() == before


@pytest.mark.parametrize(("lenient", "amount"), [(False, 2.0), (True, 1.0)])
def test_deduplication_includes_recovered_dates_only_in_lenient_mode(
    store, tmp_path, lenient, amount
):
    sales = [
        ("t1", "c1", "1", "1", "2024-01-15T23:30:00Z"),
        ("t1", "c1", "1", "2", "2024-01-15"),
    ]
    exports = write_csv_exports(tmp_path, SAMPLE_EXPORTS._replace(transactions=sales))
    loading.run_load(store, exports, as_utc(MONDAY), lenient_dates=lenient)
    assert_rows_equal(
        store.read(TRANSACTIONS), [("t1", "c1", 1, amount, date(2024, 1, 15), MONDAY)]
    )


@pytest.mark.parametrize(
    "refresh", [revenue.refresh_revenue, revenue.refresh_revenue_in_sql]
)
def test_deleted_customer_retains_stale_revenue_row(shop, refresh):
    shop.replace(CUSTOMERS, shop.read(CUSTOMERS).filter("customer_id != 'c4'"))
    for _ in range(2):
        refresh(shop, as_utc(TUESDAY))
    assert_rows_equal(
        shop.read(CUSTOMER_REVENUE).drop("customer_name", "customer_email"),
        [("c1", 51.0, TUESDAY), ("c4", 10000.0, MONDAY), ("c6", 0.0, TUESDAY)],
    )
    audit_df = revenue.audit_revenue(
        *map(shop.read, (CUSTOMERS, TRANSACTIONS, CUSTOMER_REVENUE))
    )
    assert_rows_equal(
        audit_df.select("state"), [("current",), ("current",), ("stale",)]
    )


def test_reassigning_transaction_refreshes_revenue_for_both_customers(spark, shop):
    csv_by_dataset = {
        "customers": "customer_id,email\nc9,new@example.com",
        "products": "product_id,name,category,price\n9,Mat,home,3",
        "transactions": "date,amount,product_id,customer_id,transaction_id\n1/2/26,2.5,9,c9,t2\n"
        "1/2/26,-1,1,c1,t1",
    }
    files = [
        (f"{dataset}.csv", dataset, as_utc(TUESDAY), text)
        for dataset, text in csv_by_dataset.items()
    ]
    uploads_df = spark.createDataFrame(files, UPLOADS_SCHEMA).coalesce(1)

    changes_df = merging.merge_uploads(shop, uploads_df, as_utc(TUESDAY))
    assert_rows_equal(
        changes_df, [("c1", 51.0, 21.0, "replaced"), ("c9", 0.0, 2.5, "added")]
    )
    assert_rows_equal(
        shop.read(CUSTOMER_REVENUE).drop("customer_id", "customer_email"),
        [
            ("Ada", 21.0, TUESDAY),
            ("Gus", 1e4, MONDAY),
            ("Hal", 0.0, MONDAY),
            ("Unknown", 2.5, TUESDAY),
        ],
    )

    tables = (*TABLES, CUSTOMER_REVENUE)
    after_first_merge = [rows_of(shop.read(table)) for table in tables]
    merging.merge_uploads(shop, uploads_df, as_utc(TUESDAY))
    assert [rows_of(shop.read(table)) for table in tables] == after_first_merge
