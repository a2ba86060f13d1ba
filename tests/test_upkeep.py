"""Tests for maintenance jobs between full loads, using synthetic data and hand-computed results."""

import csv
from datetime import date, datetime, timezone

import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.made_up import EARLIER, write_csv_exports, create_raw_df, write_snapshot
from tillworks.plans import drift, erasure, handover, loading, orphans, upload_job
from tillworks.schema import (
    CUSTOMERS,
    EXPORTS,
    STORED_TABLES,
    TABLES,
    TRANSACTIONS,
    Datasets,
)
from tillworks.sources.snapshot import Snapshot
from tillworks.sources.store import Store
from tillworks.sources.versions import VersionedFolder

NOW = datetime(2027, 1, 4, tzinfo=timezone.utc)
DAY = date(2026, 5, 1)

CUSTOMER_ROWS = [
    ("c1", "Ada", "ada@example.com"),
    ("c2", 'Bo "B",\n\\', "bo@example.com"),
]
PRODUCT_ROWS = [(1, "Lamp", "Home", 20.0), (2, "Atlas", "Books", 0.0001)]
TRANSACTION_ROWS = [
    ("t1", "c1", 1, 10.0, DAY),
    ("t2", "c2", 2, 20.0, DAY),
    ("t3", "gone", 1, 30.0, DAY),
]


@pytest.fixture
def shop(spark, tmp_path) -> Store:
    tables = {
        "stored_customers": CUSTOMER_ROWS,
        "stored_products": PRODUCT_ROWS,
        "stored_transactions": TRANSACTION_ROWS,
        "stored_revenue": [("c1", "Ada", "e", 1.0), ("gone", "Gil", "e", 30.0)],
    }
    timestamped_tables = {
        name: [(*row, EARLIER) for row in rows] for name, rows in tables.items()
    }
    snapshot = Snapshot(spark, write_snapshot(tmp_path / "shop", **timestamped_tables))
    return snapshot.scratch_store(*STORED_TABLES.values())


def crash_before_publish(versions: VersionedFolder, job, *args) -> None:
    """Run a job and simulate a crash just before it publishes the given table."""

    def fail_publish(_version):
        raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(versions, "publish", fail_publish)
        job(*args)


def test_interrupted_erasure_preserves_referential_integrity_and_completes_on_retry(
    spark, shop
):
    customer_ids = ["c1", "c1", "gone", "C2", " c2", "NA", None, "unknown"]
    requests_df = spark.createDataFrame(zip(customer_ids), "customer_id string")
    crash_before_publish(
        shop.versions(TRANSACTIONS.name), erasure.erase_customers, shop, requests_df
    )
    assert shop.read(CUSTOMERS).count() == 2

    erasure.erase_customers(shop, requests_df)
    remaining_keys = [
        [row[0] for row in rows_of(shop.read(table))]
        for table in STORED_TABLES.values()
    ]
    assert remaining_keys == [["c2"], [1, 2], ["t2"], []]


def test_orphans_are_loaded_once_parent_records_arrive(spark, shop, store):
    references = [
        (None, "c9", "1"),
        ("t1", "c9", "1"),
        ("t4", "c9", "1"),
        ("t5", "c8", "9"),
    ]
    references += [("t6", "c9", "9"), ("t7", "c1", "1")]
    raw_df = create_raw_df(
        spark, EXPORTS.transactions, [(*ids, "5", "2026-06-01") for ids in references]
    )
    orphans.quarantine_orphans(shop, store, raw_df)
    shop.upsert(
        CUSTOMERS,
        spark.createDataFrame([("c9", "Ivy", "ivy@x.test", NOW)], CUSTOMERS.ddl),
    )

    crash_before_publish(
        shop.versions(TRANSACTIONS.name), orphans.readmit_orphans, shop, store, NOW
    )
    report_df = orphans.readmit_orphans(shop, store, NOW)
    unresolved = [
        (None, "missing_id"),
        ("t5", "unknown_customer"),
        ("t6", "unknown_product"),
    ]
    resolved = [("t1", "already_stored", 2026), ("t4", "readmitted", 2027)]
    assert_rows_equal(
        report_df.selectExpr("transaction_id", "outcome", "year(created_at)"),
        resolved + [(*orphan, None) for orphan in unresolved],
    )
    rerun_report_df = orphans.readmit_orphans(shop, store, NOW)
    assert_rows_equal(rerun_report_df.select("transaction_id", "outcome"), unresolved)
    assert_rows_equal(
        shop.read(TRANSACTIONS).select("amount"), zip([10.0, 20.0, 30.0, 5.0])
    )


def test_upload_job_accounts_for_every_record_after_crash(shop, tmp_path):
    files = [
        (
            "c.csv",
            "customers",
            "customer_id,email\nc9,ivy@x.test\nc8,broken\n,no.id@x.test",
        ),
        ("p.csv", "products", 'product_id,name,category,price\n3,"cut off'),
        (
            "t.csv",
            "transactions",
            "transaction_id,customer_id,product_id,amount,date\nt1,c9,1,7,1/2/26\nt4,c1,3,1,1/2/26",
        ),
    ]
    uploads = [(path, dataset, NOW, content) for path, dataset, content in files]
    uploads_path = (
        f"{write_snapshot(tmp_path / 'sent', csv_uploads=uploads)}/csv_uploads.parquet"
    )
    crash_before_publish(
        shop.versions(TRANSACTIONS.name),
        upload_job.run_upload_job,
        shop,
        uploads_path,
        NOW,
    )
    assert_rows_equal(
        upload_job.run_upload_job(shop, uploads_path, NOW),
        [
            ("customers", 0, 3, 2, 1, 3, 0.0),
            ("products", 1, 0, 0, 0, 2, 20.0001),
            ("transactions", 0, 2, 1, 1, 3, 57.0),
            ("revenue", 0, 0, 0, 3, 4, 57.0),
        ],
    )
    rejected_dfs = map(shop.read, upload_job.REJECT_TABLES)
    assert [rows_of(df.select("origin", "reason")) for df in rejected_dfs] == [
        [("c.csv:2", "invalid_email"), ("c.csv:3", "missing_value")],
        [],
        [("t.csv:2", "unknown_product")],
    ]
    malformed_uploads = [("p.csv", "products", "unclosed_quote", files[1][2])]
    assert_rows_equal(shop.read(upload_job.BROKEN_UPLOADS), malformed_uploads)


def test_exported_store_is_standard_csv_and_can_be_reloaded(shop, store, tmp_path):
    for _ in range(2):
        exports = handover.export_store(shop, str(tmp_path / "out"))
    exported_ids = []
    for path in (tmp_path / "out").rglob("*.csv"):
        if path.is_file():
            with path.open(newline="") as csv_file:
                exported_ids += [
                    next(iter(record.values())) for record in csv.DictReader(csv_file)
                ]
    assert sorted(exported_ids) == ["1", "2", "c1", "c2", "t1", "t2", "t3"]

    loading.run_load(store, exports, NOW)
    for table, rows in zip(TABLES, (CUSTOMER_ROWS, PRODUCT_ROWS, TRANSACTION_ROWS[:2])):
        assert_rows_equal(store.read(table).drop("created_at"), rows)


def test_amounts_in_cents_abort_load_when_drift_check_is_enabled(shop, tmp_path):
    rows_in_cents = [
        (*ids, amount * 100, day) for *ids, amount, day in TRANSACTION_ROWS
    ]
    exports = write_csv_exports(
        tmp_path, Datasets(CUSTOMER_ROWS, PRODUCT_ROWS, rows_in_cents)
    )
    contents_before = shop.contents()
    assert_rows_equal(
        drift.check_export_drift(shop, exports, limit=0.2).drop("feed"),
        [
            ("amount", 2, 3, 1.0, True, "FAIL"),
            ("transaction_date", 2, 3, 0.0, False, "FAIL"),
            ("category", 2, 3, 1 / 6, False, "FAIL"),
        ],
    )
    with pytest.raises(drift.DriftedExport, match="amount"):
        loading.run_load(shop, exports, NOW, drift_limit=0.2)
    assert shop.contents() == contents_before
