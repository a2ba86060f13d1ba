"""Tests for streaming jobs across batch boundaries, restarts and failures, using synthetic data."""

import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.made_up import EARLIER, SAMPLE_EXPORTS, add_row_numbers, create_raw_df
from tillworks.operators.rows import with_created_at
from tillworks.plans import cleaning as rules
from tillworks.schema import CUSTOMERS, EXPORTS, PRODUCTS
from tillworks.session import configured
from tillworks.sources.catalog import run_query
from tillworks.sources.files import Folder
from tillworks.sources.snapshot import get_raw_schema
from tillworks.sources.uploads import UPLOADS_SCHEMA
from tillworks.streaming import cleaning, ingest, runner, totals
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import read_parquet_stream


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def stocked(spark, store):
    customers_df = rules.clean_customers(
        create_raw_df(spark, EXPORTS.customers, SAMPLE_EXPORTS.customers)
    )
    products_df = rules.clean_products(
        create_raw_df(spark, EXPORTS.products, SAMPLE_EXPORTS.products)
    )
    store.replace(CUSTOMERS, with_created_at(customers_df, EARLIER))
    store.replace(PRODUCTS, with_created_at(products_df, EARLIER))
    return store


@pytest.fixture
def transactions(spark):
    rows = [(*row, EARLIER) for row in add_row_numbers(SAMPLE_EXPORTS.transactions)]
    return spark.createDataFrame(
        rows[::-1], get_raw_schema(EXPORTS.transactions)
    ).coalesce(2)


def run_stream_with_crashes(store, job, input_batches, inbox) -> None:
    """Crash the job after each batch is written but before Spark commits it, then retry it."""
    stream = job(
        store,
        read_parquet_stream(store.spark, str(inbox), input_batches[0].schema.toDDL()),
    )

    def write_then_crash(batch_df, batch_id):
        stream.write_batch(batch_df, batch_id)
        raise ConnectionError("made-up crash")

    for df in input_batches:
        df.write.mode("append").parquet(str(inbox))
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            replace(stream, write_batch=write_then_crash).catch_up()
        stream.catch_up()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("delivery", ["0", "greatest(least(row_no, 70), 30)"])
def test_deduplicates_customers_within_and_across_batches(spark, store, delivery):
    raw_df = create_raw_df(spark, EXPORTS.customers, SAMPLE_EXPORTS.customers)
    replay(store, cleaning.admit_customers, raw_df, F.expr(delivery))
    accepted_df = store.read(cleaning.ACCEPTED_CUSTOMERS)
    assert_rows_equal(
        accepted_df.select("row_no", "name"), [(10, "Ada"), (70, "Gus"), (80, "Hal")]
    )


def test_crashes_and_redelivery_do_not_duplicate_customers(spark, store, inbox):
    raw_df = create_raw_df(spark, EXPORTS.customers, SAMPLE_EXPORTS.customers).coalesce(
        2
    )
    run_stream_with_crashes(
        store, cleaning.admit_customers, [raw_df.filter("row_no <= 50"), raw_df], inbox
    )
    assert_rows_equal(
        store.read(cleaning.ACCEPTED_CUSTOMERS).select("row_no"), zip([10, 70, 80])
    )


def test_crashes_do_not_double_count_defects(store, transactions, inbox):
    input_batches = [
        transactions.filter("row_no > 50"),
        transactions.filter("row_no <= 50"),
    ]
    run_stream_with_crashes(store, totals.monitor_defects, input_batches, inbox)
    assert_rows_equal(
        store.read(totals.DAILY_DEFECTS), [(EARLIER.date(), 13, 1, 1, 3, 1, 2)]
    )


def test_transactions_are_written_exactly_once_despite_crashes(
    stocked, transactions, inbox
):
    input_batches = [
        transactions.filter("row_no <= 50"),
        transactions.filter("row_no > 50"),
    ]
    run_stream_with_crashes(stocked, cleaning.accept_transactions, input_batches, inbox)
    accepted_row_nos = {10, 40, 80, 120}
    assert_rows_equal(
        stocked.read(cleaning.ACCEPTED_TRANSACTIONS).select("row_no"),
        zip(accepted_row_nos),
    )
    quarantined_df = run_query(stocked, "SELECT row_no FROM quarantined_transactions")
    assert_rows_equal(quarantined_df, zip(set(range(10, 140, 10)) - accepted_row_nos))


def test_crashes_and_redelivery_do_not_double_count_revenue(
    stocked, transactions, inbox
):
    input_batches = [transactions.filter("row_no <= 50"), transactions]
    run_stream_with_crashes(
        stocked, totals.track_customer_revenue, input_batches, inbox
    )
    revenue_df = stocked.read(totals.LIVE_CUSTOMER_REVENUE).drop(
        "customer_name", "customer_email"
    )
    assert_rows_equal(revenue_df, [("c1", 51), ("c4", 10000), ("c6", 0)])
    deltas = stocked.versions(totals.LIVE_CUSTOMER_REVENUE.name).current().deltas
    assert [stocked.spark.read.parquet(delta).count() for delta in deltas] == [1, 2]


def test_late_arriving_row_updates_daily_revenue(spark, store):
    def make_transaction(row_no, arrival_time):
        return row_no, f"t{row_no}", None, None, "1.5", "2026-06-24", arrival_time

    end_of_seventh_day = EARLIER.replace(hour=23, minute=59)
    arrival_times = [
        end_of_seventh_day,
        EARLIER.replace(day=2),
        EARLIER.replace(year=2040),
    ]
    rows = [
        make_transaction(row_no, arrival_time)
        for row_no, arrival_time in enumerate(arrival_times)
    ]
    raw_df = spark.createDataFrame(rows, get_raw_schema(EXPORTS.transactions))
    replay(store, totals.track_daily_revenue, raw_df, raw_df.row_no)
    assert_rows_equal(
        store.read(totals.DAILY_REVENUE), [(date(2026, 6, 24), 3, 4.5, 2, 3)]
    )


def test_ingests_each_file_once_and_quarantines_malformed_file_intact(
    spark, store, inbox
):
    files = [
        ("good.csv", "customers", EARLIER, "email,customer_id\ne1,c1\nNA,c2\ne3"),
        ("cut.csv", "customers", EARLIER, 'email,customer_id\n"e4'),
    ]
    input_batches = [
        spark.createDataFrame([file], UPLOADS_SCHEMA).coalesce(1) for file in files
    ]
    run_stream_with_crashes(store, ingest.land_uploads, input_batches, inbox)
    assert_rows_equal(
        ingest.build_landing_report(store),
        [
            ("good.csv", "customers", "ok", 3, 2),
            ("cut.csv", "customers", "unclosed_quote", 0, 0),
        ],
    )
    assert_rows_equal(
        store.read(ingest.QUARANTINED_FILES).select("content"), [files[1][3:]]
    )


def test_running_query_processes_new_files_as_they_arrive(
    spark, store, inbox, tmp_path
):
    raw_df = create_raw_df(spark, EXPORTS.customers, SAMPLE_EXPORTS.customers).coalesce(
        2
    )
    source_df = read_parquet_stream(
        spark, str(inbox), get_raw_schema(EXPORTS.customers)
    )
    query = cleaning.admit_customers(store, source_df).start(every="100 milliseconds")
    try:
        for name, predicate in (("first", "row_no <= 50"), ("second", "row_no > 50")):
            raw_df.filter(predicate).write.parquet(str(tmp_path / name))
            (tmp_path / name).rename(inbox / name)
            query.processAllAvailable()
    finally:
        query.stop()
    # A trigger that was already in progress may have missed the last input files.
    cleaning.admit_customers(store, source_df).catch_up()
    assert any(progress.numInputRows for progress in query.recentProgress)
    assert_rows_equal(
        store.read(cleaning.ACCEPTED_CUSTOMERS).select("row_no"), zip([10, 70, 80])
    )


def test_starting_job_leaves_session_config_unchanged(spark, store, inbox):
    conf_before = spark.conf.getAll
    source_df = read_parquet_stream(
        spark, str(inbox), get_raw_schema(EXPORTS.customers)
    )
    cleaning.admit_customers(store, source_df).catch_up()
    assert spark.conf.getAll == conf_before


def test_backlog_is_processed_in_bounded_batches_without_splitting_deliveries(
    spark, store, inbox, tmp_path
):
    raw_df = create_raw_df(spark, EXPORTS.customers, SAMPLE_EXPORTS.customers)
    for index in range(3):
        delivery_df = raw_df.filter(
            f"(row_no - 10) DIV 30 = {index}"
        ).repartitionByRange(3, -raw_df.row_no)
        delivery_df.write.parquet(str(tmp_path / f"backlog/{index}"))
    backlog = Folder(spark, tmp_path / "backlog")
    source_df = read_parquet_stream(
        spark, str(inbox), get_raw_schema(EXPORTS.customers)
    )
    max_batch_bytes = backlog.size_of("0") + backlog.size_of("1")
    stream = cleaning.admit_customers(store, source_df)
    stream.work_off(backlog, Folder(spark, inbox), max_batch_bytes)
    assert store.versions(cleaning.ACCEPTED_CUSTOMERS.name).current().batch == 1
    assert_rows_equal(
        store.read(cleaning.ACCEPTED_CUSTOMERS).select("row_no"), zip([10, 70, 80])
    )


def test_customer_deduplication_does_not_depend_on_timestamps(
    spark, store, inbox, capsys
):
    source_df = read_parquet_stream(
        spark, str(inbox), get_raw_schema(EXPORTS.customers)
    )
    cleaning.admit_customers(store, source_df).updates.explain(extended=True)
    assert "timestamp" not in capsys.readouterr().out


def test_cluster_requires_explicit_state_partition_count(
    spark, store, inbox, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    spark.conf.unset("spark.sql.shuffle.partitions")
    source_df = read_parquet_stream(
        spark, str(inbox), get_raw_schema(EXPORTS.customers)
    )
    with pytest.raises(RuntimeError, match="spark.sql.shuffle.partitions"):
        cleaning.admit_customers(store, source_df).start()


@pytest.fixture
def unsized_cluster(spark, monkeypatch):
    """Simulate a cluster session with ``spark.sql.shuffle.partitions`` unset."""
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    spark.conf.unset("spark.sql.shuffle.partitions")


def test_customer_replay_infers_state_partitions(spark, store, unsized_cluster):
    raw_df = create_raw_df(spark, EXPORTS.customers, SAMPLE_EXPORTS.customers)
    replay(store, cleaning.admit_customers, raw_df, F.expr("int(row_no > 50)"))
    assert_rows_equal(
        store.read(cleaning.ACCEPTED_CUSTOMERS).select("row_no"), zip([10, 70, 80])
    )


def test_state_partitions_scale_with_input_size_unless_configured(
    spark, unsized_cluster
):
    assert runner._get_state_partitions(spark, 0) == str(
        spark.sparkContext.defaultParallelism
    )
    assert runner._get_state_partitions(spark, 2**40) == "8192"
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    assert runner._get_state_partitions(spark, 2**40) == "3"


def test_transaction_replay_infers_state_partitions(
    stocked, transactions, unsized_cluster
):
    replay(stocked, cleaning.accept_transactions, transactions, F.lit(0))
    accepted_df = stocked.read(cleaning.ACCEPTED_TRANSACTIONS)
    assert_rows_equal(accepted_df.select("row_no"), zip([10, 40, 80, 120]))


def test_customer_revenue_replay_infers_state_partitions(
    stocked, transactions, unsized_cluster
):
    replay(stocked, totals.track_customer_revenue, transactions, F.lit(0))
    revenue_df = stocked.read(totals.LIVE_CUSTOMER_REVENUE).drop(
        "customer_name", "customer_email"
    )
    assert_rows_equal(revenue_df, [("c1", 51), ("c4", 10000), ("c6", 0)])


def test_daily_revenue_replay_infers_state_partitions(spark, store, unsized_cluster):
    rows = [
        (n, f"t{n % 2}", None, None, "1.5", "2026-06-24", EARLIER) for n in range(3)
    ]
    raw_df = spark.createDataFrame(rows, get_raw_schema(EXPORTS.transactions))
    replay(store, totals.track_daily_revenue, raw_df, F.lit(0))
    assert_rows_equal(
        store.read(totals.DAILY_REVENUE), [(date(2026, 6, 24), 2, 3, 0, 0)]
    )


def test_upload_replay_does_not_require_partition_config(spark, store, unsized_cluster):
    files = [("good.csv", "customers", EARLIER, "email,customer_id\ne1,c1\nNA,c2")]
    replay(
        store,
        ingest.land_uploads,
        spark.createDataFrame(files, UPLOADS_SCHEMA),
        F.lit(0),
    )
    assert_rows_equal(
        ingest.build_landing_report(store), [("good.csv", "customers", "ok", 2, 1)]
    )


def test_defect_count_replay_sets_its_own_state_partitions(
    store, transactions, unsized_cluster
):
    replay(store, totals.monitor_defects, transactions, F.lit(0))
    assert_rows_equal(
        store.read(totals.DAILY_DEFECTS), [(EARLIER.date(), 13, 1, 1, 3, 1, 2)]
    )


@pytest.fixture
def frequent_state_upkeep(spark):
    """Run state store maintenance at a short interval.

    The first stream sets the interval for the whole JVM, so StateStore is reset around the test.
    """
    state_stores = spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore
    state_stores.stop()
    with configured(
        spark, {"spark.sql.streaming.stateStore.maintenanceInterval": "20ms"}
    ):
        yield
    state_stores.stop()


def test_short_run_tolerates_state_maintenance_started_by_another_stream(
    spark, stocked, transactions, inbox, frequent_state_upkeep
):
    transactions.write.mode("append").parquet(str(inbox))
    source_df = read_parquet_stream(
        spark, str(inbox), get_raw_schema(EXPORTS.transactions)
    )
    query = totals.monitor_defects(stocked, source_df).start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    replay(
        stocked, totals.track_customer_revenue, transactions, F.expr("int(row_no > 50)")
    )
    revenue_df = stocked.read(totals.LIVE_CUSTOMER_REVENUE).drop(
        "customer_name", "customer_email"
    )
    assert_rows_equal(revenue_df, [("c1", 51), ("c4", 10000), ("c6", 0)])


@pytest.fixture
def open_state(spark):
    """Reset state store maintenance and return a function listing open stores' working folders."""
    spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    existing_dirs = set(local_dir.glob("StateStoreId*"))
    return lambda: set(local_dir.glob("StateStoreId*")) - existing_dirs


def replay_and_measure(store, job, df, batch_key, measure) -> list:
    """Replay a job and return each batch's ``measure()`` result, taken while its state is open."""
    measurements = []

    def build_instrumented_stream(store, source_df):
        stream = job(store, source_df)

        def measure_then_write(batch_df, batch_id):
            measurements.append(measure())
            stream.write_batch(batch_df, batch_id)

        return replace(stream, write_batch=measure_then_write)

    replay(store, build_instrumented_stream, df, batch_key)
    return measurements


def test_state_stores_close_within_seconds_after_query_stops(
    stocked, transactions, open_state
):
    job = cleaning.accept_transactions
    (state_dirs,) = replay_and_measure(stocked, job, transactions, F.lit(0), open_state)
    assert len(state_dirs) == 2
    deadline = time.monotonic() + 10
    while open_state() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not open_state()
    accepted_df = stocked.read(cleaning.ACCEPTED_TRANSACTIONS)
    assert_rows_equal(accepted_df.select("row_no"), zip([10, 40, 80, 120]))


def test_maintenance_interval_scales_with_state_size_unless_configured(spark):
    assert [runner._get_maintenance_interval(spark, n) for n in (2, 2000, 10**6)] == [
        "1s",
        "10s",
        "60s",
    ]
    with configured(
        spark, {"spark.sql.streaming.stateStore.maintenanceInterval": "5min"}
    ):
        assert runner._get_maintenance_interval(spark, 2) == "5min"


def test_small_state_store_has_low_disk_usage(spark, store, open_state):
    def get_disk_usage():
        return sum(
            512 * f.stat().st_blocks
            for folder in open_state()
            for f in folder.rglob("*")
        )

    rows = [
        (n, f"t{n % 2}", None, None, "1.5", "2026-06-24", EARLIER) for n in range(3)
    ]
    raw_df = spark.createDataFrame(rows, get_raw_schema(EXPORTS.transactions))
    (used_bytes,) = replay_and_measure(
        store, totals.track_daily_revenue, raw_df, F.lit(0), get_disk_usage
    )
    assert 0 < used_bytes < 2**20
    assert_rows_equal(
        store.read(totals.DAILY_REVENUE), [(date(2026, 6, 24), 2, 3, 0, 0)]
    )


@pytest.mark.parametrize("settings", [{}, {"spark.sql.shuffle.partitions": "50"}])
def test_defect_counts_use_fixed_state_partition_count_on_any_cluster(
    spark, store, transactions, inbox, unsized_cluster, settings
):
    transactions.write.mode("append").parquet(str(inbox))
    source_df = read_parquet_stream(
        spark, str(inbox), get_raw_schema(EXPORTS.transactions)
    )
    with configured(spark, settings):
        totals.monitor_defects(store, source_df).catch_up()
    state_dir = Folder(spark, store.folder / "_progress/monitor_defects/state/0")
    assert sum(name.isdigit() for name in state_dir.names()) == 8
    assert_rows_equal(
        store.read(totals.DAILY_DEFECTS), [(EARLIER.date(), 13, 1, 1, 3, 1, 2)]
    )


def test_defect_counts_resume_from_checkpoint_with_different_partition_count(
    spark, store, transactions, inbox
):
    source_df = read_parquet_stream(
        spark, str(inbox), get_raw_schema(EXPORTS.transactions)
    )
    stream = totals.monitor_defects(store, source_df)
    transactions.filter("row_no <= 50").write.mode("append").parquet(str(inbox))
    replace(stream, settings={"spark.sql.shuffle.partitions": "3"}).catch_up()
    transactions.filter("row_no > 50").write.mode("append").parquet(str(inbox))
    stream.catch_up()
    assert_rows_equal(
        store.read(totals.DAILY_DEFECTS), [(EARLIER.date(), 13, 1, 1, 3, 1, 2)]
    )


def test_upload_stream_does_not_require_partition_config(
    spark, store, inbox, unsized_cluster
):
    files = [("good.csv", "customers", EARLIER, "email,customer_id\ne1,c1\nNA,c2")]
    spark.createDataFrame(files, UPLOADS_SCHEMA).write.mode("append").parquet(
        str(inbox)
    )
    ingest.land_uploads(
        store, read_parquet_stream(spark, str(inbox), UPLOADS_SCHEMA)
    ).catch_up()
    assert_rows_equal(
        ingest.build_landing_report(store), [("good.csv", "customers", "ok", 2, 1)]
    )


def test_upload_without_content_or_dataset_is_quarantined(spark, store):
    # These malformed uploads are synthetic test data.
    files = [
        ("void.csv", "customers", EARLIER, None),
        ("stray.csv", None, EARLIER, "email,customer_id\ne1,c1"),
        ("good.csv", "customers", EARLIER, "email,customer_id\ne2,c2"),
    ]
    replay(
        store,
        ingest.land_uploads,
        spark.createDataFrame(files, UPLOADS_SCHEMA),
        F.lit(0),
    )
    assert_rows_equal(
        ingest.build_landing_report(store),
        [
            ("void.csv", "customers", "empty", 0, 0),
            ("stray.csv", None, "unknown_dataset", 0, 0),
            ("good.csv", "customers", "ok", 1, 0),
        ],
    )
