"""Full loads into a scratch copy of the store, with validation and reconciliation checks."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.rows import literal_rows, union_labelled
from tillworks.plans import cleaning, history, loading, recovery
from tillworks.schema import (
    CUSTOMER_REVENUE,
    CUSTOMERS,
    EXPORTS,
    PRODUCTS,
    TABLES,
    TRANSACTIONS,
    Table,
)
from tillworks.sources.csv_files import write_exports
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.snapshot import Snapshot


def etl_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load from CSV files and return the row count reconciliation."""
    snapshot = Snapshot(spark, folder)
    with create_scratch_folder(spark, "exports") as export_dir:
        export_paths = write_exports(snapshot.exports(), export_dir.path)
        return loading.run_load(
            snapshot.scratch_store(*TABLES), export_paths, snapshot.time
        )


def etl_lenient_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feeds as one export with lenient date parsing and return the stored transactions."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(*TABLES)
    raw = snapshot.exports()._replace(
        transactions=snapshot.waiting("feed_transactions")
    )
    with create_scratch_folder(spark, "exports") as export_dir:
        loading.run_load(
            store,
            write_exports(raw, export_dir.path),
            snapshot.time,
            lenient_dates=True,
        )
    return store.read(TRANSACTIONS)


def etl_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Report the state visible to readers after an interrupted load and after its restart."""
    snapshot = Snapshot(spark, folder)
    store_location = snapshot.scratch_store(*TABLES).folder.path
    with create_scratch_folder(spark, "exports") as export_dir:
        export_paths = write_exports(snapshot.exports(), export_dir.path)
        return recovery.simulate_crash_recovery(
            spark, store_location, export_paths, snapshot.time
        )


def _load_and_read_table(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    store = snapshot.scratch_store(table)
    loading.load_table(store, table, df, snapshot.time)
    return store.read(table)


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Reload cleaned customers and return the table, which is unchanged if validation fails."""
    snapshot = Snapshot(spark, folder)
    cleaned_df = cleaning.clean_customers(snapshot.raw(EXPORTS.customers))
    return _load_and_read_table(snapshot, CUSTOMERS, cleaned_df)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Reload cleaned products and return the table, which is unchanged if validation fails."""
    snapshot = Snapshot(spark, folder)
    cleaned_df = cleaning.clean_products(snapshot.raw(EXPORTS.products))
    return _load_and_read_table(snapshot, PRODUCTS, cleaned_df)


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Reload cleaned transactions and return the table, which is unchanged if validation fails."""
    snapshot = Snapshot(spark, folder)
    cleaned_df = cleaning.clean_exports(snapshot.exports()).transactions
    return _load_and_read_table(snapshot, TRANSACTIONS, cleaned_df)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return SCD Type 2 history of customer names and emails, recorded before and after a load."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(CUSTOMERS)
    history.record_customer_history(
        store, datetime.combine(snapshot.loaded_on, time(), UTC)
    )
    cleaned_df = cleaning.clean_customers(snapshot.raw(EXPORTS.customers))
    loading.load_table(store, CUSTOMERS, cleaned_df, snapshot.time)
    history.record_customer_history(store, snapshot.time)
    return store.read(history.CUSTOMER_HISTORY)


def safe_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Try publishing unfiltered, null-free and fully cleaned customers, and report each attempt."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(CUSTOMERS)
    raw = snapshot.raw(EXPORTS.customers)
    converted_df = cleaning.convert_customers(raw)
    attempts = []
    for candidate_df in (
        converted_df,
        converted_df.dropna(),
        cleaning.clean_customers(raw),
    ):
        validation = loading.load_table(store, CUSTOMERS, candidate_df, snapshot.time)
        attempts.append(
            {
                "attempt": len(attempts) + 1,
                "offered_rows": validation.offered_rows,
                "null_rows": validation.null_rows,
                "repeated_ids": validation.repeated_values["customer_id"],
                "repeated_emails": validation.repeated_values["email"],
                "published": validation.passed,
                "table_rows": store.read(CUSTOMERS).count(),
            }
        )
    schema = """attempt int, offered_rows bigint, null_rows bigint, repeated_ids bigint,
                 repeated_emails bigint, published boolean, table_rows bigint"""
    return literal_rows(spark, attempts, schema)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row counts between the store and the cleaned exports without loading anything."""
    snapshot = Snapshot(spark, folder)
    return loading.reconcile_counts(snapshot.exports(), snapshot.tables())


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the four stored tables."""
    snapshot = Snapshot(spark, folder)
    tables = (*TABLES, CUSTOMER_REVENUE)
    return loading.row_counts({table.name: snapshot.stored(table) for table in tables})


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure all four tables exist in a store with no revenue table yet, keeping existing rows."""
    store = Snapshot(spark, folder).scratch_store(*TABLES)
    results = {}
    for table in (*TABLES, CUSTOMER_REVENUE):
        created = store.create(table)
        results[table.name] = store.read(table).selectExpr(
            f"{created} AS created", "count(*) AS row_count"
        )
    return union_labelled("dataset", results)
