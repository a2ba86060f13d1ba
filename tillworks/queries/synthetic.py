"""Synthetic test data sized to match the snapshot."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import quality, synthetic
from tillworks.schema import EXPORTS, TRANSACTIONS, Datasets
from tillworks.sources.csv_files import land_exports
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.snapshot import Snapshot


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one test customer per export row, with a known mix of email defects."""
    row_count = Snapshot(spark, folder).raw(EXPORTS.customers).count()
    return synthetic.generate_customers(spark, row_count)


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one test product per export row, with inconsistent category spellings."""
    row_count = Snapshot(spark, folder).raw(EXPORTS.products).count()
    return synthetic.generate_products(spark, row_count)


def generate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one test transaction per export row, using the exported customers and products."""
    snapshot = Snapshot(spark, folder)
    customers, products, transactions = snapshot.exports()
    snapshot_date = snapshot.time.date()
    return synthetic.generate_transactions(
        customers, products, transactions.count(), snapshot_date
    )


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored transactions with exact and near duplicates injected at known rates."""
    snapshot = Snapshot(spark, folder)
    stored_df = snapshot.stored(TRANSACTIONS)
    injected_df = synthetic.inject_duplicates(
        stored_df, "transaction_date", snapshot.time.date()
    )
    return injected_df.select("source_id", "kind", *TRANSACTIONS.data_columns)


def generate_test_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write three dirty CSV exports scaled to the customer count and summarise their defects."""
    snapshot = Snapshot(spark, folder)
    num_customers = snapshot.raw(EXPORTS.customers).count()
    sizes = Datasets(
        num_customers, products=ceil(num_customers / 5), transactions=2 * num_customers
    )
    with create_scratch_folder(spark, "exports") as output:
        exports = synthetic.write_test_exports(
            spark, output.path, sizes, snapshot.time.date()
        )
        landed_dfs = land_exports(
            spark, exports, create_scratch_folder(spark, "landing").path
        )
    return quality.build_quality_summary(landed_dfs)
