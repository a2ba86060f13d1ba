"""Maintenance jobs that run between full loads, applied to a scratch copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.rows import conform_to_schema, union_labelled, with_defaults
from tillworks.plans import drift, erasure, handover, merging, orphans, upload_job
from tillworks.schema import EXPORTS, PRODUCTS, STORED_TABLES, TABLES, TRANSACTIONS
from tillworks.sources.csv_files import land_exports
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.snapshot import Snapshot


def _union_tables(tables: dict[str, DataFrame], schema: dict[str, str]) -> DataFrame:
    """Union the tables, adding ``dataset`` and ``row_key`` and null-filling missing columns."""

    def align_schema(dataset: str) -> DataFrame:
        keyed_df = tables[dataset].withColumn(
            "row_key", F.col(STORED_TABLES[dataset].key)
        )
        return conform_to_schema(
            with_defaults(keyed_df, dict.fromkeys(schema)),
            {"row_key": "string", **schema},
        )

    return union_labelled(
        "dataset", {dataset: align_schema(dataset) for dataset in tables}
    )


def etl_apply_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert valid uploads, quarantine rejects, refresh revenue and reconcile record counts."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(*STORED_TABLES.values())
    return upload_job.apply_uploads(store, snapshot.uploads(), snapshot.time)


def reprocess_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Merge uploaded customers and products, retry orphan transactions and return the outcomes."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(*TABLES)
    quarantine = snapshot.scratch_store()
    orphans.quarantine_orphans(store, quarantine, snapshot.raw(EXPORTS.transactions))
    merging.merge_customers(store, snapshot.uploaded(EXPORTS.customers), snapshot.time)
    merging.merge_products(store, snapshot.uploaded(EXPORTS.products), snapshot.time)
    return orphans.readmit_orphans(store, quarantine, snapshot.time)


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply customer erasure requests and return all remaining stored rows."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.scratch_store(*STORED_TABLES.values())
    erasure.erase_customers(store, snapshot.waiting("erasure_requests"))
    remaining_dfs = {
        dataset: store.read(table).withColumnsRenamed(
            {table.money: "money"} if table.money else {}
        )
        for dataset, table in STORED_TABLES.items()
    }
    schema = {"customer_id": "string", "money": "double", "created_at": "timestamp"}
    return _union_tables(remaining_dfs, schema)


def export_store(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store to the same location twice and read back the CSV records."""
    store = Snapshot(spark, folder).scratch_store(*TABLES)
    with create_scratch_folder(spark, "handover") as output:
        handover.export_store(store, output.path)
        exports = handover.export_store(store, output.path)
        landed_dfs = land_exports(
            spark, exports, create_scratch_folder(spark, "landing").path
        )
    schema = {"customer_id": "string", "product_id": "bigint"}
    schema |= dict.fromkeys(("name", "email", "category"), "string")
    schema |= {"price": "double", "amount": "double", "date": "date"}
    return _union_tables(landed_dfs._asdict(), schema)


def load_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Measure amount, date and category drift from the store for each feed and the main export."""
    snapshot = Snapshot(spark, folder)
    main_feed = "raw_transactions"
    raw_dfs = snapshot.exports()
    feeds_df = snapshot.waiting("feed_transactions")
    incoming_df = feeds_df.union(
        raw_dfs.transactions.withColumn("feed", F.lit(main_feed)).select(
            feeds_df.columns
        )
    )
    store = snapshot.scratch_store(PRODUCTS, TRANSACTIONS)
    return drift.measure_drift(
        store, raw_dfs._replace(transactions=incoming_df), expected=[main_feed]
    )
