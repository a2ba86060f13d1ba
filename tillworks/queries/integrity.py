"""Data integrity queries for constraint violations, conflicts and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.rows import union_labelled
from tillworks.plans import anomalies, cleaning, integrity
from tillworks.schema import CUSTOMER_REVENUE, EXPORTS, TABLES, TRANSACTIONS
from tillworks.sources.snapshot import Snapshot, get_snapshot_table_name


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls each required column would have if exports were loaded without cleaning."""
    return integrity.find_null_violations(Snapshot(spark, folder).exports())


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys and emails that would be duplicated if exports were loaded without cleaning."""
    return integrity.find_unique_violations(Snapshot(spark, folder).exports())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows that reference a missing customer or product."""
    snapshot = Snapshot(spark, folder)
    stored_tables = {
        table.name: snapshot.stored(table) for table in (*TABLES, CUSTOMER_REVENUE)
    }
    violations = {
        get_snapshot_table_name(table): integrity.find_foreign_key_violations(
            table, stored_tables
        )
        for table in (TRANSACTIONS, CUSTOMER_REVENUE)
    }
    return union_labelled("child_table", violations)


def conflicting_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction ids with conflicting rows, where deduplication would discard a version."""
    return integrity.find_conflicting_transactions(
        Snapshot(spark, folder).raw(EXPORTS.transactions)
    )


def reload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the rows that a full reload would add, remove or change."""
    snapshot = Snapshot(spark, folder)
    return integrity.preview_reload_changes(
        cleaning.clean_exports(snapshot.exports()), snapshot.tables()
    )


def near_duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored transactions with the same customer, product and amount but a different id."""
    return anomalies.find_near_duplicates(Snapshot(spark, folder).stored(TRANSACTIONS))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored transactions whose amount is far from the median for their product."""
    return anomalies.find_amount_outliers(Snapshot(spark, folder).stored(TRANSACTIONS))
