"""Customer identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import cleaning, identity
from tillworks.schema import EXPORTS
from tillworks.sources.scratch import materialize
from tillworks.sources.snapshot import Snapshot


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared email addresses."""
    return identity.build_identity_clusters(
        Snapshot(spark, folder).raw(EXPORTS.customers)
    )


def golden_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build a golden record per identity, with its most frequent name and latest personal email."""
    raw = Snapshot(spark, folder).raw(EXPORTS.customers)
    return identity.build_golden_records(
        raw, materialize(identity.build_identity_clusters(raw))
    )


def revenue_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per identity and the part lost by dropping duplicate or invalid customers."""
    raw = Snapshot(spark, folder).exports()
    return identity.revenue_by_identity(
        identity.build_identity_clusters(raw.customers),
        cleaning.clean_customers(raw.customers),
        cleaning.clean_transactions_with_valid_product(raw),
    )
