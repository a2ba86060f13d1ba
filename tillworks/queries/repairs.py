"""Suggested data corrections for the exports."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import repairs
from tillworks.schema import EXPORTS
from tillworks.sources.snapshot import Snapshot


def category_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for each spelling with padding, a typo or less common casing."""
    return repairs.suggest_category_corrections(
        Snapshot(spark, folder).raw(EXPORTS.products)
    )


def email_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest rule-based fixes for invalid emails and report whether each result is in use."""
    return repairs.suggest_email_repairs(Snapshot(spark, folder).raw(EXPORTS.customers))


def product_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Map product ids dropped by deduplication to the retained ids and report the sales lost."""
    raw = Snapshot(spark, folder).exports()
    return repairs.find_product_aliases(raw.products, raw.transactions)
