"""Constraint checks and reconciliation for raw exports and stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillworks.functions.missing import is_missing
from tillworks.operators.constraints import (
    find_orphan_rows,
    build_null_report,
    repeated_values,
)
from tillworks.operators.dedup import find_conflicting_versions
from tillworks.operators.joins import lookup
from tillworks.operators.merge import diff_rows
from tillworks.operators.profile import value_counts
from tillworks.operators.rows import union_all, union_labelled
from tillworks.plans import cleaning
from tillworks.schema import TABLES, TRANSACTIONS, Datasets, Table


def _convert_exports(raw: Datasets[DataFrame]) -> Datasets[DataFrame]:
    return Datasets(
        cleaning.convert_customers(raw.customers),
        cleaning.convert_products(raw.products),
        cleaning.convert_transactions(raw.transactions),
    )


def find_null_violations(raw: Datasets[DataFrame]) -> DataFrame:
    """Report, per required column, the rows that would be null if loaded without cleaning."""
    table_dfs = zip(TABLES, _convert_exports(raw))
    reports = {
        table.name: build_null_report(df, table.data_columns) for table, df in table_dfs
    }
    return union_labelled("dataset", reports)


def find_unique_violations(raw: Datasets[DataFrame]) -> DataFrame:
    """Report values that would violate a unique constraint if loaded without cleaning."""
    converted = _convert_exports(raw)._replace(
        transactions=cleaning.convert_ids(raw.transactions)
    )
    table_dfs = zip(TABLES, converted)
    reports = {table.name: repeated_values(df, table.unique) for table, df in table_dfs}
    return union_labelled("dataset", reports)


def find_foreign_key_violations(
    table: Table, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Return orphan rows, once per violated foreign key. ``stored`` is keyed by table name."""
    return union_all(
        find_orphan_rows(stored[table.name], table.key, stored[parent.name], parent.key)
        for parent in table.parents
    )


def find_conflicting_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Find transaction IDs whose rows conflict after conversion, ignoring exact duplicates.

    Most IDs are unique, so only rows with a duplicated ID are converted and compared.
    """
    key, *compare_cols = TRANSACTIONS.data_columns
    keyed_df = raw_transactions.filter(~is_missing(key))
    duplicate_ids_df = value_counts(keyed_df, key).filter("row_count > 1")
    duplicates_df = lookup(keyed_df, duplicate_ids_df, key, spread_by="row_no")
    return find_conflicting_versions(
        cleaning.convert_transactions(duplicates_df), key, compare_cols
    )


def preview_reload_changes(
    incoming: Datasets[DataFrame], stored: Datasets[DataFrame]
) -> DataFrame:
    """Return the rows that loading ``incoming`` would insert, update or delete, without writing."""
    reports = {
        table.name: diff_rows(stored_df, incoming_df, table.key, table.data_columns[1:])
        for table, stored_df, incoming_df in zip(TABLES, stored, incoming)
    }
    return union_labelled("dataset", reports)
