"""Full load: overwrite three tables from their CSV exports and reconcile the row counts."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import sum_where
from tillworks.operators.constraints import ConstraintResult
from tillworks.operators.rows import literal_rows, with_created_at, union_labelled
from tillworks.plans import cleaning, drift, rejects
from tillworks.plans.date_recovery import with_lenient_dates
from tillworks.schema import (
    CUSTOMERS,
    EXPORTS,
    PRODUCTS,
    TABLES,
    TRANSACTIONS,
    Datasets,
    Table,
)
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import land_exports
from tillworks.sources.scratch import materialize, create_scratch_folder
from tillworks.sources.store import StagedWrite, LoadRefused, Store

log = logging.getLogger(__name__)

LOAD_LOG = Table(
    "load_log",
    {
        "dataset": "string",
        "raw_rows": "bigint",
        "transformed_rows": "bigint",
        "loaded_rows": "bigint",
        "status": "string",
        "created_at": "timestamp",
    },
)


def run_load(
    store: Store,
    export_paths: Datasets[str],
    loaded_at: datetime,
    keep_rejects: bool = False,
    *,
    lenient_dates: bool = False,
    drift_limit: float | None = None,
) -> DataFrame:
    """Read, clean and load the CSV exports at ``export_paths``, and reconcile the row counts.

    All three exports are first parsed into scratch Parquet, so an unreadable export fails the run
    before any table changes and the CSV is parsed only once. Each table is replaced atomically, so
    an interrupted run is safe to retry.

    Returns one row per dataset plus an ``overall`` row; see ``load_exports``. ``keep_rejects``
    writes the rows dropped by cleaning to the quarantine tables. ``lenient_dates`` also accepts the
    date formats in ``functions.lenient_dates``. If ``drift_limit`` is set, drift between the
    exports and the store above that limit raises before any table changes.
    """
    with create_scratch_folder(store.spark, "landing") as landing_dir:
        raw = land_exports(store.spark, export_paths, landing_dir.path)
        if lenient_dates:
            recovered_dates_df = materialize(
                with_lenient_dates(raw.transactions), landing_dir / "dated"
            )
            raw = raw._replace(transactions=recovered_dates_df)
        if drift_limit is not None:
            drift.raise_on_drift(store, raw, drift_limit)
        report = load_exports(store, raw, loaded_at)
        if keep_rejects:
            for export, screened in zip(EXPORTS, rejects.screen_exports(raw)):
                rejects.quarantine(store, export, screened)
    return report


def load_exports(
    store: Store, raw: Datasets[DataFrame], loaded_at: datetime
) -> DataFrame:
    """Overwrite the three tables, in order, with the cleaned exports.

    A table whose new rows violate a constraint is ``REFUSED`` and later tables are ``SKIPPED``;
    both keep their existing rows. The others ``PASS`` if the loaded and transformed row counts
    match, and ``FAIL`` otherwise. No status raises an exception: the caller decides how to handle
    the report, which is also appended to the ``load_log`` table.
    """
    for table in TABLES:
        store.create(table)

    def reconcile(
        table: Table,
        raw_df: DataFrame,
        transformed_count: int,
        failure_status: str | None,
    ) -> dict:
        loaded_count = store.read(table).count()
        status = failure_status or (
            "PASS" if transformed_count == loaded_count else "FAIL"
        )
        log_row = table.name, raw_df.count(), transformed_count, loaded_count, status
        return dict(zip(LOAD_LOG.data_columns, log_row))

    log_rows = run_concurrently(
        store.spark, reconcile, TABLES, raw, *_try_load_tables(store, raw, loaded_at)
    )
    report = with_created_at(
        literal_rows(store.spark, log_rows, LOAD_LOG.ddl), loaded_at
    )
    store.append(LOAD_LOG, report)
    return with_overall_row(report.drop("created_at"))


def load_table(
    store: Store, table: Table, df: DataFrame, loaded_at: datetime
) -> ConstraintResult:
    """Overwrite one table. Constraint violations are logged and returned, leaving it unchanged."""
    store.create(table)
    staged_write = store.stage(table, with_created_at(df, loaded_at))
    _try_to_publish(store, staged_write)
    return staged_write.verdict


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each ``dataset``."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled("dataset", counts)


def reconcile_counts(
    raw: Datasets[DataFrame], stored: Datasets[DataFrame]
) -> DataFrame:
    """Compare stored row counts with those a load would produce, without modifying any table.

    Each parent table is cleaned once, and its keys are reused for its count and foreign key checks.
    """
    key_dfs = (df.select(table.key) for df, table in zip(_clean_parents(raw), TABLES))
    parent_keys = run_concurrently(raw.customers.sparkSession, materialize, key_dfs)
    transformed = Datasets(
        *parent_keys, cleaning.loadable_transactions(raw.transactions, *parent_keys)
    )
    counts_by_side = {
        "offered": row_counts(transformed._asdict()),
        "stored": row_counts(stored._asdict()),
    }
    return with_overall_row(
        union_labelled("side", counts_by_side)
        .groupBy("dataset")
        .agg(
            sum_where(F.col("side") == "offered", "row_count").alias(
                "transformed_rows"
            ),
            sum_where(F.col("side") == "stored", "row_count").alias("loaded_rows"),
        )
        .withColumn("difference", F.col("loaded_rows") - F.col("transformed_rows"))
        .withColumn("status", _pass_fail_status(F.col("difference") == 0))
    )


def with_overall_row(report: DataFrame) -> DataFrame:
    """Add an ``overall`` row that sums the metrics and passes only if every dataset passes."""
    metric_columns = [
        column for column in report.columns if column not in ("dataset", "status")
    ]
    overall_status = _pass_fail_status(F.bool_and(F.col("status") == "PASS"))
    status = F.when(F.grouping("dataset") == 1, overall_status).otherwise(
        F.max("status")
    )
    return (
        report.rollup("dataset")
        .agg(
            *(F.sum(column).alias(column) for column in metric_columns),
            status.alias("status"),
        )
        .fillna({"dataset": "overall"})
    )


def _try_load_tables(
    store: Store, raw: Datasets[DataFrame], loaded_at: datetime
) -> tuple[list[int], list[str | None]]:
    """Load the tables and return their transformed row counts and failure statuses, if any.

    Foreign keys are checked against the written parent tables, so those are cleaned only once.
    After a constraint violation, the remaining tables are counted but not written.
    """
    transformed_counts, failure_statuses = [], []

    def load_or_skip(table: Table, df: DataFrame) -> DataFrame:
        if any(failure_statuses):
            transformed_counts.append(df.count())
            failure_statuses.append("SKIPPED")
            return df
        staged_write = store.stage(table, with_created_at(df, loaded_at))
        transformed_counts.append(staged_write.verdict.offered_rows)
        failure_statuses.append(
            None if _try_to_publish(store, staged_write) else "REFUSED"
        )
        return store.read_version(staged_write.version)

    customers, products = map(load_or_skip, (CUSTOMERS, PRODUCTS), _clean_parents(raw))
    load_or_skip(
        TRANSACTIONS,
        cleaning.loadable_transactions(raw.transactions, customers, products),
    )
    return transformed_counts, failure_statuses


def _clean_parents(raw: Datasets[DataFrame]) -> tuple[DataFrame, DataFrame]:
    return cleaning.clean_customers(raw.customers), cleaning.clean_products(
        raw.products
    )


def _try_to_publish(store: Store, staged_write: StagedWrite) -> bool:
    try:
        store.publish(staged_write)
    except LoadRefused as error:
        log.error("%s", error)
        return False
    return True


def _pass_fail_status(condition: Column) -> Column:
    return F.when(condition, "PASS").otherwise("FAIL")
