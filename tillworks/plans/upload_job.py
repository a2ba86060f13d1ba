"""End-to-end job for a batch of uploaded files, accounting for every file and record.

Each step is an atomic upsert that depends only on the uploads and the preceding steps. The job
is therefore idempotent, and an interrupted run can be safely restarted.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import any_of
from tillworks.functions.money import money_sum
from tillworks.operators.rows import literal_rows, with_created_at, union_labelled
from tillworks.plans import cleaning, rejects, revenue
from tillworks.schema import (
    CUSTOMERS,
    EXPORTS,
    PRODUCTS,
    STORED_TABLES,
    TABLES,
    Datasets,
    Export,
    Table,
)
from tillworks.sources.scratch import materialized
from tillworks.sources.store import Store
from tillworks.sources.uploads import UPLOADS_SCHEMA, files_as_export, parse_uploads


def _rejects_table(export: Export) -> Table:
    columns = {
        "origin": "string",
        "file_path": "string",
        "record_no": "bigint",
        "reason": "string",
    }
    columns |= dict.fromkeys(export.columns, "string")
    return Table(
        f"unmerged_{export.name}", columns, unique=("origin",), nullable=export.columns
    )


BROKEN_UPLOADS = Table(
    "broken_uploads",
    dict.fromkeys(("file_path", "dataset", "status", "content"), "string"),
    unique=("file_path",),
)
REJECT_TABLES = Datasets(*map(_rejects_table, EXPORTS))

_REPORT_SCHEMA = (
    "dataset string, broken_files bigint, read_rows bigint, rejected_rows bigint, "
    "written_rows bigint"
)
_CONVERTERS = Datasets(
    cleaning.convert_customers, cleaning.convert_products, cleaning.convert_transactions
)


def run_upload_job(store: Store, location: str, run_time: datetime) -> DataFrame:
    """Run ``apply_uploads`` on the Parquet table of uploaded files at ``location``."""
    return apply_uploads(
        store, store.spark.read.schema(UPLOADS_SCHEMA).parquet(location), run_time
    )


def apply_uploads(store: Store, uploads: DataFrame, run_time: datetime) -> DataFrame:
    """Upsert customers, products and transactions in that order, then refresh all revenue.

    Malformed files go to ``broken_uploads``, and rejected records to ``unmerged_*`` with their
    origin and reason. Return a report with one row per dataset and one for revenue.
    """
    report_rows = []
    with materialized(store.spark, parse_uploads(uploads)) as files_df:
        malformed_df = files_df.filter("status != 'ok'")
        store.upsert(BROKEN_UPLOADS, malformed_df)
        known_dataset_df = malformed_df.filter(F.col("dataset").isin(*Datasets._fields))
        malformed_counts = dict(known_dataset_df.groupBy("dataset").count().collect())
        for export, table, reject_table, convert in zip(
            EXPORTS, TABLES, REJECT_TABLES, _CONVERTERS
        ):
            validated_df = _validate_records(
                store, table, files_as_export(files_df, export), convert
            )
            metrics = _merge(
                store, table, reject_table, with_created_at(validated_df, run_time)
            )
            report_rows.append(
                {**metrics, "broken_files": malformed_counts.get(export.name)}
            )

    revenue.refresh_revenue(store, run_time)
    report_rows.append(
        {"dataset": "revenue", "written_rows": store.read(CUSTOMERS).count()}
    )
    table_stats = {
        dataset: store.read(table).agg(
            F.count("*").alias("table_rows"),
            money_sum(table.money or F.lit(0.0)).alias("money_total"),
        )
        for dataset, table in STORED_TABLES.items()
    }
    report_df = literal_rows(store.spark, report_rows, _REPORT_SCHEMA).fillna(0)
    return report_df.join(union_labelled("dataset", table_stats), "dataset")


def _validate_records(
    store: Store,
    table: Table,
    raw: DataFrame,
    convert: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Convert each record, keeping its raw values in ``texts`` and adding any reject ``reason``."""
    if table is CUSTOMERS:
        screened_df = rejects.screen_customers(raw)
    elif table is PRODUCTS:
        screened_df = rejects.screen_products(raw)
    else:
        screened_df = rejects.screen_transactions(
            raw, store.read(CUSTOMERS), store.read(PRODUCTS)
        )
    converted_df = convert(
        screened_df.withColumn("texts", F.struct(*raw.drop("row_no").columns))
    )
    missing_value_reason = F.when(
        any_of(map(F.isnull, table.data_columns)), "missing_value"
    )
    return converted_df.withColumn("reason", F.coalesce("reason", missing_value_reason))


def _merge(
    store: Store, table: Table, reject_table: Table, validated_df: DataFrame
) -> dict[str, object]:
    """Quarantine rejected records, upsert the valid ones, and return the row counts."""
    with materialized(store.spark, validated_df) as df:
        origin = F.concat_ws(":", "row_no.file_path", "row_no.record_no").alias(
            "origin"
        )
        rejected_df = rejects.rejected_rows(df).select(
            origin, "row_no.*", "reason", "texts.*"
        )
        store.upsert(reject_table, rejected_df)
        store.upsert(table, df.filter("reason IS NULL"))
        read_count, rejected_count = df.agg(F.count("*"), F.count("reason")).first()
    return {
        "dataset": table.name,
        "read_rows": read_count,
        "rejected_rows": rejected_count,
        "written_rows": read_count - rejected_count,
    }
