"""Exactly-once streaming ingestion of uploaded CSV files into landing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.missing import any_missing
from tillworks.operators.rows import union_all
from tillworks.schema import EXPORTS, Datasets, Export, Table
from tillworks.sources.store import Store
from tillworks.sources.uploads import extract_file_records, parse_uploads
from tillworks.streaming.runner import StreamJob, append_batch_to_tables


def _build_landing_table(export: Export) -> Table:
    lineage_columns = {"file_path": "string", "record_no": "bigint"}
    data_columns = dict.fromkeys(export.columns, "string")
    return Table(
        f"landed_{export.name}",
        {**lineage_columns, **data_columns},
        nullable=export.columns,
    )


_FILE_COLUMNS = {"file_path": "string", "dataset": "string", "status": "string"}

LANDING_TABLES = Datasets(*map(_build_landing_table, EXPORTS))
LANDED_FILES = Table("landed_files", _FILE_COLUMNS)
QUARANTINED_FILES = Table(
    "quarantined_files",
    {**_FILE_COLUMNS, "content": "string"},
    nullable=("dataset", "content"),
)


def land_uploads(store: Store, uploads: DataFrame) -> StreamJob:
    """Build a job that appends records from readable files to their dataset's landing table.

    All other files are quarantined in full.
    """
    is_invalid = F.col("status") != "ok"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_dfs = (extract_file_records(batch_df, export) for export in EXPORTS)
        dfs_by_table = dict(zip(LANDING_TABLES, record_dfs))
        dfs_by_table[LANDED_FILES] = batch_df.filter(~is_invalid)
        dfs_by_table[QUARANTINED_FILES] = batch_df.filter(is_invalid)
        append_batch_to_tables(store, dfs_by_table, batch_id)

    for table in (*LANDING_TABLES, LANDED_FILES, QUARANTINED_FILES):
        store.create(table)
    files_df = parse_uploads(uploads).withColumn(
        "content", F.when(is_invalid, F.col("content"))
    )
    return StreamJob("land_uploads", store, files_df, write_batch, state_partitions=0)


def build_landing_report(store: Store) -> DataFrame:
    """Return the landed and incomplete record counts for every file processed so far."""
    landed_df = union_all(
        store.read(table).select(
            "file_path", any_missing(export.required).alias("is_incomplete")
        )
        for table, export in zip(LANDING_TABLES, EXPORTS)
    )
    counts_df = landed_df.groupBy("file_path").agg(
        F.count("*").alias("landed_records"),
        F.count_if("is_incomplete").alias("incomplete_records"),
    )
    files_df = store.read(LANDED_FILES).unionByName(
        store.read(QUARANTINED_FILES).drop("content")
    )
    return files_df.join(counts_df, "file_path", "left").fillna(0)
