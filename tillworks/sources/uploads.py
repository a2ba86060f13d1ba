"""Parse and validate CSV files uploaded by branches, stored one file per row.

Each file has its own header, so columns are resolved by name per file. All transformations are
narrow: files are validated and parsed without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import first_match
from tillworks.functions.csv_text import csv_records, has_unclosed_quote
from tillworks.operators.rows import with_column_evaluated_once
from tillworks.schema import EXPORTS, Export

UPLOADS_SCHEMA = (
    "file_path string, dataset string, received_at timestamp, content string"
)


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``records`` (arrays of fields) and validation ``status``."""
    parsed = F.col("parsed")
    header = F.get("parsed", 0)
    required_columns = F.coalesce(
        *(
            F.when(F.col("dataset") == export.name, F.lit(list(export.required)))
            for export in EXPORTS
        )
    )
    error_conditions = {
        "unknown_dataset": required_columns.isNull(),
        "empty": header.isNull(),
        "unclosed_quote": has_unclosed_quote("content"),
        "missing_column": F.size(F.array_except(required_columns, header)) > 0,
        "long_row": F.exists(parsed, lambda record: F.size(record) > F.size(header)),
    }
    return with_column_evaluated_once(
        uploads_df, "parsed", csv_records("content")
    ).select(
        *uploads_df.columns,
        first_match(error_conditions).otherwise("ok").alias("status"),
        header.alias("header"),
        F.slice(parsed, 2, F.size(parsed)).alias("records"),
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each parsed file's status, with total and short record counts for valid files."""

    def count_if_valid(records: Column) -> Column:
        return F.when(F.col("status") == "ok", F.size(records).cast("bigint"))

    short_records = F.filter(
        "records", lambda record: F.size(record) < F.size("header")
    )
    return files_df.select(
        "file_path",
        "dataset",
        "status",
        count_if_valid(F.col("records")).alias("record_count"),
        count_if_valid(short_records).alias("short_records"),
    )


def extract_file_records(files_df: DataFrame, export: Export) -> DataFrame:
    """Explode a dataset's valid files into rows of strings, with ``file_path`` and ``record_no``.

    Extra columns are ignored, duplicate column names resolve to the first occurrence, short records
    are padded with nulls, and missing columns take the export's default.
    """

    def extract_field(name: str) -> Column:
        position = F.col("places")[name]
        value = F.when(position > 0, F.get("record", position - 1))
        return value.otherwise(export.defaults.get(name)).alias(name)

    positions = F.struct(
        *(F.array_position("header", name).alias(name) for name in export.columns)
    )
    return (
        files_df.filter((F.col("dataset") == export.name) & (F.col("status") == "ok"))
        .select("file_path", positions.alias("places"), "records")
        .select(
            "file_path", "places", F.posexplode("records").alias("before", "record")
        )
        .withColumn("record_no", F.col("before").cast("bigint") + 1)
        .select("file_path", "record_no", *map(extract_field, export.columns))
    )


def uploads_as_export(uploads_df: DataFrame, export: Export) -> DataFrame:
    """Combine a dataset's valid uploads into one export. ``row_no`` sorts by path and position."""
    return files_as_export(parse_uploads(uploads_df), export)


def files_as_export(files_df: DataFrame, export: Export) -> DataFrame:
    """Like ``uploads_as_export``, but for files that are already parsed."""
    records_df = extract_file_records(files_df, export)
    return records_df.select(
        F.struct("file_path", "record_no").alias("row_no"), *export.columns
    )
