"""Read and write CSV exports, preserving values and record order.

Exports use the same parser as uploads, ``functions.csv_text``. File size and core count affect only
read parallelism, never the result.
"""

import logging
import re
from collections.abc import Sequence
from itertools import groupby
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.csv_text import csv_fields
from tillworks.operators.rows import literal_rows, with_column_evaluated_once
from tillworks.schema import EXPORTS, Datasets, Export
from tillworks.session import (
    get_parquet_codec,
    get_shuffle_partitions,
    run_concurrently,
)
from tillworks.sources import csv_lines
from tillworks.sources.files import Folder, ScratchFolder
from tillworks.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

# Spark pads file numbers to five digits, so more files than this would not sort by name.
MAX_FILES = 100_000

_EXPORT_FILE_PATTERN = re.compile(r"export-\d{6}\.csv")
_BACKUP_NAME = "_retired"
_INCOMPLETE = "_INCOMPLETE"

_SPLITS_SCHEMA = (
    "split struct<path: string, start: long, task: int>, part int, starts_inside int"
)
_LAYOUTS_SCHEMA = (
    "part int, file string, header_line long, width int, places array<int>"
)


class UnreadableExport(ValueError):
    """An export is missing, or one of its files is empty, malformed or lacks a required column."""


def write_export(
    df: DataFrame, location: str, columns: Sequence[str], order: str | None = "row_no"
) -> None:
    """Overwrite the export in the folder ``location`` with files ``export-000000.csv`` onward.

    Rows are range-partitioned by ``order``, so file name order matches record order. Pass None if
    the rows are already sorted. Each file has a header, and nulls and empty strings are both
    written as empty fields. A failed write leaves the previous export intact.
    """
    spark = df.sparkSession
    if order and get_shuffle_partitions(spark) > MAX_FILES:
        df = df.repartitionByRange(MAX_FILES, order).sortWithinPartitions(order)
    elif order:
        df = df.orderBy(order)
    folder = Folder(spark, location)
    with ScratchFolder(spark, folder.path, "export", hidden=True) as staging:
        df.select(*columns).write.option("extension", "new").csv(
            staging / "files",
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        _replace_export_files(spark, Folder(spark, staging / "files"), folder)
    log.info("Exported to %s", folder.path)


def write_exports(
    exports: Datasets[DataFrame],
    folder: str,
    order: str | None = "row_no",
    suffix: str = "",
) -> Datasets[str]:
    """Overwrite the three exports under ``folder`` and return their locations."""

    def write_dataset(df: DataFrame, export: Export) -> str:
        location = f"{folder}/{export.name}{suffix}"
        write_export(df, location, export.columns, order)
        return location

    return Datasets(
        *run_concurrently(
            exports.customers.sparkSession, write_dataset, exports, EXPORTS
        )
    )


def read_export(
    spark: SparkSession, location: str, export: Export, landing_path: str | None = None
) -> DataFrame:
    """Parse a CSV file, or all files under a folder, into Parquet and return the string columns.

    Columns are mapped by each file's header, and short records are padded with nulls. ``row_no``
    sorts by path, then position. Malformed input raises ``UnreadableExport`` eagerly, so no
    records are dropped. ``landing_path`` must be a new folder and defaults to a scratch folder.
    """
    target = (
        Folder(spark, landing_path)
        if landing_path
        else create_scratch_folder(spark, "landing")
    )
    source = Folder(spark, location)
    if source.exists() and source.has(_INCOMPLETE):
        raise UnreadableExport(
            f"The last export to {location} was interrupted; export again"
        )
    try:
        lines_df = csv_lines.read_lines(spark, str(location))
    except AnalysisException as error:
        raise UnreadableExport(f"Cannot read {export.name} from {location}") from error
    try:
        with csv_lines.fixed_splits(spark):
            return _parse_to_parquet(lines_df, export, location, target)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise UnreadableExport(error.getMessageParameters()["errorMessage"]) from error


def land_exports(
    spark: SparkSession, locations: Datasets[str], folder: str
) -> Datasets[DataFrame]:
    """Convert the three exports to Parquet under ``folder`` so the CSV is parsed only once."""

    def land_dataset(location: str, export: Export) -> DataFrame:
        return read_export(spark, location, export, f"{folder}/{export.name}")

    with csv_lines.fixed_splits(spark):
        return Datasets(*run_concurrently(spark, land_dataset, locations, EXPORTS))


def _replace_export_files(spark: SparkSession, staging: Folder, target: Folder) -> None:
    """Back up the previous export under names that CSV readers ignore, then move the staged files
    in. Unrelated files are untouched. A marker file makes reads fail until the swap is complete.
    """
    backup = Folder(spark, target / f"{_BACKUP_NAME}/{uuid4().hex}")
    if not target.has(_INCOMPLETE):
        target.create_text(_INCOMPLETE, "")
    for name in filter(_EXPORT_FILE_PATTERN.fullmatch, target.names()):
        backup.move_in(target / name, f"{name}.old")
    for index, name in enumerate(
        name for name in staging.names() if name.startswith("part-")
    ):
        target.move_in(staging / name, f"export-{index:06}.csv")
    backup.move_in(target / _INCOMPLETE, "_REPLACED")


def _parse_to_parquet(
    lines_df: DataFrame, export: Export, location: str, target: Folder
) -> DataFrame:
    """Parse CSV lines into records and materialize them as Parquet under ``target``.

    Only one row per split is collected and broadcast, comparable to Spark's own file listing.
    """
    spark = lines_df.sparkSession
    summaries = csv_lines.summarise_splits(lines_df).collect()
    summaries.sort(
        key=lambda summary: (unquote(summary.split.path), summary.split.start)
    )
    splits_by_file = [
        list(splits)
        for _, splits in groupby(summaries, lambda summary: summary.split.path)
    ]
    if len(splits_by_file) < max(1, len(lines_df.inputFiles())):
        raise UnreadableExport(
            f"{location} holds an empty file, or no {export.name} file at all"
        )

    splits_df = literal_rows(
        spark, _resolve_quote_states(splits_by_file), _SPLITS_SCHEMA
    )
    files_changed_error = F.raise_error(
        F.lit(f"The files of {location} changed while they were being read")
    )
    text_df = lines_df.join(F.broadcast(splits_df), "split", "left")
    text_df = text_df.withColumn("part", F.coalesce("part", files_changed_error))
    has_unclosed_quotes = any(summary.has_open_lines for summary in summaries)
    text_df = (
        csv_lines.merge_multiline_records(text_df)
        if has_unclosed_quotes
        else csv_lines.as_whole(text_df)
    )
    layouts_df = F.broadcast(
        literal_rows(
            spark,
            _resolve_split_layouts(splits_by_file, text_df, export),
            _LAYOUTS_SCHEMA,
        )
    )

    observation = Observation()
    records_df = _map_export_columns(text_df, layouts_df, export).observe(
        observation, F.count("fragment").alias("fragments")
    )
    landed_df = materialize(records_df, target / "in-place", get_parquet_codec(spark))
    if observation.get["fragments"]:
        fragments_df = landed_df.filter("fragment IS NOT NULL").select(
            "row_no.*", "fragment.*"
        )
        merged_df = _map_export_columns(
            csv_lines.merge_fragments(fragments_df.join(layouts_df, "part")),
            layouts_df,
            export,
        )
        landed_df = landed_df.filter("fragment IS NULL").union(
            materialize(merged_df, target / "joined")
        )
    return landed_df.drop("fragment")


def _resolve_quote_states(splits_by_file: Sequence[Sequence[Row]]) -> list[dict]:
    """Number the splits in record order and determine whether each starts inside quotes."""
    states = []
    for splits in splits_by_file:
        in_quotes = 0
        for split, opens_quote, resets_state, *_ in splits:
            states.append(
                {
                    "split": split.asDict(),
                    "part": len(states),
                    "starts_inside": in_quotes,
                }
            )
            in_quotes = opens_quote if resets_state else in_quotes ^ opens_quote
        if in_quotes:
            raise UnreadableExport(f"{unquote(split.path)} ends inside a quoted field")
    return states


def _resolve_split_layouts(
    splits_by_file: Sequence[Sequence[Row]], text_df: DataFrame, export: Export
) -> list[dict]:
    """Return each split's header line number (if any), header field count and column positions."""
    layouts = []
    for splits in splits_by_file:
        path = unquote(splits[0].split.path)
        header_split = next(
            (split for split in splits if split.first_line is not None), None
        )
        split_ids = range(len(layouts), len(layouts) + len(splits))
        header = (
            (header_split.first_record or _read_multiline_headers(text_df, split_ids))
            if header_split
            else []
        )
        if not set(export.required) <= set(header):
            raise UnreadableExport(
                f"{path} has no header naming {', '.join(export.required)}"
            )
        positions = [
            header.index(name) if name in header else None for name in export.columns
        ]
        file_layout = {"file": path, "width": len(header), "places": positions}
        for split_id, split in zip(split_ids, splits):
            header_line = split.first_line if split is header_split else None
            layouts.append(
                {"part": split_id, "header_line": header_line, **file_layout}
            )
    return layouts


def _read_multiline_headers(text_df: DataFrame, split_ids: range) -> list[str]:
    """Read a header containing line breaks. This is rare, so the extra pass is acceptable."""
    file_df = text_df.filter(
        F.col("part").between(split_ids[0], split_ids[-1])
    ).withColumn("file", F.lit(0))
    merged_df = csv_lines.merge_fragments(file_df.filter("is_cut"))
    complete_df = file_df.filter(
        ~F.col("is_cut") & csv_lines.is_non_blank_line()
    ).select(*merged_df.columns)
    return (
        merged_df.union(complete_df)
        .orderBy("part", "line")
        .select(csv_lines.first_record())
        .first()[0]
    )


def _map_export_columns(
    text_df: DataFrame, layouts_df: DataFrame, export: Export
) -> DataFrame:
    """Parse non-header records into the export's columns. Extra fields fail the scan.

    Incomplete records pass through unparsed in the ``fragment`` column.
    """

    def extract_column(index: int, name: str) -> Column:
        position = F.get("places", index)
        field = F.nullif(F.get("fields", position), F.lit(""))
        return (
            F.when(position.isNotNull(), field)
            .otherwise(export.defaults.get(name))
            .alias(name)
        )

    is_fragment = F.col("is_cut")
    raw_records = F.when(is_fragment, F.lit([""])).otherwise(
        csv_lines.split_records("text")
    )
    records_df = (
        text_df.join(layouts_df, "part")
        .select("*", F.posexplode(raw_records).alias("place", "record"))
        .filter("is_cut OR place > 0 OR NOT line <=> header_line")
    )
    error_message = F.format_string(
        "%s has an over-long record: %.80s", "file", "record"
    )
    has_extra_fields = F.size("fields") > F.col("width")
    row_no = F.when(has_extra_fields, F.raise_error(error_message)).otherwise(
        F.struct("part", "line", "place")
    )
    return with_column_evaluated_once(
        records_df, "fields", csv_fields("record")
    ).select(
        row_no.alias("row_no"),
        *(extract_column(index, name) for index, name in enumerate(export.columns)),
        F.when(is_fragment, F.struct("text", "continues")).alias("fragment"),
    )
