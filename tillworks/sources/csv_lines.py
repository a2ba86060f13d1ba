"""Read CSV files line by line so they remain splittable, even with multiline quoted fields.

A task that starts mid-file cannot know whether it is inside a quoted field. However, each line
either resets the quote state to a known value, toggles it or leaves it unchanged. The first pass
reduces each split to one state transition; composing these gives the exact state at the start of
every split and the end of every file. The second pass then merges lines within each partition.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.csv_text import (
    csv_fields,
    split_csv_records,
    has_unclosed_quote,
)
from tillworks.session import configured

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Pin file split boundaries for all scans in the block, even if the executor count changes."""
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with configured(spark, {_MIN_PARTITIONS_KEY: min_partitions}):
        yield


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each line's ``text`` with its ``split``, ``line`` number and quote state transition.

    ``line`` increases within a split. ``opens`` is 1 if the line ends inside quotes when it starts
    outside them. ``settles`` is true if the end state is independent of the start state.
    """
    unclosed_from_outside, unclosed_from_inside = (
        has_unclosed_quote(_prepend_text(prefix, "value")) for prefix in '\n"'
    )
    has_quote = F.col("value").contains('"')
    split = F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.spark_partition_id().alias("task"),
    )
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
        split.alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (has_quote & unclosed_from_outside).cast("int").alias("opens"),
        (has_quote & (unclosed_from_outside == unclosed_from_inside)).alias("settles"),
    )


def summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's net quote state transition and first non-blank line (``first_line``).

    ``first_record`` holds that line's first parsed record, or null if the line ends inside quotes.
    """
    line = F.col("line")
    resets_state = F.col("settles")
    non_blank_line = F.when(is_non_blank_line(), F.col("line"))
    splits_df = lines_df.groupBy("split").agg(
        F.min(non_blank_line).alias("first_line"),
        F.min_by("text", non_blank_line).alias("text"),
        F.max(F.when(resets_state, line)).alias("settled_at"),
        F.max_by("opens", F.when(resets_state, line)).alias("settled_as"),
        F.collect_list(F.when(~resets_state & (F.col("opens") == 1), line)).alias(
            "turns"
        ),
        F.max("opens").alias("has_open_lines"),
    )
    toggles_after_reset = F.filter(
        "turns", lambda line_no: line_no > F.coalesce("settled_at", F.lit(-1))
    )
    return splits_df.select(
        "split",
        ((F.zeroifnull("settled_as") + F.size(toggles_after_reset)) % 2).alias("opens"),
        F.isnotnull("settled_at").alias("settles"),
        "has_open_lines",
        "first_line",
        F.when(~has_unclosed_quote(_prepend_text("\n", "text")), first_record()).alias(
            "first_record"
        ),
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record without a shuffle.

    Each line carries its split's ID (``part``) and initial quote state (``starts_inside``). Records
    crossing a split or batch boundary yield fragments flagged ``is_cut``; ``continues`` marks those
    that extend the previous fragment. The Arrow function is nested so it is pickled by value.
    """

    def merge_lines(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        split_id = in_quotes = None
        for batch in batches:
            split_offsets = [0, *np.flatnonzero(np.diff(batch["part"])) + 1, len(batch)]
            for rows in (
                batch[start:end] for start, end in zip(split_offsets, split_offsets[1:])
            ):
                if rows["part"][0] != split_id:
                    split_id = rows["part"][0]
                    in_quotes = rows["starts_inside"][0].as_py()
                opens_quote = np.asarray(rows["opens"])
                resets_state = np.asarray(rows["settles"])
                toggle_counts = np.cumsum(opens_quote)
                reset_baseline = np.maximum.accumulate(
                    np.where(resets_state, toggle_counts - opens_quote, -in_quotes)
                )
                quote_states = np.append(
                    in_quotes, (toggle_counts - reset_baseline) % 2
                ).astype(bool)
                offsets = np.r_[
                    0, np.flatnonzero(~quote_states[1:-1]) + 1, len(rows)
                ].astype(np.int32)
                record_lines = pa.ListArray.from_arrays(offsets, rows["text"])
                yield pa.record_batch(
                    {
                        "part": rows["part"].take(offsets[:-1]),
                        "line": rows["line"].take(offsets[:-1]),
                        "text": pc.binary_join(
                            record_lines, pa.scalar("\n", rows["text"].type)
                        ),
                        "continues": quote_states[offsets[:-1]],
                        "is_cut": quote_states[offsets[:-1]]
                        | quote_states[offsets[1:]],
                    }
                )
                in_quotes = int(quote_states[-1])

    schema = "part int, line long, text string, continues boolean, is_cut boolean"
    input_df = lines_df.select(
        "part", "starts_inside", "line", "text", "opens", "settles"
    )
    return input_df.mapInArrow(merge_lines, schema)


def merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments into records. A ``file`` has at most two fragments per split and batch."""
    file_window = Window.partitionBy("file").orderBy("part", "line")
    record_start = F.max(F.when(~F.col("continues"), F.struct("part", "line"))).over(
        file_window
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("part", "line", "text")))
    return (
        fragments_df.withColumn("start", record_start)
        .groupBy("file", "start")
        .agg(F.array_join(sorted_fragments["text"], "\n").alias("text"))
        .select("start.*", "text")
        .transform(as_whole)
    )


def as_whole(texts: DataFrame) -> DataFrame:
    """Mark rows as complete records, using the same flags as ``merge_multiline_records``."""
    return texts.withColumns({"continues": F.lit(False), "is_cut": F.lit(False)})


def split_records(column: str) -> Column:
    """Split text that starts and ends outside quotes into records. A bare CR also ends a record."""
    is_single_record = (F.col(column) != "") & ~F.col(column).contains("\r")
    return F.when(is_single_record, F.array(column)).otherwise(
        split_csv_records(_prepend_text("\n", column))
    )


def first_record() -> Column:
    return csv_fields(F.get(split_records("text"), 0))


def is_non_blank_line() -> Column:
    """Return a predicate that is false for lines that are empty or only carriage returns."""
    return F.ltrim("text", F.lit("\r")) != ""


def _prepend_text(prefix: str, column: str) -> Column:
    """Prepend ``prefix`` to a string column.

    A line feed prefix makes a leading byte-order mark parse as data. Spark already strips the BOM
    at the start of a file.
    """
    return F.concat(F.lit(prefix), column)
