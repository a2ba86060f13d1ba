"""Sort-based exact deduplication using only DataFrame functions.

The normalized text is range partitioned on sampled bounds. Within each range, Spark's external sort
makes duplicates adjacent, preferred row first, and each text is compared in full with the previous
one, so equality never depends on a hash. A large duplicate group can span several ranges. In that
case each range contributes only its first row of the group to a second, much smaller sort.

Texts are duplicates if they are identical after ``normalise``; null is treated as empty. The row
with the smallest ``doc_id`` is kept, with null ids ordered last. With ``prefer_longest``, the
length of the original text in code points takes precedence over the id. Exactly one of several
identical rows is kept. Empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import evaluate_once
from tillworks.llm.corpus import WHITESPACE_CHARS, select_id_and_text, sanitize_text
from tillworks.llm.ranges import (
    KEY_BYTES,
    SALT_BYTES,
    RangeBounds,
    to_fixed_width,
    hash_bytes,
)
from tillworks.sources.scratch import materialize


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", "")


@dataclass(frozen=True)
class DedupRule:
    """Defines which texts count as duplicates and which duplicate to keep."""

    normalise: Callable[[Column], Column] = without_white_space
    prefer_longest: bool = False

    def content(self) -> Column:
        return self.normalise(sanitize_text("row.text")).cast("binary")

    def preference(self) -> list[Column]:
        by_length = (
            [F.length(sanitize_text("row.text")).desc()] if self.prefer_longest else []
        )
        return [*by_length, F.col("row.doc_id").asc_nulls_last()]


def find_exact_duplicates(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the id of the row kept for the duplicate group. ``text_sha256`` is the digest of
    the normalized text, so it identifies the group independently of the rest of the corpus.
    """
    ranked_df = _range_partition_and_sort(select_id_and_text(docs), rule).select(
        "range",
        "place",
        "kept",
        "row.doc_id",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("kept") & F.col("straddles"), F.struct("key", "row")).alias(
            "delegate"
        ),
    )
    runs_df = materialize(_annotate_runs(ranked_df, size=F.lit(1)))

    boundary_df = runs_df.filter(F.col("delegate").isNotNull()).select(
        "delegate.*",
        "doc_id",
        F.col("run").alias("part"),
        F.col("group_size").alias("part_size"),
    )
    groups_df = _annotate_runs(
        _sort_range_representatives(boundary_df, rule), size=F.col("part_size")
    )
    # Only boundary keys can span ranges, so this has about two rows per range and can be broadcast.
    group_lookup_df = groups_df.select(
        F.col("part").alias("run"),
        F.struct("keep_id", "group_size", "kept").alias("whole"),
    )
    return runs_df.join(F.broadcast(group_lookup_df), "run", "left").select(
        "doc_id",
        F.nvl2("whole", "whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("whole.kept", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Return the deduplicated rows. All columns are carried through the sort to avoid a join."""
    ranked_df = _range_partition_and_sort(docs, rule)
    candidates_df = materialize(
        ranked_df.filter("kept").select("row", "key", "straddles")
    )
    boundary_df = _sort_range_representatives(
        candidates_df.filter("straddles"), rule
    ).filter("kept")
    return (
        candidates_df.filter("NOT straddles")
        .select("row.*")
        .union(boundary_df.select("row.*"))
    )


def _range_partition_and_sort(docs: DataFrame, rule: DedupRule) -> DataFrame:
    """Range partition by normalized text, then sort and flag duplicates within each range.

    The hash in the key only spreads distinct texts with a common prefix across ranges.
    """
    rows_df = docs.select(F.struct("*").alias("row"))
    key = evaluate_once(
        rule.content(),
        lambda content: F.concat(
            to_fixed_width(content, KEY_BYTES - SALT_BYTES), hash_bytes(content)
        ),
    )
    bounds = RangeBounds.sample(rows_df, key, salt=F.col("row.doc_id"))
    lookup = F.col("found")
    partitioned_df = (
        rows_df.withColumn("key", key)
        .withColumn(
            "found", bounds.range_and_bounds(F.col("key"), salt=F.col("row.doc_id"))
        )
        .select(
            "row",
            "key",
            lookup[0].alias("range"),
            (lookup[1] != lookup[2]).alias("straddles"),
        )
    )
    return _compare_adjacent_rows(partitioned_df, rule)


def _sort_range_representatives(df: DataFrame, rule: DedupRule) -> DataFrame:
    """Repartition by key and compare the per-range first rows of texts that span ranges."""
    return _compare_adjacent_rows(df.withColumn("range", F.col("key")), rule)


def _compare_adjacent_rows(df: DataFrame, rule: DedupRule) -> DataFrame:
    """Rank the rows in each range and flag the first row of each distinct text as ``kept``.

    The text is normalized again after repartitioning to avoid shuffling a second copy of it.
    """
    normalized_df = df.repartition("range").withColumn("content", rule.content())
    window = Window.partitionBy("range").orderBy("content", *rule.preference())
    return normalized_df.select(
        *normalized_df.drop("place", "kept").columns,
        F.row_number().over(window).alias("place"),
        (~F.col("content").eqNullSafe(F.lag("content").over(window))).alias("kept"),
    )


def _annotate_runs(ranked_df: DataFrame, size: Column) -> DataFrame:
    """Annotate each run of adjacent duplicates with a ``run`` id, its first doc id and its size."""
    window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_start = F.last(
        F.when(F.col("kept"), F.struct("place", "doc_id")), ignorenulls=True
    )
    return (
        ranked_df.withColumn("first", run_start.over(window))
        .withColumns(
            {
                "run": F.struct("range", "first.place"),
                "keep_id": F.col("first.doc_id"),
                "group_size": F.sum(size).over(
                    Window.partitionBy("range", "first.place")
                ),
            }
        )
        .drop("range", "place", "first")
    )
