"""Deduplication that keeps the earliest row, which ``dropDuplicates`` does not guarantee.

Null keys are treated as equal, and ``order`` can be any unique, sortable column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, all_matches
from tillworks.operators.ranking import top_per_group
from tillworks.operators.skew import HotKeys, find_hot_keys


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key.

    Each task deduplicates locally before the shuffle, so even a key with a billion duplicates
    shuffles only one row per task.
    """
    return top_per_group(rows, keys, [order], 1, place="_place").drop("_place")


def mark_duplicates(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    output_col: str,
    *,
    among: Column | None = None,
    order: str = "row_no",
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Keep all rows, marking each duplicate with the ``order`` of the row ``keep_first`` retains.

    Only rows matching ``among`` are considered. ``output_col`` is null for other rows and for first
    occurrences. Rows are shuffled once, with hot keys salted. The minimum ``order`` of each hot key
    is aggregated separately and broadcast. See ``lookup`` for ``hot_keys``.
    """
    eligible_order = F.col(order) if among is None else F.when(among, F.col(order))
    skewed_keys = hot_keys() if hot_keys else find_hot_keys(rows, *keys)
    if skewed_keys:
        key = F.struct(*keys).alias("_key")
        hot_key_mins = (
            rows.filter(skewed_keys.pieces(*keys) > 1)
            .groupBy(key)
            .agg(F.min(eligible_order).alias("_winner"))
        )
        marked = rows.select("*", key).join(F.broadcast(hot_key_mins), "_key", "left")
        salted_window = Window.partitionBy(
            *keys, skewed_keys.piece(*keys, row_id=order)
        )
        min_order = F.coalesce("_winner", F.min(eligible_order).over(salted_window))
    else:
        marked = rows
        min_order = F.min(eligible_order).over(Window.partitionBy(*keys))
    duplicate_of = F.when(F.col(output_col) < eligible_order, F.col(output_col)).alias(
        output_col
    )
    return marked.withColumn(output_col, min_order).select(*rows.columns, duplicate_of)


def find_conflicting_versions(
    rows: DataFrame, key: str, columns: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Find keys whose rows differ in ``columns``, where deduplication would discard a version.

    Returns ``row_count``, ``version_count``, the lowest ``order`` as ``first_<order>``, and the
    comma-separated ``differing_columns``. Comparisons are null-safe.
    """

    def has_conflict(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    versions = rows.groupBy(key, *columns).agg(
        F.count("*").alias("_copies"), F.min(order).alias(order)
    )
    key_summary = versions.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min(order).alias(f"first_{order}"),
        all_matches({column: has_conflict(column) for column in columns}).alias(
            "differing_columns"
        ),
    )
    return key_summary.filter("version_count > 1")
