"""Upsert, diff and SCD Type 2 operations on two snapshots of a keyed table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import all_matches, first_match


def drop_matching_rows(
    old: DataFrame, new: DataFrame, unique_columns: Sequence[str]
) -> DataFrame:
    """Drop old rows that match a new row on any of ``unique_columns``."""
    unmatched = old
    for column in unique_columns:
        unmatched = unmatched.join(new.select(column), column, "left_anti")
    return unmatched.select(*old.columns)


def upsert_rows(
    old: DataFrame, new: DataFrame, unique_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``new`` into ``old``. Each new row can replace one old row per unique column."""
    return new.unionByName(drop_matching_rows(old, new, unique_columns))


def diff_rows(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys, with their ``changed_columns``.

    The key must be unique on both sides, and null keys are ignored. Comparisons are null-safe.
    """
    before, after = F.col("_old"), F.col("_new")
    added_or_removed = first_match(
        {"added": before.isNull(), "removed": after.isNull()}
    )
    changed_columns = all_matches(
        {name: ~F.equal_null(before[name], after[name]) for name in columns}
    )
    joined = _pack_into_struct(old, key, columns, "_old").join(
        _pack_into_struct(new, key, columns, "_new"), key, "full"
    )
    return joined.filter(~F.equal_null(before, after)).select(
        F.col(key).cast("string").alias("row_key"),
        added_or_removed.otherwise("changed").alias("change_type"),
        F.when(added_or_removed.isNull(), changed_columns).alias("changed_columns"),
    )


def merge_scd2(
    history: DataFrame, current: DataFrame, key: str, effective_at: datetime
) -> DataFrame:
    """Merge the ``current`` snapshot into a Type 2 slowly changing dimension.

    ``history`` has the snapshot's columns plus ``valid_from`` and ``valid_to``, which is null for
    open versions. Changed and deleted keys are closed at ``effective_at``, and a new version is
    opened for each changed or new key. Versions that are already closed bypass the join.
    """
    columns = [column for column in current.columns if column != key]
    before = F.struct(*columns)
    after = F.col("_new")
    effective_ts = F.lit(effective_at)
    has_open_version = F.isnotnull("valid_from")
    has_changed = ~(has_open_version & F.equal_null(before, after))

    def build_version(values: Column, start: Column, end: Column) -> Column:
        return F.struct(
            values.alias("values"), start.alias("valid_from"), end.alias("valid_to")
        )

    old_row = F.when(
        has_open_version,
        build_version(before, F.col("valid_from"), F.when(has_changed, effective_ts)),
    )
    new_row = F.when(
        after.isNotNull() & has_changed, build_version(after, effective_ts, F.lit(None))
    )
    merged = (
        history.filter("valid_to IS NULL")
        .join(_pack_into_struct(current, key, columns, "_new"), key, "full")
        .select(key, F.inline(F.array_compact(F.array(old_row, new_row))))
        .select(key, "values.*", "valid_from", "valid_to")
    )
    return merged.unionByName(history.filter("valid_to IS NOT NULL"))


def _pack_into_struct(
    rows: DataFrame, key: str, columns: Sequence[str], name: str
) -> DataFrame:
    """Pack columns into a struct to distinguish all-null from missing rows after an outer join."""
    return rows.filter(F.isnotnull(key)).select(key, F.struct(*columns).alias(name))
