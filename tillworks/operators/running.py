"""Skew-resistant row numbers, running sums and lags over groups of any size.

A regular window processes each group in a single task. This module range-partitions the rows into
blocks of roughly equal size, so a large group spans many blocks. Windows run within each block,
and a small table of offsets from preceding blocks adjusts the results. Rows are shuffled once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillworks.session import get_shuffle_partitions

BLOCKS_PER_PARTITION = 8
SAMPLED_ROWS_PER_BLOCK = 20

# Caps the size of the sample, the boundary list and the broadcast table (at most two rows per
# boundary).
MAX_BLOCKS = 32_768

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    sums: Sequence[str] = (),
    lags: Sequence[str] = (),
) -> DataFrame:
    """Compute running aggregates per group, or globally, sorted by ``order_by`` ascending.

    Adds a 1-based ``position`` and ``group_size``; ``running_<c>`` and ``total_<c>`` for each
    column in ``sums``, which must be non-null; and ``previous_<c>`` for each column in ``lags``.
    The sort key must be unique within a group. ``df`` is scanned several times, so materialize it
    if it is expensive to compute.
    """
    boundaries = _Cuts.sample(df.select(*group_by, *order_by))
    split_groups_df = boundaries.with_block(boundaries.cut_groups(df, group_by))
    offsets_df = _carried(split_groups_df, order_by, group_by, sums, lags)

    window = Window.partitionBy(*group_by, "_block").orderBy(*order_by)
    running = window.rowsBetween(*_RUNNING_FRAME)
    unbounded = window.rowsBetween(*_UNBOUNDED_FRAME)
    block_cols = {
        "position": F.row_number().over(window),
        "group_size": F.count("*").over(unbounded),
    }
    group_cols = {
        "position": F.zeroifnull("_carried.rows_before") + F.col("position"),
        "group_size": F.coalesce("_carried.rows_in_all", "group_size"),
    }
    for name in sums:
        running_name = f"running_{name}"
        total_name = f"total_{name}"
        block_cols[running_name] = F.sum(name).over(running)
        block_cols[total_name] = F.sum(name).over(unbounded)
        group_cols[running_name] = F.zeroifnull(f"_carried.before_{name}") + F.col(
            running_name
        )
        group_cols[total_name] = F.coalesce(f"_carried.all_{name}", total_name)
    for name in lags:
        lag_name = f"previous_{name}"
        previous_block_value = F.when(
            F.col("position") == 1, F.col(f"_carried.last_{name}")
        )
        block_cols[lag_name] = F.lag(name).over(window)
        group_cols[lag_name] = previous_block_value.otherwise(F.col(lag_name))

    return (
        boundaries.with_block(df)
        .withColumns(block_cols)
        .withColumn("_stretch", F.struct("_block", *group_by))
        .join(F.broadcast(offsets_df), "_stretch", "left")
        .withColumns(group_cols)
        .drop("_stretch", "_block", "_carried")
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. The sort key must be unique."""
    return (
        with_running_aggregates(df, order_by)
        .drop("group_size")
        .withColumnRenamed("position", output_col)
    )


@dataclass(frozen=True)
class _Cuts:
    """Range boundaries between blocks: evenly spaced, ascending sort keys serialized as JSON.

    The choice of boundaries does not affect the result. As literals they are stable across scans
    and retries, unlike the boundaries of ``repartitionByRange``.
    """

    key: StructType
    values: list[str]

    @classmethod
    def sample(cls, keys_df: DataFrame) -> "_Cuts":
        num_blocks = min(
            MAX_BLOCKS,
            BLOCKS_PER_PARTITION * get_shuffle_partitions(keys_df.sparkSession),
        )
        fraction = min(
            1.0, num_blocks * SAMPLED_ROWS_PER_BLOCK / max(1, keys_df.count())
        )
        sorted_keys = F.sort_array(F.collect_list(F.struct(*keys_df.columns)))
        boundaries = F.filter(
            sorted_keys, lambda _, i: (i + 1) % SAMPLED_ROWS_PER_BLOCK == 0
        )
        boundaries_json = F.transform(boundaries, lambda key: F.to_json(key))
        return cls(
            keys_df.schema,
            keys_df.sample(fraction, seed=0).agg(boundaries_json).first()[0],
        )

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add ``_block``, the number of boundaries below the row's sort key.

        Uses a binary search with one projection per step, so that it runs as generated code.
        """
        df = df.withColumns({"_key": F.struct(*self.key.names), "_block": F.lit(0)})
        key = F.col("_key")
        lower_half = F.col("_block") * 2
        for step in reversed(range(len(self.values).bit_length())):
            midpoints = self._as_array(self.values[2**step - 1 :: 2 ** (step + 1)])
            is_above = F.get(midpoints, "_block") < key
            df = df.withColumn(
                "_block", lower_half + F.zeroifnull(is_above.cast("int"))
            )
        return df.drop("_key")

    def cut_groups(self, df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        """Filter to groups that contain a boundary, since only those can span multiple blocks."""
        if not group_by:
            return df
        group_key = F.struct(*group_by).alias("_group")
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        groups_df = single_row_df.select(F.inline(self._as_array(self.values))).select(
            group_key
        )
        return (
            df.select("*", group_key)
            .join(F.broadcast(groups_df), "_group", "semi")
            .drop("_group")
        )

    def _as_array(self, values: list[str]) -> Column:
        return F.from_json(F.lit(f"[{','.join(values)}]"), ArrayType(self.key))


def _carried(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str],
    sums: Sequence[str],
    lags: Sequence[str],
) -> DataFrame:
    """Compute offsets and lags from preceding blocks, plus group totals, per block and group.

    The windows run over one row per block, so they stay small even without grouping columns.
    """
    block_stats_df = df.groupBy("_block", *group_by).agg(
        F.count("*").alias("_rows"),
        *(F.sum(name).alias(f"_sum_{name}") for name in sums),
        *(F.max_by(name, F.struct(*order_by)).alias(f"_last_{name}") for name in lags),
    )
    window = Window.partitionBy(*group_by).orderBy("_block")
    preceding = window.rowsBetween(*_PRECEDING_FRAME)
    unbounded = window.rowsBetween(*_UNBOUNDED_FRAME)
    offsets = F.struct(
        F.sum("_rows").over(preceding).alias("rows_before"),
        F.sum("_rows").over(unbounded).alias("rows_in_all"),
        *(
            F.sum(f"_sum_{name}").over(preceding).alias(f"before_{name}")
            for name in sums
        ),
        *(F.sum(f"_sum_{name}").over(unbounded).alias(f"all_{name}") for name in sums),
        *(F.lag(f"_last_{name}").over(window).alias(f"last_{name}") for name in lags),
    )
    return block_stats_df.select(
        F.struct("_block", *group_by).alias("_stretch"), offsets.alias("_carried")
    )
