"""Single-pass, bounded-memory estimates of distinct counts, heavy hitters and quantiles.

Each scan task produces a sketch, and a large table produces too many to merge in one task.
Sketches are therefore merged in two stages: into ``MERGE_GROUPS`` groups, then into one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.rows import unpivot_columns, aggregate_to_rows

MERGE_GROUPS = 256

# HyperLogLog sketches with 2^14 registers take 16 kB and have a standard error under 1%.
HLL_PRECISION_BITS = 14

# With this many counters, the frequent-items sketch has a count error under 0.1% of the rows.
MAX_TRACKED_VALUES = 4096

# A KLL sketch of this size has a rank error of about 0.01%, rarely reaching 0.04%.
QUANTILE_SKETCH_SIZE = 8192


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null ``value_count`` and a ``distinct_estimate`` for each column."""

    def build_partial_agg(column: str) -> Column:
        sketch = F.hll_sketch_agg(column, HLL_PRECISION_BITS)
        return F.struct(F.count(column).alias("values"), sketch.alias("sketch")).alias(
            column
        )

    metrics = {
        column: [
            F.zeroifnull(F.sum(f"{column}.values")).alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{column}.sketch")).alias(
                "distinct_estimate"
            ),
        ]
        for column in columns
    }
    partials_df = df.groupBy(_merge_group()).agg(*map(build_partial_agg, columns))
    return aggregate_to_rows(partials_df, "column_name", metrics)


def build_distinct_sketches(df: DataFrame, group_col: str, column: str) -> DataFrame:
    """Return the exact ``row_count`` and a HyperLogLog ``sketch`` of ``column`` for each group."""
    partials_df = df.groupBy(group_col, _merge_group()).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(column, HLL_PRECISION_BITS).alias("sketch"),
    )
    return partials_df.groupBy(group_col).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return non-null values found in at least ``min_share`` of the rows, with a ``row_estimate``.

    The threshold is 75% of ``min_share``, so sketch error can neither drop a true heavy hitter nor
    report a value whose frequency is below half of ``min_share``.
    """
    if min_share < 16 / MAX_TRACKED_VALUES:
        raise ValueError(f"A share of {min_share} is within the sketch's error")
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    partial_sketch = F.call_function("approx_top_k_accumulate", "value", max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_share))
    )
    return (
        unpivot_columns(df, columns)
        .groupBy("column_name", _merge_group())
        .agg(F.count("*").alias("row_count"), partial_sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("row_count").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            F.inline(top_k).alias("key_value", "row_estimate"),
            "total_rows",
        )
        .filter("key_value IS NOT NULL")
        .filter(F.col("row_estimate") >= F.col("total_rows") * (0.75 * min_share))
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate quantile for each group and ``percentile``."""
    partials_df = df.groupBy(group_col, _merge_group()).agg(
        F.kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    merged_df = partials_df.groupBy(group_col).agg(
        F.kll_merge_agg_double("sketch").alias("sketch")
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    return merged_df.select(
        group_col,
        F.kll_sketch_get_n_double("sketch").alias("row_count"),
        F.inline(F.arrays_zip(F.lit(list(percentiles)), quantiles)).alias(
            "percentile", column
        ),
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
