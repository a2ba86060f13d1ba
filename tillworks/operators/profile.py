"""Exact column profiling. Nulls are treated as missing values throughout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import sum_where
from tillworks.operators.rows import unpivot_columns, literal_rows


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value."""
    return (
        rows.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null and distinct counts, length range and mode (lowest on ties)."""
    counts = unpivot_columns(rows, columns).groupBy("column_name", "value").count()
    empty_input_defaults = literal_rows(
        rows.sparkSession,
        [{"column_name": column, "count": 0} for column in columns],
        "column_name string, value string, count bigint",
    )
    has_value = F.isnotnull("value")
    most_frequent = F.min(F.when(has_value, F.struct(F.negative("count"), "value")))
    return (
        counts.unionByName(empty_input_defaults)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(~has_value, "count").alias("missing_count"),
            F.count("value").alias("distinct_count"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(F.max(F.when(has_value, F.col("count")))).alias("top_count"),
        )
    )
