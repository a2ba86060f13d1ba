"""General-purpose DataFrame transformations shared by the other operators."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.missing import null_if_missing


def nullify_missing_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings and missing-value tokens with null in the given string columns."""
    return df.withColumns({column: null_if_missing(column) for column in columns})


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    existing = set(df.columns)
    missing = {
        column: F.lit(value)
        for column, value in defaults.items()
        if column not in existing
    }
    return df.withColumns(missing) if missing else df


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order and cast them to their SQL types."""
    return df.select(*(F.col(name).cast(sql_type) for name, sql_type in types.items()))


def with_created_at(df: DataFrame, load_time: datetime) -> DataFrame:
    """Set ``created_at`` to the load time, truncated to whole seconds."""
    if load_time.tzinfo is None:
        raise ValueError("A load time needs a time zone")
    return df.withColumn(
        "created_at", F.timestamp_seconds(F.lit(int(load_time.timestamp())))
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown moves a filter below ``withColumn`` by inlining the expression at every
    reference in the filter. A one-element ``explode`` acts as a barrier to that optimization.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and string ``value``, so a single scan covers all columns."""
    strings_df = df.select(*keep, *(F.col(column).cast("string") for column in columns))
    return strings_df.unpivot(list(keep), list(columns), "column_name", "value")


def aggregate_to_rows(
    df: DataFrame, label_col: str, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row per ``metrics`` entry, with its name in ``label_col`` and its aggregates.

    Uses a single global aggregation, so the rows are returned even for empty input.
    """
    entries = (
        F.struct(F.lit(name).alias(label_col), *aggs) for name, aggs in metrics.items()
    )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each row's source name as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, avoiding Python workers."""
    records = F.from_json(F.lit(json.dumps(list(rows))), f"ARRAY<STRUCT<{ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))
