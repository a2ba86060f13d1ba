"""Not-null, unique and foreign-key checks, since Parquet enforces none of them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import any_of
from tillworks.operators.joins import lookup
from tillworks.operators.rows import unpivot_columns, aggregate_to_rows
from tillworks.schema import Table


@dataclass(frozen=True)
class ConstraintResult:
    """Result of validating rows against a table's constraints."""

    offered_rows: int
    null_rows: int
    repeated_values: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return self.null_rows == 0 and not any(self.repeated_values.values())


def row_count_aggregates(table: Table) -> list[Column]:
    """Return aggregates for ``offered_rows`` (all) and ``null_rows`` (null in a required column)."""
    has_null = any_of(map(F.isnull, table.required))
    return [F.count("*").alias("offered_rows"), F.count_if(has_null).alias("null_rows")]


def count_duplicate_values(rows: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the distinct non-null values that occur more than once in each column.

    Hashes are checked first, so the full values are only shuffled if a duplicate hash is found.
    """
    if not columns:
        return {}
    values = unpivot_columns(rows, columns).filter("value IS NOT NULL")
    if (
        not values.groupBy(F.xxhash64("column_name", "value"))
        .count()
        .filter("count > 1")
        .count()
    ):
        return dict.fromkeys(columns, 0)
    duplicates = values.groupBy("column_name", "value").count().filter("count > 1")
    return dict.fromkeys(columns, 0) | dict(
        duplicates.groupBy("column_name").count().collect()
    )


def check_constraints(rows: DataFrame, table: Table) -> ConstraintResult:
    """Check rows against all enforced constraints of a table."""
    metrics = rows.agg(*row_count_aggregates(table)).first().asDict()
    return ConstraintResult(
        **metrics, repeated_values=count_duplicate_values(rows, table.unique)
    )


def build_null_report(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's ``null_rows``, their ``first_row_no`` and whether it ``passed``."""
    aggregates = {
        column: [
            F.count_if(F.isnull(column)).alias("null_rows"),
            F.min(F.when(F.isnull(column), F.col("row_no"))).alias("first_row_no"),
        ]
        for column in columns
    }
    return aggregate_to_rows(rows, "column_name", aggregates).withColumn(
        "passed", F.col("null_rows") == 0
    )


def repeated_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's duplicate non-null values with their count and first and last rows."""
    return (
        unpivot_columns(rows, columns, keep=["row_no"])
        .filter("value IS NOT NULL")
        .withColumnRenamed("value", "key_value")
        .groupBy("column_name", "key_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .filter("occurrences > 1")
    )


def find_orphan_rows(
    children: DataFrame, child_key: str, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the child rows whose ``foreign_key`` has no matching parent, with the missing value."""
    references = children.select(
        F.col(child_key).cast("string").alias("child_key"), foreign_key
    )
    orphans = lookup(
        references,
        parents.select(foreign_key),
        foreign_key,
        "left_anti",
        spread_by="child_key",
    )
    return orphans.select(
        "child_key",
        F.lit(foreign_key).alias("column_name"),
        F.col(foreign_key).cast("string").alias("missing_value"),
    )
