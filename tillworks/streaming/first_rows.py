"""Stateful deduplication that keeps the first row per key across micro-batches and restarts.

Streaming ``dropDuplicates`` keeps an arbitrary row within a batch and shuffles all rows of a hot
key to one task. Aggregating the minimum ``row_no`` avoids both. Batches must arrive in ``row_no``
order; rows within a batch may be unordered. There is no watermark, so duplicates are detected
however late they arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark rejects chained aggregations in update mode because the second would double-count updated
# rows. ``first_rows`` never updates an emitted row, so it is safe to chain with these settings.
CHAINED_DEDUP_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def first_rows(rows: DataFrame, key: str) -> DataFrame:
    """Emit the row with the lowest ``row_no`` per key once, in the micro-batch where it arrives.

    Nulls count as one key. Emitted rows stay in the state store indefinitely, so select only the
    required columns first.
    """
    value_columns = [column for column in rows.columns if column not in (key, "row_no")]
    return (
        rows.withColumn("batch", _get_batch_id("row_no"))
        .groupBy(key)
        .agg(
            F.min("row_no").alias("row_no"),
            *(F.min_by(column, "row_no").alias(column) for column in value_columns),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .filter("is_new")
        .select(*rows.columns)
    )


def _get_batch_id(any_column: str) -> Column:
    """Return a column holding the current micro-batch ID.

    Spark exposes the ID as a task-local property, but not in SQL. Unlike the batch timestamp, it is
    unique per batch. The UDF is nested so that it is pickled by value.
    """

    def read_batch_id(values):
        import pyarrow
        from pyspark import TaskContext

        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        return pyarrow.repeat(batch_id, len(values))

    return F.arrow_udf(read_batch_id, "bigint")(any_column)
