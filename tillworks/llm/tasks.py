"""Run Python functions in Spark tasks on size-bounded Arrow batches.

Functions passed to these helpers must return one array or list per output column.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillworks
from tillworks.sources.scratch import create_scratch_folder

BATCH_BYTES = 2 << 20


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream each partition through ``func``. Only single-row batches exceed ``batch_bytes``."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        )
        for columns in func(chunks):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but apply a stateless ``func`` to each batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], Sequence],
    data_type: str,
) -> Column:
    """Like ``map_batches``, but for a single column. The other columns stay in the JVM."""
    (result_type,) = _prepare_arrow_task(spark, f"result {data_type}").types

    def process_array(values: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch([values], names=["value"]), BATCH_BYTES)
        return pa.concat_arrays(
            [pa.array(func(chunk["value"]), result_type) for chunk in chunks]
        )

    return F.arrow_udf(process_array, data_type)(column)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _distribute_library(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _distribute_library(context: SparkContext) -> None:
    """Ship this package to executors, unless it was loaded from an archive they already have."""
    package_dir = Path(tillworks.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active(), "code")
    name = f"tillworks-{uuid4().hex}.zip"
    folder.create_bytes(name, buffer.getvalue())
    context.addPyFile(folder / name)
